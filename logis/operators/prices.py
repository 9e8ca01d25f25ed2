"""Price statistics of clean sales: commune aggregate and department statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.operators.joins import join_null_safe
from logis.operators.quantiles import exact_quantiles
from logis.sources.store import materialize

COMMUNE_KEY = ("annee", "departement", "code_commune", "type_local")
STATS_KEY = ("annee", "departement", "type_local")


def aggregate_by_commune(clean: DataFrame, stored_input: bool = False) -> DataFrame:
    """Count, mean and exact median of price per m2 per vintage, department, commune and type.

    The clean sales are materialised once, since both the hash aggregate and
    the quantile passes read them; ``stored_input`` says they are already a
    stored table and cheap to read again. Sales without a department or
    commune code are left out. The commune
    name is that of the group's lowest line carrying a name. Departments
    '1' and '01' stay different groups.
    """
    keyed = clean.where(F.col("departement").isNotNull() & F.col("code_commune").isNotNull()).select(
        *COMMUNE_KEY, "line_no", "commune", "prix_m2"
    )
    if not stored_input:
        keyed = materialize(keyed)
    sums = keyed.groupBy(*COMMUNE_KEY).agg(
        F.count("*").alias("nb_ventes"),
        F.avg("prix_m2").alias("prix_m2_moyen"),
        F.min(F.when(F.col("commune").isNotNull(), F.struct("line_no", "commune"))).alias("_name"),
    )
    medians = exact_quantiles(keyed, COMMUNE_KEY, "prix_m2", {"prix_m2_median": 0.5}, stored=True).drop("n")
    return join_null_safe(sums, medians, COMMUNE_KEY).select(
        *COMMUNE_KEY,
        F.col("_name.commune").alias("commune"),
        F.col("nb_ventes").cast("bigint").alias("nb_ventes"),
        "prix_m2_moyen",
        "prix_m2_median",
    )


def price_statistics(clean: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per vintage, department and type."""
    clean = materialize(clean.select(*STATS_KEY, "prix_m2"))
    basic = clean.groupBy(*STATS_KEY).agg(
        F.count("*").alias("nb"),
        F.avg("prix_m2").alias("moyenne"),
        F.stddev_samp("prix_m2").alias("ecart_type"),
        F.min("prix_m2").alias("minimum"),
        F.max("prix_m2").alias("maximum"),
    )
    quartiles = exact_quantiles(
        clean, STATS_KEY, "prix_m2", {"q1": 0.25, "mediane": 0.5, "q3": 0.75}, stored=True
    ).drop("n")
    return join_null_safe(basic, quartiles, STATS_KEY).select(
        *STATS_KEY,
        F.col("nb").cast("bigint").alias("nb"),
        "moyenne",
        F.when(F.col("nb") > 1, F.col("ecart_type")).alias("ecart_type"),
        "minimum",
        "q1",
        "mediane",
        "q3",
        "maximum",
    )
