"""Run reports and the exploration queries of the indicator file.

Reports are DataFrames, one row per vintage and department (or per level),
so that they are computed on the cluster and can be stored or displayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS, Settings
from logis.operators.joins import join_null_safe
from logis.operators.sales import price_in_bounds, sales_of
from logis.functions.expressions import price_per_m2
from logis.schemas import FUNNEL_COUNTS

SLICE = ("annee", "departement")


def funnel_from(register: DataFrame, sales: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Six cleaning counts per slice from the register and its sale summary.

    Line counts come from one aggregate over the lines, sale counts from one
    aggregate over the sale summary; both are small per-slice tables joined
    at the end. Counts never rise from one column to the next.
    """
    lines = register.groupBy("annee", F.col("code_departement").alias("departement")).agg(
        F.count("*").alias("lignes_brutes"),
        F.count_if(F.col("nature_mutation") == s.sale_kind).alias("lignes_ventes"),
    )
    d = F.col("dwelling")
    with_surface = F.col("eligible") & F.coalesce(d["surface_reelle_bati"] > 0, F.lit(False))
    final = with_surface & F.coalesce(
        price_in_bounds(price_per_m2("valeur_fonciere", d["surface_reelle_bati"]), s), F.lit(False)
    )
    per_sale = sales.groupBy("annee", F.col("code_departement").alias("departement")).agg(
        F.count("*").alias("mutations"),
        F.count_if("eligible").alias("mutations_logement_unique"),
        F.count_if(with_surface).alias("ventes_avant_outliers"),
        F.count_if(final).alias("ventes_finales"),
    )
    joined = join_null_safe(lines, per_sale, SLICE, "left")
    return joined.select(
        *SLICE, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in FUNNEL_COUNTS]
    )


def cleaning_funnel(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The six cleaning counts per vintage and department, raw rows down to final sales."""
    return funnel_from(register, sales_of(register, s), s)


def department_run_report(
    funnel: DataFrame, fresh_power: DataFrame
) -> DataFrame:
    """Cleaning funnel beside the income match of the slice's fresh price groups."""
    match = fresh_power.groupBy(*SLICE).agg(
        F.count("*").alias("lignes_prix"),
        F.count("revenu_median").alias("lignes_avec_revenu"),
    )
    joined = join_null_safe(funnel, match, SLICE, "left")
    n = F.coalesce(F.col("lignes_prix"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("lignes_avec_revenu"), F.lit(0)).cast("bigint")
    return joined.select(
        *SLICE,
        *FUNNEL_COUNTS,
        n.alias("lignes_prix"),
        m.alias("lignes_avec_revenu"),
        F.try_divide(m.cast("double"), n.cast("double")).alias("taux_correspondance"),
    )


def compare_with_prior_prices(fresh: DataFrame, prior: DataFrame) -> DataFrame:
    """Fresh against stored price of each group present in both, before a refresh replaces it."""
    key = ["annee", "departement", "code_commune", "type_local"]
    before = prior.select(
        *key,
        F.col("nb_ventes").alias("nb_ventes_avant"),
        F.col("prix_m2_median").alias("prix_m2_median_avant"),
    )
    after = fresh.select(
        *key,
        F.col("nb_ventes").alias("nb_ventes_apres"),
        F.col("prix_m2_median").alias("prix_m2_median_apres"),
    )
    return before.join(after, key, "inner").select(
        *key,
        F.col("nb_ventes_avant").cast("bigint").alias("nb_ventes_avant"),
        F.col("nb_ventes_apres").cast("bigint").alias("nb_ventes_apres"),
        "prix_m2_median_avant",
        "prix_m2_median_apres",
        (F.try_divide(F.col("prix_m2_median_apres"), F.col("prix_m2_median_avant")) - 1).alias(
            "ecart_median"
        ),
    )


def filter_communes_by_prefix(
    indicators: DataFrame, department: str = DEFAULT_SETTINGS.exploration_department,
    s: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Commune rows whose raw (unpadded, untrimmed) code starts with a department code."""
    return indicators.where(
        (F.col("niveau_geographique") == s.commune_level) & F.col("id").startswith(department)
    ).select("line_no", "id", "nom", "revenu_median")


def count_department_communes(
    indicators: DataFrame, department: str = DEFAULT_SETTINGS.exploration_department
) -> DataFrame:
    """Number of commune rows of one department, by raw code prefix."""
    return filter_communes_by_prefix(indicators, department).agg(F.count("*").alias("n"))


def preview_communes(
    indicators: DataFrame,
    department: str = DEFAULT_SETTINGS.exploration_department,
    s: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The first commune rows of one department in file order (a top-k, not a full sort)."""
    return (
        filter_communes_by_prefix(indicators, department, s)
        .orderBy("line_no")
        .limit(s.preview_size)
    )


def profile_shape(table: DataFrame) -> DataFrame:
    """One row per column of a table: position, name, column count and row count."""
    names = table.columns
    return (
        table.agg(F.count("*").alias("n_lignes"))
        .select(
            F.posexplode(F.array(*[F.lit(c) for c in names])).alias("pos", "column_name"),
            "n_lignes",
        )
        .select(
            (F.col("pos") + 1).cast("int").alias("num_colonne"),
            "column_name",
            F.lit(len(names)).cast("int").alias("n_colonnes"),
            F.col("n_lignes").cast("bigint").alias("n_lignes"),
        )
    )


def level_value_counts(indicators: DataFrame) -> DataFrame:
    """Rows per geographic level (exact text), most frequent first; null levels left out."""
    return (
        indicators.where(F.col("niveau_geographique").isNotNull())
        .groupBy("niveau_geographique")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), F.col("niveau_geographique"))
    )


def price_trend_by_commune(commune_prices: DataFrame) -> DataFrame:
    """Each commune group's median price per m2 beside that of its previous vintage.

    The previous vintage is the latest earlier vintage in which the same
    department, commune and type has a group; ``evolution`` is the relative
    change of the median, null for a group's first vintage. The window runs
    over aggregated groups (a few vintages per group), never over sales.
    """
    key = ["departement", "code_commune", "type_local"]
    w = Window.partitionBy(*key).orderBy("annee")
    return commune_prices.select(
        "annee",
        *key,
        "nb_ventes",
        "prix_m2_median",
        F.lag("annee").over(w).alias("annee_precedente"),
        F.lag("nb_ventes").over(w).alias("nb_ventes_precedent"),
        F.lag("prix_m2_median").over(w).alias("prix_m2_median_precedent"),
    ).withColumn(
        "evolution",
        F.try_divide(F.col("prix_m2_median"), F.col("prix_m2_median_precedent")) - 1,
    )


def profile_register_vintages(register: DataFrame, vintage_col: str = "millesime", line_col: str = "line_no") -> DataFrame:
    """Profile of every raw register column per vintage, with values that no earlier vintage held.

    Null and empty text are missing; other values count exactly as written.
    Equal values collapse before the shuffle, so a frequent one costs a row per task.
    """
    columns = [c for c in register.columns if c not in (vintage_col, line_col)]
    value = lambda c: F.nullif(F.col(c).cast("string"), F.lit("")).alias("valeur")
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("colonne"), value(c)) for c in columns)))
    counts = (
        register.select(F.col(vintage_col).alias("annee"), cells.alias("c"))
        .groupBy("annee", "c.colonne", "c.valeur")
        .agg(F.count("*").alias("n"))
    )
    # At most one row per vintage shares a column and value.
    known_since = F.min("annee").over(Window.partitionBy("colonne", "valeur"))
    present = F.col("valeur").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("rang"), "valeur")))
    profile = (
        counts.withColumn("_new", present & (F.col("annee") == known_since))
        .groupBy("annee", "colonne")
        .agg(
            F.sum("n").alias("nb_lignes"),
            F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nb_manquantes"),
            F.count("valeur").alias("nb_distinctes"),
            top.alias("_top"),
            F.max(F.char_length("valeur")).cast("bigint").alias("longueur_max"),
            F.count_if("_new").alias("_new"),
        )
    )
    first = F.min("annee").over(Window.partitionBy("colonne"))
    return profile.withColumn("_first", first).select(
        "annee",
        "colonne",
        "nb_lignes",
        "nb_manquantes",
        "nb_distinctes",
        F.col("_top.valeur").alias("valeur_frequente"),
        F.coalesce(-F.col("_top.rang"), F.lit(0)).alias("nb_frequente"),
        "longueur_max",
        F.when(F.col("annee") > F.col("_first"), F.col("_new")).alias("nb_nouvelles"),
    )
