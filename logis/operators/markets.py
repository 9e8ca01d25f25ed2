"""Clean sales seen against their market: a like-for-like price index and atypical sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.operators.joins import join_null_safe
from logis.operators.quantiles import exact_quantiles
from logis.sources.store import materialize

BASE_QUARTER = "2023-Q1"
MIN_LOCAL_SALES = 20
# Distance from the median, in standard deviations that the median deviation stands for, beyond which a sale is atypical.
MAX_DEVIATIONS = 3.0
DEVIATION_SCALE = 1.4826

COMMUNE, DEPARTMENT = "commune", "departement"
_MARKET = ("niveau", "annee", "departement", "code_commune", "type_local")


def _quarter_effects(links: pd.DataFrame, base: str) -> pd.DataFrame:
    """Solve the quarter effects of one dwelling type from its quarter-by-quarter equations."""
    own = links[links["trimestre"] == links["autre"]].sort_values("trimestre")
    quarters = own["trimestre"].tolist()
    place = {q: i for i, q in enumerate(quarters)}
    shared = np.zeros((len(quarters), len(quarters)))
    shared[links["trimestre"].map(place), links["autre"].map(place)] = links["poids"]
    linked = {place[base]} if base in place else set()
    frontier = list(linked)
    while frontier:
        near = set(np.flatnonzero(shared[frontier].any(axis=0)).tolist()) - linked
        linked |= near
        frontier = list(near)
    index = np.full(len(quarters), np.nan)
    if linked:
        free = sorted(linked - {place[base]})
        equations = np.diag(own["nb_ventes"].to_numpy(float)) - shared
        index[place[base]] = 100.0
        if free:
            index[free] = 100.0 * np.exp(np.linalg.solve(equations[np.ix_(free, free)], own["reste"].to_numpy()[free]))
    return pd.DataFrame(
        {
            "type_local": own["type_local"],
            "trimestre": quarters,
            "nb_ventes": own["nb_ventes"],
            "indice": pd.array(index, pd.Float64Dtype()) if len(index) else index,
        }
    )


def adjusted_price_index(clean: DataFrame, base: str = BASE_QUARTER) -> DataFrame:
    """Quarterly price index per dwelling type that compares sales within the same commune.

    The logarithm of each price is explained by an effect of its commune and
    one of its quarter, by least squares. Commune effects are eliminated in
    Spark, which leaves one equation per quarter of the calendar; only those
    reach the task that solves them. The index is null for quarters that no
    chain of communes links to the base quarter. Sales without a commune code
    or a real date are left out.
    """
    date = F.when(
        F.col("date_mutation").rlike(r"^\d{2}/\d{2}/\d{4}$"),
        F.try_to_timestamp("date_mutation", F.lit("dd/MM/yyyy")),
    )
    cells = (
        clean.where(F.col("code_commune").isNotNull())
        .select("type_local", "code_commune", date.alias("date"), F.log("prix_m2").alias("prix"))
        .where(F.col("date").isNotNull())
        .groupBy("type_local", "code_commune", F.date_format("date", "yyyy-'Q'q").alias("trimestre"))
        .agg(F.count("*").alias("n"), F.sum("prix").alias("somme"))
    )
    cells = materialize(cells)
    communes = cells.groupBy("type_local", "code_commune").agg(F.sum("n").alias("total"), F.sum("somme").alias("prix"))
    own = cells.join(communes, ["type_local", "code_commune"])
    others = cells.select("type_local", "code_commune", F.col("trimestre").alias("autre"), F.col("n").alias("n_autre"))
    same = F.col("trimestre") == F.col("autre")
    links = (
        own.join(others, ["type_local", "code_commune"])
        .groupBy("type_local", "trimestre", "autre")
        .agg(
            F.sum(F.col("n") * F.col("n_autre") / F.col("total")).alias("poids"),
            F.sum(F.when(same, F.col("n")).otherwise(0)).alias("nb_ventes"),
            F.sum(F.when(same, F.col("somme") - F.col("n") * F.col("prix") / F.col("total")).otherwise(0)).alias("reste"),
        )
    )
    return links.groupBy("type_local").applyInPandas(
        lambda rows: _quarter_effects(rows, base), "type_local string, trimestre string, nb_ventes long, indice double"
    )


def atypical_local_sales(clean: DataFrame, min_sales: int = MIN_LOCAL_SALES) -> DataFrame:
    """Clean sales priced far out of line with their own local market.

    A sale's market is its commune and dwelling type in the vintage when they
    have at least ``min_sales`` sales, else its department and type. A sale is
    atypical when it lies more than ``MAX_DEVIATIONS`` scaled median deviations
    from the market's median price.
    """
    sales = materialize(clean.select("line_no", "annee", "departement", "code_commune", "type_local", "prix_m2"))
    market = lambda level, code: F.struct(F.lit(level).alias("niveau"), code.alias("code"))
    nowhere = F.lit(None).cast("string")
    seen = F.explode(F.array(market(COMMUNE, F.col("code_commune")), market(DEPARTMENT, nowhere)))
    members = (
        sales.withColumn("_in", seen)
        .where((F.col("_in.niveau") == DEPARTMENT) | F.col("_in.code").isNotNull())
        .select("_in.niveau", "annee", "departement", F.col("_in.code").alias("code_commune"), "type_local", "prix_m2")
    )
    medians = exact_quantiles(members, _MARKET, "prix_m2", {"prix_m2_median": 0.5})
    medians = materialize(medians.where((F.col("niveau") == DEPARTMENT) | (F.col("n") >= min_sales)).drop("n"))
    distance = F.abs(F.col("prix_m2") - F.col("prix_m2_median"))
    apart = join_null_safe(members, medians, _MARKET).withColumn("ecart", distance)
    deviations = exact_quantiles(apart, _MARKET, "ecart", {"ecart_median": 0.5}).drop("n")
    markets = materialize(join_null_safe(medians, deviations, _MARKET))

    def of(level: str, name: str) -> DataFrame:
        found = F.struct("niveau", "prix_m2_median", "ecart_median").alias(name)
        return markets.where(F.col("niveau") == level).select("annee", "departement", "code_commune", "type_local", found)

    by_commune = join_null_safe(
        sales, of(COMMUNE, "_local"), ["annee", "departement", "code_commune", "type_local"], "left"
    )
    judged = join_null_safe(
        by_commune, of(DEPARTMENT, "_wide").drop("code_commune"), ["annee", "departement", "type_local"], "left"
    )
    return (
        judged.withColumn("_market", F.coalesce("_local", "_wide"))
        .select(
            "line_no", "annee", "departement", "code_commune", "type_local", "prix_m2",
            "_market.niveau", "_market.prix_m2_median", "_market.ecart_median",
        )
        .where(distance > F.lit(MAX_DEVIATIONS * DEVIATION_SCALE) * F.col("ecart_median"))
    )
