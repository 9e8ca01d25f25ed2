"""Commune income and the purchasing-power indicator.

The income file is reduced to one row per padded commune code. Commune
prices are matched on their own code when the income file lists it, else on
the whole-city code of a city district; the indicator is median income over
median price per m2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS, Settings
from logis.functions.expressions import affordable_surface, pad_income_code, parent_commune
from logis.schemas import PURCHASING_POWER, column_names

SLICE = ("annee", "departement")
PRICE_KEY = ("annee", "departement", "code_commune", "type_local")


def filter_commune_level(indicators: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Indicator rows whose level is exactly the commune level ('Commune ' does not match)."""
    return indicators.where(F.col("niveau_geographique") == s.commune_level)


def project_income(indicators: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Commune rows with code, name and parsed income renamed; codes not padded yet."""
    return filter_commune_level(indicators, s).select(
        "line_no",
        F.col("id").alias("code_commune_insee"),
        F.col("nom").alias("nom_commune_insee"),
        "revenu_median",
    )


def pad_income_codes(indicators: DataFrame) -> DataFrame:
    """Every indicator row with its code left-padded to five characters."""
    return indicators.select("line_no", pad_income_code("id").alias("code"))


def dedup_income(indicators: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per padded commune code: the first line in file order and the number of lines."""
    return (
        filter_commune_level(indicators, s)
        .groupBy(pad_income_code("id").alias("code_commune_insee"))
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("n_lignes"))
    )


def load_income(indicators: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One income row per padded commune code: the first line in file order, even with a null income."""
    first = F.min(F.struct("line_no", "nom", "revenu_median")).alias("_first")
    return (
        filter_commune_level(indicators, s)
        .groupBy(pad_income_code("id").alias("code_commune_insee"))
        .agg(first)
        .select(
            "code_commune_insee",
            F.col("_first.nom").alias("nom_commune_insee"),
            F.col("_first.revenu_median").alias("revenu_median"),
        )
    )


def resolve_commune_key(
    prices: DataFrame, income: DataFrame, s: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``code_commune_insee``: the commune's own code when income lists it, else its parent city.

    The choice depends only on the code being listed, never on its income.
    The listed codes are joined (not collected), so Spark broadcasts them
    only when their measured size allows and shuffles otherwise.
    """
    listed = income.select(F.col("code_commune_insee").alias("_listed"))
    joined = prices.join(listed, prices["code_commune"] == listed["_listed"], "left")
    resolved = F.when(F.col("_listed").isNotNull(), F.col("code_commune")).otherwise(
        parent_commune(F.col("code_commune"), s.parent_prefixes)
    )
    return joined.withColumn("code_commune_insee", resolved).drop("_listed")


def join_income(resolved: DataFrame, income: DataFrame) -> DataFrame:
    """Left join of resolved price rows to income; unmatched rows keep their resolved code."""
    return resolved.join(income, "code_commune_insee", "left")


def purchasing_power(
    prices: DataFrame, income: DataFrame, s: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Commune prices with income and the floor area one year of median income buys."""
    joined = join_income(resolve_commune_key(prices, income, s), income)
    return joined.withColumn(
        "surface_achetable_m2", affordable_surface("revenu_median", "prix_m2_median")
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PURCHASING_POWER.fields])


def join_match_rate(power: DataFrame) -> DataFrame:
    """Per vintage and department: rows, rows with an income, their ratio, and whether all matched."""
    return (
        power.groupBy(*SLICE)
        .agg(
            F.count("*").alias("lignes"),
            F.count("revenu_median").alias("lignes_avec_revenu"),
        )
        .withColumns(
            {
                "taux_correspondance": F.try_divide(
                    F.col("lignes_avec_revenu").cast("double"), F.col("lignes").cast("double")
                ),
                "tout_apparie": F.col("lignes_avec_revenu") == F.col("lignes"),
            }
        )
    )


PURCHASING_POWER_COLUMNS = column_names(PURCHASING_POWER)
