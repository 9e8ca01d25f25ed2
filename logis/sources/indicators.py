"""Readers of the territorial income and poverty indicator file.

The file mixes geographic levels (commune, EPCI, department, region, country).
Codes are kept as text exactly as written; the median income is text with a
decimal comma and is parsed by the same rule as register prices, so markers
such as 's' (secret) or 'n.d.' become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.functions.expressions import parse_decimal_comma
from logis.sources.text import read_delimited

# Header of each used column in the published semicolon-delimited file.
RAW_HEADERS = {
    "ID": "id",
    "NOM": "nom",
    "Niveau géographique": "niveau_geographique",
    "Revenu médian (Insee FiLoSoFi 2021)": "revenu_median",
}


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("id").cast("string").alias("id"),
        F.col("nom").cast("string").alias("nom"),
        F.col("niveau_geographique").cast("string").alias("niveau_geographique"),
        parse_decimal_comma(F.col("revenu_median").cast("string")).alias("revenu_median"),
    )


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Indicator table stored as Parquet: line_no, id, nom, level and parsed income."""
    return _typed(spark.read.parquet(path))


def read_indicators_csv(spark: SparkSession, path: str) -> DataFrame:
    """Published semicolon-delimited UTF-8 indicator file; ``ID`` stays text."""
    return _typed(read_delimited(spark, path, ";", RAW_HEADERS))
