"""Readers of the raw register of property transactions.

Two physical forms are supported: the register already loaded as a Parquet
table (one row per line, with ``line_no`` and ``millesime``), and the yearly
pipe-delimited text files as published. Both give the same engine schema:
``line_no``, ``annee`` and the twelve text columns the cleaning uses, bound
by name, with the department stripped of white space and empty text as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.functions.expressions import empty_to_null, normalize_department
from logis.schemas import REGISTER_COLUMNS
from logis.sources.text import MISSING_TOKENS, read_delimited

# Header of each used column in the published text files.
RAW_HEADERS = {
    "Date mutation": "date_mutation",
    "No disposition": "no_disposition",
    "Nature mutation": "nature_mutation",
    "Valeur fonciere": "valeur_fonciere",
    "No voie": "no_voie",
    "Voie": "voie",
    "Commune": "commune",
    "Code departement": "code_departement",
    "Code commune": "code_commune_dvf",
    "Type local": "type_local",
    "Surface reelle bati": "surface_reelle_bati",
    "Nombre pieces principales": "nombre_pieces_principales",
}

# Line numbers of text files: the vintage above, the number within it below.
_LINE_BITS, _VINTAGES = 52, 2048


def to_engine_columns(df: DataFrame) -> DataFrame:
    cols = [F.col("line_no").cast("bigint").alias("line_no"), F.col("annee").cast("string").alias("annee")]
    for c in REGISTER_COLUMNS:
        value = normalize_department(F.col(c)) if c == "code_departement" else F.col(c)
        cols.append(empty_to_null(value).alias(c))
    return df.select(*cols)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Register stored as Parquet (``line_no``, ``millesime`` and the raw text columns).

    Columns are bound by name; only the fourteen used columns are read, so
    the scan prunes the others. A missing path is an error.
    """
    raw = spark.read.parquet(path)
    missing = [c for c in ("line_no", "millesime", *REGISTER_COLUMNS) if c not in raw.columns]
    if missing:
        raise ValueError(f"register at {path} lacks columns {missing}")
    return to_engine_columns(raw.withColumnRenamed("millesime", "annee"))


def read_register_csv(
    spark: SparkSession,
    path: str,
    vintage: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Yearly pipe-delimited register file(s) of one vintage, each bound by its own header line.

    A missing file is an error, and so is a file lacking a used header.
    """
    lines = read_delimited(spark, path, "|", RAW_HEADERS, missing_tokens)
    # The vintage leads the number, which keeps it unique over vintages.
    leading = int(vintage) % _VINTAGES if vintage.isdigit() else 0
    lines = lines.withColumn("line_no", F.col("line_no") + F.lit(leading << _LINE_BITS))
    return to_engine_columns(lines.withColumn("annee", F.lit(vintage)))
