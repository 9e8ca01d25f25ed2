"""Small register, indicator and price tables built row by row for tests.

All names, prices and codes here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logis.schemas import COMMUNE_PRICES, REGISTER, REGISTER_COLUMNS

BASE = {
    "annee": "2025",
    "date_mutation": "15/03/2025",
    "no_disposition": "000001",
    "nature_mutation": "Vente",
    "valeur_fonciere": "300000,00",
    "no_voie": "1",
    "voie": "RUE DE LA PAIX",
    "commune": "EVRY-COURCOURONNES",
    "code_departement": "91",
    "code_commune_dvf": "228",
    "type_local": "Appartement",
    "surface_reelle_bati": "60",
    "nombre_pieces_principales": "3",
}


def register_rows(spark: SparkSession, *changes: dict) -> DataFrame:
    """One register line per change set, applied to the base line; line numbers ascend."""
    rows = []
    for i, change in enumerate(changes, start=1):
        r = dict(BASE, **change)
        rows.append((i, r["annee"], *[r[c] for c in REGISTER_COLUMNS]))
    return spark.createDataFrame(rows, REGISTER)


INDICATORS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("niveau_geographique", T.StringType()),
        T.StructField("revenu_median", T.DoubleType()),
    ]
)


def indicator_rows(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Rows of (id, nom, level, income); line numbers ascend in the given order."""
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows, start=1)], INDICATORS
    )


def price_rows(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Rows of (annee, departement, code_commune, type_local, commune, nb, mean, median)."""
    return spark.createDataFrame(list(rows), COMMUNE_PRICES)
