"""Column expressions: number parsing, commune codes, parents and padding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logis.functions import expressions as X


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("300000,00", 300000.0),
        ("300000", 300000.0),
        ("63,5", 63.5),
        (" 12 ", 12.0),
        ("-5", -5.0),
        (",5", 0.5),
        ("1e3", 1000.0),
        ("inconnu", None),
        ("1 000,5", None),
        ("", None),
        ("NaN", None),
        ("inf", None),
        ("1d", None),
        ("1e400", None),
        (None, None),
    ],
)
def test_parse_decimal_comma(spark, text, expected):
    assert _one(spark, X.parse_decimal_comma, text) == expected


@pytest.mark.parametrize(
    "dep,com,expected",
    [
        ("91", "5", "91005"),
        ("1", "053", "01053"),
        ("971", "101", "97101"),
        ("2A", "4", "2A004"),
        ("91", "228.0", "91228"),
        ("9999", "1", "9999001"),
        ("", "5", "00005"),
        (" 91 ", " 228 ", "91228"),
        ("\t91", "228", "91228"),
        ("91", None, None),
        (None, "228", None),
    ],
)
def test_build_commune_code(spark, dep, com, expected):
    df = spark.createDataFrame([(dep, com)], "d string, c string")
    assert df.select(X.build_commune_code("d", "c").alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "code,parent",
    [("75108", "75056"), ("69383", "69123"), ("13201", "13055"), ("91228", "91228"), (None, None)],
)
def test_parent_commune(spark, code, parent):
    assert _one(spark, X.parent_commune, code) == parent


@pytest.mark.parametrize(
    "code,padded", [("1053", "01053"), ("91", "00091"), ("200012345", "200012345"), ("01053", "01053")]
)
def test_pad_income_code(spark, code, padded):
    assert _one(spark, X.pad_income_code, code) == padded


def test_normalize_department_strips_without_padding(spark):
    assert _one(spark, X.normalize_department, " 1\t") == "1"


def test_price_per_m2_and_affordable_surface_are_null_safe(spark):
    df = spark.createDataFrame([(300000.0, 60.0), (1.0, 0.0), (None, 5.0)], "p double, s double")
    got = [r["r"] for r in df.select(X.price_per_m2("p", "s").alias("r")).collect()]
    assert got == [5000.0, None, None]
    got = [r["r"] for r in df.select(X.affordable_surface("p", "s").alias("r")).collect()]
    assert got == [5000.0, None, None]
