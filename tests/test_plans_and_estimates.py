"""Plan shapes, estimates within their bounds, and the price model's held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logis.operators import model, sales
from logis.plans import jobs
from logis.sources.register import to_engine_columns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["clean_sales", "aggregate_by_commune", "purchasing_power", "ranking_mart", "cleaning_funnel"]
)
def test_no_python_in_core_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_used_columns(spark, data_root):
    df = jobs.clean_sales(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "section_cadastrale" not in plan and "surface_terrain" not in plan


def test_cleaning_shuffles_twice_at_most_before_output(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/deed_lines.parquet")
    reg = to_engine_columns(raw.withColumnRenamed("millesime", "annee"))
    plan = sales.clean_sales(reg)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2


def test_model_is_at_least_as_accurate_as_the_plain_median(spark, data_root):
    clean = jobs.clean_sales(spark, f"{data_root}/sf0.01").persist()
    truth = clean.where("annee = '2025'").select("line_no", "prix_m2")
    pred = model.predict_price_per_m2(clean)
    base = model.baseline_prediction(clean).withColumnRenamed("prix_m2_pred", "b")
    r = truth.join(pred, "line_no").join(base, "line_no").agg(
        F.count("*").alias("n"),
        F.count("prix_m2_pred").alias("m"),
        F.avg(F.abs(F.col("prix_m2") - F.col("prix_m2_pred"))).alias("mae"),
        F.avg(F.abs(F.col("prix_m2") - F.col("b"))).alias("mae_b"),
    ).first()
    assert r["n"] == truth.count() == r["m"]
    assert r["mae"] <= r["mae_b"]
    clean.unpersist()


def test_baseline_matches_brute_force_medians(spark, data_root):
    clean = jobs.clean_sales(spark, f"{data_root}/sf0.001").persist()
    rows = clean.select("line_no", "annee", "code_commune", "type_local", "prix_m2").collect()
    train = [r for r in rows if r["annee"] in ("2023", "2024")]
    by_group: dict = {}
    by_type: dict = {}
    for r in train:
        by_group.setdefault((r["code_commune"], r["type_local"]), []).append(r["prix_m2"])
        by_type.setdefault(r["type_local"], []).append(r["prix_m2"])
    got = {r["line_no"]: r["prix_m2_pred"] for r in model.baseline_prediction(clean).collect()}
    for r in rows:
        if r["annee"] != "2025":
            continue
        values = by_group.get((r["code_commune"], r["type_local"])) or by_type[r["type_local"]]
        assert got[r["line_no"]] == pytest.approx(float(np.median(values)))
    clean.unpersist()


def test_income_joins_broadcast_the_small_income_side(spark, data_root):
    plan = _plan(jobs.purchasing_power(spark, f"{data_root}/sf0.01"))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
