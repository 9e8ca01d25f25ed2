"""Resales, changed publications, loans and suggested communes on small made-up tables."""

from __future__ import annotations

import pytest
from logis.operators.publications import PARCEL, publication_changes
from logis.operators.sales import clean_sales


def test_publications_count_repeated_lines(spark):
    columns = "line_no long, millesime string, date_mutation string, no_disposition string, code_departement string, " \
        "code_commune_dvf string, section_cadastrale string, no_plan string, voie string"
    line = lambda number, plan, street: (number, "2025", None, "1", "91", "2", "A", plan, street)
    old = spark.createDataFrame([line(1, "1", "x"), line(2, "1", "x"), line(3, "2", "y"), line(4, "3", None), line(5, "4", "z")], columns)
    new = spark.createDataFrame([line(9, "1", "x"), line(8, "2", "y"), line(7, "2", "y"), line(6, "3", ""), line(5, "4", "z")], columns)
    changes = lambda a, b: {r["no_plan"]: tuple(r)[-3:] for r in publication_changes(a, b).collect()}
    assert changes(new, old) == {"1": (0, 1, "retrait"), "2": (1, 0, "ajout"), "3": (1, 1, "correction")}
    assert changes(old, new) == {"1": (1, 0, "ajout"), "2": (0, 1, "retrait"), "3": (1, 1, "correction")}
    assert changes(new, new) == {}


def test_publications_move_only_the_parcel_of_a_line(spark):
    columns = "line_no long, " + ", ".join(f"{c} string" for c in (*PARCEL, "voie", "commune"))
    line = lambda street, town: spark.createDataFrame([(1, *"1234567", street, town)], columns)
    # The same value in another column is another line.
    changed = publication_changes(line("x", None), line(None, "x"))
    assert [tuple(r)[-3:] for r in changed.collect()] == [(1, 1, "correction")]
    plan = changed._jdf.queryExecution().executedPlan().toString()
    grouped = [step for step in plan.splitlines() if "HashAggregate" in step]
    assert grouped and not [step for step in grouped if "voie#" in step or "commune#" in step]
