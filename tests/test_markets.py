"""The like-for-like price index against a plain least-squares fit."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logis.operators.markets import adjusted_price_index

COLUMNS = "code_commune string, type_local string, date_mutation string, prix_m2 double"


def _index(spark, rows, **options):
    result = adjusted_price_index(spark.createDataFrame(rows, COLUMNS), **options).collect()
    return {(r["type_local"], r["trimestre"]): (r["nb_ventes"], r["indice"]) for r in result}


def test_index_equals_a_least_squares_fit(spark):
    rng = random.Random(4)
    months = ["02", "05", "08", "11"]
    rows = [
        (f"{rng.randrange(6)}", "Maison", f"11/{rng.choice(months)}/{rng.choice((2023, 2024))}", rng.uniform(900, 9000))
        for _ in range(300)
    ]
    quarter = lambda date: f"{date[6:]}-Q{(int(date[3:5]) + 2) // 3}"
    quarters, communes = sorted({quarter(r[2]) for r in rows}), sorted({r[0] for r in rows})
    design = np.zeros((len(rows), len(quarters) + len(communes)))
    for i, (commune, _, date, _) in enumerate(rows):
        design[i, quarters.index(quarter(date))] = design[i, len(quarters) + communes.index(commune)] = 1
    effects = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0][: len(quarters)]
    got = _index(spark, rows)
    assert len(got) == len(quarters)
    for q, effect in zip(quarters, effects):
        assert got["Maison", q][1] == pytest.approx(100 * np.exp(effect - effects[0]), rel=1e-9)
        assert got["Maison", q][0] == sum(quarter(r[2]) == q for r in rows)


def test_index_is_null_without_a_link_to_the_base_quarter(spark):
    rows = [
        ("1", "Maison", "01/01/2023", 1000.0),
        ("1", "Maison", "01/04/2023", 2000.0),
        ("2", "Maison", "01/07/2023", 3000.0),
        ("2", "Appartement", "01/07/2023", 3000.0),
        (None, "Maison", "01/10/2023", 3000.0),
        ("1", "Maison", "31/02/2023", 3000.0),
        ("1", "Maison", None, 3000.0),
    ]
    got = _index(spark, rows)
    assert got.pop(("Maison", "2023-Q2")) == (1, pytest.approx(200.0))
    assert got == {
        ("Maison", "2023-Q1"): (1, 100.0), ("Maison", "2023-Q3"): (1, None), ("Appartement", "2023-Q3"): (1, None)
    }
    assert _index(spark, []) == {}
