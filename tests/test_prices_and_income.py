"""Commune aggregates, exact quantiles, income loading, purchasing power and ranks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logis.operators import income, prices, sales
from logis.operators import quantiles
from logis.operators.quantiles import exact_quantiles
from tests.rows import indicator_rows, price_rows, register_rows


def test_commune_aggregate(spark):
    reg = register_rows(
        spark,
        {},
        {"no_disposition": "000002", "valeur_fonciere": "240000"},
        {"no_disposition": "000003", "valeur_fonciere": "180000"},
    )
    rows = prices.aggregate_by_commune(sales.clean_sales(reg)).collect()
    assert len(rows) == 1
    assert rows[0]["nb_ventes"] == 3
    assert rows[0]["prix_m2_median"] == pytest.approx(4000.0)
    assert rows[0]["prix_m2_moyen"] == pytest.approx(4000.0)


def test_even_median_and_first_named_commune(spark):
    changes = [
        {"no_disposition": f"00000{i}", "valeur_fonciere": str(p * 60), "commune": name}
        for i, (p, name) in enumerate([(1000, None), (2000, "B"), (3000, "A"), (10000, None)], start=1)
    ]
    row = prices.aggregate_by_commune(sales.clean_sales(register_rows(spark, *changes))).first()
    assert row["prix_m2_median"] == pytest.approx(2500.0)
    assert row["prix_m2_moyen"] == pytest.approx(4000.0)
    assert row["commune"] == "B"


def test_exact_quantiles_cut_crowded_bins(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LIST", 40)
    rng = np.random.default_rng(4)
    groups = {
        None: np.round(rng.normal(3000, 1, 6000), 3),
        "signs": rng.normal(0, 1e-3, 501),
        "ties": np.repeat([7.0, 8.0, 8.5], [300, 299, 1]),
        "far": 10.0 ** rng.uniform(-300, 300, 400) * rng.choice([-1, 1], 400),
        "one": np.array([5.0]),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    probs = {"lowest": 0.0, "q1": 0.25, "m": 0.5, "q9": 0.9, "highest": 1.0}
    found = quantiles.exact_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v", probs)
    found = {r["k"]: r for r in found.collect()}
    assert found.keys() == groups.keys()
    for k, values in groups.items():
        assert found[k]["n"] == len(values)
        for name, p in probs.items():
            assert found[k][name] == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(5)
    data = [("hot", float(rng.randint(1, 500))) for _ in range(3000)]
    data += [(f"g{g}", float(rng.random() * 100)) for g in range(40) for _ in range(rng.randint(1, 9))]
    data += [("hot", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(data, "k string, v double").repartition(5)
    got = {
        r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).collect()
    }
    groups: dict = {}
    for k, v in data:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        a = np.array(values)
        assert got[k]["n"] == len(values)
        for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
            assert got[k][name] == pytest.approx(float(np.quantile(a, p)), rel=1e-12)


def test_price_statistics_deviation_is_null_for_one_sale(spark):
    clean = sales.clean_sales(register_rows(spark, {}))
    row = prices.price_statistics(clean).first()
    assert row["nb"] == 1 and row["ecart_type"] is None
    assert row["q1"] == row["mediane"] == row["q3"] == pytest.approx(5000.0)


def _income(spark):
    return income.load_income(
        indicator_rows(
            spark,
            ("91228", "Évry-Courcouronnes", "Commune", 21000.0),
            ("75056", "Paris", "Commune", 33000.0),
            ("75101", "Paris 1er", "Commune", None),
            ("1053", "Ville A", "Commune", 19000.0),
            ("01053", "Ville A bis", "Commune", 99999.0),
            ("91", "Essonne", "Département", 26000.0),
            ("69383", "Lyon 3e", "Commune ", 1.0),
        )
    )


def test_income_dedup_keeps_first_line_of_padded_code(spark):
    rows = {r["code_commune_insee"]: r for r in _income(spark).collect()}
    assert set(rows) == {"91228", "75056", "75101", "01053"}
    assert rows["01053"]["revenu_median"] == 19000.0


def _power(spark):
    p = price_rows(
        spark,
        ("2025", "91", "91228", "Appartement", "EVRY", 50, 3200.0, 3000.0),
        ("2025", "75", "75108", "Appartement", "PARIS 08", 30, 12000.0, 11000.0),
        ("2025", "75", "75101", "Appartement", "PARIS 01", 25, 12000.0, 12000.0),
        ("2025", "69", "69383", "Maison", "LYON 03", 22, 5000.0, 5000.0),
    )
    return {r["code_commune"]: r for r in income.purchasing_power(p, _income(spark)).collect()}


def test_purchasing_power_direct_and_through_parent(spark):
    rows = _power(spark)
    assert rows["91228"]["surface_achetable_m2"] == pytest.approx(7.0)
    assert rows["75108"]["code_commune_insee"] == "75056"
    assert rows["75108"]["surface_achetable_m2"] == pytest.approx(3.0)


def test_listed_district_with_null_income_does_not_fall_back(spark):
    row = _power(spark)["75101"]
    assert row["code_commune_insee"] == "75101"
    assert row["revenu_median"] is None and row["surface_achetable_m2"] is None


def test_unlisted_district_without_listed_parent_keeps_parent_code(spark):
    row = _power(spark)["69383"]
    assert row["code_commune_insee"] == "69123"
    assert row["nom_commune_insee"] is None and row["revenu_median"] is None


def _mart_input(spark, rows):
    p = price_rows(spark, *rows)
    inc = income.load_income(
        indicator_rows(spark, *[(r[2], "x", "Commune", 70000.0) for r in rows])
    )
    return income.purchasing_power(p, inc)
