"""Rebuilding sales from register lines and keeping single-dwelling sales."""

from __future__ import annotations

import pytest

from logis.operators import prices, reports, sales
from tests.rows import register_rows

FLAT = {}
HOUSE = {"type_local": "Maison", "surface_reelle_bati": "100"}


def _clean(spark, *changes):
    return sales.clean_sales(register_rows(spark, *changes)).orderBy("line_no").collect()


def _funnel(spark, *changes):
    rows = reports.cleaning_funnel(register_rows(spark, *changes)).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_simple_sale(spark):
    rows = _clean(spark, FLAT)
    assert len(rows) == 1
    assert rows[0]["prix_m2"] == pytest.approx(5000.0)
    assert rows[0]["code_commune"] == "91228"
    assert rows[0]["departement"] == "91"


def test_house_on_two_parcels_counts_once(spark):
    rows = _clean(spark, HOUSE, HOUSE)
    assert len(rows) == 1
    assert rows[0]["prix_m2"] == pytest.approx(3000.0)
    assert rows[0]["line_no"] == 1


def test_flat_with_outbuilding_keeps_the_flat(spark):
    rows = _clean(spark, FLAT, {"type_local": "Dépendance", "surface_reelle_bati": None})
    assert [r["type_local"] for r in rows] == ["Appartement"]


def test_two_flats_are_not_a_single_dwelling(spark):
    changes = (FLAT, {"surface_reelle_bati": "40", "nombre_pieces_principales": "2"})
    assert _clean(spark, *changes) == []
    f = _funnel(spark, *changes)
    assert f["mutations"] == 1 and f["mutations_logement_unique"] == 0


def test_flat_with_a_shop_is_dropped(spark):
    shop = {"type_local": "Local industriel. commercial ou assimilé", "surface_reelle_bati": "50"}
    assert _clean(spark, FLAT, shop) == []


def test_exchange_and_outliers_are_dropped(spark):
    rows = _clean(
        spark,
        {"nature_mutation": "Echange"},
        {"no_disposition": "000002", "valeur_fonciere": "1000"},
        {"no_disposition": "000003", "valeur_fonciere": "6000000"},
    )
    assert rows == []


def test_bounds_are_inclusive(spark):
    rows = _clean(
        spark,
        {"valeur_fonciere": "30000"},
        {"no_disposition": "000002", "valeur_fonciere": "900000"},
    )
    assert sorted(r["prix_m2"] for r in rows) == [500.0, 15000.0]


@pytest.mark.parametrize("price", [None, "0,00", "-5", "1 000,5", "inconnu"])
def test_bad_prices_are_dropped_but_counted_as_sale_lines(spark, price):
    assert _clean(spark, {"valeur_fonciere": price}) == []
    f = _funnel(spark, {"valeur_fonciere": price})
    assert f["lignes_ventes"] == 1 and f["mutations"] == 0


def test_price_written_two_ways_is_one_sale(spark):
    rows = _clean(spark, {"valeur_fonciere": "300000,00"}, {"valeur_fonciere": "300000"})
    assert len(rows) == 1


def test_null_date_and_null_street_number_are_equal_keys(spark):
    rows = _clean(spark, {"date_mutation": None, "no_voie": None}, {"date_mutation": None, "no_voie": None})
    assert len(rows) == 1 and rows[0]["date_mutation"] is None


def test_untyped_row_does_not_disqualify(spark):
    rows = _clean(spark, FLAT, {"type_local": None, "surface_reelle_bati": None})
    assert len(rows) == 1


def test_only_bare_land_is_a_sale_without_dwelling(spark):
    f = _funnel(spark, {"type_local": None, "surface_reelle_bati": None})
    assert f["mutations"] == 1 and f["mutations_logement_unique"] == 0


def test_dwelling_without_surface_still_counts(spark):
    assert _clean(spark, FLAT, {"surface_reelle_bati": None, "voie": "RUE HAUTE"}) == []


def test_null_commune_number_is_kept_but_not_aggregated(spark):
    reg = register_rows(spark, {"code_commune_dvf": None})
    clean = sales.clean_sales(reg)
    assert clean.count() == 1
    assert clean.first()["code_commune"] is None
    assert prices.aggregate_by_commune(clean).count() == 0


def test_commune_number_with_decimal_suffix(spark):
    assert _clean(spark, {"code_commune_dvf": "228.0"})[0]["code_commune"] == "91228"


def test_department_one_and_zero_one_stay_apart(spark):
    reg = register_rows(
        spark,
        {"code_departement": "1", "code_commune_dvf": "53"},
        {"code_departement": "01", "code_commune_dvf": "53", "no_disposition": "000002"},
    )
    agg = prices.aggregate_by_commune(sales.clean_sales(reg)).orderBy("departement").collect()
    assert [(r["departement"], r["code_commune"]) for r in agg] == [("01", "01053"), ("1", "01053")]


def test_rejects_and_clean_sales_partition_the_register(spark):
    reg = register_rows(
        spark,
        FLAT,
        {"type_local": "Dépendance", "surface_reelle_bati": None},
        {"nature_mutation": "Echange", "no_disposition": "000009"},
        {"no_disposition": "000002", "valeur_fonciere": "inconnu"},
        {"no_disposition": "000003", "type_local": None},
        {"no_disposition": "000004", "valeur_fonciere": "1000"},
        {"no_disposition": "000005", "type_local": "Maison"},
        {"no_disposition": "000005", "type_local": "Maison"},
        {"no_disposition": "000005", "type_local": "Appartement", "surface_reelle_bati": "30"},
        {"no_disposition": "000006", "surface_reelle_bati": "0"},
    )
    rejects = {r["line_no"]: r["raison"] for r in sales.register_rejects(reg).collect()}
    clean = {r["line_no"] for r in sales.clean_sales(reg).collect()}
    assert clean == {1}
    assert rejects == {
        2: "outbuilding",
        3: "not_sale",
        4: "bad_price",
        5: "bare_land",
        6: "price_outlier",
        7: "not_single_dwelling",
        8: "repeated_unit",
        9: "not_single_dwelling",
        10: "no_surface",
    }


def test_results_survive_repartitioning_and_duplicated_lines(spark):
    reg = register_rows(spark, FLAT, HOUSE | {"no_disposition": "000002"}, {"no_disposition": "000003"})
    once = sorted(tuple(r) for r in sales.clean_sales(reg).drop("line_no").collect())
    doubled = reg.unionByName(reg.withColumn("line_no", reg["line_no"] + 100)).repartition(7)
    twice = sorted(tuple(r) for r in sales.clean_sales(doubled).drop("line_no").collect())
    assert once == twice


def test_funnel_counts_never_rise(spark):
    f = _funnel(
        spark,
        FLAT,
        {"no_disposition": "000002", "valeur_fonciere": "1000"},
        {"no_disposition": "000003", "nature_mutation": "Echange"},
    )
    values = [f[c] for c in reports.FUNNEL_COUNTS]
    assert values == sorted(values, reverse=True)
    assert values == [3, 2, 2, 2, 2, 1]


def test_department_is_stripped_and_empty_text_is_null(spark):
    from logis.sources.register import to_engine_columns

    reg = register_rows(
        spark, {"code_departement": " \t"}, {"code_departement": " 2A "}, {"code_departement": ""}
    )
    got = [r["code_departement"] for r in to_engine_columns(reg).orderBy("line_no").collect()]
    assert got == [None, "2A", None]


def test_configured_dwelling_types_with_dots(spark):
    from logis.config import Settings

    shop = "Local industriel. commercial ou assimilé"
    settings = Settings(dwelling_types=("Appartement", "Maison", shop))
    reg = register_rows(spark, {"type_local": shop, "surface_reelle_bati": "50"})
    rows = sales.clean_sales(reg, settings).collect()
    assert [(r["type_local"], r["prix_m2"]) for r in rows] == [(shop, 6000.0)]
