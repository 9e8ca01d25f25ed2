"""Stored slices, yearly runs, text-file readers and the streaming job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logis.operators import sales
from logis.plans import yearly
from logis.schemas import CLEAN_SALES, COMMUNE_PRICES, PURCHASING_POWER, REGISTER
from logis.sources.indicators import read_indicators_csv
from logis.sources.register import RAW_HEADERS, read_register_csv, to_engine_columns
from logis.sources import store
from logis.sources.store import read_departments, read_slices, slices_of, write_slices
from tests.rows import indicator_rows, price_rows, register_rows


def _prices(spark, root):
    return sorted(tuple(r) for r in read_slices(spark, root, COMMUNE_PRICES).collect())


def test_write_slices_replaces_only_processed_slices(spark, scratch):
    root = f"{scratch}/prices"
    first = price_rows(
        spark,
        ("2025", "91", "91228", "Maison", "A", 30, 1.0, 1.0),
        ("2025", "92", "92050", "Maison", "B", 30, 1.0, 1.0),
        ("2025", "01", "01053", "Maison", "C", 30, 1.0, 1.0),
    )
    write_slices(first, root, COMMUNE_PRICES, slices_of(first))
    again = price_rows(spark, ("2025", "91", "91228", "Maison", "A", 40, 2.0, 2.0))
    processed = [("2025", "91"), ("2025", "01")]
    write_slices(again, root, COMMUNE_PRICES, processed)
    write_slices(again, root, COMMUNE_PRICES, processed)
    got = _prices(spark, root)
    assert got == [
        ("2025", "91", "91228", "Maison", "A", 40, 2.0, 2.0),
        ("2025", "92", "92050", "Maison", "B", 30, 1.0, 1.0),
    ]
    read_back = read_slices(spark, root, COMMUNE_PRICES)
    assert dict(read_back.dtypes)["departement"] == "string"


def test_a_write_stopped_before_its_end_changes_nothing(spark, scratch, monkeypatch):
    root = f"{scratch}/prices"
    old = price_rows(
        spark,
        ("2025", "91", "91228", "Maison", "A", 30, 1.0, 1.0),
        ("2025", "92", "92050", "Maison", "B", 30, 1.0, 1.0),
    )
    write_slices(old, root, COMMUNE_PRICES, slices_of(old))
    before = read_slices(spark, root, COMMUNE_PRICES)
    new = price_rows(spark, ("2025", "91", "91228", "Maison", "A", 40, 2.0, 2.0))
    processed = [("2025", "91"), ("2025", "92")]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish_version", stop)
        with pytest.raises(KeyboardInterrupt):
            write_slices(new, root, COMMUNE_PRICES, processed)
    assert _prices(spark, root) == sorted(map(tuple, old.collect()))
    write_slices(new, root, COMMUNE_PRICES, processed)
    assert _prices(spark, root) == [("2025", "91", "91228", "Maison", "A", 40, 2.0, 2.0)]
    # A reader that started earlier keeps the table it saw.
    assert before.count() == 2


def test_ingest_reads_the_register_once_and_keeps_only_its_tables(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    register = register_rows(spark, {}, {"no_disposition": "000002"}, {"nature_mutation": "Echange"})
    layout = yearly.Layout(f"{scratch}/store")
    register = to_engine_columns(register).mapInArrow(counted, REGISTER)
    result = yearly.ingest_register(register, layout, departments=["91"], keep_rejects=True)
    assert result.prices.first()["nb_ventes"] == 2
    assert read.value == 3
    work = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/logis"
    assert not [name for name in os.listdir(work) if name.startswith("parsed-register")]


def test_reading_requested_departments_warns_for_absent_ones(spark, scratch):
    root = f"{scratch}/p"
    df = price_rows(spark, ("2025", "01", "01053", "Maison", "C", 30, 1.0, 1.0))
    write_slices(df, root, COMMUNE_PRICES, slices_of(df))
    with pytest.warns(UserWarning, match="'75'"):
        got = read_departments(spark, root, COMMUNE_PRICES, departments=["01", "75"]).collect()
    assert [r["departement"] for r in got] == ["01"]


def test_ingest_rerun_of_one_department_keeps_the_others(spark, scratch):
    layout = yearly.Layout(f"{scratch}/store")
    flat = {"valeur_fonciere": "300000"}
    reg = register_rows(
        spark, flat, {"code_departement": "92", "code_commune_dvf": "50"}
    )
    yearly.ingest_register(reg, layout)
    assert {r["departement"] for r in read_slices(spark, layout.commune_prices, COMMUNE_PRICES).collect()} == {"91", "92"}
    # Department 91 comes back with an exchange only: its slices are emptied.
    rerun = register_rows(spark, {"nature_mutation": "Echange"})
    with pytest.warns(UserWarning, match="'13'"):
        result = yearly.ingest_register(rerun, layout, departments=["91", "13"])
    assert result.skipped == ["13"]
    assert {r["departement"] for r in result.prices.collect()} == {"92"}
    clean = read_slices(spark, layout.clean_sales, CLEAN_SALES)
    assert {r["departement"] for r in clean.collect()} == {"92"}
    funnel = result.funnel.collect()
    assert [(r["departement"], r["lignes_brutes"], r["ventes_finales"]) for r in funnel] == [("91", 1, 0)]


def test_register_csv_binds_columns_by_header(spark, scratch):
    path = f"{scratch}/register.txt"
    headers = [
        "Nombre pieces principales", "Code departement", "Date mutation", "No disposition",
        "Nature mutation", "Valeur fonciere", "No voie", "Voie", "Commune", "Code commune",
        "Type local", "Surface reelle bati", "Extra",
    ]
    lines = [
        "|".join(headers),
        '3| 91 |15/03/2025|000001|Vente|300000,00|1|"RUE ""DU"" PARC"|EVRY|228|Appartement|60|x',
        '4|91|16/03/2025|000001|Vente|NA|2|RUE B|EVRY|228|Maison||y',
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    reg = read_register_csv(spark, path, "2025")
    rows = reg.orderBy("line_no").collect()
    assert [r["code_departement"] for r in rows] == ["91", "91"]
    assert rows[0]["voie"] == 'RUE "DU" PARC'
    assert rows[0]["nombre_pieces_principales"] == "3"
    assert rows[1]["valeur_fonciere"] is None and rows[1]["surface_reelle_bati"] is None
    assert rows[0]["line_no"] < rows[1]["line_no"]
    assert sales.clean_sales(reg).count() == 1


def test_register_csv_missing_file_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_register_csv(spark, f"{scratch}/absent.txt", "2025").count()


def test_indicator_csv_keeps_codes_as_text(spark, scratch):
    path = f"{scratch}/ind.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ID;NOM;Niveau géographique;Revenu médian (Insee FiLoSoFi 2021);Autre\n")
        fh.write("01053;Ville;Commune;21340,5;1\n1053;Ville;Commune;s;2\n")
    rows = read_indicators_csv(spark, path).orderBy("line_no").collect()
    assert [r["id"] for r in rows] == ["01053", "1053"]
    assert [r["revenu_median"] for r in rows] == [21340.5, None]


def test_text_files_to_checked_mart(spark, scratch):
    # Made-up register lines and incomes, written in the published text formats.
    header = (
        "Date mutation|No disposition|Nature mutation|Valeur fonciere|No voie|Voie|Commune|"
        "Code departement|Code commune|Type local|Surface reelle bati|Nombre pieces principales"
    )
    lines = [header]
    for i in range(25):
        price = f"{240000 + 1000 * i},00"
        lines.append(f"{i + 1:02d}/03/2025|000001|Vente|{price}|{i}|RUE A|EVRY|91|228|Appartement|60|3")
        lines.append(f"{i + 1:02d}/03/2025|000001|Vente|{price}|{i}|RUE A|EVRY|91|228|Dépendance||0")
    lines.append("01/04/2025|000001|Echange|100000,00|1|RUE B|EVRY|91|228|Maison|90|4")
    register_path = f"{scratch}/register.txt"
    with open(register_path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    income_path = f"{scratch}/indicators.csv"
    with open(income_path, "w", encoding="utf-8") as fh:
        fh.write("ID;NOM;Niveau géographique;Revenu médian (Insee FiLoSoFi 2021)\n")
        fh.write("91228;Evry;Commune;22000\n91;Essonne;Département;26000\n")
    register = read_register_csv(spark, register_path, "2025")
    indicators = read_indicators_csv(spark, income_path)
    layout = yearly.Layout(f"{scratch}/store", database="default")
    result = yearly.run_affordability(register, indicators, layout, departments=["91"])
    mart = result.mart.collect()
    assert len(mart) == 1
    row = mart[0]
    assert (row["code_commune"], row["type_local"], row["nb_ventes"]) == ("91228", "Appartement", 25)
    assert row["prix_m2_median"] == pytest.approx(252000 / 60)
    assert row["surface_achetable_m2"] == pytest.approx(22000 / (252000 / 60))
    assert row["rang_surface_achetable_idf"] == 1
    assert all(r["violations"] == 0 for r in result.checks.collect())
    funnel = result.funnel.first()
    assert (funnel["lignes_brutes"], funnel["lignes_ventes"], funnel["ventes_finales"]) == (51, 50, 25)


def test_select_departments_reports_absent_codes(spark):
    reg = to_engine_columns(
        register_rows(spark, {}, {"code_departement": " 75 "}, {"code_departement": "1"})
    )
    with pytest.warns(UserWarning) as record:
        skipped = yearly.report_missing_departments(reg, ["75", "77", "91", "01"])
    assert skipped == ["77", "01"]
    assert sorted(str(w.message) for w in record if w.category is UserWarning) == [
        "department '01' has no register row; skipped",
        "department '77' has no register row; skipped",
    ]
    kept = yearly.select_departments(reg, ["75", "91", "01"]).collect()
    assert sorted(r["code_departement"] for r in kept) == ["75", "91"]


def test_text_register_in_many_splits_gives_every_clean_sale(spark, scratch):
    # Made-up sales of one flat and its annexe each, so that cleaning joins lines of the same sale.
    changes = [
        {"no_voie": str(i // 2), "valeur_fonciere": f"{200000 + i // 2},00"}
        | ({"type_local": "Dépendance", "surface_reelle_bati": None} if i % 2 else {})
        for i in range(600)
    ]
    register = register_rows(spark, *changes)
    texts = []
    for vintage in ("2024", "2025"):
        path = f"{scratch}/{vintage}"
        named = register.select(*[F.col(c).alias(h) for h, c in RAW_HEADERS.items()])
        named.repartition(3).write.option("header", True).option("sep", "|").csv(path)
        texts.append((path, vintage))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4096")
    try:
        read = [read_register_csv(spark, path, vintage) for path, vintage in texts]
    finally:
        spark.conf.set(limit, before)
    both = read[0].unionByName(read[1])
    assert both.select("line_no").distinct().count() == 1200
    assert sales.clean_sales(register).count() == 300
    counts = sales.clean_sales(both).groupBy("annee").count().collect()
    assert sorted(map(tuple, counts)) == [("2024", 300), ("2025", 300)]


def test_rerun_without_sales_empties_a_department_everywhere(spark, scratch):
    layout = yearly.Layout(f"{scratch}/store", database="default")
    indicators = indicator_rows(
        spark, ("91228", "Evry", "Commune", 22000.0), ("92050", "Nanterre", "Commune", 25000.0)
    )
    other = {"code_departement": "92", "code_commune_dvf": "50"}
    first = yearly.run_affordability(register_rows(spark, {}, other), indicators, layout, min_sales=1)
    assert {r["code_commune"] for r in first.mart.collect()} == {"91228", "92050"}
    exchange = register_rows(spark, {"nature_mutation": "Echange"})
    with pytest.warns(UserWarning, match="'91'"):
        again = yearly.run_affordability(exchange, indicators, layout, departments=["91"], min_sales=1)
    assert {r["code_commune"] for r in again.mart.collect()} == {"92050"}
    for path, schema in ((layout.commune_prices, COMMUNE_PRICES), (layout.purchasing_power, PURCHASING_POWER)):
        assert {r["departement"] for r in read_slices(spark, path, schema).collect()} == {"92"}
    for name in (yearly.PUBLISHED_PRICES, yearly.PUBLISHED_POWER):
        assert {r["departement"] for r in spark.table(layout.table(name)).collect()} == {"92"}


def test_blank_and_null_departments_share_a_stored_slice(spark, scratch):
    layout = yearly.Layout(f"{scratch}/store")
    register = to_engine_columns(
        register_rows(spark, {"code_departement": None}, {"code_departement": " ", "no_disposition": "000002"})
    )
    computed = sales.clean_sales(register).count()
    for _ in range(2):
        yearly.ingest_register(register, layout, keep_rejects=True)
        assert read_slices(spark, layout.clean_sales, CLEAN_SALES).count() == computed == 2


def test_text_files_of_one_register_may_order_their_columns_differently(spark, scratch):
    names = list(RAW_HEADERS)
    for number, headers in enumerate((names, names[::-1], ["Extra", *names[3:], *names[:3]])):
        with open(f"{scratch}/part_{number}.txt", "w", encoding="utf-8") as file:
            values = ["|".join(h if h == "Voie" else f"{h} {number}\\" for h in headers)]
            file.write("\n".join(["|".join(headers), *values]) + "\n")
    rows = read_register_csv(spark, scratch, "2025").orderBy("line_no").collect()
    for number, row in enumerate(rows):
        for header, name in RAW_HEADERS.items():
            assert row[name] == (header if header == "Voie" else f"{header} {number}\\")
    assert len(rows) == 3


def test_jobs_do_not_grow_with_the_number_of_text_files(spark, scratch):
    jobs = {}
    for n in (2, 12):
        os.makedirs(f"{scratch}/{n}")
        for number in range(n):
            with open(f"{scratch}/{n}/part_{number}.txt", "w", encoding="utf-8") as file:
                file.write("|".join(RAW_HEADERS) + "\n" + "|".join("x" for _ in RAW_HEADERS) + "\n")
        spark.sparkContext.setJobGroup(f"read-{n}", "")
        assert read_register_csv(spark, f"{scratch}/{n}", "2025").count() == n
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"read-{n}"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[2] == jobs[12] > 0
