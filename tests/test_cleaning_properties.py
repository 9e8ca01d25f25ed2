"""Cleaning checked against a brute-force version on random small registers.

The registers are generated; names and values are made up for the test.
"""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logis.operators import reports, sales
from logis.sources.register import to_engine_columns
from tests.rows import register_rows

PLAIN = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def parse(text):
    if text is None:
        return None
    dotted = text.replace(",", ".")
    if not PLAIN.fullmatch(dotted):
        return None
    value = float(dotted.strip())
    return value if math.isfinite(value) else None


def brute_force(lines):
    """Clean sales as {line_no: prix_m2} and per-slice funnel counts, by plain loops."""
    sale_lines = {}
    units = {}
    for no, r in lines:
        if r["nature_mutation"] != "Vente":
            continue
        price = parse(r["valeur_fonciere"])
        if price is None or price <= 0:
            continue
        dep = r["code_departement"].strip(" \t\n\r\x0b\x0c") if r["code_departement"] is not None else None
        sale = (r["annee"], r["date_mutation"], r["no_disposition"], price, dep, r["code_commune_dvf"])
        sale_lines.setdefault(sale, []).append(no)
        if r["type_local"] is None:
            continue
        unit = (sale, r["type_local"], parse(r["surface_reelle_bati"]),
                r["nombre_pieces_principales"], r["no_voie"], r["voie"])
        units[unit] = min(units.get(unit, no), no)
    clean = {}
    eligible = 0
    with_surface = 0
    for sale in sale_lines:
        own = [(u, rep) for u, rep in units.items() if u[0] == sale]
        dwellings = [(u, rep) for u, rep in own if u[1] in ("Appartement", "Maison")]
        others = [u for u, _ in own if u[1] not in ("Appartement", "Maison", "Dépendance")]
        if len(dwellings) != 1 or others:
            continue
        eligible += 1
        (unit, rep), = dwellings
        surface = unit[2]
        if surface is None or surface <= 0:
            continue
        with_surface += 1
        prix = sale[3] / surface
        if 500 <= prix <= 15000:
            clean[rep] = prix
    return clean, len(sale_lines), eligible, with_surface


FIELDS = {
    "date_mutation": st.sampled_from(["15/03/2025", "16/03/2025", None]),
    "no_disposition": st.sampled_from(["000001", "1", None]),
    "nature_mutation": st.sampled_from(["Vente", "Vente", "vente", "Echange", None]),
    "valeur_fonciere": st.sampled_from(["300000", "300000,00", "240000", "0,00", "inconnu", "1000", None]),
    "code_departement": st.sampled_from(["91", " 91 ", "1", None]),
    "code_commune_dvf": st.sampled_from(["228", "228.0", None]),
    "type_local": st.sampled_from(
        ["Appartement", "Maison", "Dépendance", "Local industriel. commercial ou assimilé", None]
    ),
    "surface_reelle_bati": st.sampled_from(["60", "100", "63,5", "0", None]),
    "nombre_pieces_principales": st.sampled_from(["3", "2"]),
    "no_voie": st.sampled_from(["1", None]),
    "voie": st.sampled_from(["RUE A", "RUE B"]),
}
LINE = st.fixed_dictionaries(FIELDS)
REGISTER = st.lists(st.tuples(LINE, st.integers(1, 2)), min_size=1, max_size=10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(REGISTER)
def test_cleaning_matches_brute_force(spark, generated):
    changes = [line for line, copies in generated for _ in range(copies)]
    lines = [(i, dict({"annee": "2025"}, **c)) for i, c in enumerate(changes, start=1)]
    # Through the reader's own transformation, which strips the department.
    reg = to_engine_columns(register_rows(spark, *changes))
    expected, n_sales, n_eligible, n_surface = brute_force(lines)
    got = {r["line_no"]: r["prix_m2"] for r in sales.clean_sales(reg).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)
    funnel = reports.cleaning_funnel(reg).collect()
    assert sum(r["mutations"] for r in funnel) == n_sales
    assert sum(r["mutations_logement_unique"] for r in funnel) == n_eligible
    assert sum(r["ventes_avant_outliers"] for r in funnel) == n_surface
    assert sum(r["ventes_finales"] for r in funnel) == len(expected)
    assert sum(r["lignes_brutes"] for r in funnel) == len(lines)
