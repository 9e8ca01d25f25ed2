"""Declared schemas of the stored tables.

Stored tables are always read back with these schemas, so that department
and commune codes stay text ('01' never turns into 1 through partition
inference).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()

# The twelve register columns the cleaning reads, in engine naming.
REGISTER_COLUMNS = (
    "date_mutation",
    "no_disposition",
    "nature_mutation",
    "valeur_fonciere",
    "no_voie",
    "voie",
    "commune",
    "code_departement",
    "code_commune_dvf",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
)

REGISTER = T.StructType(
    [T.StructField("line_no", L), T.StructField("annee", S)]
    + [T.StructField(c, S) for c in REGISTER_COLUMNS]
)

CLEAN_SALES = T.StructType(
    [
        T.StructField("line_no", L),
        T.StructField("annee", S),
        T.StructField("departement", S),
        T.StructField("code_commune", S),
        T.StructField("commune", S),
        T.StructField("date_mutation", S),
        T.StructField("no_disposition", S),
        T.StructField("type_local", S),
        T.StructField("valeur_fonciere", D),
        T.StructField("surface_reelle_bati", D),
        T.StructField("nombre_pieces_principales", S),
        T.StructField("prix_m2", D),
    ]
)

COMMUNE_PRICES = T.StructType(
    [
        T.StructField("annee", S),
        T.StructField("departement", S),
        T.StructField("code_commune", S),
        T.StructField("type_local", S),
        T.StructField("commune", S),
        T.StructField("nb_ventes", L),
        T.StructField("prix_m2_moyen", D),
        T.StructField("prix_m2_median", D),
    ]
)

INCOME = T.StructType(
    [
        T.StructField("code_commune_insee", S),
        T.StructField("nom_commune_insee", S),
        T.StructField("revenu_median", D),
    ]
)

PURCHASING_POWER = T.StructType(
    [
        T.StructField("annee", S),
        T.StructField("departement", S),
        T.StructField("code_commune", S),
        T.StructField("commune", S),
        T.StructField("type_local", S),
        T.StructField("code_commune_insee", S),
        T.StructField("nom_commune_insee", S),
        T.StructField("nb_ventes", L),
        T.StructField("prix_m2_moyen", D),
        T.StructField("prix_m2_median", D),
        T.StructField("revenu_median", D),
        T.StructField("surface_achetable_m2", D),
    ]
)

MART = T.StructType(
    [
        f
        for f in PURCHASING_POWER.fields
        if f.name not in ("code_commune_insee", "nom_commune_insee")
    ]
    + [
        T.StructField("rang_surface_achetable_idf", L),
        T.StructField("rang_surface_achetable_departement", L),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("line_no", L),
        T.StructField("annee", S),
        T.StructField("departement", S),
        T.StructField("raison", S),
    ]
)

# Six cleaning counts per vintage and department, raw lines down to final sales.
FUNNEL_COUNTS = (
    "lignes_brutes",
    "lignes_ventes",
    "mutations",
    "mutations_logement_unique",
    "ventes_avant_outliers",
    "ventes_finales",
)
FUNNEL = T.StructType(
    [T.StructField("annee", S), T.StructField("departement", S)]
    + [T.StructField(c, L) for c in FUNNEL_COUNTS]
)

# Partition columns of every stored table: one slice per vintage and department.
SLICE = ("annee", "departement")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
