"""Plain-SQL statements of what the jobs in ``logis.plans.jobs`` return.

They run on a single-node SQL engine (DuckDB) over the three input tables
registered as views under their own names, and serve to test the Spark jobs
on small data. They are written independently of the Spark plans: sales and
units come from window functions, medians from the engine's own median.
"""

from __future__ import annotations


def _parse(col: str) -> str:
    """Decimal-comma text to double when it is a plain number, else null."""
    dotted = f"replace({col}, ',', '.')"
    stripped = f"regexp_replace({dotted}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({dotted}, "
        f"'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND isfinite(TRY_CAST({stripped} AS DOUBLE)) "
        f"THEN TRY_CAST({stripped} AS DOUBLE) END)"
    )


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _pad(col: str, n: int) -> str:
    return f"(CASE WHEN length({col}) < {n} THEN lpad({col}, {n}, '0') ELSE {col} END)"


_DEP2 = _pad(_strip("code_departement"), 2)
_COM3 = _pad(f"split_part({_strip('code_commune_dvf')}, '.', 1)", 3)
COMMUNE_CODE_EXPR = (
    f"(CASE WHEN length({_DEP2}) = 3 THEN substr({_DEP2}, 1, 2) || {_COM3} ELSE {_DEP2} || {_COM3} END)"
)

_TEXT = (
    "date_mutation", "no_disposition", "nature_mutation", "valeur_fonciere", "no_voie", "voie",
    "commune", "code_departement", "code_commune_dvf", "type_local", "surface_reelle_bati",
    "nombre_pieces_principales",
)


def _text_column(c: str) -> str:
    if c == "code_departement":
        return _strip("nullif(code_departement, '')") + " AS code_departement"
    return f"nullif({c}, '') AS {c}"


REGISTER_CTE = (
    "reg AS (SELECT line_no, millesime AS annee, "
    + ", ".join(_text_column(c) for c in _TEXT)
    + " FROM deed_lines)"
)

PARSED_CTE = (
    f"parsed AS (SELECT *, {_parse('valeur_fonciere')} AS price, "
    f"{_parse('surface_reelle_bati')} AS surface FROM reg)"
)

CLEANING_CTES = ",\n".join(
    [
        REGISTER_CTE,
        PARSED_CTE,
        "pos AS (SELECT *, min(line_no) OVER (PARTITION BY annee, date_mutation, no_disposition, "
        "price, code_departement, code_commune_dvf) AS sale_line "
        "FROM parsed WHERE nature_mutation = 'Vente' AND price > 0)",
        "unit AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_line, type_local, "
        "surface, nombre_pieces_principales, no_voie, voie ORDER BY line_no) AS rn "
        "FROM pos WHERE type_local IS NOT NULL) WHERE rn = 1)",
        "comp AS (SELECT sale_line, any_value(annee) AS annee, any_value(code_departement) AS departement, "
        "count(*) FILTER (WHERE type_local IN ('Appartement', 'Maison')) AS n_logements, "
        "count(*) FILTER (WHERE type_local NOT IN ('Appartement', 'Maison', 'Dépendance')) AS n_autres "
        "FROM unit GROUP BY sale_line)",
        "elig AS (SELECT * FROM comp WHERE n_logements = 1 AND n_autres = 0)",
        "dwell AS (SELECT u.* FROM unit u JOIN elig e USING (sale_line) "
        "WHERE u.type_local IN ('Appartement', 'Maison'))",
        "clean AS (SELECT line_no, annee, code_departement AS departement, "
        f"{COMMUNE_CODE_EXPR} AS code_commune, commune, date_mutation, no_disposition, type_local, "
        "price AS valeur_fonciere, surface AS surface_reelle_bati, nombre_pieces_principales, "
        "price / surface AS prix_m2 FROM dwell "
        "WHERE surface > 0 AND price / surface BETWEEN 500 AND 15000)",
        "fresh AS (SELECT annee, departement, code_commune, type_local, "
        "arg_min(commune, line_no) FILTER (WHERE commune IS NOT NULL) AS commune, "
        "count(*)::BIGINT AS nb_ventes, avg(prix_m2) AS prix_m2_moyen, median(prix_m2) AS prix_m2_median "
        "FROM clean WHERE departement IS NOT NULL AND code_commune IS NOT NULL "
        "GROUP BY annee, departement, code_commune, type_local)",
    ]
)

INCOME_CTE = (
    "inc AS (SELECT code_commune_insee, nom AS nom_commune_insee, rev AS revenu_median FROM ("
    f"SELECT {_pad('id', 5)} AS code_commune_insee, nom, {_parse('revenu_median')} AS rev, "
    f"row_number() OVER (PARTITION BY {_pad('id', 5)} ORDER BY line_no) AS rn "
    "FROM territory_indicators WHERE niveau_geographique = 'Commune') WHERE rn = 1)"
)


def _power_cte(prices: str) -> str:
    return (
        f"pp AS (SELECT p.annee, p.departement, p.code_commune, p.commune, p.type_local, "
        "r.code AS code_commune_insee, i.nom_commune_insee, p.nb_ventes, p.prix_m2_moyen, "
        "p.prix_m2_median, i.revenu_median, i.revenu_median / nullif(p.prix_m2_median, 0) AS surface_achetable_m2 "
        f"FROM {prices} p, LATERAL (SELECT CASE "
        "WHEN EXISTS (SELECT 1 FROM inc WHERE inc.code_commune_insee = p.code_commune) THEN p.code_commune "
        "WHEN starts_with(p.code_commune, '751') THEN '75056' "
        "WHEN starts_with(p.code_commune, '6938') THEN '69123' "
        "WHEN starts_with(p.code_commune, '132') THEN '13055' "
        "ELSE p.code_commune END AS code) r "
        "LEFT JOIN inc i ON i.code_commune_insee = r.code)"
    )


MART_CTE = (
    "mart AS (SELECT annee, departement, code_commune, commune, type_local, nb_ventes, prix_m2_moyen, "
    "prix_m2_median, revenu_median, surface_achetable_m2, "
    "rank() OVER (PARTITION BY annee, type_local ORDER BY surface_achetable_m2 DESC)::BIGINT "
    "AS rang_surface_achetable_idf, "
    "rank() OVER (PARTITION BY annee, departement, type_local ORDER BY surface_achetable_m2 DESC)::BIGINT "
    "AS rang_surface_achetable_departement "
    "FROM pp WHERE revenu_median IS NOT NULL AND prix_m2_median IS NOT NULL AND nb_ventes >= 20)"
)

PRIOR_POWER = f"WITH {INCOME_CTE},\n{_power_cte('prior_commune_prices')}\n"
FRESH_POWER = f"WITH {CLEANING_CTES},\n{INCOME_CTE},\n{_power_cte('fresh')}\n"
PRICE_KEY = "annee, departement, code_commune, type_local"
PRICE_COLUMNS = f"{PRICE_KEY}, commune, nb_ventes, prix_m2_moyen, prix_m2_median"

FUNNEL_CTE = (
    "funnel AS (SELECT l.annee, l.departement, l.lignes_brutes, l.lignes_ventes, "
    "coalesce(m.mutations, 0)::BIGINT AS mutations, "
    "coalesce(e.n, 0)::BIGINT AS mutations_logement_unique, "
    "coalesce(s.n, 0)::BIGINT AS ventes_avant_outliers, coalesce(c.n, 0)::BIGINT AS ventes_finales FROM "
    "(SELECT annee, code_departement AS departement, count(*)::BIGINT AS lignes_brutes, "
    "count(*) FILTER (WHERE nature_mutation = 'Vente')::BIGINT AS lignes_ventes FROM reg GROUP BY ALL) l "
    "LEFT JOIN (SELECT annee, code_departement AS departement, count(DISTINCT sale_line) AS mutations "
    "FROM pos GROUP BY ALL) m ON l.annee = m.annee AND l.departement IS NOT DISTINCT FROM m.departement "
    "LEFT JOIN (SELECT annee, departement, count(*) AS n FROM elig GROUP BY ALL) e "
    "ON l.annee = e.annee AND l.departement IS NOT DISTINCT FROM e.departement "
    "LEFT JOIN (SELECT annee, code_departement AS departement, count(*) AS n FROM dwell "
    "WHERE surface > 0 GROUP BY ALL) s "
    "ON l.annee = s.annee AND l.departement IS NOT DISTINCT FROM s.departement "
    "LEFT JOIN (SELECT annee, departement, count(*) AS n FROM clean GROUP BY ALL) c "
    "ON l.annee = c.annee AND l.departement IS NOT DISTINCT FROM c.departement)"
)

CLEAN_SALES = f"WITH {CLEANING_CTES}\nSELECT * FROM clean"
AGGREGATE_BY_COMMUNE = f"WITH {CLEANING_CTES}\nSELECT {PRICE_COLUMNS} FROM fresh"
IDENTIFY_SALES = f"WITH {CLEANING_CTES}\nSELECT line_no, sale_line FROM pos"
COUNT_SALES = (
    f"WITH {CLEANING_CTES}\nSELECT annee, code_departement AS departement, "
    "count(DISTINCT sale_line)::BIGINT AS mutations FROM pos GROUP BY ALL"
)
DEDUP_UNITS = f"WITH {CLEANING_CTES}\nSELECT line_no, sale_line, type_local FROM unit"
SALE_COMPOSITION = (
    f"WITH {CLEANING_CTES}\nSELECT sale_line, n_logements::BIGINT AS n_logements, "
    "n_autres::BIGINT AS n_autres FROM comp"
)
ELIGIBLE_SALES = f"WITH {CLEANING_CTES}\nSELECT sale_line, annee, departement FROM elig"
KEEP_SINGLE_DWELLING = f"WITH {CLEANING_CTES}\nSELECT line_no, sale_line, type_local FROM dwell"
CLEANING_FUNNEL = f"WITH {CLEANING_CTES},\n{FUNNEL_CTE}\nSELECT * FROM funnel"
PRICE_STATISTICS = (
    f"WITH {CLEANING_CTES}\nSELECT annee, departement, type_local, count(*)::BIGINT AS nb, "
    "avg(prix_m2) AS moyenne, stddev_samp(prix_m2) AS ecart_type, min(prix_m2) AS minimum, "
    "quantile_cont(prix_m2, 0.25) AS q1, quantile_cont(prix_m2, 0.5) AS mediane, "
    "quantile_cont(prix_m2, 0.75) AS q3, max(prix_m2) AS maximum FROM clean GROUP BY ALL"
)
TOP_EXPENSIVE_COMMUNES = (
    f"WITH {CLEANING_CTES}\nSELECT * FROM (SELECT annee, departement, "
    "row_number() OVER (PARTITION BY annee, departement ORDER BY prix_m2_median DESC, "
    "code_commune, type_local)::BIGINT AS place, code_commune, type_local, commune, nb_ventes, "
    "prix_m2_median, prix_m2_moyen FROM fresh WHERE nb_ventes >= 20) WHERE place <= 20"
)
COMPARE_WITH_PRIOR_PRICES = (
    f"WITH {CLEANING_CTES}\nSELECT p.annee, p.departement, p.code_commune, p.type_local, "
    "p.nb_ventes AS nb_ventes_avant, f.nb_ventes AS nb_ventes_apres, "
    "p.prix_m2_median AS prix_m2_median_avant, f.prix_m2_median AS prix_m2_median_apres, "
    "f.prix_m2_median / nullif(p.prix_m2_median, 0) - 1 AS ecart_median "
    "FROM prior_commune_prices p JOIN fresh f USING (annee, departement, code_commune, type_local)"
)

SCAN_TRANSACTIONS = f"WITH {REGISTER_CTE}\nSELECT * FROM reg"
FILTER_SALES = "SELECT line_no, millesime AS annee FROM deed_lines WHERE nature_mutation = 'Vente'"
FILTER_POSITIVE_VALUE = (
    f"WITH {REGISTER_CTE},\n{PARSED_CTE}\nSELECT line_no, price AS valeur_fonciere FROM parsed "
    "WHERE nature_mutation = 'Vente' AND price > 0"
)
FILTER_BUILT_UNITS = (
    f"WITH {REGISTER_CTE},\n{PARSED_CTE}\nSELECT line_no, type_local FROM parsed "
    "WHERE nature_mutation = 'Vente' AND price > 0 AND type_local IS NOT NULL"
)
CLASSIFY_UNITS = (
    "SELECT line_no, type_local, type_local IN ('Appartement', 'Maison') AS is_dwelling, "
    "type_local NOT IN ('Appartement', 'Maison', 'Dépendance') AS is_other "
    "FROM deed_lines WHERE type_local IS NOT NULL"
)
FILTER_POSITIVE_SURFACE = (
    f"WITH {REGISTER_CTE},\n{PARSED_CTE}\nSELECT line_no, surface AS surface_reelle_bati "
    "FROM parsed WHERE surface > 0"
)
FILTER_PRICE_OUTLIERS = (
    f"WITH {REGISTER_CTE},\n{PARSED_CTE}\nSELECT line_no, price / surface AS prix_m2 FROM parsed "
    "WHERE surface <> 0 AND price / surface BETWEEN 500 AND 15000"
)
PARSE_DECIMAL_COMMA = (
    f"SELECT line_no, {_parse('valeur_fonciere')} AS valeur_fonciere, "
    f"{_parse('surface_reelle_bati')} AS surface_reelle_bati FROM deed_lines"
)
PRICE_PER_M2 = (
    f"WITH {REGISTER_CTE},\n{PARSED_CTE}\nSELECT line_no, price / nullif(surface, 0) AS prix_m2 FROM parsed"
)
BUILD_COMMUNE_CODE = f"SELECT line_no, {COMMUNE_CODE_EXPR} AS code_commune FROM deed_lines"
NORMALIZE_DEPARTMENT = f"SELECT line_no, {_strip('code_departement')} AS departement FROM deed_lines"
SELECT_DEPARTMENTS = (
    f"SELECT line_no, millesime AS annee, {_strip('code_departement')} AS departement FROM deed_lines "
    f"WHERE {_strip('code_departement')} IN ('75', '77', '78', '91', '92', '93', '94', '95')"
)
REGISTER_REJECTS = (
    f"WITH {CLEANING_CTES},\nrepl AS (SELECT p.line_no, u.line_no IS NOT NULL AS is_rep, "
    "e.sale_line IS NOT NULL AS is_elig, d.line_no IS NOT NULL AS is_dwell "
    "FROM parsed p LEFT JOIN unit u USING (line_no) LEFT JOIN elig e ON e.sale_line = u.sale_line "
    "LEFT JOIN dwell d ON d.line_no = p.line_no)\n"
    "SELECT line_no, annee, raison FROM (SELECT p.line_no, p.annee, CASE "
    "WHEN p.nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_sale' "
    "WHEN p.price IS NULL OR p.price <= 0 THEN 'bad_price' "
    "WHEN p.type_local IS NULL THEN 'bare_land' "
    "WHEN NOT r.is_rep THEN 'repeated_unit' "
    "WHEN NOT r.is_elig THEN 'not_single_dwelling' "
    "WHEN NOT r.is_dwell THEN 'outbuilding' "
    "WHEN p.surface IS NULL OR p.surface <= 0 THEN 'no_surface' "
    "WHEN p.price / p.surface NOT BETWEEN 500 AND 15000 THEN 'price_outlier' END AS raison "
    "FROM parsed p JOIN repl r USING (line_no)) WHERE raison IS NOT NULL"
)

SCAN_INDICATORS = (
    f"SELECT line_no, id, nom, niveau_geographique, {_parse('revenu_median')} AS revenu_median "
    "FROM territory_indicators"
)
FILTER_COMMUNE_LEVEL = "SELECT line_no, id FROM territory_indicators WHERE niveau_geographique = 'Commune'"
PROJECT_INCOME = (
    f"SELECT line_no, id AS code_commune_insee, nom AS nom_commune_insee, "
    f"{_parse('revenu_median')} AS revenu_median FROM territory_indicators "
    "WHERE niveau_geographique = 'Commune'"
)
PAD_INCOME_CODE = f"SELECT line_no, {_pad('id', 5)} AS code FROM territory_indicators"
DEDUP_INCOME = (
    f"SELECT {_pad('id', 5)} AS code_commune_insee, min(line_no) AS line_no, count(*)::BIGINT AS n_lignes "
    "FROM territory_indicators WHERE niveau_geographique = 'Commune' GROUP BY 1"
)
LOAD_INCOME = f"WITH {INCOME_CTE}\nSELECT * FROM inc"
FILTER_COMMUNES_BY_PREFIX = (
    f"SELECT line_no, id, nom, {_parse('revenu_median')} AS revenu_median FROM territory_indicators "
    "WHERE niveau_geographique = 'Commune' AND starts_with(id, '91')"
)
COUNT_DEPARTMENT_COMMUNES = (
    "SELECT count(*)::BIGINT AS n FROM territory_indicators "
    "WHERE niveau_geographique = 'Commune' AND starts_with(id, '91')"
)
PREVIEW_COMMUNES = FILTER_COMMUNES_BY_PREFIX + " ORDER BY line_no LIMIT 20"
LEVEL_VALUE_COUNTS = (
    "SELECT niveau_geographique, count(*)::BIGINT AS n FROM territory_indicators "
    "WHERE niveau_geographique IS NOT NULL GROUP BY 1"
)

PRIOR_PRICES = f"SELECT {PRICE_COLUMNS} FROM prior_commune_prices"
UNION_DEPARTMENTS = PRIOR_PRICES + " WHERE annee = '2025'"
FILTER_MIN_SALES = (
    f"SELECT {PRICE_KEY}, nb_ventes, prix_m2_median FROM prior_commune_prices WHERE nb_ventes >= 20"
)
PARENT_COMMUNE = (
    "SELECT DISTINCT code_commune, CASE WHEN starts_with(code_commune, '751') THEN '75056' "
    "WHEN starts_with(code_commune, '6938') THEN '69123' WHEN starts_with(code_commune, '132') "
    "THEN '13055' ELSE code_commune END AS code_parent FROM prior_commune_prices"
)
PURCHASING_POWER = PRIOR_POWER + "SELECT * FROM pp"
RESOLVE_COMMUNE_KEY = PRIOR_POWER + f"SELECT {PRICE_KEY}, code_commune_insee FROM pp"
JOIN_INCOME = (
    PRIOR_POWER + f"SELECT {PRICE_KEY}, code_commune_insee, nom_commune_insee, revenu_median FROM pp"
)
AFFORDABLE_SURFACE = PRIOR_POWER + f"SELECT {PRICE_KEY}, surface_achetable_m2 FROM pp"
JOIN_MATCH_RATE = (
    PRIOR_POWER + "SELECT annee, departement, count(*)::BIGINT AS lignes, "
    "count(revenu_median)::BIGINT AS lignes_avec_revenu, "
    "count(revenu_median) / count(*) AS taux_correspondance, "
    "count(revenu_median) = count(*) AS tout_apparie FROM pp GROUP BY ALL"
)
FILTER_RANKABLE = (
    PRIOR_POWER + "SELECT annee, departement, code_commune, commune, type_local, nb_ventes, "
    "prix_m2_moyen, prix_m2_median, revenu_median, surface_achetable_m2 FROM pp "
    "WHERE revenu_median IS NOT NULL AND prix_m2_median IS NOT NULL"
)
RANKING_MART = PRIOR_POWER + f",\n{MART_CTE}\nSELECT * FROM mart"
RANK_OVERALL = (
    PRIOR_POWER + f",\n{MART_CTE}\nSELECT {PRICE_KEY}, surface_achetable_m2, "
    "rang_surface_achetable_idf AS rang FROM mart"
)
RANK_IN_DEPARTMENT = (
    PRIOR_POWER + f",\n{MART_CTE}\nSELECT {PRICE_KEY}, surface_achetable_m2, "
    "rang_surface_achetable_departement AS rang FROM mart"
)
TOP_AFFORDABLE_COMMUNES = (
    PRIOR_POWER + "SELECT * FROM (SELECT annee, departement, row_number() OVER (PARTITION BY annee, "
    "departement ORDER BY surface_achetable_m2 DESC NULLS LAST, code_commune, type_local)::BIGINT "
    "AS place, code_commune, type_local, commune, nb_ventes, prix_m2_median, revenu_median, "
    "surface_achetable_m2 FROM pp WHERE nb_ventes >= 20) WHERE place <= 15"
)
RUN_AFFORDABILITY = FRESH_POWER + f",\n{MART_CTE}\nSELECT * FROM mart"
REFRESH_DEPARTMENT_PRICES = (
    f"WITH {CLEANING_CTES}\nSELECT {PRICE_COLUMNS} FROM fresh UNION ALL "
    f"SELECT {PRICE_COLUMNS} FROM prior_commune_prices p WHERE NOT EXISTS (SELECT 1 FROM reg r "
    "WHERE r.annee = p.annee AND r.code_departement IS NOT DISTINCT FROM p.departement)"
)
CHECK_UNIQUE_KEY = (
    FRESH_POWER + f",\n{MART_CTE}\nSELECT annee, code_commune, type_local, count(*)::BIGINT AS nb_lignes "
    "FROM mart GROUP BY ALL HAVING count(*) > 1"
)
DEPARTMENT_RUN_REPORT = (
    FRESH_POWER + f",\n{FUNNEL_CTE}\nSELECT f.*, coalesce(m.n, 0)::BIGINT AS lignes_prix, "
    "coalesce(m.r, 0)::BIGINT AS lignes_avec_revenu, m.r / nullif(m.n, 0) AS taux_correspondance "
    "FROM funnel f LEFT JOIN (SELECT annee, departement, count(*) AS n, count(revenu_median) AS r "
    "FROM pp GROUP BY ALL) m ON f.annee = m.annee AND f.departement IS NOT DISTINCT FROM m.departement"
)
PROFILE_SHAPE = (
    "SELECT (row_number() OVER ())::INTEGER AS num_colonne, column_name, "
    "(count(*) OVER ())::INTEGER AS n_colonnes, "
    "(SELECT count(*) FROM territory_indicators)::BIGINT AS n_lignes "
    "FROM (DESCRIBE territory_indicators)"
)


def by_query() -> dict[str, str]:
    """SQL statement of each job whose result it can state."""
    return {
        "scan_transactions": SCAN_TRANSACTIONS,
        "scan_indicators": SCAN_INDICATORS,
        "scan_commune_prices": PRIOR_PRICES,
        "union_departments": UNION_DEPARTMENTS,
        "select_departments": SELECT_DEPARTMENTS,
        "parse_decimal_comma": PARSE_DECIMAL_COMMA,
        "build_commune_code": BUILD_COMMUNE_CODE,
        "normalize_department": NORMALIZE_DEPARTMENT,
        "price_per_m2": PRICE_PER_M2,
        "parent_commune": PARENT_COMMUNE,
        "pad_income_code": PAD_INCOME_CODE,
        "affordable_surface": AFFORDABLE_SURFACE,
        "filter_sales": FILTER_SALES,
        "filter_positive_value": FILTER_POSITIVE_VALUE,
        "filter_built_units": FILTER_BUILT_UNITS,
        "classify_units": CLASSIFY_UNITS,
        "filter_positive_surface": FILTER_POSITIVE_SURFACE,
        "filter_price_outliers": FILTER_PRICE_OUTLIERS,
        "identify_sales": IDENTIFY_SALES,
        "count_sales": COUNT_SALES,
        "dedup_units": DEDUP_UNITS,
        "sale_composition": SALE_COMPOSITION,
        "eligible_sales": ELIGIBLE_SALES,
        "keep_single_dwelling": KEEP_SINGLE_DWELLING,
        "clean_sales": CLEAN_SALES,
        "register_rejects": REGISTER_REJECTS,
        "cleaning_funnel": CLEANING_FUNNEL,
        "aggregate_by_commune": AGGREGATE_BY_COMMUNE,
        "price_statistics": PRICE_STATISTICS,
        "top_expensive_communes": TOP_EXPENSIVE_COMMUNES,
        "compare_with_prior_prices": COMPARE_WITH_PRIOR_PRICES,
        "filter_commune_level": FILTER_COMMUNE_LEVEL,
        "project_income": PROJECT_INCOME,
        "dedup_income": DEDUP_INCOME,
        "load_income": LOAD_INCOME,
        "resolve_commune_key": RESOLVE_COMMUNE_KEY,
        "join_income": JOIN_INCOME,
        "purchasing_power": PURCHASING_POWER,
        "join_match_rate": JOIN_MATCH_RATE,
        "top_affordable_communes": TOP_AFFORDABLE_COMMUNES,
        "stage_types": PURCHASING_POWER,
        "filter_min_sales": FILTER_MIN_SALES,
        "filter_rankable": FILTER_RANKABLE,
        "ranking_mart": RANKING_MART,
        "rank_overall": RANK_OVERALL,
        "rank_in_department": RANK_IN_DEPARTMENT,
        "filter_communes_by_prefix": FILTER_COMMUNES_BY_PREFIX,
        "count_department_communes": COUNT_DEPARTMENT_COMMUNES,
        "preview_communes": PREVIEW_COMMUNES,
        "profile_shape": PROFILE_SHAPE,
        "level_value_counts": LEVEL_VALUE_COUNTS,
        "check_unique_key": CHECK_UNIQUE_KEY,
        "department_run_report": DEPARTMENT_RUN_REPORT,
        "write_clean_sales": CLEAN_SALES,
        "ingest_register": AGGREGATE_BY_COMMUNE,
        "write_commune_prices": AGGREGATE_BY_COMMUNE,
        "enrich_purchasing_power": PURCHASING_POWER,
        "write_purchasing_power": PURCHASING_POWER,
        "publish_tables": PRIOR_PRICES,
        "build_mart": RANKING_MART,
        "run_affordability": RUN_AFFORDABILITY,
        "refresh_department_prices": REFRESH_DEPARTMENT_PRICES,
        "price_trend_by_commune": PRICE_TREND_BY_COMMUNE,
        "affordability_by_department": AFFORDABILITY_BY_DEPARTMENT,
        "resales": RESALES,
        "affordability_every_commune": AFFORDABILITY_EVERY_COMMUNE,
        "loan_affordability": LOAN_AFFORDABILITY,
        "suggest_income_communes": SUGGEST_INCOME_COMMUNES,
        "atypical_local_sales": ATYPICAL_LOCAL_SALES,
        "profile_register_vintages": PROFILE_REGISTER_VINTAGES,
    }


PRICE_TREND_BY_COMMUNE = (
    f"WITH {CLEANING_CTES}\nSELECT annee, departement, code_commune, type_local, nb_ventes, "
    "prix_m2_median, lag(annee) OVER w AS annee_precedente, "
    "lag(nb_ventes) OVER w AS nb_ventes_precedent, "
    "lag(prix_m2_median) OVER w AS prix_m2_median_precedent, "
    "prix_m2_median / nullif(lag(prix_m2_median) OVER w, 0) - 1 AS evolution "
    "FROM fresh WINDOW w AS (PARTITION BY departement, code_commune, type_local ORDER BY annee)"
)
AFFORDABILITY_BY_DEPARTMENT = (
    FRESH_POWER + "SELECT annee, departement, type_local, count(*)::BIGINT AS n_communes, "
    "sum(nb_ventes)::BIGINT AS nb_ventes, "
    "sum(surface_achetable_m2 * nb_ventes) / sum(nb_ventes) AS surface_achetable_ponderee, "
    "min(surface_achetable_m2) AS surface_achetable_min, "
    "median(surface_achetable_m2) AS surface_achetable_mediane, "
    "max(surface_achetable_m2) AS surface_achetable_max FROM pp "
    "WHERE revenu_median IS NOT NULL AND prix_m2_median IS NOT NULL AND nb_ventes >= 20 "
    "GROUP BY annee, departement, type_local"
)
ATYPICAL_LOCAL_SALES = f"""WITH {CLEANING_CTES},
sized AS (
    SELECT *, code_commune IS NOT NULL
        AND count(*) OVER (PARTITION BY annee, departement, code_commune, type_local) >= 20 AS local
    FROM clean
),
centred AS (
    SELECT *, median(prix_m2) OVER (PARTITION BY annee, departement, code_commune, type_local) AS near,
        median(prix_m2) OVER (PARTITION BY annee, departement, type_local) AS wide
    FROM sized
),
judged AS (
    SELECT line_no, annee, departement, code_commune, type_local, prix_m2,
        CASE WHEN local THEN 'commune' ELSE 'departement' END AS niveau,
        CASE WHEN local THEN near ELSE wide END AS prix_m2_median,
        CASE WHEN local
            THEN median(abs(prix_m2 - near)) OVER (PARTITION BY annee, departement, code_commune, type_local)
            ELSE median(abs(prix_m2 - wide)) OVER (PARTITION BY annee, departement, type_local)
        END AS ecart_median
    FROM centred
)
SELECT * FROM judged WHERE abs(prix_m2 - prix_m2_median) > 3 * 1.4826 * ecart_median"""
PROFILE_REGISTER_VINTAGES = """WITH cells AS (
    FROM (SELECT * EXCLUDE (line_no) FROM deed_lines)
    UNPIVOT INCLUDE NULLS (texte FOR colonne IN (COLUMNS(* EXCLUDE (millesime))))
),
counts AS (
    SELECT millesime AS annee, colonne, nullif(texte, '') AS valeur, count(*) AS n FROM cells GROUP BY ALL
),
seen AS (SELECT *, min(annee) OVER (PARTITION BY colonne, valeur) AS depuis FROM counts)
SELECT annee, colonne, sum(n)::BIGINT AS nb_lignes,
    coalesce(sum(n) FILTER (valeur IS NULL), 0)::BIGINT AS nb_manquantes,
    count(valeur) AS nb_distinctes,
    first(valeur ORDER BY n DESC, valeur) FILTER (valeur IS NOT NULL) AS valeur_frequente,
    coalesce(max(n) FILTER (valeur IS NOT NULL), 0) AS nb_frequente,
    max(length(valeur)) AS longueur_max,
    CASE WHEN annee > (SELECT min(annee) FROM counts)
        THEN count(*) FILTER (valeur IS NOT NULL AND annee = depuis) END AS nb_nouvelles
FROM seen GROUP BY annee, colonne"""
_DEPARTMENT = "left({0}, CASE WHEN starts_with({0}, '97') THEN 3 ELSE 2 END)"
RESALES = f"""WITH {CLEANING_CTES},
dwelling AS (
    SELECT c.line_no, c.code_commune, c.type_local, c.valeur_fonciere AS prix, d.no_voie, d.voie,
        try_strptime(c.date_mutation, '%d/%m/%Y')::DATE AS jour,
        CASE WHEN c.type_local = 'Appartement' THEN c.surface_reelle_bati END AS surface,
        CASE WHEN c.type_local = 'Appartement' THEN c.nombre_pieces_principales END AS pieces
    FROM clean c JOIN deed_lines d USING (line_no)
    WHERE c.code_commune IS NOT NULL AND d.no_voie IS NOT NULL AND d.voie IS NOT NULL
        AND regexp_full_match(c.date_mutation, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
),
earlier AS (
    SELECT a.*, b.line_no AS line_no_avant, b.jour AS jour_avant, b.prix AS prix_avant,
        row_number() OVER (PARTITION BY a.line_no ORDER BY b.jour DESC, b.line_no DESC) AS rang
    FROM dwelling a JOIN dwelling b ON a.code_commune = b.code_commune AND a.type_local = b.type_local
        AND a.no_voie = b.no_voie AND a.voie = b.voie AND b.jour < a.jour
        AND a.surface IS NOT DISTINCT FROM b.surface AND a.pieces IS NOT DISTINCT FROM b.pieces
)
SELECT line_no, line_no_avant, code_commune, type_local, (jour - jour_avant)::BIGINT AS jours,
    prix_avant, prix AS prix_apres, prix / prix_avant - 1 AS evolution
FROM earlier WHERE rang = 1"""
AFFORDABILITY_EVERY_COMMUNE = f"""WITH {CLEANING_CTES},
{INCOME_CTE},
latest AS (SELECT max(millesime) AS annee FROM deed_lines),
owned AS (
    SELECT type_local, prix_m2, annee = (SELECT annee FROM latest) AS recente,
        CASE WHEN code_commune IN (SELECT code_commune_insee FROM inc) THEN code_commune
            WHEN starts_with(code_commune, '751') THEN '75056'
            WHEN starts_with(code_commune, '6938') THEN '69123'
            WHEN starts_with(code_commune, '132') THEN '13055' ELSE code_commune END AS code
    FROM clean WHERE code_commune IS NOT NULL
),
sets AS (
    SELECT 1 AS rang, 'commune_annee' AS niveau, code AS lieu, type_local, count(*) AS n, median(prix_m2) AS m
    FROM owned WHERE recente GROUP BY ALL
    UNION ALL SELECT 2, 'commune', code, type_local, count(*), median(prix_m2) FROM owned GROUP BY ALL
    UNION ALL SELECT 3, 'departement_annee', {_DEPARTMENT.format('code')}, type_local, count(*), median(prix_m2)
    FROM owned WHERE recente GROUP BY ALL
    UNION ALL SELECT 4, 'departement', {_DEPARTMENT.format('code')}, type_local, count(*), median(prix_m2)
    FROM owned GROUP BY ALL
),
ranked AS (
    SELECT i.*, t.type_local, s.niveau, s.n, s.m,
        row_number() OVER (PARTITION BY i.code_commune_insee, t.type_local ORDER BY s.rang NULLS LAST) AS place
    FROM inc i CROSS JOIN (VALUES ('Appartement'), ('Maison')) t(type_local)
    LEFT JOIN sets s ON s.type_local = t.type_local AND s.n >= 20
        AND s.lieu = CASE WHEN s.rang <= 2 THEN i.code_commune_insee ELSE {_DEPARTMENT.format('i.code_commune_insee')} END
)
SELECT code_commune_insee, type_local, nom_commune_insee, niveau, n AS nb_ventes, m AS prix_m2_median, revenu_median,
    revenu_median / m AS surface_achetable_m2
FROM ranked WHERE place = 1"""
LOAN_AFFORDABILITY = f"""WITH {CLEANING_CTES},
{INCOME_CTE},
{_power_cte('fresh')},
loans AS (
    SELECT *, 0.35 * revenu_median / 12 * (1 - pow(1 + 0.035::DOUBLE / 12, -300)) / (0.035::DOUBLE / 12) AS emprunt FROM pp
)
SELECT l.annee, l.departement, l.code_commune, l.type_local,
    CASE WHEN l.revenu_median IS NOT NULL THEN count(*) END AS nb_ventes, l.revenu_median, l.emprunt,
    CASE WHEN l.revenu_median IS NOT NULL THEN count(*) FILTER (c.valeur_fonciere * 1.08::DOUBLE <= l.emprunt) END AS nb_financables,
    CASE WHEN l.revenu_median IS NOT NULL
        THEN count(*) FILTER (c.valeur_fonciere * 1.08::DOUBLE <= l.emprunt) / count(*) END AS part_financable,
    median(CASE WHEN l.emprunt IS NOT NULL THEN greatest(c.valeur_fonciere * 1.08::DOUBLE - l.emprunt, 0) END) AS apport_median
FROM loans l JOIN clean c USING (annee, departement, code_commune, type_local)
GROUP BY l.annee, l.departement, l.code_commune, l.type_local, l.revenu_median, l.emprunt"""
_PLAIN_NAME = "trim(regexp_replace(replace(upper(strip_accents({0})), 'Œ', 'OE'), '[^A-Z0-9]+', ' ', 'g'))"
SUGGEST_INCOME_COMMUNES = f"""WITH {CLEANING_CTES},
{INCOME_CTE},
lost AS (
    SELECT code_commune, arg_min(commune, line_no) FILTER (commune IS NOT NULL) AS commune FROM clean
    WHERE departement IS NOT NULL AND code_commune IS NOT NULL
        AND code_commune NOT IN (SELECT code_commune_insee FROM inc)
        AND CASE WHEN starts_with(code_commune, '751') THEN '75056' WHEN starts_with(code_commune, '6938') THEN '69123'
            WHEN starts_with(code_commune, '132') THEN '13055' ELSE code_commune END
            NOT IN (SELECT code_commune_insee FROM inc)
    GROUP BY code_commune
),
compared AS (
    SELECT l.*, i.code_commune_insee, i.nom_commune_insee,
        levenshtein({_PLAIN_NAME.format('l.commune')}, {_PLAIN_NAME.format('i.nom_commune_insee')}) AS distance
    FROM lost l LEFT JOIN inc i ON {_DEPARTMENT.format('i.code_commune_insee')} = {_DEPARTMENT.format('l.code_commune')}
)
SELECT code_commune, commune, CASE WHEN distance IS NOT NULL THEN code_commune_insee END AS code_propose,
    CASE WHEN distance IS NOT NULL THEN nom_commune_insee END AS nom_propose, distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY distance NULLS LAST, code_commune_insee) = 1"""
