"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and a folder holding the three input
tables (``deed_lines``, ``territory_indicators`` and
``prior_commune_prices``, as Parquet) and returns the job's result as a
DataFrame. Jobs that store tables write them under a fresh folder inside the
session's shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS as S
from logis.functions import expressions as X
from logis.operators import estimates, households, income, markets, prices, quality, ranking, reports, sales
from logis.operators import resales as resold
from logis.plans import yearly
from logis.schemas import CLEAN_SALES, COMMUNE_PRICES, REJECTS, column_names
from logis.sources.indicators import read_indicators
from logis.sources.register import read_register
from logis.sources.store import (
    materialize,
    read_slices,
    requested,
    slices_of,
    work_root,
    write_slices,
)

PRICE_KEY = ["annee", "departement", "code_commune", "type_local"]


# Inputs -------------------------------------------------------------------

def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register table in engine form (line, vintage and the twelve used text columns)."""
    return read_register(spark, f"{data_dir}/deed_lines.parquet")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table with codes as text and the income parsed."""
    return read_indicators(spark, f"{data_dir}/territory_indicators.parquet")


def prior_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commune price table left by earlier runs, with declared text codes."""
    path = f"{data_dir}/prior_commune_prices.parquet"
    return spark.read.schema(COMMUNE_PRICES).parquet(path).select(*column_names(COMMUNE_PRICES))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.parse_amounts(register(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.clean_sales(register(spark, data_dir))


def _fresh_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.aggregate_by_commune(_clean(spark, data_dir))


def _income(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.load_income(indicators(spark, data_dir))


def _prior_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.purchasing_power(prior_prices(spark, data_dir), _income(spark, data_dir))


def _fresh_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.purchasing_power(_fresh_prices(spark, data_dir), _income(spark, data_dir))


# Scans ----------------------------------------------------------------------

def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register's used columns, bound by name, as text, department stripped."""
    return register(spark, data_dir)


def scan_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows with code, name and level as text and the income parsed."""
    return indicators(spark, data_dir)


def scan_commune_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored commune prices of every department listed in the table, codes as text."""
    stored = prior_prices(spark, data_dir)
    departments = sorted(
        r[0] for r in stored.select("departement").distinct().collect() if r[0] is not None
    )
    return requested(stored, "prior_commune_prices", departments)


def union_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored slice of one vintage as one table."""
    return prior_prices(spark, data_dir).where(F.col("annee") == S.vintage)


def select_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows of the default departments (stripped exact text); absent ones are reported."""
    reg = register(spark, data_dir)
    yearly.report_missing_departments(reg, S.departments)
    return yearly.select_departments(reg, S.departments).select(
        "line_no", "annee", F.col("code_departement").alias("departement")
    )


# Scalar derivations ------------------------------------------------------------

def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register line's price and surface parsed from decimal-comma text; bad text is null."""
    return _parsed(spark, data_dir).select("line_no", "valeur_fonciere", "surface_reelle_bati")


def build_commune_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register line's five-character commune code built from department and commune number."""
    return register(spark, data_dir).select(
        "line_no", X.build_commune_code("code_departement", "code_commune_dvf").alias("code_commune")
    )


def normalize_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register line's department stripped of surrounding white space, never padded."""
    return spark.read.parquet(f"{data_dir}/deed_lines.parquet").select(
        "line_no", X.normalize_department("code_departement").alias("departement")
    )


def price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register line's parsed price over parsed surface, unrounded; null for a null or zero surface."""
    return sales.with_price_per_m2(_parsed(spark, data_dir)).select("line_no", "prix_m2")


def parent_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored commune code with its whole-city code (city districts) or itself."""
    codes = prior_prices(spark, data_dir).select("code_commune").distinct()
    return codes.select("code_commune", X.parent_commune("code_commune").alias("code_parent"))


def pad_income_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator line's code left-padded with zeros to five characters."""
    return income.pad_income_codes(indicators(spark, data_dir))


def affordable_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area one year of median income buys at each stored group's median price."""
    return _prior_power(spark, data_dir).select(*PRICE_KEY, "surface_achetable_m2")


# Cleaning steps ----------------------------------------------------------------

def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines whose transaction kind is exactly an ordinary sale."""
    return sales.filter_sales(register(spark, data_dir)).select("line_no", "annee")


def filter_positive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary-sale lines with a positive parsed price, with that price."""
    rows = sales.positive_sale_rows(register(spark, data_dir))
    return rows.select("line_no", "valeur_fonciere")


def filter_built_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-price sale lines that describe a built unit (bare land dropped)."""
    rows = sales.filter_built_units(sales.positive_sale_rows(register(spark, data_dir)))
    return rows.select("line_no", "type_local")


def classify_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed register lines flagged as dwelling or as another, non-outbuilding unit."""
    return sales.classify_units(register(spark, data_dir)).select(
        "line_no", "type_local", "is_dwelling", "is_other"
    )


def filter_positive_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines with a positive parsed built surface."""
    return sales.filter_positive_surface(_parsed(spark, data_dir)).select(
        "line_no", "surface_reelle_bati"
    )


def filter_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines whose price per m2 lies within the accepted bounds, bounds included."""
    rows = sales.with_price_per_m2(_parsed(spark, data_dir))
    return sales.filter_price_outliers(rows).select("line_no", "prix_m2")


def identify_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positive-price sale line with the lowest line of its sale, the sale's identity."""
    return sales.identify_sales(register(spark, data_dir))


def count_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct positive-price sales per vintage and department."""
    return sales.count_sales(register(spark, data_dir))


def dedup_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative line per built unit of each sale."""
    return sales.dedup_units(register(spark, data_dir))


def sale_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwelling and other-unit counts of every sale with a built unit."""
    return sales.sale_composition(register(spark, data_dir))


def eligible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of exactly one dwelling and no unit other than outbuildings."""
    return sales.eligible_sales(register(spark, data_dir))


def keep_single_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dwelling line of each eligible sale."""
    return sales.keep_single_dwelling(register(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-dwelling sale with its price per m2, every vintage and department."""
    return _clean(spark, data_dir)


def register_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected register lines with their first failing rule, stored as a quarantine table."""
    reg = register(spark, data_dir)
    root = work_root(spark, "register_rejects")
    processed = slices_of(reg.withColumnRenamed("code_departement", "departement"))
    write_slices(sales.register_rejects(reg), root, REJECTS, processed)
    return read_slices(spark, root, REJECTS).select("line_no", "annee", "raison")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six cleaning counts per vintage and department."""
    return reports.cleaning_funnel(register(spark, data_dir))


# Prices ------------------------------------------------------------------------

def aggregate_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median price per m2 per vintage, department, commune and type."""
    return _fresh_prices(spark, data_dir)


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per vintage, department and type."""
    return prices.price_statistics(_clean(spark, data_dir))


def top_expensive_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and department, the groups with enough sales and the highest median price."""
    return ranking.top_expensive_communes(_fresh_prices(spark, data_dir))


def compare_with_prior_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh against stored count and median of every group present in both."""
    return reports.compare_with_prior_prices(_fresh_prices(spark, data_dir), prior_prices(spark, data_dir))


def approx_commune_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune groups with an approximate median price (rank error under 1% of the group)."""
    return estimates.approx_commune_median(_clean(spark, data_dir))


def approx_count_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct positive-price sales per vintage and department."""
    return estimates.approx_count_sales(register(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of price per m2 per vintage, department and type."""
    return estimates.approx_price_quantiles(_clean(spark, data_dir))


def bootstrap_median_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence interval of each commune group's median price per m2."""
    return estimates.bootstrap_median_interval(_clean(spark, data_dir))


# Income and purchasing power ------------------------------------------------------

def filter_commune_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator lines at exactly the commune level."""
    return income.filter_commune_level(indicators(spark, data_dir)).select("line_no", "id")


def project_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune-level indicator lines with code, name and parsed income renamed."""
    return income.project_income(indicators(spark, data_dir))


def dedup_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per padded commune code: the first indicator line and the number of lines."""
    return income.dedup_income(indicators(spark, data_dir))


def load_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """One income row per padded commune code: the first line in file order."""
    return _income(spark, data_dir)


def resolve_commune_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored price group with the income code it is matched on."""
    resolved = income.resolve_commune_key(prior_prices(spark, data_dir), _income(spark, data_dir))
    return resolved.select(*PRICE_KEY, "code_commune_insee")


def join_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored price group with the name and income found on its resolved code."""
    inc = _income(spark, data_dir)
    resolved = income.resolve_commune_key(prior_prices(spark, data_dir), inc)
    return income.join_income(resolved, inc).select(
        *PRICE_KEY, "code_commune_insee", "nom_commune_insee", "revenu_median"
    )


def purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price groups with income and the floor area one year of it buys."""
    return _prior_power(spark, data_dir)


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and department: rows, rows with an income, their ratio and whether all matched."""
    return income.join_match_rate(_prior_power(spark, data_dir))


def top_affordable_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and department, the groups with enough sales and the largest floor area."""
    return ranking.top_affordable_communes(_prior_power(spark, data_dir))


# Ranking ---------------------------------------------------------------------------

def stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing power with fixed column types, as the staging view exposes it."""
    return ranking.stage_types(_prior_power(spark, data_dir))


def filter_min_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price groups with at least the minimum number of sales."""
    return ranking.filter_min_sales(prior_prices(spark, data_dir)).select(
        *PRICE_KEY, "nb_ventes", "prix_m2_median"
    )


def filter_rankable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing-power rows with both an income and a median, in mart columns."""
    return ranking.filter_rankable(_prior_power(spark, data_dir))


def ranking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked groups with enough sales, overall and within their department."""
    return ranking.ranking_mart(_prior_power(spark, data_dir))


def _ranked(spark: SparkSession, data_dir: str, rank_column: str) -> DataFrame:
    mart = ranking.ranking_mart(_prior_power(spark, data_dir))
    return mart.select(*PRICE_KEY, "surface_achetable_m2", F.col(rank_column).alias("rang"))


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart group's rank by floor area within its vintage and type."""
    return _ranked(spark, data_dir, "rang_surface_achetable_idf")


def rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart group's rank by floor area within its vintage, department and type."""
    return _ranked(spark, data_dir, "rang_surface_achetable_departement")


# Exploration of the indicator file -----------------------------------------------------

def filter_communes_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune-level indicator lines whose raw code starts with the exploration department."""
    return reports.filter_communes_by_prefix(indicators(spark, data_dir))


def count_department_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of commune-level indicator lines of the exploration department."""
    return reports.count_department_communes(indicators(spark, data_dir))


def preview_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first commune-level lines of the exploration department, in file order."""
    return reports.preview_communes(indicators(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw indicator table."""
    return reports.profile_shape(spark.read.parquet(f"{data_dir}/territory_indicators.parquet"))


def level_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator lines per geographic level, most frequent first."""
    return reports.level_value_counts(indicators(spark, data_dir))


# Data checks over fresh staging and mart ----------------------------------------------------

def _fresh_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    staging = materialize(ranking.stage_types(_fresh_power(spark, data_dir)))
    return staging, ranking.ranking_mart(staging)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fresh staging and mart that break a not-null check."""
    return quality.check_not_null(*_fresh_models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwelling types outside the accepted list in the fresh staging and mart, with counts."""
    return quality.check_accepted_values(*_fresh_models(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh mart keys (vintage, commune, type) held by more than one row."""
    return quality.check_unique_key(_fresh_models(spark, data_dir)[1])


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count of each of the thirteen checks on the fresh staging and mart, stored and read back."""
    report = quality.run_data_checks(*_fresh_models(spark, data_dir))
    return quality.store_report(report, _layout(spark, "data_checks").data_checks)


def department_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice: the cleaning funnel beside the income match of its fresh price groups."""
    return reports.department_run_report(
        reports.cleaning_funnel(register(spark, data_dir)), _fresh_power(spark, data_dir)
    )


# Stored runs -------------------------------------------------------------------------

def _layout(spark: SparkSession, name: str) -> yearly.Layout:
    """A layout of its own for each run, table names included."""
    root = work_root(spark, name)
    return yearly.Layout(root, prefix=os.path.basename(root).replace("-", "_") + "_")


def write_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales stored per vintage and department, read back."""
    reg = register(spark, data_dir)
    layout = _layout(spark, "write_clean_sales")
    processed = slices_of(reg.withColumnRenamed("code_departement", "departement"))
    write_slices(sales.clean_sales(reg), layout.clean_sales, CLEAN_SALES, processed)
    return read_slices(spark, layout.clean_sales, CLEAN_SALES)


def ingest_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ingest of every department and vintage; the stored commune prices, read back."""
    return yearly.ingest_register(register(spark, data_dir), _layout(spark, "ingest")).prices


def write_commune_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh commune prices stored per vintage and department, read back."""
    return ingest_register(spark, data_dir)


def _seeded(spark: SparkSession, data_dir: str, name: str) -> yearly.Layout:
    """A store whose commune price table starts as the prior price table."""
    layout = _layout(spark, name)
    prior = prior_prices(spark, data_dir)
    write_slices(prior, layout.commune_prices, COMMUNE_PRICES, slices_of(prior))
    return layout


def enrich_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices joined to income and stored per slice; the stored table, read back."""
    layout = _seeded(spark, data_dir, "enrich")
    stored = read_slices(spark, layout.commune_prices, COMMUNE_PRICES)
    return yearly.enrich_purchasing_power(stored, indicators(spark, data_dir), layout).power


def write_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing power of the stored prices stored per vintage and department, read back."""
    return enrich_purchasing_power(spark, data_dir)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables published from the stored slices; the published price table."""
    layout = _seeded(spark, data_dir, "publish")
    stored = read_slices(spark, layout.commune_prices, COMMUNE_PRICES)
    yearly.enrich_purchasing_power(stored, indicators(spark, data_dir), layout)
    return yearly.publish_tables(spark, layout).select(*column_names(COMMUNE_PRICES))


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view, stored mart and its checks over the published purchasing power."""
    layout = _seeded(spark, data_dir, "build_mart")
    stored = read_slices(spark, layout.commune_prices, COMMUNE_PRICES)
    yearly.enrich_purchasing_power(stored, indicators(spark, data_dir), layout)
    yearly.publish_tables(spark, layout)
    return yearly.build_mart(spark, layout).mart


def run_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end, every department and vintage: the checked, ranked mart."""
    result = yearly.run_affordability(
        register(spark, data_dir), indicators(spark, data_dir), _layout(spark, "run")
    )
    return result.mart


def refresh_department_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior price table with every slice the register re-runs replaced by fresh aggregates."""
    layout = _seeded(spark, data_dir, "refresh")
    return yearly.refresh_department_prices(register(spark, data_dir), layout)


def predict_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m2 of the 2025 clean sales predicted from the 2023 and 2024 ones."""
    from logis.operators.model import predict_price_per_m2 as predict

    return predict(_clean(spark, data_dir))


def price_trend_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh commune medians beside those of the previous vintage of the same group."""
    return reports.price_trend_by_commune(_fresh_prices(spark, data_dir))


def affordability_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department summary of the floor area income buys, over the fresh ranked groups."""
    return ranking.affordability_by_department(_fresh_power(spark, data_dir))


def adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index per dwelling type, free of shifts between communes."""
    return markets.adjusted_price_index(_clean(spark, data_dir))


def atypical_local_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales priced far out of line with their own local market."""
    return markets.atypical_local_sales(_clean(spark, data_dir))


def profile_register_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every raw register column per vintage, to catch format drift."""
    return reports.profile_register_vintages(spark.read.parquet(f"{data_dir}/deed_lines.parquet"))


# Households and dwellings ------------------------------------------------------------------

def resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale of a dwelling that was sold before, beside that earlier sale."""
    return resold.resales(_clean(spark, data_dir), register(spark, data_dir))


def affordability_every_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area that income buys in every listed commune, from a wider set of sales where its own are few."""
    latest = register(spark, data_dir).agg(F.max("annee")).first()[0] or ""
    return households.affordability_every_commune(_clean(spark, data_dir), _income(spark, data_dir), latest)


def loan_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the homes sold in each commune that its median household could finance with a loan."""
    return households.loan_affordability(_clean(spark, data_dir), _income(spark, data_dir))


def suggest_income_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed communes with the closest names, for communes whose sales find no income."""
    return households.suggest_income_communes(_clean(spark, data_dir), _income(spark, data_dir))
