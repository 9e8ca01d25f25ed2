"""The yearly jobs: ingest the register, enrich with income, publish, build the mart.

Each job reads its inputs once, processes every requested department as a
grouping column (not a loop), and stores its tables partitioned by vintage
and department, replacing only the slices it processed. Intermediate
results are stored and read back, which cuts lineage between stages, so a
lost executor costs a stage, not the whole run; re-running a job, or
restarting it after a stop, leaves the same tables.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS, Settings
from logis.operators import income as inc
from logis.operators import quality, ranking
from logis.operators.prices import aggregate_by_commune
from logis.operators.reports import funnel_from
from logis.operators.sales import clean_from_sales, parse_amounts, register_rejects, sales_of
from logis.schemas import CLEAN_SALES, COMMUNE_PRICES, FUNNEL, MART, PURCHASING_POWER, REJECTS
from logis.sources.store import (
    in_slices,
    materialize,
    read_slices,
    requested,
    save_table,
    slices_of,
    stored_once,
    write_slices,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Where a deployment keeps its stored and published tables.

    ``prefix`` leads the names of published tables and views, so that several
    deployments can share a database.
    """

    root: str
    database: str = "default"
    prefix: str = ""

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def clean_sales(self) -> str:
        return self.path("clean_sales")

    @property
    def commune_prices(self) -> str:
        return self.path("commune_prices")

    @property
    def purchasing_power(self) -> str:
        return self.path("purchasing_power")

    @property
    def rejects(self) -> str:
        return self.path("register_rejects")

    def table(self, name: str) -> str:
        return f"{self.database}.{self.prefix}{name}"

    @property
    def staging_view(self) -> str:
        return f"{self.prefix}{STAGING_VIEW}"

    @property
    def data_checks(self) -> str:
        return self.path("data_checks")


# Row groups of a few megabytes let every later scan share one file among tasks.
_SPLITTABLE = {"parquet.block.size": str(4 << 20)}

PUBLISHED_PRICES = "prix_commune"
PUBLISHED_POWER = "pouvoir_achat"
STAGING_VIEW = "stg_pouvoir_achat"
MART_TABLE = "mart_pouvoir_achat"


def select_departments(
    register: DataFrame, departments: Sequence[str] | None
) -> DataFrame:
    """Register rows of the requested departments, compared by stripped exact text ('1' is not '01')."""
    if departments is None:
        return register
    return register.where(F.col("code_departement").isin(list(departments)))


def missing_departments(register: DataFrame, departments: Sequence[str]) -> list[str]:
    """Requested departments that have no register row (at most one small row per department)."""
    present = {
        r[0]
        for r in register.where(F.col("code_departement").isin(list(departments)))
        .select("code_departement")
        .distinct()
        .collect()
    }
    return [d for d in departments if d not in present]


def report_missing_departments(register: DataFrame, departments: Sequence[str]) -> list[str]:
    """Log and warn about requested departments without register rows; return them."""
    return _warn_of_missing(missing_departments(register, departments))


def _warn_of_missing(skipped: list[str]) -> list[str]:
    for dep in skipped:
        msg = f"department {dep!r} has no register row; skipped"
        log.warning(msg)
        warnings.warn(msg, stacklevel=4)
    return skipped


@dataclass
class IngestResult:
    prices: DataFrame
    funnel: DataFrame
    skipped: list[str]


def ingest_register(
    register: DataFrame,
    layout: Layout,
    departments: Sequence[str] | None = None,
    vintages: Sequence[str] | None = None,
    s: Settings = DEFAULT_SETTINGS,
    keep_rejects: bool = False,
) -> IngestResult:
    """Clean the register, aggregate commune prices and store both per vintage and department.

    The register is read once: its lines are parsed and stored for the passes
    that rebuild sales, count lines and look up texts, and deleted afterwards.
    Departments and vintages default to every one present. Requested
    departments without rows are reported and skipped. A processed slice
    that yields no clean sale is emptied. The returned prices are the
    stored table read back; the funnel holds the six counts per slice.
    """
    spark = register.sparkSession
    selected = select_departments(register, departments)
    if vintages is not None:
        selected = selected.where(F.col("annee").isin(list(vintages)))
    with stored_once(parse_amounts(selected), "parsed-register", **_SPLITTABLE) as lines:
        sales = materialize(sales_of(lines, s, parsed=True))
        # One row per slice with register lines: exactly the processed slices.
        funnel_rows = funnel_from(lines, sales, s).collect()
        processed = [(r["annee"], r["departement"]) for r in funnel_rows]
        write_slices(clean_from_sales(sales, lines, s), layout.clean_sales, CLEAN_SALES, processed)
        if keep_rejects:
            write_slices(register_rejects(lines, s, parsed=True), layout.rejects, REJECTS, processed)
    present = {departement for _, departement in processed}
    skipped = _warn_of_missing([d for d in departments or () if d not in present])
    stored_clean = read_slices(spark, layout.clean_sales, CLEAN_SALES).where(in_slices(processed))
    prices = aggregate_by_commune(stored_clean, stored_input=True)
    write_slices(prices, layout.commune_prices, COMMUNE_PRICES, processed)
    prices = read_slices(spark, layout.commune_prices, COMMUNE_PRICES)
    return IngestResult(prices=prices, funnel=spark.createDataFrame(funnel_rows, FUNNEL), skipped=skipped)


@dataclass
class EnrichResult:
    power: DataFrame
    match_rate: DataFrame


def enrich_purchasing_power(
    prices: DataFrame,
    indicators: DataFrame,
    layout: Layout,
    s: Settings = DEFAULT_SETTINGS,
    processed: Sequence[tuple[str | None, str | None]] | None = None,
) -> EnrichResult:
    """Join stored commune prices to commune income and store purchasing power per slice.

    ``processed`` names the slices to replace, those left without prices
    included; by default they are the slices of ``prices``.
    The income file is loaded once for all departments. A low match rate is
    reported, never an error.
    """
    spark = prices.sparkSession
    if processed is None:
        processed = slices_of(prices)
    power = inc.purchasing_power(prices, inc.load_income(indicators, s), s)
    write_slices(power, layout.purchasing_power, PURCHASING_POWER, processed)
    stored = read_slices(spark, layout.purchasing_power, PURCHASING_POWER).where(in_slices(processed))
    return EnrichResult(power=stored, match_rate=inc.join_match_rate(stored))


def publish_tables(spark: SparkSession, layout: Layout, vintage: str | None = None) -> DataFrame:
    """Replace the published price and purchasing-power tables with every stored slice.

    ``vintage`` restricts publication to one vintage, so that vintages never
    mix; ``None`` publishes all. Returns the published price table.
    """
    prices = read_slices(spark, layout.commune_prices, COMMUNE_PRICES)
    power = read_slices(spark, layout.purchasing_power, PURCHASING_POWER)
    if vintage is not None:
        prices = prices.where(F.col("annee") == vintage)
        power = power.where(F.col("annee") == vintage)
    save_table(power, layout.table(PUBLISHED_POWER), layout.path(f"published/{PUBLISHED_POWER}"))
    return save_table(prices, layout.table(PUBLISHED_PRICES), layout.path(f"published/{PUBLISHED_PRICES}"))


@dataclass
class MartResult:
    mart: DataFrame
    checks: DataFrame


def build_mart(
    spark: SparkSession,
    layout: Layout,
    min_sales: int = DEFAULT_SETTINGS.min_sales,
    s: Settings = DEFAULT_SETTINGS,
    fail_on_violation: bool = True,
) -> MartResult:
    """Typed staging view over published purchasing power, the stored ranked mart, and its checks.

    The check report is stored first. On a violation the build then fails with
    ``DataQualityError`` and leaves the previous mart in place, unless
    ``fail_on_violation`` is false.
    """
    ranking.stage_types(spark.table(layout.table(PUBLISHED_POWER))).createOrReplaceTempView(layout.staging_view)
    staging = spark.table(layout.staging_view)
    mart = materialize(ranking.ranking_mart(staging, min_sales))
    judge = quality.gate if fail_on_violation else quality.store_report
    checks = judge(quality.run_data_checks(staging, mart, s), layout.data_checks)
    stored = save_table(mart, layout.table(MART_TABLE), layout.path(f"published/{MART_TABLE}"))
    return MartResult(mart=stored.select(*[F.col(f.name) for f in MART.fields]), checks=checks)


@dataclass
class RunResult:
    mart: DataFrame
    checks: DataFrame
    funnel: DataFrame
    match_rate: DataFrame


def run_affordability(
    register: DataFrame,
    indicators: DataFrame,
    layout: Layout,
    departments: Sequence[str] | None = None,
    vintages: Sequence[str] | None = None,
    min_sales: int = DEFAULT_SETTINGS.min_sales,
    s: Settings = DEFAULT_SETTINGS,
    fail_on_violation: bool = True,
) -> RunResult:
    """Raw register and income file to the checked, ranked mart, in one application.

    Only the processed slices are replaced in each stored table; the mart is
    rebuilt from every stored slice, so ranks cover all departments loaded.
    """
    spark = register.sparkSession
    ingested = ingest_register(register, layout, departments, vintages, s)
    fresh = requested(ingested.prices, layout.commune_prices, departments, vintages)
    enriched = enrich_purchasing_power(fresh, indicators, layout, s, slices_of(ingested.funnel))
    publish_tables(spark, layout)
    built = build_mart(spark, layout, min_sales, s, fail_on_violation)
    return RunResult(
        mart=built.mart, checks=built.checks, funnel=ingested.funnel, match_rate=enriched.match_rate
    )


def refresh_department_prices(
    register: DataFrame,
    layout: Layout,
    departments: Sequence[str] | None = None,
    vintages: Sequence[str] | None = None,
    s: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Re-run departments into an existing price table; other slices stay as they were."""
    return ingest_register(register, layout, departments, vintages, s).prices
