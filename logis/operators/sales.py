"""Rebuild sales from register lines and keep single-dwelling sales.

The register has no sale id: a sale is the set of lines that agree on its
vintage, date, disposition number, parsed price, department and raw commune
number, null equal to null. A built unit is listed once per parcel, so units
are deduplicated on the sale plus type, surface, rooms and address, each
represented by its lowest ``line_no``. A sale is kept when it holds exactly
one dwelling and no unit other than outbuildings.

The plan is two partial-aggregating group-bys (lines to units, units to
sales) instead of windows over the sale key: repeated lines and very large
sales collapse map-side before any shuffle, so a hot key never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS, Settings
from logis.functions.expressions import build_commune_code, parse_decimal_comma, price_per_m2
from logis.operators.joins import join_null_safe

# Columns whose equality (null equal to null) makes lines one sale; the price
# is the parsed number, the department the stripped text.
SALE_KEY = (
    "annee",
    "date_mutation",
    "no_disposition",
    "valeur_fonciere",
    "code_departement",
    "code_commune_dvf",
)
# Columns that, within a sale, make lines one built unit.
UNIT_COLUMNS = (
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "no_voie",
    "voie",
)


def is_dwelling(type_col: Column, s: Settings = DEFAULT_SETTINGS) -> Column:
    """Unit typed exactly as a flat or a house; false (never null) otherwise."""
    return F.coalesce(type_col.isin(list(s.dwelling_types)), F.lit(False))


def is_other_unit(type_col: Column, s: Settings = DEFAULT_SETTINGS) -> Column:
    """Typed unit that is neither a dwelling nor an outbuilding (shop, office...)."""
    return type_col.isNotNull() & ~is_dwelling(type_col, s) & (type_col != s.outbuilding_type)


def filter_sales(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Register rows whose transaction kind is exactly the ordinary sale."""
    return register.where(F.col("nature_mutation") == s.sale_kind)


def parse_amounts(register: DataFrame) -> DataFrame:
    """Price and built surface parsed from decimal-comma text (bad text gives null)."""
    return register.withColumns(
        {
            "valeur_fonciere": parse_decimal_comma("valeur_fonciere"),
            "surface_reelle_bati": parse_decimal_comma("surface_reelle_bati"),
        }
    )


def filter_positive_value(parsed: DataFrame) -> DataFrame:
    """Rows whose parsed whole-transaction price is present and above zero."""
    return parsed.where(F.col("valeur_fonciere") > 0)


def positive_sale_rows(register: DataFrame, s: Settings = DEFAULT_SETTINGS, parsed: bool = False) -> DataFrame:
    """Ordinary-sale rows with a positive parsed price: the lines sales are built from.

    ``parsed`` says that price and surface are numbers already.
    """
    rows = filter_sales(register, s)
    return filter_positive_value(rows if parsed else parse_amounts(rows))


def filter_built_units(rows: DataFrame) -> DataFrame:
    """Rows that describe a built unit; bare-land rows (no type) go."""
    return rows.where(F.col("type_local").isNotNull())


def classify_units(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed rows flagged as dwelling, or as another kind of unit (not an outbuilding)."""
    t = F.col("type_local")
    return filter_built_units(register).withColumns(
        {"is_dwelling": is_dwelling(t, s), "is_other": is_other_unit(t, s)}
    )


def filter_positive_surface(parsed: DataFrame) -> DataFrame:
    """Rows whose parsed built surface is present and above zero."""
    return parsed.where(F.col("surface_reelle_bati") > 0)


def with_price_per_m2(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("prix_m2", price_per_m2("valeur_fonciere", "surface_reelle_bati"))


def price_in_bounds(c: Column, s: Settings = DEFAULT_SETTINGS) -> Column:
    return c.between(F.lit(s.min_price_m2), F.lit(s.max_price_m2))


def filter_price_outliers(with_prix: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows whose price per m2 lies within the accepted bounds, bounds included."""
    return with_prix.where(price_in_bounds(F.col("prix_m2"), s))


def units(rows: DataFrame) -> DataFrame:
    """One row per unit of each sale, from positive-price sale rows.

    Bare-land rows form units with a null type; they never count as dwelling
    or other, but they carry the sale's lowest line. ``rep_line`` is the
    unit's representative line (lowest ``line_no``). Only fixed-width values
    are aggregated, so Spark hash-aggregates with map-side combining.
    """
    return rows.groupBy(*SALE_KEY, *UNIT_COLUMNS).agg(F.min("line_no").alias("rep_line"))


def _dwelling_type(s: Settings) -> Column:
    """Type of the sale's one dwelling, from per-type unit counts (no text in the buffer)."""
    expr = None
    for i, t in enumerate(s.dwelling_types):
        cond = F.col(f"_n_type{i}") == 1
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def sale_summary(unit_rows: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per sale: its lowest line, unit counts and its dwelling unit.

    ``sale_line`` is the lowest ``line_no`` of the sale's rows and serves as
    the sale's identity. ``n_unites`` counts typed units, ``n_logements``
    dwellings and ``n_autres`` units that are neither dwelling nor
    outbuilding. ``dwelling`` holds the representative line, type and
    surface of the dwelling unit, meaningful when the sale has exactly one.
    """
    t = F.col("type_local")
    dwell = is_dwelling(t, s)
    summary = unit_rows.groupBy(*SALE_KEY).agg(
        F.min("rep_line").alias("sale_line"),
        F.count_if(t.isNotNull()).alias("n_unites"),
        F.count_if(dwell).alias("n_logements"),
        F.count_if(is_other_unit(t, s)).alias("n_autres"),
        F.min(F.when(dwell, F.col("rep_line"))).alias("_line"),
        F.max(F.when(dwell, F.col("surface_reelle_bati"))).alias("_surface"),
        *[F.count_if(t == d).alias(f"_n_type{i}") for i, d in enumerate(s.dwelling_types)],
    )
    eligible = (F.col("n_logements") == 1) & (F.col("n_autres") == 0)
    dwelling = F.struct(
        F.col("_line").alias("line_no"),
        _dwelling_type(s).alias("type_local"),
        F.col("_surface").alias("surface_reelle_bati"),
    )
    return summary.select(
        *SALE_KEY,
        "sale_line",
        "n_unites",
        "n_logements",
        "n_autres",
        dwelling.alias("dwelling"),
        eligible.alias("eligible"),
    )


def sales_of(register: DataFrame, s: Settings = DEFAULT_SETTINGS, parsed: bool = False) -> DataFrame:
    """Sale summary straight from the register, whose amounts may be ``parsed`` already."""
    return sale_summary(units(positive_sale_rows(register, s, parsed)), s)


def identify_sales(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each positive-price sale row with ``sale_line``, the lowest line of its sale."""
    rows = positive_sale_rows(register, s)
    ids = sale_summary(units(rows), s).select(*SALE_KEY, "sale_line")
    return join_null_safe(rows.select("line_no", *SALE_KEY), ids, SALE_KEY).select(
        "line_no", "sale_line"
    )


def count_sales(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact number of distinct positive-price sales per vintage and department."""
    return (
        sales_of(register, s)
        .groupBy("annee", F.col("code_departement").alias("departement"))
        .agg(F.count("*").alias("mutations"))
    )


def dedup_units(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per built unit: its representative line, its sale and its type."""
    u = units(positive_sale_rows(register, s))
    ids = sale_summary(u, s).select(*SALE_KEY, "sale_line")
    typed = u.where(F.col("type_local").isNotNull()).select(
        *SALE_KEY, "type_local", F.col("rep_line").alias("line_no")
    )
    return join_null_safe(typed, ids, SALE_KEY).select("line_no", "sale_line", "type_local")


def sale_composition(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Dwelling and other-unit counts of every sale with at least one built unit."""
    return (
        sales_of(register, s)
        .where(F.col("n_unites") > 0)
        .select("sale_line", "n_logements", "n_autres")
    )


def eligible_sales(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales with exactly one dwelling and no unit other than outbuildings."""
    return (
        sales_of(register, s)
        .where("eligible")
        .select("sale_line", "annee", F.col("code_departement").alias("departement"))
    )


def keep_single_dwelling(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The dwelling unit of each eligible sale (no surface or price filter yet)."""
    return (
        sales_of(register, s)
        .where("eligible")
        .select(
            F.col("dwelling.line_no").alias("line_no"),
            "sale_line",
            F.col("dwelling.type_local").alias("type_local"),
        )
    )


def clean_from_sales(
    sales: DataFrame, register: DataFrame, s: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean sales from a sale summary: eligible, positive surface, price within bounds.

    The dwelling's commune name and room count are text, so they are not
    carried through the aggregations; they are fetched from the register by
    the dwelling's (unique) line number, for the kept sales only.
    """
    d = F.col("dwelling")
    prix = price_per_m2("valeur_fonciere", d["surface_reelle_bati"])
    kept = (
        sales.where(F.col("eligible") & (d["surface_reelle_bati"] > 0))
        .withColumn("prix_m2", prix)
        .where(price_in_bounds(F.col("prix_m2"), s))
        .select(
            d["line_no"].alias("line_no"),
            "annee",
            F.col("code_departement").alias("departement"),
            build_commune_code("code_departement", "code_commune_dvf").alias("code_commune"),
            "date_mutation",
            "no_disposition",
            d["type_local"].alias("type_local"),
            "valeur_fonciere",
            d["surface_reelle_bati"].alias("surface_reelle_bati"),
            "prix_m2",
        )
    )
    text = register.where(is_dwelling(F.col("type_local"), s)).select(
        "line_no", "commune", "nombre_pieces_principales"
    )
    return kept.join(text, "line_no", "inner").select(
        "line_no",
        "annee",
        "departement",
        "code_commune",
        "commune",
        "date_mutation",
        "no_disposition",
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "prix_m2",
    )


def clean_sales(register: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per single-dwelling sale with its price per m2, for every vintage and department."""
    return clean_from_sales(sales_of(register, s), register, s)


REJECT_REASONS = (
    "not_sale",
    "bad_price",
    "bare_land",
    "repeated_unit",
    "not_single_dwelling",
    "outbuilding",
    "no_surface",
    "price_outlier",
)


def register_rejects(register: DataFrame, s: Settings = DEFAULT_SETTINGS, parsed: bool = False) -> DataFrame:
    """Every register row that is not a clean sale, with the first rule that excluded it.

    Rejects and clean sales partition the register's lines. Unit
    representatives learn their sale's status from the sale summary; every
    line then finds its status by ``line_no``.
    """
    parsed = register if parsed else parse_amounts(register)
    u = units(positive_sale_rows(parsed, s, parsed=True))
    sales = sale_summary(u, s)
    # Bare-land pseudo-units keep their status too (their lines are rejected
    # earlier as bare land), so both uses of the units are one computation.
    status = join_null_safe(
        u.select(*SALE_KEY, "rep_line"),
        sales.select(
            *SALE_KEY, "eligible", F.col("dwelling.line_no").alias("dwelling_line")
        ),
        SALE_KEY,
    ).select("rep_line", "eligible", "dwelling_line")
    lines = parsed.select(
        "line_no",
        "annee",
        F.col("code_departement").alias("departement"),
        "nature_mutation",
        "valeur_fonciere",
        "surface_reelle_bati",
        "type_local",
    )
    joined = lines.join(status, lines["line_no"] == status["rep_line"], "left")
    prix = price_per_m2("valeur_fonciere", "surface_reelle_bati")
    price = F.col("valeur_fonciere")
    reason = (
        F.when(F.coalesce(F.col("nature_mutation") != s.sale_kind, F.lit(True)), "not_sale")
        .when(price.isNull() | (price <= 0), "bad_price")
        .when(F.col("type_local").isNull(), "bare_land")
        .when(F.col("rep_line").isNull(), "repeated_unit")
        .when(~F.col("eligible"), "not_single_dwelling")
        .when(F.col("line_no") != F.col("dwelling_line"), "outbuilding")
        .when(F.coalesce(F.col("surface_reelle_bati") <= 0, F.lit(True)), "no_surface")
        .when(~price_in_bounds(prix, s), "price_outlier")
    )
    return (
        joined.withColumn("raison", reason)
        .where(F.col("raison").isNotNull())
        .select("line_no", "annee", "departement", "raison")
    )
