"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logis.config import DEFAULT_SETTINGS

# A plain decimal number once the decimal comma became a dot: optional sign,
# digits with an optional fraction (or a fraction alone), optional exponent,
# white space allowed around it.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# White space stripped around codes: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs included); null stays null.

    A character-set trim, not a regular expression: filters pushed down to
    the scan evaluate it for every raw line.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def empty_to_null(c: str | Column) -> Column:
    """An empty text becomes null, as a text-file reader would give it."""
    c = _col(c)
    return F.when(c != "", c)


def parse_decimal_comma(c: str | Column) -> Column:
    """Parse register text such as '312000,00' into a double.

    Every comma becomes a dot; the text is parsed only when it is a plain
    decimal number. Anything else ('inconnu', '1 000,5', 'NaN', 'inf', an
    empty text) gives null, and so does a number too large for a double.
    The comma swap is a character translation and the format check a single
    regular expression, since filters re-evaluate this expression per row.
    """
    dotted = F.translate(_col(c), ",", ".")
    value = dotted.try_cast("double")
    return F.when(dotted.rlike(PLAIN_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def normalize_department(c: str | Column) -> Column:
    """Department code without surrounding white space; never padded."""
    return strip_spaces(c)


def pad_left(c: str | Column, width: int) -> Column:
    """Left-pad with zeros up to ``width`` characters; longer text is kept whole."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def build_commune_code(department: str | Column, commune_number: str | Column) -> Column:
    """Five-character commune code from the register's department and commune number.

    The department is stripped and padded to two characters, the commune
    number stripped, cut before its first '.', and padded to three. An
    overseas department (three characters) contributes its first two
    characters only. Null when either part is null.
    """
    dep = pad_left(strip_spaces(department), 2)
    com = pad_left(F.substring_index(strip_spaces(commune_number), ".", 1), 3)
    # A three-character department keeps its first two characters, any other
    # keeps all of them.
    keep = F.when(F.length(dep) == 3, F.lit(2)).otherwise(F.length(dep))
    return F.concat(F.substring(dep, F.lit(1), keep), com)


def parent_commune(
    code: str | Column,
    prefixes: Iterable[tuple[str, str]] = DEFAULT_SETTINGS.parent_prefixes,
) -> Column:
    """Whole-city code of a city-district code, tested by prefix; other codes unchanged."""
    code = _col(code)
    out = None
    for prefix, parent in prefixes:
        cond = code.startswith(prefix)
        out = F.when(cond, F.lit(parent)) if out is None else out.when(cond, F.lit(parent))
    return code if out is None else out.otherwise(code)


def pad_income_code(c: str | Column) -> Column:
    """Indicator code left-padded with zeros to five characters, never trimmed."""
    return pad_left(c, 5)


def price_per_m2(price: str | Column, surface: str | Column) -> Column:
    """Whole-transaction price over built surface; null for a null or zero surface."""
    return F.try_divide(_col(price), _col(surface))


def affordable_surface(income: str | Column, median_price: str | Column) -> Column:
    """Floor area that one year of median income buys at the median price per m2."""
    return F.try_divide(_col(income), _col(median_price))


def parse_date(c: str | Column) -> Column:
    """A real date written ``dd/MM/yyyy``; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(c, F.lit("dd/MM/yyyy")).cast("date"))
