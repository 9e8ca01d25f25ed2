"""Delimited text files as published: header line first, every value text.

Files of one data set may differ in column order and in the columns they
hold, so each file's columns are bound by its own header line.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.sources.store import materialize

# Text that a pandas-style reader treats as missing by default, beside empty text.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def _values(line: Column, header: str, sep: str, headers: Mapping[str, str], missing_tokens: Sequence[str]) -> Column:
    """The wanted values of a line that is laid out as ``header`` says, as a struct."""
    names = next(csv.reader([header.removeprefix("﻿")], delimiter=sep))
    absent = [h for h in headers if h not in names]
    if absent:
        raise ValueError(f"a file lacks headers {absent}")
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = F.from_csv(line, fields, {"sep": sep, "quote": '"', "escape": '"'})

    def wanted(fields: Column) -> Column:
        values = {name: fields[f"c{names.index(h)}"] for h, name in headers.items()}
        return F.struct(*(F.when(~v.isin(list(missing_tokens)), v).alias(name) for name, v in values.items()))

    # The line is parsed once, whatever the number of wanted values.
    return F.get(F.transform(F.array(parsed), wanted), F.lit(0))


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    headers: Mapping[str, str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """The wanted columns of all files under ``path`` as text, with ``line_no``.

    ``headers`` maps each wanted header to its column name; a file without one
    of them is an error. A doubled quote inside a quoted field is one quote,
    and a backslash is an ordinary character. ``line_no`` ascends in order of
    file path and line. Later steps join lines by it, so the lines are numbered
    once and stored. The files are read in one pass, however many there are;
    only the different header lines reach the driver.
    """
    raw = spark.read.text(path).where(F.trim("value") != "").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Splits are not read in file order; a range-partitioned sort restores it without a single-task numbering.
    ordered = raw.orderBy("file", "block", "row")
    lines = materialize(ordered.select(F.monotonically_increasing_id().alias("line_no"), "file", "value"))
    first = lines.groupBy("file").agg(F.min(F.struct("line_no", "value")).alias("first"))
    layouts = sorted(r[0] for r in first.select("first.value").distinct().collect())
    if not layouts:
        raise ValueError(f"no header line in {path}")
    values = F.lit(None)
    for header in layouts:
        values = F.when(F.col("first.value") == header, _values(F.col("value"), header, sep, headers, missing_tokens)).otherwise(values)
    rows = lines.join(first, "file").where(F.col("line_no") > F.col("first.line_no"))
    return rows.select("line_no", values.alias("values")).select("line_no", "values.*")
