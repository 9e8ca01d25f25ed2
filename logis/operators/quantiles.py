"""Exact per-group quantiles by the leading digits of the values.

A median over a hash aggregate keeps every distinct value of a group in one
task's memory, and sorting moves every value. Here the values are only
counted, per group and bin; a bin holds the values that share their leading
digits on a logarithmic scale. The counts tell which bin holds a wanted
position, and only the values of that bin are looked at. A bin with more than
``LIST`` values is cut into finer ones first, so a group of any size never
lands in one task.

Quantile ``p`` of ``n`` sorted values ``s(0..n-1)`` is taken at position
``p * (n - 1)`` with linear interpolation between neighbours, which for
``p = 0.5`` is the middle value or the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logis.operators.joins import join_null_safe
from logis.sources.store import materialize

# Bins for values that differ by a factor of e, and finer bins that a crowded one is cut into.
BINS = 64
FINER = 1024
# Values of one bin that a task may hold at once.
LIST = 10_000


def _positions(probs: Mapping[str, float | Column], n: Column) -> dict[str, Column]:
    # Rounding keeps a share such as 5/7 of 7 steps at the whole position 5.
    return {name: F.round(p * (n - 1), 6) if isinstance(p, Column) else F.lit(float(p)) * (n - 1) for name, p in probs.items()}


def _counted(values: DataFrame, keys: Sequence[str], *carried: str) -> DataFrame:
    """Number, smallest and largest value of every bin, and how many values of its group are before it."""
    bins = values.groupBy(*keys, *carried, "_bin").agg(
        F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    before = Window.partitionBy(*keys, *carried).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    return bins.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _holding(bins: DataFrame, wanted: Column) -> DataFrame:
    """The bins that hold some of the ``wanted`` positions, counted from the start of each bin's group."""
    end = F.col("_before") + F.col("_n")
    return bins.withColumn("_wanted", F.filter(wanted, lambda p: (p >= F.col("_before")) & (p < end))).where(F.size("_wanted") > 0)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float | Column],
    count_name: str = "n",
    stored: bool = False,
) -> DataFrame:
    """Per group of ``keys``: the count of non-null ``value`` and one column per quantile.

    A quantile is a number between 0 and 1, the same for all groups, or an
    expression over ``keys``.

    The values are read two or more times; ``stored`` says that ``df`` is cheap
    to read again, otherwise they are stored first.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not stored:
        values = materialize(values)
    # Rounded logarithms never fall as values rise, so the bins are in order.
    values = values.withColumn("_digits", F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * BINS))
    bins = _counted(values.withColumn("_bin", F.col("_digits")), keys)
    bins = bins.withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
    places = [f(p).cast("long") for p in _positions(probs, F.col("_total")).values() for f in (F.floor, F.ceil)]
    columns = [*keys, "_digits", "_total", "_before", "_n", "_lo", "_hi", "_wanted"]
    found = materialize(_holding(bins, F.array_distinct(F.array(*places))).withColumnRenamed("_bin", "_digits").select(*columns))
    crowded = (F.col("_n") > LIST) & (F.col("_lo") < F.col("_hi"))
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    while not found.where(crowded).isEmpty():
        cut = found.where(crowded).select(*keys, "_digits", "_total", "_wanted", "_lo", "_hi", F.col("_before").alias("_start"))
        share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        finer = join_null_safe(values, cut, [*keys, "_digits"]).where(inside).withColumn("_bin", F.floor(share * FINER))
        finer = _counted(finer.drop("_lo", "_hi"), keys, "_digits", "_total", "_start", "_wanted")
        finer = _holding(finer.withColumn("_before", F.col("_before") + F.col("_start")), F.col("_wanted"))
        found = materialize(found.where(~crowded).unionByName(finer.select(*columns)))
    # A bin of equal values needs no second look.
    alike = found.where("_lo = _hi").select(*keys, "_total", "_before", "_wanted", F.array("_lo").alias("_list"))
    listed = (
        join_null_safe(values, found.where("_lo < _hi"), [*keys, "_digits"])
        .where(inside)
        .groupBy(*keys, "_total", "_before", "_wanted")
        .agg(F.sort_array(F.collect_list("_v")).alias("_list"))
    )
    at = lambda p: F.struct(p.alias("at"), F.get("_list", F.least(p - F.col("_before"), F.size("_list") - 1).cast("int")).alias("v"))
    picked = alike.unionByName(listed).select(*keys, "_total", F.transform("_wanted", at).alias("_picked"))
    groups = picked.groupBy(*keys).agg(
        F.first("_total").alias(count_name), F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("_picked")))).alias("_at")
    )
    out = [*keys, F.col(count_name).cast("bigint").alias(count_name)]
    for name, position in _positions(probs, F.col(count_name)).items():
        low, high = (F.try_element_at("_at", f(position).cast("long")) for f in (F.floor, F.ceil))
        part = position - F.floor(position)
        out.append(F.when(part == 0, low).otherwise((F.lit(1.0) - part) * low + part * high).alias(name))
    return groups.select(*out)
