"""Join helpers used by several jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one copy of each key.

    Spark plans ``<=>`` keys as ordinary hash keys, so this is still a
    shuffled (or broadcast) equi-join, not a nested loop.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = l.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    side = "_r" if how in ("right", "right_outer") else "_l"
    other = [c for c in right.columns if c not in keys]
    return joined.select(
        *[f"{side}.{k}" for k in keys],
        *[f"_l.{c}" for c in left.columns if c not in keys],
        *[f"_r.{c}" for c in other],
    )
