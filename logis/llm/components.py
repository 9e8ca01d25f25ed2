"""Connected components of a large link table, by alternating star rewiring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.sources.store import materialize


_LINKS_AT_ONCE = 100_000


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with the smallest node among ``node`` and all its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour.

    A link may come out several times, but there are never more rows than links came in.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (
        _with_least(both)
        .where("other > node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    hung = _with_least(links)
    return (
        hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .unionByName(hung.select("node", F.col("least").alias("other")))
        .where("node <> other")
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node (``root``) of every ``node`` that some link names.

    Links with a null end or between a node and itself are ignored. The number
    of links never grows; a node with very many neighbours is only ever reduced
    to a minimum and joined back, so no task holds its whole neighbourhood.
    Every round is written to the shared checkpoint folder.
    """
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    links, before = materialize(links), None
    while True:
        # Counts and sums of the links identify a fixed point: rewiring only ever lowers them.
        now = links.agg(
            F.count("*"), F.sum(F.col("node").cast("decimal(38,0)")), F.sum(F.col("other").cast("decimal(38,0)"))
        ).first()
        if now == before or now[0] == 0:
            break
        before = now
        # Few links in many partitions would cost each shuffle a file per partition.
        links = links.coalesce(now[0] // _LINKS_AT_ONCE + 1)
        links = materialize(_small_star(_large_star(links)))
    return links.select("node", F.col("other").alias("root")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    )
