"""Merkle manifest of a dataset: which documents it holds, and a proof for each.

Every document is hashed to a leaf. Within a group (a language), ``FAN_OUT``
consecutive nodes are hashed to their parent until one is left; the roots of
all groups form one more such tree. The proof of a document are the siblings
on its way up: whoever knows the root can check a document with them alone.

Nodes are numbered and cut into aligned blocks of ``BLOCK`` nodes. A block
keeps each of its levels as one string of digests, so parents are hashes of
fixed-width substrings and siblings are the substrings beside a node. The
roots of the blocks are the nodes of the next round, which has ``BLOCK`` times
fewer of them. No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.sources.store import materialize

FAN_OUT = 8
BLOCK_LEVELS = 2
BLOCK = FAN_OUT**BLOCK_LEVELS
_WIDTH = 64
_PATH = "array<struct<left string, right string>>"


def record_digest(columns: Sequence[F.Column]) -> F.Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; null as ``-``."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(digest: F.Column, siblings: F.Column) -> F.Column:
    """The root that follows from a digest and its siblings."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each ``key`` by ``order`` from 0 (``at``), and count them (``n``)."""
    nodes = nodes.repartitionByRange("key", "order", "digest").sortWithinPartitions("key", "order", "digest")
    # The numbers of partitions and rows must not change between the two readings below.
    nodes = materialize(nodes.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    runs = nodes.groupBy("key", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("key")
    before = F.sum("size").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "key", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(group).alias("n")
    )
    return nodes.join(runs, ["key", "part"]).select("key", "n", (F.col("row") + F.col("shift")).alias("at"), "digest", "item")


def _parents(level: F.Column) -> F.Column:
    run = FAN_OUT * _WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(level.substr(i * run + 1, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of numbered nodes: their ``items`` in order, and their levels as strings."""
    node = F.struct("at", "digest", "item")
    blocks = nodes.groupBy("key", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    blocks = blocks.select(
        "key", "n", "block", F.col("nodes.item").alias("items"), F.array_join("nodes.digest", "").alias("level_0")
    )
    for k in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("n") > FAN_OUT**k, _parents(F.col(f"level_{k}"))))
    levels = F.array_compact(F.array(*(f"level_{k}" for k in range(BLOCK_LEVELS + 1))))
    return materialize(blocks.select("key", "n", "block", "items", levels.alias("levels")))


def _siblings(at: F.Column) -> F.Column:
    """The digests left and right of the node ``at`` in its block and of those above it, level by level."""
    found = []
    for k in range(BLOCK_LEVELS):
        place = F.floor(at / FAN_OUT**k).cast("int")
        within, level = place % FAN_OUT, F.get("levels", F.lit(k))
        left = level.substr((place - within) * _WIDTH + 1, within * _WIDTH)
        right = level.substr((place + 1) * _WIDTH + 1, (FAN_OUT - 1 - within) * _WIDTH)
        found.append(F.when(F.col("n") > FAN_OUT**k, F.struct(left.alias("left"), right.alias("right"))))
    return F.array_compact(F.array(*found))


def _unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node with its ``key``, number (``at``), ``item``, ``digest``, ``root`` and all siblings above it.

    ``above`` has the siblings and the root of each block.
    """
    node = lambda item, i: F.struct(
        (F.col("block") * BLOCK + i).alias("at"),
        item.alias("item"),
        F.get("levels", F.lit(0)).substr(i * _WIDTH + 1, F.lit(_WIDTH)).alias("digest"),
        F.concat(_siblings(i), F.col("above")).alias("siblings"),
    )
    return blocks.join(above, ["key", "block"]).select("key", "root", F.explode(F.transform("items", node)).alias("node")).select("key", "root", "node.*")


def hash_tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One tree per ``key`` over nodes with ``order``, ``digest`` and any ``item``.

    Returns the nodes with ``root`` and ``siblings``, and the root of every key.
    Nodes of equal order are taken by digest. ``key`` must not be null.
    """
    rounds = [_blocks(_numbered(nodes))]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
        roots = rounds[-1].select(
            "key",
            F.ceil(F.col("n") / BLOCK).alias("n"),
            F.col("block").alias("at"),
            F.element_at("levels", -1).alias("digest"),
            F.lit(None).cast("string").alias("item"),
        )
        rounds.append(_blocks(roots))
    roots = rounds[-1].select("key", "block", F.element_at("levels", -1).alias("root"))
    above = roots.withColumn("above", F.array().cast(_PATH))
    for blocks in reversed(rounds[1:]):
        above = _unfold(blocks, above).select("key", F.col("at").alias("block"), "root", F.col("siblings").alias("above"))
    return _unfold(rounds[0], above), roots.select("key", "root")


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", received_col: str | None = None
) -> DataFrame:
    """Every document's ``leaf``, ``subroot`` of its group, ``root`` of the dataset and ``siblings``.

    ``columns`` are hashed in this order and must include ``text``. With
    ``received_col``, the text as it was received later, ``received_leaf`` is the
    leaf that a receiver computes. Groups are ordered by name, a null group
    first; documents by id, a null id first, and repeated ids by leaf. Repeated
    rows are leaves of their own; an empty table gives an empty manifest.
    """
    leaf = record_digest([F.col(c) for c in columns])
    received = F.lit(None).cast("string")
    if received_col:
        changed = record_digest([F.col(received_col if c == "text" else c) for c in columns])
        received = F.when(~F.col(received_col).eqNullSafe(F.col("text")), changed)
    # An empty key sorts before all names, which get a prefix.
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    leaves = materialize(docs.select(key.alias("key"), F.col(id_col).alias("order"), leaf.alias("digest"), received.alias("item")))
    # An item is what a node carries along: here the id and the received leaf.
    leaves = leaves.withColumn("item", F.struct(F.col("order").alias("doc_id"), F.col("item").alias("received")))
    nodes, subroots = hash_tree(leaves)
    groups, _ = hash_tree(
        subroots.select(F.lit("").alias("key"), F.col("key").alias("order"), F.col("root").alias("digest"), F.col("key").alias("item"))
    )
    groups = groups.select(F.col("item").alias("key"), F.col("root").alias("top"), F.col("siblings").alias("beside"))
    return nodes.join(groups, "key").select(
        F.col("item.doc_id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.coalesce("item.received", "digest").alias("received_leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("siblings", "beside").alias("siblings"),
    )


def verify(manifest: DataFrame) -> DataFrame:
    """Whether each received document leads to the root, with a digest of its proof."""
    parts = F.flatten(F.transform("siblings", lambda s: F.array(s["left"], s["right"])))
    checked = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(parts, ""), 256).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("siblings")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
