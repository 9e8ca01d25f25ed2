"""Exact duplicates by a merge tree over sorted runs of text digests.

Two texts are equal when they are identical after deleting every white-space
character of ``[\\x20\\x09-\\x0D]``; a null text counts as empty. Each input
partition sorts its digests into one run with one entry per text. The runs
then merge in rounds, ``FAN_IN`` neighbouring runs at a time, until one run is
left; every round keeps, per text, the best document seen so far and the
number of rows. A text held by a third of all rows therefore reaches any task
as at most one entry per merged run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.sources.store import materialize

# Runs merged into one in a round: four binomial rounds of pairwise merges at once.
FAN_IN = 16
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: F.Column) -> F.Column:
    """The text without spaces, tabs, line ends, vertical tabs and form feeds; null gives ''."""
    out = F.coalesce(text, F.lit(""))
    for char in _WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the SHA-256 and a second hash of its bare text, and its length in code points."""
    bare = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"),
        without_white_space(F.col(text_col)).alias("bare"),
    )
    return bare.select(
        "doc_id",
        "n_chars",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.xxhash64("bare").alias("check"),
    )


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per text: the document that stays (``keep``) and the number of rows (``group_size``).

    The longest original text stays, of equally long ones that with the
    smallest id; a null id loses to any other. Entries merge only when both
    hashes agree, which verifies each merge beyond the digest itself.
    """
    runs = digests.rdd.getNumPartitions()
    order = F.struct(
        (-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"
    )
    level = digests.select(
        F.floor(F.spark_partition_id() / fan_in).alias("run"),
        "digest",
        "check",
        order.alias("keep"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while True:
        level = level.groupBy("run", "digest", "check").agg(
            F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")
        )
        runs = -(-runs // fan_in)
        if runs <= 1:
            return level.select("digest", "check", F.col("keep.doc_id").alias("keep_id"), "group_size")
        level = level.withColumn("run", F.floor(F.col("run") / fan_in))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the document that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256`` (of the text without white space). Rows that
    repeat an id and a text share one decision; an empty table gives an empty
    result; other columns of the input are ignored.
    """
    digests = materialize(text_digests(docs, id_col, text_col))
    texts = merge_runs(digests)
    return digests.join(texts, ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
