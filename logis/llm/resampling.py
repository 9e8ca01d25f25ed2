"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed tokens and token pairs: one over a sample
of documents labelled good (the target), one over all documents (the raw
text). A document's importance is the logarithm of the ratio of both
likelihoods. Adding Gumbel noise and keeping the ``k`` largest sums draws
``k`` documents without replacement in proportion to their importance. A
temperature above 1 evens the weights out, so that chance decides about more
documents.

A few words make a document toxic, however good the rest of it is, so a sum
over all words hides them. Toxicity has a model of its own, which counts
documents instead of occurrences, and a document's toxicity is that of its
most telling token or pair. Toxic documents do not take part in the draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.arrays import small_batches
from logis.llm.tokens import mix, tokens
from logis.sources.store import materialize

# Hash buckets of the models: what reaches the driver is one count per bucket.
BUCKETS = 1 << 14
# Buckets of the toxicity model: so many that telling words seldom share theirs with common ones.
TOXIC_BUCKETS = 1 << 20
# Labelled documents used to fit the target and to choose ``k``, half for each.
SAMPLE_ROWS = 40_000
# Counts added to observed and expected numbers, so that rare buckets say little.
PRIOR = 5.0
TOXIC_PRIOR = 1.0
_BATCH_BYTES = 1 << 21
# Bits of a score settled in each pass of the selection.
_DIGIT = 16


def _features(texts: pa.Array, buckets: int = BUCKETS, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every token and every pair of neighbouring tokens."""
    t = tokens(texts, lower=lower)
    pair = t.row[1:] == t.row[:-1]
    pairs = mix(t.hash[:-1] * np.uint64(3) + t.hash[1:])[pair]
    shift = np.uint64(64 - buckets.bit_length() + 1)
    return (np.concatenate((t.hash, pairs)) >> shift).astype(np.int64), np.concatenate((t.row, t.row[1:][pair]))


def fit_ratio(docs: DataFrame, text_col: str, is_target: str) -> np.ndarray:
    """Logarithm of target over raw probability for each bucket; all rows count as raw text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            bucket, row = _features(batch.column(0))
            raw += np.bincount(bucket, minlength=BUCKETS)
            chosen = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            target += np.bincount(bucket[chosen[row]], minlength=BUCKETS)
        columns = [pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "raw", "target"])

    texts = docs.select(F.col(text_col).alias("text"), F.col(is_target).alias("chosen"))
    counts = texts.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, raw_count, target_count in counts.collect():  # BUCKETS rows
        raw[bucket], target[bucket] = raw_count, target_count
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR))


def fit_toxicity(docs: DataFrame, text_col: str, is_toxic: str) -> np.ndarray:
    """For each bucket the logarithm of toxic over expected documents that have it, 0 where not above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the documents themselves.
        every, toxic = np.zeros(TOXIC_BUCKETS + 1, np.int64), np.zeros(TOXIC_BUCKETS + 1, np.int64)
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            bucket, row = _features(batch.column(0), TOXIC_BUCKETS, lower=True)
            row, bucket = np.divmod(np.unique(row * TOXIC_BUCKETS + bucket), TOXIC_BUCKETS)
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            every += np.bincount(bucket, minlength=TOXIC_BUCKETS + 1)
            toxic += np.bincount(bucket[chosen[row]], minlength=TOXIC_BUCKETS + 1)
            every[-1] += len(batch)
            toxic[-1] += chosen.sum()
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (seen, every[seen], toxic[seen])], ["bucket", "every", "toxic"])

    texts = docs.select(F.col(text_col).alias("text"), F.col(is_toxic).alias("chosen"))
    counts = texts.mapInArrow(run, "bucket long, every long, toxic long").groupBy("bucket")
    counts = counts.agg(F.sum("every").alias("every"), F.sum("toxic").alias("toxic")).where("toxic > 0").toArrow()
    bucket, every, toxic = (counts.column(i).to_numpy() for i in range(3))  # TOXIC_BUCKETS + 1 rows at most
    ratio = np.zeros(TOXIC_BUCKETS + 1, np.float32)
    share = (toxic / every)[bucket == TOXIC_BUCKETS].sum()
    ratio[bucket] = np.maximum(np.log((toxic + TOXIC_PRIOR) / (every * share + TOXIC_PRIOR)), 0)
    return ratio[:-1]


def gumbel_score(log_ratio: F.Column, temperature: float, *key: F.Column) -> F.Column:
    """``log_ratio / temperature`` with Gumbel noise that is always the same for the same key.

    The row with the largest of several scores is each of them with a
    probability in proportion to ``exp(log_ratio / temperature)``.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return log_ratio / temperature - F.log(-F.log(uniform))


def importance(docs: DataFrame, ratio: np.ndarray, toxic_ratio: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id``, ``log_ratio`` and ``toxicity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            bucket, row = _features(batch.column(1))
            sums = np.bincount(row, ratio[bucket], len(batch)).astype(float)
            bucket, row = _features(batch.column(1), TOXIC_BUCKETS, lower=True)
            toxicity = np.zeros(len(batch))
            np.maximum.at(toxicity, row, toxic_ratio[bucket])
            columns = [batch.column(0), pa.array(sums), pa.array(toxicity)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "log_ratio", "toxicity"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, log_ratio double, toxicity double")


def gumbel_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Add ``kept``: whether a row has one of the ``k`` largest scores; rows that tie with the last one stay too.

    The smallest kept score is found digit by digit from counts, so no task or
    driver sorts the rows.
    """
    # An order-preserving whole number per score: shifting and rounding keeps nine decimal places.
    rank = F.round((F.greatest(F.lit(-4e8), F.least(F.lit(4e8), "score")) + F.lit(4e8)) * F.lit(1e9)).cast("long")
    ranked = scored.withColumn("_rank", rank)
    least, open_rows, left = 0, ranked, k
    for shift in range(64 - _DIGIT, -1, -_DIGIT):
        digit = F.shiftrightunsigned("_rank", shift).bitwiseAND(F.lit((1 << _DIGIT) - 1))
        counts = sorted(open_rows.groupBy(digit.alias("digit")).count().collect(), reverse=True)
        for value, count in counts:
            if left <= count:
                break
            left -= count
        else:
            least = 0
            break
        least |= value << shift
        open_rows = ranked.where(F.shiftrightunsigned("_rank", shift) == F.lit(least >> shift))
    return ranked.withColumn("kept", F.lit(k > 0) & (F.col("_rank") >= F.lit(least))).drop("_rank")


def best_cut(scores: list[float], good: list[bool]) -> float:
    """Cut between both classes with the fewest errors, weighing both alike; the lowest where several are equal."""
    order = np.argsort(scores)
    values, is_good = np.array(scores)[order], np.array(good, bool)[order]
    if is_good.all() or not is_good.any():
        return -np.inf
    lost = np.concatenate(([0], np.cumsum(is_good))) / is_good.sum()
    passed = 1 - np.concatenate(([0], np.cumsum(~is_good))) / (~is_good).sum()
    # No cut parts equal scores.
    places = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    at = places[np.argmin((lost + passed)[places])]
    below = values[at - 1] if at else values[0] - 1
    above = values[at] if at < len(values) else values[-1] + 1
    return float((below + above) / 2)


def select_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int | None = None,
    temperature: float = 1.0,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Each document's importance and toxicity, and whether the draw keeps it.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good and not toxic
    documents are the target. At most ``sample_rows`` labelled rows are used,
    chosen by a hash of the id. ``seed`` changes the draw; rows that repeat an
    id have the same luck. Documents above the cut that best separates
    held-out toxic from other documents are never kept. Without ``k``, it is
    the number of remaining documents whose score reaches the cut that best
    separates held-out good from bad ones. Where labels of both kinds are
    missing, that cut removes nothing. Returns ``doc_id``, ``log_ratio``,
    ``toxicity``, ``score`` and ``kept``; null texts count as empty.
    """
    sample = F.broadcast(  # sample_rows small rows at most
        labels.where("doc_id is not null and (quality is not null or toxic is not null)")
        .select(
            F.col("doc_id").alias("_id"),
            (F.col("quality") > 0).alias("_good"),
            (F.col("toxic") > 0).alias("_toxic"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("_fit"),
        )
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64(F.lit(1), "_id"), "_id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_labelled = F.col("doc_id") == F.col("_id")
    target = F.expr("_fit and _good and not coalesce(_toxic, false)")
    ratio = fit_ratio(texts.join(sample, is_labelled, "left").withColumn("_target", target), "text", "_target")
    toxic_ratio = fit_toxicity(texts.join(sample.where("_fit and _toxic is not null"), is_labelled), "text", "_toxic")
    scored = importance(texts, ratio, toxic_ratio, "doc_id", "text")
    scored = materialize(scored.withColumn("score", gumbel_score(F.col("log_ratio"), temperature, F.lit(seed), F.col("doc_id"))))
    held_out = scored.join(sample.where("not _fit"), is_labelled).dropDuplicates(["_id"])
    rows = held_out.select("score", "toxicity", "_good", "_toxic").collect()  # sample_rows at most
    judged = [(-r.toxicity, not r._toxic) for r in rows if r._toxic is not None]
    is_clean = F.col("toxicity") <= -best_cut(*zip(*judged)) if judged else F.lit(True)
    clean = scored.where(is_clean)
    if k is None:
        judged = [(r.score, r._good) for r in rows if r._good is not None and not (r._good and r._toxic)]
        k = clean.where(F.col("score") >= best_cut(*zip(*judged))).count() if judged else clean.count()
    return gumbel_top_k(clean, k).unionByName(scored.where(~is_clean).withColumn("kept", F.lit(False)))
