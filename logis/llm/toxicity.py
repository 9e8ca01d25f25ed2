"""Toxicity of whole texts by a recurrent network over all their overlapping windows.

Every word enters the network as a few numbers: how strongly the word itself,
and the character sequences in it, go with toxic labels. The network reads
windows of ``WINDOW`` words, each half overlapping the next, in both
directions and pools them by attention. A text is as toxic as its most toxic
window.

The counts behind the word features and the network are fitted on a bounded
sample of the labelled texts (``SAMPLE_ROWS``, none longer than
``SAMPLE_CHARS``). While fitting, a text's own label is taken out of the
counts that describe its words, so the network learns how far to trust them.
Scoring reads every window of every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm import recurrent
from logis.llm.arrays import small_batches
from logis.llm.tokens import Tokens, rolling_hashes, tokens

SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 50_000
WINDOW = 32
HIDDEN = 8
# Lengths in bytes of the character sequences looked at within words.
CHAR_GRAMS = (4, 6)
BUCKET_BITS = 20
N_FEATURES = 2 + 2 * len(CHAR_GRAMS)
# Windows scored at once, and bytes of text read at once; both bound memory only.
_WINDOWS_AT_ONCE = 8192
_BYTES_AT_ONCE = 1 << 20


def _buckets(words: Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, then character sequences of each length: buckets, and the word that each belongs to."""
    shift = np.uint64(64 - BUCKET_BITS)
    out = [((words.hash >> shift).astype(np.int64), np.arange(len(words.hash)))]
    for n in CHAR_GRAMS:
        count = np.maximum(words.end - words.start - n + 1, 0)
        word = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + words.start[word]
        out.append(((rolling_hashes(words, start, start + n) >> shift).astype(np.int64), word))
    return out


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far counts of toxic and clean texts speak for toxicity (above 0) or against it."""
    toxic, clean = np.maximum(toxic, 0).astype(np.float32), np.maximum(clean, 0).astype(np.float32)
    n = np.maximum(toxic + clean, 1e-9)
    ratio = lambda k, p: k * np.log(np.maximum(k / n, 1e-9) / p)
    surprise = 2 * (ratio(toxic, share) + ratio(clean, 1 - share))
    return np.sign(toxic - share * n) * np.log1p(np.maximum(surprise, 0))


def _features(words: Tokens, value: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One row of numbers per word; ``value`` gives the evidence of (kind, buckets, words they belong to)."""
    out = np.zeros((len(words.hash), N_FEATURES), np.float32)
    out[:, -1] = 1
    for kind, (bucket, word) in enumerate(_buckets(words)):
        found = value(kind, bucket, word)
        if kind == 0:
            out[:, 0] = found
        elif len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first], 2 * kind - 1] = np.maximum.reduceat(found, first)
            out[word[first], 2 * kind] = np.add.reduceat(found, first) / np.diff(first, append=len(word))
    return out


@dataclass
class Model:
    """Evidence by kind and bucket, the share of toxic labels, and the network.

    Without labelled texts of both kinds there is no network and every text
    scores that share.
    """

    share: float
    evidence: np.ndarray | None = None
    network: dict[str, np.ndarray] | None = None


def _windows(row: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all windows; every text has at least one, which may be empty."""
    step = WINDOW // 2
    size = np.bincount(row, minlength=n_texts)
    count = np.maximum(-(-(size - step) // step), 1)
    text = np.repeat(np.arange(n_texts), count)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
    return text, (np.cumsum(size) - size)[text] + begin, np.clip(size[text] - begin, 0, WINDOW)


def _layout(features: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (step, window, feature) with their mask."""
    step = np.arange(min(WINDOW, max(int(length.max(initial=0)), 1)))[:, None]
    mask = step < length
    at = np.where(mask, start + step, 0)
    inputs = features[at] if len(features) else np.zeros((*at.shape, N_FEATURES), np.float32)
    return inputs * mask[:, :, None], mask.astype(np.float32)


def _window_logits(network: dict[str, np.ndarray], features: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    # Neighbouring windows have different lengths; taken in order of length, short ones need few steps.
    order = np.argsort(length, kind="stable")
    out = np.empty(len(start), np.float32)
    for i in range(0, len(order), _WINDOWS_AT_ONCE):
        part = order[i : i + _WINDOWS_AT_ONCE]
        out[part] = recurrent.logits(network, *_layout(features, start[part], length[part]))
    return out


def _words(texts: pa.Array) -> Tokens:
    return tokens(pc.utf8_lower(texts), lower=True).words()


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 5, seed: int = 0) -> Model:
    """Count features by label, then train the network on each text's most toxic window.

    Which window that is, is decided anew in every round; the first round takes
    the one with the strongest word.
    """
    labels = labels.astype(np.float32)
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return Model(share)
    length = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(length) // _BYTES_AT_ONCE, prepend=-1)).tolist()
    parts = list(zip(cuts, [*cuts[1:], len(texts)]))
    toxic, clean = np.zeros((2, 1 + len(CHAR_GRAMS), 1 << BUCKET_BITS), np.float32)
    for a, b in parts:
        words = _words(texts.slice(a, b - a))
        for kind, (bucket, word) in enumerate(_buckets(words)):
            seen = np.unique((words.row[word] << BUCKET_BITS) | bucket)
            label, seen = labels[a + (seen >> BUCKET_BITS)], seen & ((1 << BUCKET_BITS) - 1)
            toxic[kind] += np.bincount(seen[label == 1], minlength=1 << BUCKET_BITS)
            clean[kind] += np.bincount(seen[label == 0], minlength=1 << BUCKET_BITS)
    features, windows, before = [], [], 0
    for a, b in parts:
        words = _words(texts.slice(a, b - a))

        def without_own(kind: int, bucket: np.ndarray, word: np.ndarray) -> np.ndarray:
            own = labels[a + words.row[word]]
            return evidence(toxic[kind][bucket] - own, clean[kind][bucket] - (1 - own), share)

        features.append(_features(words, without_own))
        text, start, size = _windows(words.row, b - a)
        windows.append((text + a, start + before, size))
        before += len(words.hash)
    model = Model(share, evidence(toxic, clean, share), recurrent.new_parameters(N_FEATURES, HIDDEN, seed))
    features, (text, start, size) = np.concatenate(features), map(np.concatenate, zip(*windows))
    first = np.flatnonzero(np.diff(text, prepend=-1))
    strongest = np.append(features[:, : N_FEATURES - 1].max(1), np.float32(-99))
    ends = np.stack((start, start + size), 1).ravel()
    logit = np.where(size > 0, np.maximum.reduceat(strongest, ends)[::2], -99)
    adam, rng = recurrent.Adam(model.network), np.random.default_rng(seed)
    for number in range(rounds):
        best = np.lexsort((-logit, text))[first]
        for _ in range(4 if len(labels) > 2000 else 16):
            for batch in np.array_split(rng.permutation(best), -(-len(best) // 128)):
                inputs = _layout(features, start[batch], size[batch])
                adam.step(recurrent.loss_and_gradients(model.network, *inputs, labels[text[batch]])[1])
        adam.rate *= 0.7
        if number + 1 < rounds:
            logit = _window_logits(model.network, features, start, size)
    return model


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic, from its most toxic window."""
    if model.network is None:
        return np.full(len(texts), model.share)
    words = _words(texts)
    text, start, size = _windows(words.row, len(texts))
    features = _features(words, lambda kind, bucket, word: model.evidence[kind][bucket])
    logit = _window_logits(model.network, features, start, size)
    most = np.maximum.reduceat(logit, np.flatnonzero(np.diff(text, prepend=-1))) if len(text) else logit
    return 1 / (1 + np.exp(-most.astype(float)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    return texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, toxicity ``score`` (0 to 1) and ``predicted`` label.

    ``labels`` (``doc_id``, ``toxic``) must hold only what may be learned from.
    Null and empty texts score as texts without words; repeated rows each get a
    row; other columns are ignored.
    """
    sample = labelled_sample(docs, labels).orderBy("doc_id").toArrow()
    model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BYTES_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(shared.value, batch.column(1)))], ["doc_id", "score"])

    scores = docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")
    return scores.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
