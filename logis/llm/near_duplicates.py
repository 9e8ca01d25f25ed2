"""Near duplicates by 64-bit SimHash fingerprints, compared through pivot distances.

A text's fingerprint sums up the XXH64 values of its word shingles bit by
bit. Two fingerprints link when they differ in few bits. Comparing works in
three steps:

1. Equal fingerprints collapse to one. The 64 bits are cut into ``max_bits +
   2`` blocks; two fingerprints that differ in at most ``max_bits`` bits agree
   on at least two whole blocks, so grouping by every pair of blocks brings
   each link together at least once, without comparing all pairs.
2. Every fingerprint has a row of Hamming distances to fixed reference
   fingerprints (pivots). By the triangle inequality, a pair whose distances
   to any pivot differ by more than ``max_bits`` cannot link and is discarded.
3. Survivors are verified on their real bit distance.

Inside a group only the links of a spanning forest are returned, so a large
group of near copies gives as many links as members, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.components import connected_components
from logis.sources.store import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles hashed at a time, which bounds memory for texts of any length.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set when more than half of its shingles' hashes have it set.

    Only A-Z are lower-cased; words are split at ASCII white space. A text
    shorter than one shingle is hashed whole; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), last[at : at + _CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last), bitorder="little").tobytes(), "little")


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot, one row per fingerprint."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def spanning_links(
    prints: np.ndarray, table: np.ndarray, max_bits: int = MAX_BITS
) -> Iterator[tuple[int, np.ndarray]]:
    """Links (position, positions) that connect all fingerprints within ``max_bits`` of each other.

    Grows one component at a time: a member reached once leaves the rest, so
    the links form a forest that joins exactly what all pairs would join.
    """
    rest, reached = np.arange(len(prints)), []
    while len(rest) or reached:
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
            continue
        at = reached.pop()
        near = np.flatnonzero(np.abs(table[rest] - table[at]).max(axis=1, initial=0) <= max_bits)
        near = near[np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits]
        if len(near):
            found = rest[near]
            rest = np.delete(rest, near)
            reached.extend(found.tolist())
            yield at, found


def _block_keys(max_bits: int) -> F.Column:
    """One key per pair of blocks: the pair's number above the bits of both blocks."""
    n = max_bits + 2
    edges = [round(i * 64 / n) for i in range(n + 1)]
    blocks = [
        F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
        for lo, hi in zip(edges, edges[1:])
    ]
    width = [hi - lo for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, (i, j) in enumerate(combinations(range(n), 2)):
        both = F.shiftleft(blocks[i], width[j]).bitwiseOR(blocks[j])
        keys.append(both.bitwiseOR(F.lit(number << 48)))
    return F.array(*keys)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fp`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["id", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, fp long")


def _links(blocks: DataFrame, max_bits: int) -> DataFrame:
    """Links between the ids of fingerprints that share a key; rows arrive sorted by key."""

    def within(keys: np.ndarray, ids: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        table = distance_table(prints)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        a, b = [], []
        several = ends - starts > 1
        for lo, hi in zip(starts[several].tolist(), ends[several].tolist()):
            for at, found in spanning_links(prints[lo:hi], table[lo:hi], max_bits):
                a.append(np.full(len(found), ids[lo + at]))
                b.append(ids[lo + found])
        none = np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(a) if a else none), pa.array(np.concatenate(b) if b else none)],
            ["a", "b"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            # The last key may go on in the next batch, so its rows wait.
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield within(held[0][:whole], held[1][:whole], held[2][:whole].view(np.uint64))
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield within(held[0], held[1], held[2].view(np.uint64))

    return blocks.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every row's fingerprint and the smallest id reachable over links of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``. Ids are whole numbers. Null and empty texts have
    fingerprint zero and link like any other; a null id is never a component's
    name; other columns of the input are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fp").agg(F.min("id").cast("long").alias("first_id"))
    blocks = (
        distinct.where("first_id is not null")
        .select(F.explode(_block_keys(max_bits)).alias("key"), "first_id", "fp")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    roots = connected_components(_links(blocks, max_bits))
    named = distinct.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "first_id").alias("component_id")
    )
    return prints.join(named, "fp").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
