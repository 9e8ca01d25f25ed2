"""Benchmark items inside documents, also when their numbers, names or units were changed.

Words are reduced to a template: numbers (``1,250`` is one), names (words with
a capital) and units after a number (``12kg`` is a number and a unit) become
typed placeholders. Windows of template words are hashed, and the documents'
windows are joined with the benchmark's. Placeholders must be filled
consistently: where a value of the item stands for several values within one
aligned passage, windows that change it do not count. Two values of the item
may become the same one. Windows of the plain words match on their own,
whatever their case and however few of them are literal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.arrays import small_batches
from logis.llm.tokens import Tokens, mix, rolling_hashes, tokens
from logis.sources.store import materialize

WINDOW_WORDS = 5
# Share of an item's windows that a document must contain.
MIN_SHARE = 0.8
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec seconds min minutes h hours days weeks months years "
    "percent degrees c f k w kw kwh v a hz khz mhz ghz b kb mb gb tb usd eur gbp dollars euros pounds cents "
    "meters metres kilometers kilometres miles feet inches grams kilograms liters litres"
).split()

# Bits of the filter that drops document windows whose hash no benchmark window has.
_FILTER_BITS = 22
_BATCH_BYTES = 1 << 20
_NUMBER, _NAME, _UNIT, _PLAIN = (mix(np.array([n], np.uint64))[0] for n in (11, 12, 13, 14))
_CAPITAL = np.array([chr(code).isupper() for code in range(1 << 16)])
_UNIT_HASHES = np.sort(np.unique(tokens(pa.array([" ".join(UNITS)]), lower=True).hash))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _is_capital(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether capital letters, of any alphabet, stand at these places of UTF-8 text."""
    a, b, c = (np.append(data, np.zeros(2, np.uint8))[at + i].astype(np.int64) for i in range(3))
    two, three = (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63
    return _CAPITAL[np.select([a < 128, a < 224, a < 240], [a, two, three], 0)]


def _words(t: Tokens) -> tuple[np.ndarray, ...]:
    """Row, start and end of every word, and whether it is a number.

    A unit written onto its number is a word of its own, and figures joined by
    a comma or a point are one number.
    """
    row, start, end = t.row[t.is_word], t.start[t.is_word], t.end[t.is_word]
    others = np.append(np.flatnonzero((t.data < 48) | (t.data > 57)), len(t.data))
    cut = others[np.searchsorted(others, start)]
    glued = np.flatnonzero((cut > start) & (cut < end))
    glued = glued[_is_in(rolling_hashes(t, cut[glued], end[glued]), _UNIT_HASHES)]
    row, start, end = np.insert(row, glued, row[glued]), np.insert(start, glued + 1, cut[glued]), np.insert(end, glued, cut[glued])
    number = others[np.searchsorted(others, start)] >= end
    joined = number[1:] & number[:-1] & (row[1:] == row[:-1]) & (end[:-1] + 1 == start[1:])
    joined &= np.isin(t.data[np.minimum(end[:-1], len(t.data) - 1)], np.frombuffer(b",.", np.uint8))
    first, last = np.append(True, ~joined), np.append(~joined, True)
    return row[first], start[first], end[last], number[first]


def template_windows(texts: pa.Array, words: int) -> tuple[np.ndarray, ...]:
    """Every window of template words and of plain words.

    Returns row, position, hash, the words' own hashes where they fill a
    placeholder, and whether the position has a window of template words.

    A capital at the start of a sentence may or may not be a name, so windows
    with such a word have two templates. Symbols are left out of templates. A
    text with fewer words than a window is one window of its own, padded; more
    than half of a template window's words must be literal.
    """
    t = tokens(texts, lower=True)
    if not t.is_word.any():
        return tuple(np.empty(0, k) for k in (np.int64, np.int64, np.uint64)) + (np.empty((0, words), np.uint64), np.empty(0, bool))
    row, start, end, number = _words(t)
    value = rolling_hashes(t, start, end)
    same = np.append(False, row[1:] == row[:-1])
    stops = np.concatenate(([0], np.cumsum(np.isin(t.data, np.frombuffer(b".!?:\n", np.uint8)))))
    inside = np.append(False, stops[start[1:]] == stops[end[:-1]]) & same
    capital = _is_capital(t.data, start)
    unit = np.append(False, number[:-1]) & same & _is_in(value, _UNIT_HASHES)

    # Pad short texts so that each has at least one window.
    counts = np.bincount(row, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    windows = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    of = np.repeat(np.arange(len(texts)), windows)
    position = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = starts[of] + position

    def hashed(kind: int, shown: np.ndarray) -> np.ndarray:
        out = np.full(len(of), kind, np.uint64)
        for j in range(words):
            there = position + j < counts[of]
            out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(there, shown[np.minimum(at + j, len(row) - 1)], np.uint64(1))
        return mix(out)

    everywhere = np.arange(len(of))
    kinds = [(everywhere, hashed(_PLAIN, value), np.zeros((len(of), words), np.uint64))]
    templated = strict = None
    for name in (capital & inside, capital):
        hashes = hashed(0, np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value))
        fills = np.append(np.where(number | unit | name, value, np.uint64(0)), np.zeros(words, np.uint64))
        filled = np.append(0, np.cumsum(fills != 0))
        size = np.minimum(counts[of], words)
        kept = 2 * (filled[at + size] - filled[at]) < size
        if strict is None:
            templated, strict = kept, hashes
        else:
            kept &= hashes != strict
        kept = np.flatnonzero(kept)
        places = np.arange(words)
        slots = np.where(places < size[kept, None], fills[at[kept, None] + places], np.uint64(0))
        kinds.append((kept, hashes[kept], slots))
    window, hashes, slots = (np.concatenate(part) for part in zip(*kinds))
    return of[window], position[window], hashes, slots, templated[window]


def _windows(df: DataFrame, id_col: str, text_col: str, words: int, wanted: np.ndarray | None) -> DataFrame:
    """Columns ``id``, ``position``, ``hash``, ``slots`` and ``templated``; with a filter, only windows that pass it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            row, position, hashes, slots, templated = template_windows(batch.column(1), words)
            if wanted is not None:
                bit = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                hit = np.flatnonzero(wanted[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1))
                row, position, hashes, slots, templated = row[hit], position[hit], hashes[hit], slots[hit], templated[hit]
            offsets = pa.array(np.arange(len(row) + 1, dtype=np.int32) * words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(position), pa.array(hashes.view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(slots.ravel().view(np.int64))), pa.array(templated)],
                ["id", "position", "hash", "slots", "templated"],
            )

    id_type = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, position long, hash long, slots array<long>, templated boolean")


def _filter(windows: DataFrame) -> np.ndarray:
    """Bit set of the hashes' leading bits; at most 2**(_FILTER_BITS - 6) numbers reach the driver."""
    bit = F.shiftrightunsigned("hash", 64 - _FILTER_BITS)
    cells = windows.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - _FILTER_BITS}) & 63 as int))"))
    )
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for cell, bits in cells.collect():
        out[cell] = bits
    return out.view(np.uint64)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Documents that contain at least ``min_share`` of a benchmark item's windows.

    The share is that of all positions or of those with a window of template
    words, whichever is larger; either kind of window matches a position.

    Returns ``doc_id``, ``item_id``, ``share`` and ``changed`` (whether some
    part matches only with other values), one row per document and item. Rows
    without an id, and texts without words, match nothing; rows that repeat an
    id are looked at together.
    """
    items = materialize(_windows(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col, words, None))
    items = items.dropDuplicates(["id", "position", "hash"])
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(
        F.count_distinct("position").alias("windows"), F.count_distinct(F.expr("if(templated, position, null)")).alias("templates")
    )
    found = _windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, words, _filter(items))
    matches = found.select(F.col("id").alias("doc_id"), "hash", F.col("position").alias("at"), F.col("slots").alias("filled")).join(
        items.select(F.col("id").alias("item_id"), "hash", "position", "slots", "templated"), "hash"
    )
    passage = ["doc_id", "item_id", (F.col("at") - F.col("position")).alias("shift")]
    pairs = F.filter(F.arrays_zip("slots", "filled"), lambda p: p["slots"] != 0)
    matches = materialize(matches.select(*passage, "position", "templated", pairs.alias("pairs")))
    passage[2] = "shift"
    # Values of the item that stand for several values of the document; at most as many as the item has words.
    torn = (
        matches.select(*passage, F.explode("pairs").alias("p"))
        .groupBy(*passage, "p.slots")
        .agg((F.min("p.filled") != F.max("p.filled")).alias("torn"))
        .where("torn")
        .groupBy(*passage)
        .agg(F.collect_list("slots").alias("torn"))
    )
    changes = F.filter("pairs", lambda p: p["slots"] != p["filled"])
    return (
        matches.join(torn, passage, "left")
        .withColumn("changes", changes)
        .where(~F.exists("changes", lambda p: F.coalesce(F.array_contains("torn", p["slots"]), F.lit(False))))
        .groupBy("doc_id", "item_id", "position")
        .agg(F.max("templated").alias("templated"), F.min(F.size("changes") > 0).alias("changed"))
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("matched"), F.count_if("templated").alias("matched_templates"), F.max("changed").alias("changed"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", F.expr("greatest(matched / windows, try_divide(matched_templates, templates))").alias("share"), "changed")
        .where(F.col("share") >= min_share)
    )
