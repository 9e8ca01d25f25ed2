"""Fuzzy duplicate lines by MinHash.

1. Equal lines collapse to one, identified by two hashes.
2. A line's signature are the smallest values of its character shingles under
   ``3 * TREES`` hash functions. In each of ``TREES`` orders, lines are sorted by
   three of these values and then by others. Lines that agree in the three
   share a band, and the more alike they are, the closer they stand in it.
3. Each line is compared with the ``NEIGHBOURS`` lines after it in its band, so
   the pairs follow the number of lines however large a band is. The orders are
   range-partitioned: a band of any size is spread over tasks.
4. Each pair is verified by the exact Jaccard similarity of all shingles, and
   similar lines form groups.
5. Lines of larger bands did not meet all others there. Every pair of them that
   can be similar and is not in one group yet is found by its rarest shingles,
   and verified too.
6. Of every connected group of lines, the first in order of document stays.

Signatures and shingle sets are computed by numpy and Python on Arrow batches;
everything else are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.arrays import small_batches
from logis.llm.components import connected_components
from logis.llm.tokens import mix
from logis.sources.store import materialize, stored_once

SHINGLE_CHARS = 10
TREES = 9
NEIGHBOURS = 4
MIN_SIMILARITY = 0.8
_BYTES_AT_ONCE = 1 << 20
_CHARS_KEPT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_FUNCTIONS = (mix(np.arange(1, 3 * TREES + 1, dtype=np.uint64) * np.uint64(_BASE)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def document_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int = SHINGLE_CHARS) -> DataFrame:
    """Every line of at least ``min_chars`` characters with its place: ``doc_id``, ``text_hash``, ``at``.

    The hash of the whole text tells rows apart that repeat an id.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(F.split(text_col, "\n")).alias("at", "line"),
    )
    return lines.where(F.char_length(F.trim("line")) >= min_chars).withColumns(
        {"line_id": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}
    )


def signatures(lines: list[str]) -> np.ndarray:
    """Smallest hash of each line's shingles (rows) under every hash function (columns)."""
    text = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.array([len(line) for line in lines])
    shingles = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_CHARS):
        shingles *= np.uint64(_BASE)
        shingles[: len(text) - k] += text[k:]
    # Shingles that reach into the next line are left out; a shorter line is one shingle.
    count = np.maximum(length - SHINGLE_CHARS + 1, 1)
    first = np.cumsum(count) - count
    start = np.arange(count.sum()) + np.repeat(np.cumsum(length) - length - first, count)
    shingles = (mix(shingles[start]) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(shingles * f, first) for f in _FUNCTIONS], 1).astype(np.uint64)


def _places_in_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, order, line_id) of every line in each of the orders."""
    for batch in small_batches(batches, "line", _BYTES_AT_ONCE):
        ids, which = np.unique(batch.column(0).to_numpy(), return_index=True)
        least = signatures(batch.column(1).take(pa.array(which)).to_pylist())
        # Products are even in their high bits only, so values are mixed before they are cut.
        value = mix(least)
        for tree in range(TREES):
            own = value[:, 3 * tree : 3 * tree + 3]
            band = mix(mix(mix(own[:, 0] + np.uint64(tree)) + own[:, 1]) + own[:, 2])
            order = np.zeros(len(ids), np.uint64)
            for k in range(3, 7):
                order = (order << np.uint64(16)) | (value[:, (3 * tree + k) % value.shape[1]] >> np.uint64(48))
            columns = [pa.array(c.view(np.int64)) for c in (band, order)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids)], ["band", "order", "line_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different lines that stand next to each other in a band.

    A line with others in its band that it did not meet comes with a null
    partner, and so do the lines at both ends, whose band may go on elsewhere.
    """

    def found(a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
        partners = pa.concat_arrays([pa.array(b), pa.nulls(len(apart), pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate((a, apart))), partners], ["a", "b"])

    beyond = NEIGHBOURS + 1
    band, line = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        known = len(band)
        band = np.concatenate((band, batch.column(0).to_numpy()))
        line = np.concatenate((line, batch.column(2).to_numpy()))
        new = np.ones(len(band), bool)
        new[1:] = (band[1:] != band[:-1]) | (line[1:] != line[:-1])
        known, band, line = int(new[:known].sum()), band[new], line[new]
        pairs = []
        for k in range(1, beyond + 1):
            right = np.arange(max(known, k), len(band))
            right = right[band[right] == band[right - k]]
            pairs.append(np.stack((line[right - k], line[right])))
        apart = np.concatenate((line[known:beyond], pairs.pop().ravel()))
        yield found(*np.sort(np.concatenate(pairs, 1), 0), apart)
        band, line = band[-beyond:], line[-beyond:]
    yield found(line[:0], line[:0], line)


def candidate_pairs(lines: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of line ids to compare, from ``line_id`` and ``line``; lines may repeat.

    Lines that may resemble others of their band beyond these pairs are in ``a`` with a null ``b``.
    """
    places = lines.select("line_id", "line").mapInArrow(_places_in_orders, "band long, order long, line_id long")
    # Copies of a line stand next to each other and count as one neighbour.
    order = ["band", "order", "line_id"]
    sorted_places = places.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_places.mapInArrow(_neighbours, "a long, b long").where("b is null or a <> b").distinct()


def _with_roots(lines: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lines.join(groups, F.col("line_id") == F.col("node"), "left")
    return joined.select(*lines.columns, F.coalesce("root", "line_id").alias("root"))


def first_shingles(texts: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """The rarest shingles of each line, as many as it takes to share one with every similar line.

    The shingles of all lines are in one order, the rarest first; ``at`` is
    their place in it within the line. Those of a single group are left out.
    ``early`` ones suffice for the shorter of two lines.
    """
    line, size = F.col("line"), F.col("size")
    windows = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE_CHARS}}}))"), F.lit(1))
    windows = F.when(F.char_length(line) < SHINGLE_CHARS, F.array(line)).otherwise(F.array_distinct(windows))
    shingles = (
        _with_roots(texts, groups)
        .select("line_id", "root", windows.alias("windows"))
        .select("line_id", "root", F.size("windows").alias("size"), F.explode("windows").alias("shingle"))
        .withColumn("shingle", F.xxhash64("shingle"))
    )
    lines_with = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("across")
    )
    at = F.row_number().over(Window.partitionBy("line_id").orderBy("n", "shingle"))
    # How many shingles can be missing before the first common one, when the other line is shorter or not.
    spare = lambda share: size - F.ceil(share * size - 1e-6) + 1
    of_both = 2 * min_similarity / (1 + min_similarity)
    return materialize(
        shingles.join(lines_with, "shingle")
        .withColumn("at", at)
        .where(F.col("across") & (F.col("at") <= spare(min_similarity)))
        .select("shingle", "line_id", "size", "at", (F.col("at") <= spare(of_both)).alias("early"))
    )


def _can_be_similar(shorter: tuple[str, ...], longer: tuple[str, ...], min_similarity: float) -> F.Column:
    """Whether some lines of two sides that share a shingle can be similar enough.

    Each side has columns for its least and greatest number of shingles and
    for how many of them follow the shared one at most.
    """
    (s_least, s_most, s_left), (l_least, l_most, l_left) = shorter, longer
    total = F.col(s_least) + F.greatest(s_least, l_least)
    return (
        (F.col(s_least) <= F.col(l_most))
        & (F.col(s_most) >= min_similarity * F.col(l_least) - 1e-6)
        & (F.least(s_left, l_left) + 1 >= min_similarity / (1 + min_similarity) * total - 1e-6)
    )


def lines_facing_groups(shorter: DataFrame, longer: DataFrame, min_similarity: float) -> DataFrame:
    """Lines of ``shorter`` at each shingle, with every other group (``l_root``) that can hold a similar, longer line.

    Groups are paired before their lines, so that a large group is not
    compared with itself, and most pairs of groups end there.
    """

    def groups(rows: DataFrame, name: str) -> tuple[DataFrame, tuple[str, ...]]:
        size, bounds = f"{name}_size", (f"{name}_least", f"{name}_most", f"{name}_most_left")
        values = (F.min(size), F.max(size), F.max(f"{name}_left"))
        return rows.groupBy("shingle", f"{name}_root").agg(*(v.alias(b) for v, b in zip(values, bounds))), bounds

    (s_groups, s_bounds), (l_groups, l_bounds) = groups(shorter, "s"), groups(longer, "l")
    facing = s_groups.join(l_groups, "shingle").where("s_root <> l_root")
    return (
        facing.where(_can_be_similar(s_bounds, l_bounds, min_similarity))
        .drop(*s_bounds)
        .join(shorter, ["shingle", "s_root"])
        .where(_can_be_similar(("s_size", "s_size", "s_left"), l_bounds, min_similarity))
        .drop(*l_bounds)
    )


def pairs_across_groups(first: DataFrame, groups: DataFrame, min_similarity: float, every: bool = True) -> DataFrame:
    """Every pair ``a`` < ``b`` of lines in different groups whose similarity can reach the given one.

    Two similar lines share one of their :func:`first_shingles`, and enough can
    follow it in both. Lines that only have a common passage do not meet: their
    own shingles come first. Without ``every``, a line meets one line of each
    other group at a shingle, so the pairs do not grow with the square of a group.
    """
    first = _with_roots(first, groups).withColumn("left", F.col("size") - F.col("at"))
    side = lambda rows, name: rows.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in rows.columns[1:]))
    shorter, longer = side(first.where("early"), "s"), side(first, "l")
    if not every:
        one = F.max(F.struct("l_size", "l_line_id", "l_left")).alias("one")
        longer = longer.groupBy("shingle", "l_root").agg(one).select("shingle", "l_root", "one.*")
    return (
        lines_facing_groups(shorter, longer, min_similarity)
        .join(longer, ["shingle", "l_root"])
        .where(_can_be_similar(("s_size", "s_size", "s_left"), ("l_size", "l_size", "l_left"), min_similarity))
        .select(F.least("s_line_id", "l_line_id").alias("a"), F.greatest("s_line_id", "l_line_id").alias("b"))
        .distinct()
    )


def _shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE_CHARS] for i in range(max(len(line) - SHINGLE_CHARS + 1, 1))}


def similar_pairs(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose lines have at least the given Jaccard similarity of their shingle sets."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A line is in many pairs, so the latest sets are kept, up to a number of characters.
        known, held = {}, 0

        def shingles(line: str) -> set[str]:
            nonlocal held
            if line not in known:
                if held > _CHARS_KEPT:
                    known.clear()
                    held = 0
                known[line], held = _shingles(line), held + len(line)
            return known[line]

        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = shingles(x), shingles(y)
                common = len(x & y)
                similar.append(common >= min_similarity * (len(x) + len(y) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda name: texts.select(F.col("line_id").alias(name), F.col("line").alias(f"{name}_line"))
    sets = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_line", "b_line")
    return sets.mapInArrow(verified, "a long, b long")


def duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    min_chars: int = SHINGLE_CHARS,
) -> DataFrame:
    """Lines that an earlier, equal or similar line makes superfluous.

    Returns one row per document that has some: ``doc_id``, ``text_hash`` (of
    the whole text) and ``removed``, the sorted line numbers from 0. Lines
    of fewer than ``min_chars`` characters are never removed, equal or not; null and empty texts have no
    lines. Rows that repeat both id and text are treated as one document.
    """
    lines = document_lines(docs, id_col, text_col, min_chars)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at").alias("place")
    places = materialize(lines.select("line_id", "check", place))
    distinct = places.groupBy("line_id", "check").agg(F.min("place").alias("first"))
    pairs = materialize(candidate_pairs(lines))
    compared, apart = pairs.where("b is not null"), pairs.where("b is null").select(F.col("a").alias("line_id"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = lines.select("line_id", "line").join(wanted, "line_id").groupBy("line_id").agg(F.min("line").alias("line"))
    with stored_once(texts, "lines") as texts:
        groups = connected_components(similar_pairs(compared, texts, min_similarity))
        first = first_shingles(texts.join(apart, "line_id", "left_semi"), groups, min_similarity)
        # Most groups that belong together are joined by few pairs, which spares all others between them.
        for every in (False, True):
            links = similar_pairs(pairs_across_groups(first, groups, min_similarity, every), texts, min_similarity)
            known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
            groups = connected_components(links.unionByName(known))
    rooted = distinct.join(groups, F.col("line_id") == F.col("node"), "left").select(
        "line_id", "check", "first", F.coalesce("root", "line_id").alias("root")
    )
    keepers = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    kept = rooted.join(keepers, "root").select("line_id", "check", "keeper")
    return (
        places.select("line_id", "check", "place")
        .join(kept, ["line_id", "check"])
        .where(~F.col("place").eqNullSafe(F.col("keeper")))
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.array_sort(F.collect_set("place.at")).alias("removed"))
    )


def remove_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with the lines found by :func:`duplicate_lines` taken out of their texts."""
    # Qualified names tell the columns apart whatever else the documents hold.
    d = lambda name: F.col(f"_d.`{name}`")
    same = d(id_col).eqNullSafe(F.col("_r.doc_id")) & (F.xxhash64(d(text_col)) == F.col("_r.text_hash"))
    lines = F.split(d(text_col), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_r.removed"))
    text = F.when(F.col("_r.removed").isNull(), d(text_col)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    )
    columns = [text.alias(c) if c == text_col else d(c) for c in docs.columns]
    return docs.alias("_d").join(removed.alias("_r"), same, "left").select(*columns)
