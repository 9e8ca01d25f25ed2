"""Small helpers on flat arrays that hold rows of different lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def gather_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows one after the other, and the number of values of each row."""
    counts = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(offsets[rows] - (ends - counts), counts)], counts


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts or lists of a column total about ``limit`` bytes or items.

    A longer row is a batch of its own. Cutting copies nothing.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        group = np.cumsum(length(values).fill_null(0).to_numpy(zero_copy_only=False)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordTable:
    """Turns texts, given as lists of words, into ids, computing the ids of each distinct word once.

    ``compute`` maps a list of words to all their ids and the number of ids of
    each. The first ``limit`` distinct words are remembered between calls,
    later ones only for the call they appear in, which bounds memory.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self.compute, self.limit = compute, limit
        self.numbers = _Numbers()
        self.ids, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        while len(self.numbers) > self.limit:
            self.numbers.popitem()
        known = len(self.numbers)
        self.offsets = self.offsets[: known + 1]
        self.ids = self.ids[: self.offsets[-1]]
        numbers, used, spans = self.numbers, [], []
        for words in texts:
            used += map(numbers.__getitem__, words)
            spans.append(len(words))
        if len(numbers) > known:
            ids, counts = self.compute(list(islice(numbers, known, None)))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.offsets = np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(counts)))
        ids, counts = gather_rows(self.ids, self.offsets, np.array(used, np.int64))
        ends, before = np.cumsum(spans, dtype=np.int64), np.concatenate(([0], np.cumsum(counts)))
        return ids, before[ends] - before[ends - np.array(spans, np.int64)]
