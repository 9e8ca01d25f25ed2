"""Words of many texts at once, as flat arrays of positions and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Kinds of bytes: white space ends a token, and so does a change between word characters and symbols.
_SPACE, _WORD, _SYMBOL = 0, 1, 2
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Tokens:
    """Tokens of a batch of texts in order; ``row`` is the text each belongs to."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    is_word: np.ndarray
    sums: np.ndarray

    def words(self) -> Tokens:
        """The tokens that are words, without symbols."""
        kept = self.is_word
        return Tokens(self.data, self.row[kept], self.start[kept], self.end[kept], self.hash[kept], kept[kept], self.sums)


def tokens(texts: pa.Array, lower: bool) -> Tokens:
    """Cut texts at white space and between word characters and symbols; null counts as empty."""
    texts = pa.array(texts.fill_null(""), pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    kept = kind[start] != _SPACE
    start, end = start[kept], end[kept]
    shown = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shown * _powers(_BASE, len(data)))))
    value = (sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start]
    row = np.searchsorted(offsets, start, side="right") - 1
    return Tokens(data, row, start, end, mix(value), kind[start] == _WORD, sums)


def rolling_hashes(tokens: Tokens, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of any stretches of the bytes that ``tokens`` were cut from, equal for equal stretches."""
    return mix((tokens.sums[end] - tokens.sums[start]) * _powers(_INVERSE, len(tokens.sums))[start])
