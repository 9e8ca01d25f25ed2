"""SentencePiece byte-pair encoding and decoding through a suffix array over batches of text.

The words of a batch that were not met before are concatenated and indexed by a suffix array.
Every vocabulary piece is looked up in it by binary search, which gives all
its occurrences as one range. The occurrences become edges from start to end
position, stored by position; relaxing then joins neighbouring symbols along
the best edge of each word until no edge joins any. The ids equal those of
the sentencepiece library for byte-pair models with byte fallback, a leading
dummy space and no further normalisation.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logis.llm.arrays import WordTable, gather_rows, small_batches

# Bytes of text, or ids, handled at once; a longer text is a batch of its own.
BATCH_SIZE = 1 << 20
# Distinct words a Python worker remembers from one batch to the next.
KNOWN_WORDS = 1 << 17
# Words up to this length are relaxed together, longer ones one by one with a queue.
LOCKSTEP_CHARS = 64
_CHARS_PER_KEY = 4
_SPACE = "▁"
# A run of spaces with the word after it: no piece of a supported model crosses its ends.
_WORD = re.compile(" +[^ ]*")


class Vocabulary:
    """Pieces, scores and byte pieces of a model file, as arrays small enough to send to every task."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.key = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        self.pieces = [model.id_to_piece(i).replace(_SPACE, " ") for i in ids]
        self.scores = np.array([model.get_score(i) for i in ids], np.float64)
        self.special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
        self.is_byte = np.array([model.is_byte(i) for i in ids])
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if model.normalize(" a  ﬁ ") != f"{_SPACE}{_SPACE}a{_SPACE}{_SPACE}ﬁ{_SPACE}":
            raise ValueError("only models without text normalisation and with a dummy prefix are supported")
        if not self.is_byte[self.byte_ids].all():
            raise ValueError("only models with byte fallback are supported")
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("only models whose pieces keep spaces in front are supported")


class _Index:
    """Search keys of all normal pieces, ready to look up in any text."""

    def __init__(self, vocabulary: Vocabulary):
        normal = np.flatnonzero(~vocabulary.special & ~vocabulary.is_byte)
        texts = [vocabulary.pieces[i] for i in normal]
        self.ids = normal
        self.sizes = np.array([len(t) for t in texts])
        self.longest = int(self.sizes.max())
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(points)
        self.bits = int(len(self.alphabet) + 1).bit_length()
        codes = np.zeros((len(texts), self.longest), np.uint64)
        used = np.arange(self.longest) < self.sizes[:, None]
        codes[used] = np.searchsorted(self.alphabet, points) + 1
        self.low = self._keys(codes)
        codes[~used] = (1 << self.bits) - 1
        self.high = self._keys(codes)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        """Pack each row of codes into integers that sort like the row."""
        keys = []
        for at in range(0, codes.shape[1], _CHARS_PER_KEY):
            key = np.zeros(len(codes), np.uint64)
            for j in range(at, at + _CHARS_PER_KEY):
                key <<= np.uint64(self.bits)
                if j < codes.shape[1]:
                    key |= codes[:, j]
            keys.append(key)
        return keys

    def suffix_array(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Positions sorted by the characters that follow, as far as the longest piece, and their keys."""
        place = np.searchsorted(self.alphabet, points)
        place[place == len(self.alphabet)] = 0
        codes = np.where(self.alphabet[place] == points, place + 1, 0).astype(np.uint64)
        padded = np.concatenate((codes, np.zeros(self.longest + _CHARS_PER_KEY, np.uint64)))
        packed = np.zeros(len(points) + self.longest, np.uint64)
        for j in range(_CHARS_PER_KEY):
            packed = packed << np.uint64(self.bits) | padded[j : j + len(packed)]
        keys = [packed[at : at + len(points)] for at in range(0, self.longest, _CHARS_PER_KEY)]
        if tail := self.longest % _CHARS_PER_KEY:
            keys[-1] = keys[-1] >> np.uint64(self.bits * (_CHARS_PER_KEY - tail)) << np.uint64(
                self.bits * (_CHARS_PER_KEY - tail)
            )
        order = np.lexsort(keys[::-1])
        return order, [key[order] for key in keys]

    @staticmethod
    def _first(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """Binary search for all pieces at once: first suffix not below (or above) each wanted key."""
        low = np.zeros(len(wanted[0]), np.int64)
        high = np.full(len(wanted[0]), len(keys[0]), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.minimum(middle, len(keys[0]) - 1)
            right, decided = np.zeros(len(low), bool), np.zeros(len(low), bool)
            for key, want in zip(keys, wanted):
                right |= ~decided & (key[at] < want)
                decided |= key[at] != want
            if after:
                right |= ~decided
            low = np.where(open_ & right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    def edges(self, points: np.ndarray) -> np.ndarray:
        """For each position and length the piece found there, or -1."""
        order, keys = self.suffix_array(points)
        first, last = self._first(keys, self.low, False), self._first(keys, self.high, True)
        counts = last - first
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        table = np.full((len(points), self.longest + 1), -1, np.int32)
        table[order[np.repeat(first, counts) + within], np.repeat(self.sizes, counts)] = np.repeat(self.ids, counts)
        return table


def _relax_together(
    table: np.ndarray, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join, in every word at once, the pair of neighbours with the best edge until none is left."""
    done, longest = [], table.shape[1] - 1
    while len(starts):
        joined = np.minimum(sizes[:-1] + sizes[1:], longest + 1)
        fits = (word[:-1] == word[1:]) & (joined <= longest)
        piece = np.where(fits, table[starts[:-1], np.where(fits, joined, 0)], -1)
        value = np.append(np.where(piece >= 0, scores[piece], -np.inf), -np.inf)
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        counts = np.diff(np.append(heads, len(word)))
        best = np.maximum.reduceat(value, heads)
        going = np.repeat(best > -np.inf, counts)
        done.append((starts[~going], sizes[~going]))
        hits = np.flatnonzero(going & (value == np.repeat(best, counts)))
        hits = hits[np.append(True, word[hits][1:] != word[hits][:-1])] if len(hits) else hits
        sizes = sizes.copy()
        sizes[hits] += sizes[hits + 1]
        going[hits + 1] = False
        starts, sizes, word = starts[going], sizes[going], word[going]
    return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])


def _relax_one(table: np.ndarray, scores: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one long word, with a queue of edges ordered by score and position."""
    longest = table.shape[1] - 1
    stop = dict(zip(range(start, end), range(start + 1, end + 1)))
    before = dict(zip(range(start + 1, end), range(start, end - 1)))
    queue: list[tuple[float, int, int, int]] = []

    def offer(left: int) -> None:
        middle = stop[left]
        if middle < end and (size := stop[middle] - left) <= longest and (piece := table[left, size]) >= 0:
            heapq.heappush(queue, (-scores[piece], left, middle, left + size))

    for at in range(start, end):
        offer(at)
    while queue:
        _, left, middle, right = heapq.heappop(queue)
        if stop.get(left) != middle or stop.get(middle) != right:
            continue
        stop[left] = right
        del stop[middle]
        if right < end:
            before[right] = left
        offer(left)
        if left > start:
            offer(before[left])
    starts = np.array(sorted(stop))
    return starts, np.diff(np.append(starts, end))


def _utf8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of code points, one after the other, and the number of bytes of each."""
    encoded = [chr(p).encode("utf-8", "surrogatepass") for p in points.tolist()]
    return np.frombuffer(b"".join(encoded), np.uint8), np.array([len(b) for b in encoded], np.int64)


class Encoder:
    """Encodes lists of texts; built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.index = vocabulary, _Index(vocabulary)
        self.table = WordTable(self._words, KNOWN_WORDS)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of distinct words one after the other, and the number of ids of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        table, scores = self.index.edges(points), self.vocabulary.scores
        ends = np.cumsum(sizes)
        short = sizes <= LOCKSTEP_CHARS
        letters = np.flatnonzero(np.repeat(short, sizes))
        number = np.repeat(np.arange(len(words)), sizes)[letters]
        found = [_relax_together(table, scores, letters, np.ones(len(letters), np.int64), number)] if len(letters) else []
        found += [_relax_one(table, scores, int(ends[i] - sizes[i]), int(ends[i])) for i in np.flatnonzero(~short)]
        starts, lengths = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(starts)
        starts, lengths = starts[order], lengths[order]
        ids = table[starts, lengths]
        # A character without a piece becomes one piece per UTF-8 byte.
        counts, missing = np.ones(len(ids), np.int64), np.flatnonzero(ids < 0)
        if len(missing):
            raw, counts[missing] = _utf8(points[starts[missing]])
            known = np.repeat(ids >= 0, counts)
            ids = np.repeat(ids, counts)
            ids[~known] = self.vocabulary.byte_ids[raw]
        per_word = np.bincount(np.searchsorted(ends, starts, side="right"), counts, len(words))
        return ids, per_word.astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        return self.table.encode(_WORD.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts)


_ENCODERS: dict[str, Encoder] = {}


def _worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per Python worker, which goes on to later tasks with the words it knows."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, make) -> DataFrame:
    """Add (or replace) a column computed from the Arrow array of column ``source``."""
    kept = [c for c in df.columns if c != name]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = make()
        for batch in small_batches(batches, source, BATCH_SIZE):
            made = column(batch.column(batch.schema.get_field_index(source)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], [*kept, name])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of every whole text; null and empty texts give an empty list.

    All other columns stay; a column already called ``ids_col`` is replaced.
    """

    def make():
        encoder = _worker_encoder(vocabulary)

        def column(texts: pa.Array) -> pa.Array:
            ids, counts = encoder.encode([text or "" for text in texts.to_pylist()])
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

        return column

    return _with_column(df, text_col, ids_col, T.ArrayType(T.IntegerType()), make)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add the text that a list of piece ids stands for; a null list gives null.

    Control pieces give no text, and bytes that are not valid UTF-8 give
    U+FFFD. All other columns stay; a column called ``text_col`` is replaced.
    """

    def make():
        raw = [
            b"" if special else bytes([int(piece[3:5], 16)]) if is_byte else piece.encode()
            for piece, special, is_byte in zip(vocabulary.pieces, vocabulary.special, vocabulary.is_byte)
        ]
        values = np.frombuffer(b"".join(raw), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in raw])))

        def text(ids: pa.ListScalar) -> str | None:
            if not ids.is_valid:
                return None
            rows = ids.values.to_numpy(zero_copy_only=False)
            data = gather_rows(values, offsets, rows)[0].tobytes() if len(rows) else b""
            return data.removeprefix(b" ").decode("utf-8", "replace")

        return lambda lists: pa.array([text(ids) for ids in lists], pa.string())

    return _with_column(df, ids_col, text_col, T.StringType(), make)
