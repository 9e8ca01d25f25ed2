"""Periodic runs of words: passages that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``q`` apart are equal,
``q`` being the smallest such distance, that spans at least two periods and
that no neighbouring word extends.

A suffix automaton of the words links every suffix to its longest shorter
suffix that also occurs elsewhere; these links form a tree. Word by word, a
link-cut tree accesses the path of the text so far and gives it the colour of
its last word. The path crosses segments of older colours: each tells where
its suffixes ended before. When the distance to there is no longer than such a
suffix, two copies of it stand side by side, a square, which is then extended
to the whole run.

Only words that a long enough run can cover go through the automaton: in such
a run every word lies in a sequence of ``GRAM`` words that occurs in it twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logis.llm.arrays import small_batches

MIN_WORDS = 12
# A run of at least twice this many words repeats each of its sequences of this many words.
GRAM = MIN_WORDS // 2
_BYTES_AT_ONCE = 1 << 22
_RUNS = "array<struct<start long, length long, period long>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The automaton's suffix links and lengths by state, and the state of every prefix. State 0 is the empty text."""
    link, length, after, prefixes, last = [-1], [0], [{}], [], 0
    for word in words:
        new = len(link)
        length.append(length[last] + 1)
        link.append(0)
        after.append({})
        state = last
        while state >= 0 and word not in after[state]:
            after[state][word] = new
            state = link[state]
        if state >= 0:
            other = after[state][word]
            if length[other] > length[state] + 1:
                copy = len(link)
                length.append(length[state] + 1)
                link.append(link[other])
                after.append(after[other].copy())
                while state >= 0 and after[state].get(word) == other:
                    after[state][word] = copy
                    state = link[state]
                link[other] = copy
                other = copy
            link[new] = other
        prefixes.append(new)
        last = new
    return link, length, prefixes


class LinkCutPaths:
    """Coloured paths of a rooted tree, each a splay tree ordered by depth; node 0, the root, is left out.

    ``up`` leads to the parent within a splay tree, and from its top to the node
    above the path. The colour of a path is kept at the top.
    """

    def __init__(self, parents: list[int]):
        self.up = [max(p, 0) for p in parents]
        self.shallow, self.deep, self.colour = [0] * len(parents), [0] * len(parents), [-1] * len(parents)

    def _lift(self, x: int) -> None:
        """Rotate ``x`` above its parent."""
        up, shallow, deep = self.up, self.shallow, self.deep
        p = up[x]
        g = up[p]
        if g and shallow[g] == p:
            shallow[g] = x
        elif g and deep[g] == p:
            deep[g] = x
        else:
            self.colour[x] = self.colour[p]
        if shallow[p] == x:
            shallow[p] = moved = deep[x]
            deep[x] = p
        else:
            deep[p] = moved = shallow[x]
            shallow[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        while True:
            p = up[x]
            if not p or (shallow[p] != x and deep[p] != x):
                return
            g = up[p]
            if g and (shallow[g] == p or deep[g] == p):
                self._lift(p if (shallow[g] == p) == (shallow[p] == x) else x)
            self._lift(x)

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Join the path from the root to ``node`` and colour it; yields (deepest node, old colour) of what it crosses."""
        below, x = 0, node
        while x:
            self._splay(x)
            yield x, self.colour[x]
            cut = self.deep[x]
            if cut:
                self.colour[cut] = self.colour[x]
            self.deep[x] = below
            if below:
                self.up[below] = x
            below, x = x, self.up[x]
        self.colour[below] = colour


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, period) of every square that is not itself a repetition, in order of the last word."""
    link, length, prefixes = suffix_automaton(words)
    paths = LinkCutPaths(link)
    for end, state in enumerate(prefixes):
        period = 0
        for node, before in paths.access(state, end):
            # A longer suffix ended ``period`` ago. Only if this shorter one does not reach that far
            # back is it the first to do so.
            if period and length[node] < period:
                yield end, period
            period = end - before if 0 <= before and end - before <= length[node] else 0
        if period:
            yield end, period


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text, whatever their length."""
    runs, reached = [], {}
    for end, period in squares(words):
        if end <= reached.get(period, -1):
            continue
        start, stop = end - 2 * period + 1, end + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        reached[period] = stop - 1
        runs.append((start, stop - start, period))
    return runs


def _stretches(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of words that may hold a long run; ``text`` tells texts apart."""
    at, part = np.arange(len(words)), text.astype(np.uint64)
    value = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    value ^= value >> np.uint64(31)
    while len(at) >= GRAM:
        n = len(at) - GRAM + 1
        gram = part[:n] * np.uint64(0xD6E8FEB86659FD93)
        for k in range(GRAM):
            gram = (gram ^ value[at[k : n + k]]) * np.uint64(0xBF58476D1CE4E5B9)
            gram ^= gram >> np.uint64(29)
        whole = np.flatnonzero(part[:n] == part[GRAM - 1 :])
        order = whole[np.argsort(gram[whole])]
        same = gram[order[1:]] == gram[order[:-1]]
        found = np.concatenate((order[1:][same], order[:-1][same]))
        edges = np.bincount(found, minlength=len(at)) - np.bincount(found + GRAM, minlength=len(at) + 1)[:-1]
        covered = np.cumsum(edges) > 0
        if covered.all():
            break
        # Words that are left stay together only with their neighbours.
        at, old = at[covered], part[covered]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (old[1:] != old[:-1])
        part = np.cumsum(new).astype(np.uint64)
    else:
        return
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
        if b - a >= MIN_WORDS:
            yield int(at[a]), int(at[b - 1]) + 1


def word_runs(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs of at least ``MIN_WORDS`` words of each text, and the texts with every run cut to one period."""
    texts = [text.split() for text in texts]
    numbers = {word: i for i, word in enumerate({word for text in texts for word in text})}
    size = np.array([len(text) for text in texts], np.int64)
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, size.sum())
    first = np.cumsum(size) - size
    runs = [[] for _ in texts]
    for a, b in _stretches(words, np.repeat(np.arange(len(texts)), size)):
        text = int(np.searchsorted(first, a, side="right")) - 1
        found = find_runs(words[a:b].tolist())
        runs[text] += [(s + a - int(first[text]), n, q) for s, n, q in found if n >= MIN_WORDS]
    for text, found in zip(texts, runs):
        if found:
            found.sort(key=lambda r: (r[0], r[2]))
            kept = np.ones(len(text), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            text[:] = [text[i] for i in np.flatnonzero(kept).tolist()]
    return runs, [b" ".join(text) for text in texts]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``runs`` and its text with one space between words and one period of each run (``collapsed``).

    Words are separated by white space of ``[\\x20\\x09-\\x0D]`` and numbered from
    0. Runs are sorted by start, then period. Null and empty texts have no words;
    repeated rows each get a row; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, _BYTES_AT_ONCE):
            texts = batch.column(1).fill_null("").cast(pa.binary()).to_pylist()
            runs, collapsed = word_runs(texts)
            rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            collapsed = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind), collapsed], ["doc_id", "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(found, f"doc_id {id_type}, runs {_RUNS}, collapsed string")
