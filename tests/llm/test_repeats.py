"""Periodic runs of words against their definition."""

from __future__ import annotations

import random

from logis.llm.repeats import MIN_WORDS, collapse_runs, find_runs, word_runs


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with a period that no neighbour extends, tried for all periods."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= 2 * period:
                    smallest.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, q) for (s, n), q in smallest.items())


def made_up_words(rng: random.Random) -> list[int]:
    """Few different words and repeated pieces, so that runs of all kinds overlap."""
    words = []
    while len(words) < rng.randint(0, 90):
        piece = [rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 12))]
        words += (piece * 9)[: rng.randint(1, 4 * len(piece))]
    return words


def test_all_runs_of_random_texts():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up_words(rng)
        assert sorted(find_runs(words)) == runs_by_definition(words)


def test_long_runs_and_collapsed_texts():
    rng = random.Random(2)
    texts = [made_up_words(rng) for _ in range(800)]
    runs, collapsed = word_runs([b"\t\n".join(b"%d" % w for w in text) for text in texts])
    for text, found, left in zip(texts, runs, collapsed):
        assert found == [r for r in runs_by_definition(text) if r[1] >= MIN_WORDS]
        dropped = {i for s, n, q in found for i in range(s + q, s + n)}
        assert left == b" ".join(b"%d" % w for i, w in enumerate(text) if i not in dropped)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (3, "a " * 12), (4, "a b\x1fc " * 12), (None, "x y " * 200_000), (5, "a " * 11)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert found == [
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (3, [(0, 12, 1)], "a"),
        (4, [(0, 12, 1)], "a b\x1fc"),
        (None, [(0, 400_000, 2)], "x y"),
        (5, [], " ".join("a" * 11)),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
