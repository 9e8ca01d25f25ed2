"""Benchmark items are found exactly, re-parameterised and not at all."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from logis.llm.decontamination import UNITS, _words, find_benchmark_items
from logis.llm.tokens import tokens

# Invented questions.
ITEMS = [
    (1, "A train leaves Lyon at 9 and travels 120 km while Anna waits. How long does the train from Lyon need if it travels 60 km per hour?"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank every morning."),
    (3, "what now"),
    (4, None),
    (5, "!!!"),
]
QUESTION = "A train leaves {a} at 7 and travels {n} km while {b} waits. How long does the train from {c} need if it travels 80 km per hour?"


def filler(rng, n=60):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)) + "."


def test_finds_items(spark):
    rng = random.Random(8)
    around = lambda text: f"{filler(rng)}\n{text}\n{filler(rng)}"
    docs = [
        (10, around(ITEMS[0][1])),
        (11, around(QUESTION.format(a="Paris", b="Berta", c="Paris", n=240))),
        (12, around(QUESTION.format(a="Paris", b="Berta", c="Rome", n=240))),
        (13, around(ITEMS[1][1].upper().replace(" ", " , ").lower())),
        (14, filler(rng, 500)),
        (15, None),
        (16, ""),
        (17, "What   now?"),
        (18, around(ITEMS[1][1]) + " " + around(ITEMS[0][1])),
        (19, "The quick brown fox jumps over nothing at all today, said the man."),
        (None, ITEMS[0][1]),
    ]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.changed) for r in find_benchmark_items(frame, items).collect()}
    assert set(got) == {(10, 1), (11, 1), (13, 2), (17, 3), (18, 1), (18, 2)}
    assert got[10, 1] == (1.0, False)
    assert got[11, 1] == (1.0, True)
    assert find_benchmark_items(frame.limit(0), items).count() == 0
    assert find_benchmark_items(frame, items.limit(0)).count() == 0


def test_finds_verbatim_items_of_few_literal_words_and_in_other_case(spark):
    # Invented questions.
    items = [(1, "What is 12 + 30 * 5?"), (2, "Add 15, 20 and 35."), (3, "Did Anna Berg meet Carl Dorn in Rome or did Eva Falk see Carl Dorn?")]
    rng = random.Random(5)
    docs = [(i, f"{filler(rng)}\n{text}\n{filler(rng)}") for i, text in items]
    docs += [(4, docs[2][1].upper()), (5, docs[2][1].lower()), (6, f"{filler(rng)}\nAdd 16, 21 and 36.\n{filler(rng)}")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_benchmark_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (4, 3), (5, 3)}


def test_finds_changes_in_ordinary_spelling(spark):
    # Invented questions: each item with copies in which only values were changed.
    items = {
        1: "The depot stored 1,250 boxes last week and every one of them weighed exactly 12kg before the lorry arrived.",
        2: "On the way home Émile lent the old red bicycle to Ōta because the last bus had already left the station.",
        3: "A train drives 120 km to the coast at a steady speed of 60 km per hour and then waits for the ferry.",
        4: "Anna buys some apples at the market. Anna then gives half of the apples to the neighbours and eats the rest.",
        5: "The first pump moves 40 litres each minute while the second pump needs a pause after every full hour of work, and so the owner writes 40 into the log.",
    }
    copies = [
        (1, items[1].replace("1,250", "900").replace("12kg", "15 kg")),
        (1, items[1].replace("1,250", "3.5").replace("12kg", "7.25kg")),
        (2, items[2].replace("Émile", "Ágnes").replace("Ōta", "Çelik")),
        (3, items[3].replace("120", "80").replace("60", "80")),
        (4, items[4].replace("Anna", "Berta")),
        (5, items[5].replace("writes 40", "writes 45")),
    ]
    rng = random.Random(3)
    docs = [(i, f"{filler(rng)}\n{text}\n{filler(rng)}") for i, (_, text) in enumerate(copies)]
    docs.append((99, items[3].replace("drives", "carries").replace("coast", "mines").replace("steady speed", "cost").replace("ferry", "crew")))
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, item) for i, (item, _) in enumerate(copies)}


def brute_force_words(text):
    """Words and whether they are numbers, by a plain pattern."""
    letter, units = r"[0-9A-Za-z\x80-\U0010ffff]", "|".join(UNITS)
    number = rf"[0-9]+(?:[.,][0-9]+)*(?=(?:{units})?(?!{letter}))"
    return [(m[0], m[1] is not None) for m in re.finditer(rf"({number})|{letter}+", text, re.I)]


def test_words_match_a_pattern():
    rng = random.Random(7)
    bits = ["12", "1,250", "3.5", "kg", "12kg", "km", " ", " ", " ", "a", "B2", "É", "2nd", ", ", ". ", "7.25kg", "x1", "中"]
    texts = ["".join(rng.choices(bits, k=12)) for _ in range(500)] + ["", None, "1.", "250", ",5"]
    t = tokens(pa.array(texts), lower=True)
    row, start, end, number = _words(t)
    got = [[] for _ in texts]
    for r, s, e, n in zip(row, start, end, number):
        got[r].append((t.data[s:e].tobytes().decode(), bool(n)))
    for text, words in zip(texts, got):
        assert words == brute_force_words(text or ""), text
