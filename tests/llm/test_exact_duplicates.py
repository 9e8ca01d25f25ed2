"""Exact duplicates against a brute-force version."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from logis.llm.exact_duplicates import exact_duplicates, merge_runs, text_digests

SCHEMA = "doc_id long, text string, keep string"
ROWS = [
    (5, "a b c", "x"),
    (3, "abc", None),
    (9, "a\tb\nc\r", "x"),
    (4, "a b\x0bc", "x"),
    (8, None, "x"),
    (2, "", "x"),
    (7, " \n", None),
    (1, "a bc", "x"),
    (10, "é" * 5000, "x"),
    (11, "é " * 5000, "x"),
    (None, "lonely", "x"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    out = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        sha = hashlib.sha256(bare.encode()).hexdigest()
        out += [(d, keep, len(members), d == keep, sha) for d, _ in members]
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=str) == expected(ROWS)


def test_every_fan_in_gives_the_same_texts(spark):
    rows = [(i, "x" * (i % 7), None) for i in range(300)]
    digests = text_digests(spark.createDataFrame(rows, SCHEMA).repartition(20))
    results = [
        sorted(map(str, merge_runs(digests, fan_in).drop("digest").collect())) for fan_in in (2, 3, 32)
    ]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 7


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
