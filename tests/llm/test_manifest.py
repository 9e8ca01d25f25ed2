"""The dataset's hash tree against a plain recursive one."""

from __future__ import annotations

import hashlib
import random

import pytest

from logis.llm.manifest import dataset_manifest, verify

SCHEMA = "doc_id long, lang string, text string, received string, root string, key int"
COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and per node the siblings left and right of it level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place - place % 8
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        nodes, places = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [p // 8 for p in places]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for i, lang, text, received, *_ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, lang, text), leaf(i, lang, received), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g])]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    out = []
    for g, top in zip(names, tops):
        for (*_, original, received, i), path in zip(sorted(groups[g]), trees[g][1]):
            folded = received
            for left, right in path + top:
                folded = sha(left, folded, right)
            out.append((i, original, trees[g][0], root, sha(*(p for s in path + top for p in s)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 4200, None: 9, "de": 8, "": 1, "é": 65}, {str(i): i for i in range(1, 11)}])
def test_equals_a_recursive_tree(spark, sizes):
    rng, rows = random.Random(5), []
    for lang, n in sizes.items():
        for i in rng.sample(range(10**6), n):
            text = rng.choice([None, "", "Ünïcode " + str(i), "A b" * rng.randint(0, 50)])
            rows.append((i, lang, text, text.lower() if text and i % 3 == 0 else text, "x", 1))
    rows += [rows[0], (None, rows[0][1], "no id", "no id", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in verify(dataset_manifest(docs, COLUMNS, received_col="received")).collect()]
    order = lambda r: tuple(map(str, r))
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_very_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "en", "A" * 5_000_000, None, None, None)], SCHEMA)
    assert dataset_manifest(docs, COLUMNS).first()["root"] == leaf(1, "en", "A" * 5_000_000)
    assert dataset_manifest(docs.limit(0), COLUMNS).count() == 0
