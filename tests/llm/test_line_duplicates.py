"""Fuzzy line duplicates: equal and slightly changed lines go, all others stay."""

from __future__ import annotations

import random

from logis.llm.line_duplicates import duplicate_lines, lines_facing_groups, remove_lines

SCHEMA = "doc_id long, text string, removed string"


def test_keeps_one_line_of_each_group(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop ßé", k=rng.randrange(2, 9))) for _ in range(500)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    base = [line(rng.randrange(25, 60)) for _ in range(40)]
    docs, kept = [], []
    for i in range(40):
        fresh, short = line(30), "short"
        changed = base[i].split(" ")
        changed[len(changed) // 2] = "changed"
        if i < 20:
            docs.append((i, f"{base[i]}\n\n{fresh}\n{short}", "x"))
            kept.append(docs[-1][1])
        else:
            docs.append((i, f"{' '.join(base[i - 20].split(' ')[:-1])}\n\n{fresh}\n{short}\n{base[i - 20]}", "x"))
            kept.append(f"\n{fresh}\n{short}")
    docs += [(100, None, "x"), (101, "", None), (102, base[0], "x"), (102, base[0], "x"), (None, base[1], "x"), (103, "x" * 9000, "x"), (104, "中文" * 40 + "。", "x"), (105, "中文" * 40, "x")]
    kept += [None, "", "", "", "", "x" * 9000, "中文" * 40 + "。", "中文" * 40]
    df = spark.createDataFrame(docs, SCHEMA).repartition(6)
    rows = remove_lines(df, duplicate_lines(df)).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows)
    assert got == sorted((d[0] is None, d[0] or 0, k or "") for d, k in zip(docs, kept))
    assert next(r.text for r in rows if r.doc_id == 100) is None


def test_unlike_lines_and_empty_table_stay(spark):
    df = spark.createDataFrame([(1, "one line of text here\nanother line there", "x"), (2, "nothing like the others", "x")], SCHEMA)
    assert duplicate_lines(df).count() == 0
    assert remove_lines(df.limit(0), duplicate_lines(df.limit(0))).count() == 0


def test_finds_copies_among_lines_that_share_a_passage(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=n))
    for share in (0.5, 0.7, 0.8):
        passage, docs = text(int(400 * share)), []
        for i in range(400):
            line = passage + text(400 - len(passage))
            at = rng.randrange(len(passage) + 10, 390)
            docs += [(i, line, "x"), (1000 + i, line[:at] + "#" + line[at + 1 :], "x")]
        removed = {r.doc_id for r in duplicate_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
        # Lines that have only the passage in common are less alike than 0.8.
        assert removed <= set(range(1000, 1400)) and len(removed) >= 396, share


def test_large_bands_lose_no_pair(spark):
    # Lines made up for the test: a long common passage puts nearly all of them into the same bands.
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=n))
    passage, docs = text(320), []
    for i in range(400):
        line = passage + text(80)
        changed = list(line)
        for at in rng.sample(range(400), 3):
            changed[at] = "#"
        docs += [(i, line, "x"), (1000 + i, "".join(changed), "x")]
    shingles = {i: {line[k : k + 10] for k in range(391)} for i, line, _ in docs}
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    expected = {i for i in range(1000, 1400) if any(similar(shingles[i], shingles[j]) for j in shingles if j < i)}
    removed = {r.doc_id for r in duplicate_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert removed == expected and len(expected) == 400


def test_lines_face_only_groups_that_can_hold_a_similar_line(spark):
    # One group of 300 lines and 300 single lines share shingle 1, which few others follow; two lines share shingle 2.
    rows = [(1, i, 100, 10, 0 if i < 300 else i) for i in range(600)] + [(2, 0, 100, 95, 0), (2, 300, 110, 99, 300)]
    names = ("line_id", "size", "left", "root")
    side = lambda name: spark.createDataFrame(rows, ["shingle", *(f"{name}_{c}" for c in names)])
    got = lines_facing_groups(side("s"), side("l"), 0.8).select("shingle", "s_line_id", "l_root").collect()
    assert [tuple(r) for r in got] == [(2, 0, 300)]
