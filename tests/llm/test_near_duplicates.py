"""SimHash fingerprints and their components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from logis.llm.components import connected_components
from logis.llm.near_duplicates import distance_table, fingerprint, near_duplicates, spanning_links

SCHEMA = "doc_id long, text string, fp string"


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "ÀB", "Z z"]
    rows = [(100, None, "x"), (101, "", None), (102, " \t\n", "x"), (103, "one Two", "x"), (104, "ONE two", "x")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 30, 400]))
        for copy in range(6):
            changed = list(base)
            for _ in range(copy % 3):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((group * 6 + copy, rng.choice([" ", "\n"]).join(changed), "x"))
    return rows


def test_fingerprint_matches_definition():
    for _, text, _ in made_up_rows():
        assert fingerprint(text) == slow_fingerprint(text)


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    roots = roots_of(pairs, prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}
    assert len(set(roots.values())) < len(rows)


def test_spanning_links_join_what_all_pairs_join():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 6, 300)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    n = range(len(prints))
    pairs = [(a, b) for a in n for b in n if a < b and int(prints[a] ^ prints[b]).bit_count() <= 4]
    links = [(at, int(b)) for at, found in spanning_links(prints, distance_table(prints)) for b in found]
    assert roots_of(links, n) == roots_of(pairs, n)
    assert len(links) < len(prints)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
