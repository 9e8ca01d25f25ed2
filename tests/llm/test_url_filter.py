"""Address filter: parts, rules, probabilities against brute force, and accuracy on held-out addresses."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from logis.llm.url_filter import fit_models, judge_urls

RULES = [("allow", "good/"), ("block", "bad/"), ("allow", "www.bad/ok/"), ("block", "good/no/")]


def test_parts_and_rules(spark):
    urls = {
        "HTTP://WWW.Bad/ok/X?q": ("www.bad", "/ok/X", "www.bad/ok/", "allow"),
        "http://a.bad/ok/": ("a.bad", "/ok/", "bad/", "block"),
        "http://notbad/x": ("notbad", "/x", None, None),
        "x://good#/no/": ("good", "", None, None),
        "x://y.good/no/a#b": ("y.good", "/no/a", "good/no/", "block"),
        "a://b.good/?://c": ("b.good", "/", "good/", "allow"),
        "good/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, text string")
    rows = {r.page_id: r for r in judge_urls(df.union(df), RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")
    assert judge_urls(df.union(df), RULES).count() == 2 * len(urls)
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_smoothing_matches_brute_force(spark):
    rows = [("aab", 1, 0), ("aab", 1, 0), ("aac", 1, 0), ("bab", 0, 1), ("cab", 0, 1), ("xyz", 0, 0), ("bac", 0, 1)]

    def probability(gram, which):
        if not gram:
            return 1 / 256
        follows = Counter()
        for g, *labels in rows:
            tail = g[len(g) - len(gram) :]
            if tail[:-1] == gram[:-1]:
                follows[tail[-1]] += labels[which]
        n, kinds = sum(follows.values()), sum(v > 0 for v in follows.values())
        short = probability(gram[1:], which)
        return (follows[gram[-1]] + kinds * short) / (n + kinds) if n else short

    got = {r.gram: r.ratio for r in fit_models(spark.createDataFrame(rows, "gram string, allow long, block long"), 2).collect()}
    assert got == {g: pytest.approx(math.log(probability(g, 0) / probability(g, 1))) for g, *_ in rows}


def test_judges_unseen_addresses(spark):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    rows = []
    for i in range(900):
        good = i % 2
        host = word("abcde" if good else "vwxyz") + (".other" if i % 3 == 0 else ".good" if good else ".bad")
        rows.append((i, f"http://{host}/{word('abcde' if good else 'vwxyz')}"))
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("rule is null").collect()
    right = sum((r.verdict == "allow") == bool(r.page_id % 2) for r in judged)
    assert len(judged) == 300 and right >= 290


def test_the_part_after_the_path_counts(spark):
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    rows = []
    for i in range(900):
        host = "x.other" if i % 3 == 0 else "x.good" if i % 2 else "x.bad"
        rows.append((i, f"http://{host}/?q={word('abcde' if i % 2 else 'vwxyz')}"))
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).where("rule is null").collect()
    assert len(judged) == 300 and sum((r.verdict == "allow") == bool(r.page_id % 2) for r in judged) >= 290
