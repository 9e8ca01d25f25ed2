"""Quality selection: accuracy on held-out made-up documents and an exact top-k."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logis.llm.resampling import best_cut, gumbel_score, gumbel_top_k, select_quality
from logis.llm.tokens import tokens


def test_tokens_match_a_pattern():
    texts = ["Hello, wörld!! a1 b", None, "", "  x\t\n**y**", "Hello hello"]
    t = tokens(pa.array(["skipped", *texts])[1:], lower=True)
    pattern = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+|[^\s0-9A-Za-z\x80-\U0010ffff]+")
    expected = [(i, w.lower()) for i, text in enumerate(texts) for w in pattern.findall(text or "")]
    got = [(int(r), t.data[s:e].tobytes().decode().lower()) for r, s, e in zip(t.row, t.start, t.end)]
    assert got == expected
    hashes = dict(zip([w for _, w in got], t.hash.tolist()))
    assert [hashes[w] for _, w in got] == t.hash.tolist() and len(set(hashes.values())) == len(hashes)


def test_keeps_good_documents_and_rejects_bad_ones(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    docs, labels = [], []
    for i in range(1200):
        good = i % 5 > 0
        text = " ".join(w if good else w + "***" for w in rng.choices(words, k=rng.randrange(20, 120)))
        docs.append((i, text, "x"))
        if i % 2:
            labels.append((i, int(good), 0))
    docs += [(5000, None, "x"), (5001, "", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    kept = {r.doc_id: r.kept for r in select_quality(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(kept) == len(docs)
    wrong = [i for i in range(1200) if kept[i] != (i % 5 > 0)]
    assert len(wrong) <= 3
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert select_quality(df, none).where("kept").count() == len(docs)
    assert select_quality(df.limit(0), none).count() == 0


def test_rejects_toxic_documents_of_good_quality(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]
    # Made-up stand-ins for insults, one or two in a text that is otherwise like all others.
    insults = ["zonk", "Zarg", "zilf"]
    docs, labels = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randrange(40, 200))
        if i % 10 == 0:
            for _ in range(rng.randrange(1, 3)):
                text.insert(rng.randrange(len(text)), rng.choice(insults))
        docs.append((i, " ".join(text) if i % 7 else " ".join(w + "***" for w in text)))
        if i % 3:
            labels.append((i, int(i % 7 > 0), int(i % 10 == 0)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in select_quality(df, labels).where("kept").collect()}
    good = {i for i in range(1500) if i % 7}
    toxic = {i for i in good if i % 10 == 0}
    assert len(kept & toxic) <= 3
    assert len(kept & (good - toxic)) >= 0.97 * len(good - toxic)
    drawn = {r.doc_id for r in select_quality(df, labels, k=200).where("kept").collect()}
    assert len(drawn) == 200 and len(drawn & toxic) <= 3


def test_cut_never_parts_equal_scores():
    assert best_cut([0.0, 0.0, 0.0, 1.0], [False, True, False, True]) == 0.5
    assert best_cut([0.0, 0.0], [True, False]) < 0


def test_top_k_is_exact(spark):
    scores = np.random.default_rng(2).normal(0, 1000, 500).tolist() + [1e12, -1e12]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id long, score double")
    for k in (0, 1, 17, 501, 502, 900):
        kept = {r.doc_id for r in gumbel_top_k(df, k).where("kept").collect()}
        assert kept == set(np.argsort(scores)[::-1][:k].tolist())


def test_only_empty_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 0), (2, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert select_quality(df, labels).count() == 3


@pytest.mark.parametrize("temperature", [1.0, 3.0])
def test_documents_are_drawn_as_often_as_their_weights_say(spark, temperature):
    ratios, draws = [0.0, 1.0, 2.0, -1.0, 2.5], 20_000
    df = spark.range(draws).select(F.col("id").alias("seed"), F.posexplode(F.lit(ratios)).alias("doc_id", "log_ratio"))
    df = df.withColumn("score", gumbel_score(F.col("log_ratio"), temperature, F.col("seed"), F.col("doc_id")))
    drawn = dict(df.groupBy("seed").agg(F.max_by("doc_id", "score").alias("first")).groupBy("first").count().collect())
    weights = np.exp(np.array(ratios) / temperature)
    for doc_id, share in enumerate(weights / weights.sum()):
        assert abs(drawn[doc_id] / draws - share) < 5 * np.sqrt(share / draws)


def test_the_seed_decides_about_equal_documents(spark):
    df = spark.createDataFrame([(i, "same words") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first, second = ({r.doc_id for r in select_quality(df, labels, k=100, seed=s).where("kept").collect()} for s in (1, 2))
    assert len(first) == len(second) == 100 and 10 < len(first & second) < 60
