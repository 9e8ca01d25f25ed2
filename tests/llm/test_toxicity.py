"""Toxicity scores: gradients, held-out accuracy and odd rows. The insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logis.llm import recurrent
from logis.llm.queries import toxicity_scores
from logis.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, score string"


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    p = {k: v.astype(float) + rng.normal(0, 0.1, v.shape) for k, v in recurrent.new_parameters(3, 4).items()}
    mask = (np.arange(5)[:, None] < np.array([5, 4, 3, 2, 1, 0])).astype(float)
    inputs, labels = rng.normal(size=(5, 6, 3)) * mask[:, :, None], np.array([1, 0, 1, 0, 1, 0.0])
    gradients = recurrent.loss_and_gradients(p, inputs, mask, labels)[1]
    for name, values in p.items():
        for at in np.ndindex(values.shape):
            kept, sides = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = kept + step
                sides.append(recurrent.loss_and_gradients(p, inputs, mask, labels)[0])
            values[at] = kept
            assert gradients[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-7)


def made_up_documents(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Texts of random words; toxic ones hold one or two insults, or words that begin like one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(1, 300)), int(rng.random() < 0.2)
        if toxic:
            text.insert(rng.randint(0, len(text)), rng.choice(["Grumbold!", "WOZZLE", "snarkif" + rng.choice(words)]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    rows = made_up_documents(900, 3)
    long_text = "calm words " * 60_000
    odd = [(2000, None), (2001, ""), (2002, " .. \n"), (2003, long_text), (2004, long_text + " wozzle"), (None, "wozzle"), (1, rows[1][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in [r[:2] for r in rows] + odd], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    result = score_toxicity(docs, labels).collect()
    assert len(result) == len(rows) + len(odd)
    found = {r.doc_id: r for r in result}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result)
    held_out = [(y, found[i].predicted) for i, _, y in rows if i % 3 == 0]
    assert np.mean([p for y, p in held_out if y]) > 0.9
    assert np.mean([p for y, p in held_out if not y]) < 0.05
    assert [found[i].predicted for i in (2000, 2001, 2002, 2003, 2004, None)] == [0, 0, 0, 0, 1, 1]


def test_without_labels_and_without_documents(spark):
    docs, labels = spark.createDataFrame([(1, "a", "x")], DOCS), spark.createDataFrame([], "doc_id long, toxic int")
    assert [tuple(r) for r in score_toxicity(docs, labels).collect()] == [(1, 0.0, 0)]
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_labels_of_held_out_documents_are_found(spark, data_root):
    scores = toxicity_scores(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    shares = dict(scores.where("held_out").join(labels, "doc_id").groupBy("toxic").avg("predicted").collect())
    assert shares[1] > 0.8 and shares[0] < 0.03
