"""Piece ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from logis.llm import pieces
from logis.llm.pieces import Encoder, Vocabulary, decode, encode


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(11)
    letters = "abcdeéß zñ  \n\t.,19%中文😀▁\x00"
    texts = ["", " ", "   ", "a", "Hello  world", "    indented\n\n\tcode()", "<s> </s> <0x0A>", "▁a", "中" * 300]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(150)]
    texts += ["the quick brown foxes " * 50, "x" * 500, " " * 90, "".join(rng.choices("theinga", k=3000))]
    return texts


def test_ids_equal_the_library(model_file):
    texts = odd_texts()
    ids, counts = Encoder(Vocabulary(model_file)).encode(texts)
    library, at = SentencePieceProcessor(model_file=model_file), 0
    for text, count in zip(texts, counts):
        assert ids[at : at + count].tolist() == library.encode(text), repr(text)
        at += count
    assert at == len(ids)


def test_round_trip_keeps_other_columns(spark, model_file, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_SIZE", 500)
    texts = [t for t in odd_texts() if "▁" not in t]
    rows = [(i, t, "kept") for i, t in enumerate([*texts, None, texts[-1]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    vocabulary = Vocabulary(model_file)
    got = decode(encode(df, vocabulary), vocabulary, text_col="restored").orderBy("doc_id").collect()
    assert [r.restored for r in got] == [t or "" for _, t, _ in rows]
    assert [r.text for r in got] == [t for _, t, _ in rows]
    assert encode(df.limit(0), vocabulary).count() == 0
