"""Token store: ids against the tokenizers library, keyed access and exact reading back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logis.llm import token_store
from logis.llm.queries import token_store_documents
from logis.llm.token_store import WordTokenizer, find_slots, locate, perfect_hash, read_documents, scan, shard_starts, write_store


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(2)
    letters = "abeé ²½ 19_'s\n\t中😀.́"
    return ["", " ", "it's 2 o'clock <|endoftext|> now", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n\n<|endoftext", "a  b", "word " * 999] + [
        "".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(200)
    ]


def library_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_give_the_ids_of_whole_texts(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_WORDS", 50)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    texts = odd_texts()
    for at in range(0, len(texts), 40):
        part = texts[at : at + 40]
        ids, counts = tokenizer.encode(part)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library_ids(tokenizer_file, part)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000))
    levels, bits = perfect_hash(keys)
    assert sorted(find_slots(keys, levels, bits).tolist()) == list(range(len(keys)))
    assert bits.sum() == len(keys)


def test_store_reads_back_and_finds_documents(spark, tokenizer_file, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 500)
    texts = odd_texts()
    order = random.Random(4).sample(range(len(texts)), len(texts))
    rows = [(i * 3 - 50, texts[i], 0) for i in order] + [(9_000, None, 1), (9_000, "again", 1), (None, "no id", 1)]
    store = write_store(spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5), f"{scratch}/s", tokenizer_file)
    wanted = {i * 3 - 50: ids + [0] for i, ids in enumerate(library_ids(tokenizer_file, texts))}
    stored = [r for r in scan(spark, store).collect() if r.doc_id is not None]
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in stored if r.doc_id != 9_000} == wanted
    assert len(stored) == len(rows) - 1

    keys = spark.createDataFrame([(i,) for i in [*wanted, 9_000, 9_000, -51, 77_777, None]], "doc_id long")
    found = {r.doc_id: r for r in locate(spark, store, keys).collect()}
    assert set(found) == {*wanted, 9_000}
    some = [i for n, i in enumerate(wanted) if n % 20 == 0]
    read = read_documents(spark, store, spark.createDataFrame([(i,) for i in [*some, -51, None]], "doc_id long")).collect()
    assert len(read) == len(some) and {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read} == {i: wanted[i] for i in some}
    starts = {r.shard: r.shard_start for r in shard_starts(spark, store).collect()}
    positions = sorted((i, starts[r.shard] + r.offset, r.size) for i, r in found.items())
    without_id = len(library_ids(tokenizer_file, ["no id"])[0]) + 1
    at = without_id  # the row without an id sorts first
    for doc_id, start, size in positions[:-1]:
        assert (start, size) == (at, len(wanted[doc_id]))
        at += size


def test_empty_table(spark, tokenizer_file, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    store = write_store(docs, f"{scratch}/empty", tokenizer_file)
    assert scan(spark, store).count() == 0
    assert locate(spark, store, docs).count() == 0


def test_latin_texts_split_like_all_others():
    every = "".join(map(chr, [*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F)]))
    rng = random.Random(3)
    texts = [every, " ".join(every)] + ["".join(rng.choices(every + " " * 99 + "'st\n" * 30, k=200)) for _ in range(300)]
    for text in texts:
        assert not token_store._NOT_LATIN.search(text)
        assert token_store.split_words(text) == token_store._WORD.findall(text)


def test_every_row_is_in_the_result(spark, tokenizer_file, scratch):
    rows = [(5, "a b"), (5, "again"), (None, "no id"), (None, None), (7, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = token_store_documents(spark, scratch, tokenizer_file).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 5, 5, 7]
    assert [r.indexed for r in got[:2]] == [False, False] and sorted(r.indexed for r in got[2:4]) == [False, True] and got[4].indexed
    assert [r.start for r in got[1:]] == np.cumsum([r.n_tokens for r in got])[:-1].tolist()


def test_other_blocks_are_skipped(spark, tokenizer_file, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 100)
    store = write_store(spark.createDataFrame([(i, "word " * 60) for i in range(200)], "doc_id long, text string"), f"{scratch}/s", tokenizer_file)
    plan = read_documents(spark, store, spark.createDataFrame([(7,)], "doc_id long"))._jdf.queryExecution().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "ids" in line]
    assert pushed and all("shard" in line.split("PushedFilters")[1] and "block" in line.split("PushedFilters")[1] for line in pushed)
