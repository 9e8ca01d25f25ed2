"""Token ids of a corpus as raw binary blocks, with an index that finds any document at once.

A store is a folder with two tables:

``blocks``
    Raw little-endian ids of consecutive documents, in ascending order of
    document id over all shards. Ids take two bytes when the vocabulary fits,
    else four. Beside the payload stand the ids and sizes of its documents.
``index``
    A minimal perfect hash of all document ids, cut into buckets. A bucket
    holds one slot per document and nothing for empty places: a key's slot is
    found from a few bits, the slot's fingerprint tells whether the key is
    there at all, and its entry names the shard, the block and the offset in
    the shard.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logis.llm.arrays import WordTable, small_batches
from logis.sources.store import materialize

# Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
# Average number of keys per index bucket; hashing keeps the real number close to it.
BUCKET_KEYS = 1 << 16
# Bytes of text tokenized at a time; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20
# Bytes of a row group of the block table: few blocks share one, so that reading one document reads little else.
ROW_GROUP_BYTES = 1 << 22
# Distinct words a Python worker remembers from one batch to the next.
KNOWN_WORDS = 1 << 18
_WORDS_AT_ONCE = 10_000
# The split pattern of byte-level byte-pair tokenizers: contractions, letters, numbers, other characters, white space.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same pattern for texts in Latin letters and common punctuation, which short lists of characters match faster.
_LETTERS, _NUMBERS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN_WORD = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_BLANKS}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
)
_NOT_LATIN = re.compile(r"[^\x00-\u024f\u2010-\u2027\u2030-\u205e]")

_BLOCKS = "shard int, block int, ids binary, doc_ids array<long>, offsets array<long>, sizes array<long>"
_INDEX = (
    "bucket long, levels array<int>, bits binary, fingerprints binary, "
    "shards binary, blocks binary, offsets binary, sizes binary"
)
_ENTRY = {"shard": "<i4", "block": "<i4", "offset": "<i8", "size": "<i8"}


def split_words(text: str) -> list[str]:
    """The pieces of a text that byte-level byte-pair tokenizers never join."""
    return (_WORD if _NOT_LATIN.search(text) else _LATIN_WORD).findall(text)


@dataclass(frozen=True)
class TokenStore:
    """Where a store lies and how wide its ids are."""

    path: str
    id_bytes: int

    def blocks(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_BLOCKS).parquet(f"{self.path}/blocks")

    def index(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_INDEX).parquet(f"{self.path}/index")


class WordTokenizer:
    """Tokenizes texts with a byte-level byte-pair tokenizer, each distinct word once.

    Such tokenizers split a text by a fixed pattern first and never join across
    its pieces, so tokenizing the pieces gives the ids of the whole text. As in
    the tokenizer itself, a control string inside a text gets its own id.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        control = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.control = re.compile(f"({'|'.join(sorted(control, key=len, reverse=True)) or '(?!)'})")
        self.words = WordTable(self._tokenize, KNOWN_WORDS)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(words[at : at + _WORDS_AT_ONCE], add_special_tokens=False)
            parts = [e.ids for e in encoded]
            ids.append(np.fromiter(chain.from_iterable(parts), np.int32))
            counts += map(len, parts)
        return np.concatenate(ids), np.array(counts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        return self.words.encode(map(self._split, texts))

    def _split(self, text: str) -> list[str]:
        if not self.control.search(text):
            return split_words(text)
        between, *others = self.control.split(text)
        words = split_words(between)
        for control, between in zip(others[::2], others[1::2]):
            words += [control, *split_words(between)]
        return words


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which goes on to later tasks with the words it knows."""
    return WordTokenizer(definition)


def write_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str, text_col: str
) -> TokenStore:
    """Tokenize all texts in order of document id and write them as blocks."""
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_bytes = 2 if max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(definition)
        shard, block, offset = TaskContext.get().partitionId(), 0, 0
        payload, doc_ids, offsets, sizes, held = [], [], [], [], 0

        def close() -> pa.RecordBatch:
            row = {
                "shard": shard, "block": block, "ids": b"".join(payload),
                "doc_ids": doc_ids, "offsets": offsets, "sizes": sizes,
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        longs = pa.list_(pa.int64())
        arrow = pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()),
             ("doc_ids", longs), ("offsets", longs), ("sizes", longs)]
        )
        for batch in small_batches(batches, "text", BATCH_BYTES):
            encoded, counts = tokenizer.encode([text or "" for text in batch.column(1).to_pylist()])
            for doc_id, ids in zip(batch.column(0).to_pylist(), np.split(encoded, np.cumsum(counts)[:-1])):
                payload.append(np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes())
                doc_ids.append(doc_id)
                offsets.append(offset)
                sizes.append(len(ids) + 1)
                offset += len(ids) + 1
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield close()
                    block, held = block + 1, 0
                    payload, doc_ids, offsets, sizes = [], [], [], []
        if doc_ids:
            yield close()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCKS).write.option("parquet.block.size", ROW_GROUP_BYTES).option(
        "parquet.block.size.row.check.min", 1
    ).parquet(f"{path}/blocks")
    return TokenStore(path, id_bytes)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys, different for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, -1) >> np.uint64(32)).astype("<u4")


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the levels of a minimal perfect hash of distinct keys.

    On each level the keys that have their place to themselves set its bit;
    the others go on to the next level.
    """
    levels, bits, seed = [], [], 0
    while len(keys):
        size = 2 * len(keys) + 1
        place = (_mix(keys, seed) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(size)
        bits.append(alone)
        keys, seed = keys[~alone[place]], seed + 1
    return levels, np.concatenate(bits) if bits else np.zeros(0, bool)


def find_slots(keys: np.ndarray, levels: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each key; a key outside the hashed set gets any slot or -1."""
    rank, slots = np.cumsum(bits) - 1, np.full(len(keys), -1, np.int64)
    base, open_ = 0, np.arange(len(keys))
    for seed, size in enumerate(levels):
        place = base + (_mix(keys[open_], seed) % np.uint64(size)).astype(np.int64)
        hit = bits[place]
        slots[open_[hit]] = rank[place[hit]]
        open_, base = open_[~hit], base + size
    return slots


def _index_bucket(entries: pd.DataFrame) -> pd.DataFrame:
    """Index row of one bucket of distinct document ids."""
    keys = entries["doc_id"].to_numpy(np.int64)
    levels, bits = perfect_hash(keys)
    order = np.argsort(find_slots(keys, levels, bits))
    row = {
        "bucket": entries["bucket"].iloc[0],
        "levels": levels,
        "bits": np.packbits(bits).tobytes(),
        "fingerprints": _fingerprint(keys[order]).tobytes(),
    }
    return pd.DataFrame([row | {f"{n}s": entries[n].to_numpy()[order].astype(kind).tobytes() for n, kind in _ENTRY.items()}])


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")


def write_index(spark: SparkSession, store: TokenStore) -> None:
    """Build the index from the blocks' document lists, one task per group of buckets."""
    blocks = store.blocks(spark)
    documents = blocks.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    entries = blocks.select("shard", "block", F.inline(F.arrays_zip("doc_ids", "offsets", "sizes")))
    # The first record of each id; equal ids are reduced before they meet in a bucket.
    first = F.min(F.struct("shard", F.col("offsets").alias("offset"), "block", F.col("sizes").alias("size"))).alias("first")
    entries = entries.where("doc_ids is not null").groupBy(F.col("doc_ids").alias("doc_id")).agg(first)
    entries = entries.select("doc_id", "first.*", _bucket("doc_id", 1 + documents // BUCKET_KEYS))
    entries.groupBy("bucket").applyInPandas(_index_bucket, _INDEX).write.parquet(f"{store.path}/index")


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize, store and index a table of documents in a new folder.

    ``end_id`` follows each document. A null text counts as empty, so it is
    stored as the end id alone. Rows with a null or repeated document id are
    stored like any other, but the index leads only to the first row of an id.
    """
    store = write_blocks(docs, path, tokenizer_file, end_id, id_col, text_col)
    write_index(docs.sparkSession, store)
    return store


def locate(spark: SparkSession, store: TokenStore, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Where the documents with the given ids lie: ``doc_id``, ``shard``, ``block``, ``offset`` in the shard and ``size``.

    Ids that the store does not hold are left out; ids given twice come once.
    """
    index = store.index(spark)
    # Each bucket is one row of the index, so their number is the modulus that built it.
    documents = store.blocks(spark).agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    keys = keys.select(F.col(key_col).cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    keys = keys.withColumn("bucket", _bucket("doc_id", 1 + documents // BUCKET_KEYS))

    def find(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = ["doc_id", *_ENTRY]
        if wanted.empty or rows.empty:
            return pd.DataFrame({n: np.empty(0, np.int64) for n in names})
        row, ids = rows.iloc[0], wanted["doc_id"].to_numpy(np.int64)
        levels = list(row["levels"])
        slots = find_slots(ids, levels, np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(levels)).view(bool))
        known = (slots >= 0) & (np.frombuffer(row["fingerprints"], "<u4")[slots] == _fingerprint(ids))
        at = slots[known]
        values = [np.frombuffer(row[f"{n}s"], kind)[at] for n, kind in _ENTRY.items()]
        return pd.DataFrame(dict(zip(names, [ids[known], *values])))

    return keys.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        find, "doc_id long, shard int, block int, offset long, size long"
    )


def read_documents(spark: SparkSession, store: TokenStore, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """The documents with the given ids: ``doc_id`` and ``ids`` as 32-bit little-endian bytes.

    The index tells which blocks hold them, and the scan skips files and row
    groups without such a block. Ids that the store does not hold are left out.
    """
    places = materialize(locate(spark, store, keys, key_col))
    # At most as many numbers as there are shards, and as the longest shard has blocks.
    wanted = [F.col(c).isin([r[0] for r in places.select(c).distinct().collect()]) for c in ("shard", "block")]
    first = 1 + (F.col("offset") - F.get("offsets", F.lit(0))) * store.id_bytes
    ids = F.substring("ids", first.cast("int"), (F.col("size") * store.id_bytes).cast("int")).alias("ids")

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide = [np.frombuffer(i.as_buffer(), f"<u{store.id_bytes}").astype("<u4").tobytes() for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(wide, pa.binary())], ["doc_id", "ids"])

    blocks = store.blocks(spark).where(wanted[0] & wanted[1]).select("shard", "block", "ids", "offsets")
    return blocks.join(places, ["shard", "block"]).select("doc_id", ids).mapInArrow(widen, "doc_id long, ids binary")


def shard_starts(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Number of ids in all shards before each one; a row per shard."""
    sizes = store.blocks(spark).groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))


def scan(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Every stored document in its block: ``doc_id``, ``shard``, ``offset``, ``ids`` as 32-bit little-endian bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{store.id_bytes}").astype("<u4")
                ends = np.cumsum(row["sizes"])
                parts = [ids[e - s : e].tobytes() for e, s in zip(ends.tolist(), row["sizes"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(parts), pa.int32()),
                     pa.array(row["offsets"], pa.int64()), pa.array(parts, pa.binary())],
                    ["doc_id", "shard", "offset", "ids"],
                )

    return store.blocks(spark).mapInArrow(run, "doc_id long, shard int, offset long, ids binary")
