"""Each operator applied to its whole table in a folder of Parquet tables.

Every function takes ``(spark, data_dir)``; the operators take the DataFrames
read here and know nothing of folders.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm import chat, pieces, token_store, warc
from logis.llm.decontamination import find_benchmark_items
from logis.llm.exact_duplicates import exact_duplicates
from logis.llm.line_duplicates import duplicate_lines
from logis.llm.manifest import dataset_manifest, verify
from logis.llm.near_duplicates import near_duplicates
from logis.llm.repeats import collapse_runs
from logis.llm.resampling import select_quality
from logis.llm.toxicity import score_toxicity
from logis.llm.url_filter import judge_urls
from logis.sources.store import work_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy that stays when texts differ in white space only."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it links to, directly or through others."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def piece_encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them restores its whole text."""
    vocabulary = pieces.Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode(pieces.encode(docs, vocabulary), vocabulary, text_col="decoded")
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").alias("n_pieces"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"),
    )


def token_store_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the binary store, and a checksum of the ids read back from there.

    ``indexed`` tells whether the store's index leads to the record. It does
    but for rows without an id and rows that repeat an earlier one's id.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, data_dir, "documents")
    store = token_store.write_store(docs, work_root(spark, "token-store"), tokenizer_file)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")], pa.int64())
            sizes = pa.array([len(ids.as_buffer()) // 4 for ids in batch.column("ids")], pa.int64())
            names = ["doc_id", "shard", "offset", "size", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes, sums], names)

    stored = token_store.scan(spark, store).mapInArrow(
        checksums, "doc_id long, shard int, offset long, size long, ids_crc32 long"
    )
    located = token_store.locate(spark, store, docs).drop("block").withColumn("indexed", F.lit(True))
    return (
        stored.join(located, ["doc_id", "shard", "offset", "size"], "left")
        .join(F.broadcast(token_store.shard_starts(spark, store)), "shard")
        .select(
            "doc_id",
            (F.col("shard_start") + F.col("offset")).alias("start"),
            F.col("size").alias("n_tokens"),
            "ids_crc32",
            F.coalesce("indexed", F.lit(False)).alias("indexed"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as read back from the web archives it was written to, with the capture that holds its payload."""
    path = f"{work_root(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    return captures.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
        F.col("request.content").alias("request"),
        F.size("metadata").alias("n_metadata"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of every formatted conversation's turns and trained texts, read back from the formatted text."""
    formatted = chat.format_conversations(chat.threads(conversations))
    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "text"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = chat.parse_turns(text)
                trained = "".join(chat.restore(text[s["start"] : s["start"] + s["length"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
                rows.append((len(turns), digest(said), len(trained), digest(trained), len(text), text))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("tree_id"), *columns], names)

    return formatted.mapInArrow(
        read_back,
        f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, text string",
    )


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, as it is or with other numbers, names or units."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance as good text, and whether the weighted draw keeps it."""
    return select_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by a rule or by how it is written."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def superfluous_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the numbers of its lines that an earlier line equals or resembles."""
    return duplicate_lines(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the documents is held out, so that their labels can judge the scores."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def verified_documents(docs: DataFrame) -> DataFrame:
    """Each document's place in the dataset's hash tree, and whether its ``received`` text is the original one."""
    return verify(dataset_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], received_col="received"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document its longest run of repeated words, and checksums of all runs and of the text without the repeats."""
    order = lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.get(F.array_sort(F.transform("runs", order)), F.lit(0))
    length = -F.col("longest.shorter")
    return (
        collapse_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.start",
            length.alias("length"),
            "longest.period",
            F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
