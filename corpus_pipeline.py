"""From raw documents to piece ids: select, clean, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the ``documents`` table, and works on all documents that its predecessor kept.
Its result is written as Parquet and read again as the next stage's input, so
a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm.decontamination import find_benchmark_items
from logis.llm.line_duplicates import duplicate_lines, remove_lines
from logis.llm.near_duplicates import near_duplicates
from logis.llm.pieces import Vocabulary, encode
from logis.llm.resampling import select_quality
from logis.sources.store import work_root


def _with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose id is (or, with ``left_anti``, is not) among ``ids``; null equals null."""
    return docs.alias("_d").join(ids.alias("_i"), F.col("_d.doc_id").eqNullSafe(F.col("_i.doc_id")), how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _with_ids(docs, select_quality(docs, labels).where("kept"))


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier line equals or resembles.

    A document of which every line went stays with an empty text; the next
    stage keeps one document of all empty ones.
    """
    return remove_lines(docs, duplicate_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that repeat an id stay or go together, and a row without an id stays
    only when no document with one resembles it.
    """
    groups = near_duplicates(docs)
    return _with_ids(docs, groups.where("component_id is null or doc_id = component_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither as it is nor re-parameterised."""
    return _with_ids(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts in ``piece_ids``."""
    return encode(docs, Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_duplicate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder of Parquet tables."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
