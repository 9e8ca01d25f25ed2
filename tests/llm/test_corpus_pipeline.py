"""The whole pipeline on a small table, with odd rows and extra columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame(
        [(10_001, None, None, None, None), (10_002, "", "en", "x", 0), (None, "a text without an id", None, None, None)], docs.schema
    )
    current = docs.unionByName(odd)
    sizes = [current.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, current, source).write.parquet(f"{scratch}/{number}")
        result = spark.read.parquet(f"{scratch}/{number}")
        assert result.columns == docs.columns + (["piece_ids"] if name == "pieces" else [])
        assert result.join(current, "doc_id", "left_anti").where("doc_id is not null").count() == 0
        current = result
        sizes.append(current.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.6 * sizes[0]
