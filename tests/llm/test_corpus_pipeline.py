"""The whole pipeline on a small corpus and on one with nulls and repeated rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    kept = out.select("doc_id").distinct().count()
    assert 0.5 * documents.count() < kept < documents.count()
    assert out.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
