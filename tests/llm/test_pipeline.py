"""The whole pipeline, on a real table folder and on small made-up ones."""

import os

import corpus_pipeline
from tests.llm.test_documents import SCHEMA, made_up_rows


def run_over(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6 w7 w8 w9")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard"] and result.count() > docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, docs, folder).count() > 0.85 * docs.count(), name


def test_pipeline_with_odd_and_without_rows(spark, tmp_path):
    assert run_over(spark, tmp_path / "odd", made_up_rows()).count() > 0
    assert run_over(spark, tmp_path / "none", []).count() == 0
