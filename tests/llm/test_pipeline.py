"""The corpus pipeline on a small folder of the test tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns[: len(docs.columns)] == docs.columns and len(kept.columns) == len(docs.columns) + 4
    assert 0 < kept.count() < docs.count()
    assert kept.count() == kept.dropDuplicates(["text"]).count()
