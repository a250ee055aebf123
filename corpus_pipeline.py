"""A training corpus from raw documents: drop toxic and poor texts, near copies and benchmark passages, then mix sources.

``run(spark, data_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder. Each stage reads what the one
before has written. All but the last keep the columns of ``documents``; the last adds how many words of each document
the mix takes, and leaves out documents of which it takes none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import contamination, mixing, near_duplicates, quality, toxicity
from keyedflow.llm.tables import staged, unused_name

LEAST_QUALITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold of their language."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = unused_name(docs, "score")
    scored = docs.withColumn(score, toxicity.toxicity_score(docs, model))
    return scored.filter(F.col(score) < toxicity.toxicity_threshold(model, F.col("lang"))).drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.3."""
    model = quality.train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = unused_name(docs, "score")
    return docs.withColumn(score, quality.quality_score(docs, model)).filter(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies: of the class's least text the one with the least id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    node, group = classes.columns[-2:]
    row = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")
    return classes.filter(F.col(node) == F.col(group)).groupBy(node).agg(row).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = unused_name(docs, "found")
    matches = contamination.benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.withColumn(found, matches).filter(F.size(found) == 0).drop(found)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with their size and how many words of them it takes, repeats counted."""
    size = unused_name(docs, "size")
    mixed = mixing.mix_sources(docs.withColumn(size, mixing.word_count(F.col("text"))), size)
    return mixed.filter(F.col(mixed.columns[-1]) > 0)


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop poor", drop_poor),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mix to targets", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
