"""The corpus operators applied to the tables of a folder: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import archives, contamination, language_model, licenses, mixing, near_duplicates, neighbours, quality, repeated_lines, token_counts, toxicity, whitening
from keyedflow.llm.tables import fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(part: int = 0):
    return F.coalesce(fold(F.col("doc_id")) == part, F.lit(False)).alias("held_out")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the near-duplicate class it is in, named by the least document id of the class."""
    found = near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = near_duplicates.staged(found.select("doc_id", "class"), "document_classes")
    names = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(names, "class").select("doc_id", "class_id", "class_size")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and the edits of the best matching segment."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    matches = contamination.benchmark_matches(docs, _table(spark, data_dir, "benchmark"))
    found = docs.select("doc_id", F.explode(matches).alias("m"))
    return found.select("doc_id", "m.item_id", "m.start", "m.end", "m.edits")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices per document: places of the fixed phrases, labels of all rules, and the surest find's score."""
    found = licenses.license_finds(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("finds", lambda x: x["always"])

    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["first"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda x: x["sure"])), F.lit(0.0)).alias("score"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs, "size").select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each whole text; ``rejected`` uses the threshold of the document's language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.train_on(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out(), toxicity.toxicity_score(docs, model).alias("score"), "lang")
    rejected = F.col("score") >= toxicity.toxicity_threshold(model, F.col("lang"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), rejected.alias("rejected"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each whole text; 0.3 and more counts as good."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_on(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out(), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document by greedy longest match, with the vocabulary in the folder TOKENIZER_DIR names."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), token_counts.token_count(docs, vocabulary).alias("n_tokens"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and tell how each page was stored."""
    pages = _table(spark, data_dir, "pages")
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    chunks = archives.read_archives(archives.write_archives(pages, row), with_data=False)
    records = chunks.filter("last")
    stored = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each whole text under a byte model and a word baseline; one fold is never learnt from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", _held_out(1), "text")
    return language_model.text_probabilities(docs, ~F.col("held_out"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses because a later one holds them too, and a digest of what stays."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened principal components of every embedding, a row for each."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    found = found.select("vec_id", F.col("count").alias("n"), "deviation", "identity_error", parts)
    return found.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
