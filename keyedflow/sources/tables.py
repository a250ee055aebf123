"""Explicit schemas of the raw input tables and readers for them (batch and streaming).

Reading with an explicit schema skips inference and lets a file stream start without listing data first.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "readings": "seq BIGINT, arrived_at TIMESTAMP, sensor_id BIGINT, event_ms BIGINT, reading STRING",
    "profit_feed": "seq BIGINT, arrived_at TIMESTAMP, line STRING",
    "text_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "people": "person_id BIGINT, name STRING",
    "locations": "person_id BIGINT, location STRING",
    "employee_records": "seq BIGINT, arrived_at TIMESTAMP, record STRING",
    "resignations": "seq BIGINT, arrived_at TIMESTAMP, record STRING",
    "seeds": "seed_id BIGINT, value BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Watch ``folder`` for new parquet files of table ``name`` and read them as a stream.

    Files are taken oldest first. ``glob`` narrows the files read from the folder (for a folder holding several
    tables); ``max_files_per_trigger`` bounds the size of one micro-batch, and so the memory a stateful step
    holds for a key within a batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Integers from ``first`` to ``last``, both included, as column ``value`` (generated in parallel)."""
    return spark.range(first, last + 1, 1, num_partitions).select(F.col("id").alias("value"))


def with_ingestion_time(df: DataFrame, name: str = "ingested_at") -> DataFrame:
    """Stamp rows with the time they were read (one value per query, or per micro-batch on a stream), for
    processing-time windows when a feed carries no arrival time of its own."""
    stamp: Column = F.current_timestamp()
    return df.withColumn(name, stamp)
