"""Running incremental streaming jobs and writing micro-batches idempotently.

Most jobs run with ``trigger(availableNow=True)``: each run takes every file that arrived since the last run, in
one or more micro-batches, then stops, and the next run continues from the same checkpoint. Outputs written from
``foreachBatch`` go to ``<path>/batch_id=<n>`` with overwrite, so a micro-batch replayed after a failure replaces
its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` on everything available now, wait for it to finish and raise any failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_stream(writer: DataStreamWriter, checkpoint: str, **trigger) -> StreamingQuery:
    """Start ``writer`` and return the running query; it takes in new data every ten seconds until stopped.

    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``; with ``availableNow=True`` the query ends once it has
    taken what is there. The same checkpoint continues where an earlier run was stopped.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch.

    Batch 0 is the first of a new checkpoint: it replaces all that an earlier stream left at ``path``.
    """
    if batch_id:
        df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))
    else:
        first = df.withColumn("batch_id", F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        first.partitionBy("batch_id").format(fmt).save(path)


def read_batches(
    spark: SparkSession, path: str, schema: str, before: int | None = None, only: int | None = None
) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (or only batches before ``before``, or batch ``only``),
    with their ``batch_id``; empty when nothing was written yet."""
    full_schema = f"{schema}, batch_id BIGINT"
    try:
        df = spark.read.schema(full_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full_schema)
    if before is not None:
        df = df.filter(df.batch_id < before)
    if only is not None:
        df = df.filter(df.batch_id == only)
    return df
