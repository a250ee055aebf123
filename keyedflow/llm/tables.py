"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the files, which survive the loss of the executors that wrote them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def added(df: DataFrame, path: str) -> DataFrame:
    """Add the rows of ``df`` to the table in the folder ``path`` and read the whole of it."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold number from the document id; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
