"""Stored tables that take changes: only the partitions that hold a change are read and written again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import fresh_dir


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_rows(changes: DataFrame, path: str, schema: str, keys: Sequence[str], by: Sequence[str]) -> int:
    """Put the rows of ``changes`` into the table at ``path``, each in place of the one with the same ``keys``.

    ``by`` names the columns the table is partitioned by; the first must depend on the keys alone. Partitions without a
    change stay as they are, and no changes write nothing. Merging the same rows again leaves the same table. Returns the
    number of partitions (values of the first column) written.
    """
    spark = changes.sparkSession
    changes = written(changes, "changes")
    parts = [row[0] for row in changes.select(by[0]).distinct().collect()]
    if parts:
        old, merged = stored(spark, path, schema).filter(F.col(by[0]).isin(parts)), changes
        if not old.isEmpty():
            old = old.join(changes.select(*keys), list(keys), "left_anti")
            # Written before the partitions it was read from are replaced.
            merged = written(old.select(*changes.columns).union(changes), "merged")
        merged.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    return len(parts)
