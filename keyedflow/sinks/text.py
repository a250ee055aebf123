"""Text sinks: unquoted delimited lines, ``(a,b)`` tuple lines and size-bounded files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str | Column], sep: str = " ", null_as: str = "") -> Column:
    """Fields joined by ``sep`` with no quoting; a null field is written as ``null_as``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_as)) for c in cols])


def tuple_line(columns: Sequence[str | Column]) -> Column:
    """A row as ``(a,b,...)``; a single column is written bare."""
    if len(columns) == 1:
        c = columns[0]
        return (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.concat(F.lit("("), delimited_line(columns, ","), F.lit(")"))


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    *,
    mode: str = "overwrite",
    line_sep: str = "\n",
    max_records_per_file: int | None = None,
) -> None:
    """Write one text line per row. ``mode='overwrite'`` replaces earlier output; ``'errorifexists'`` refuses to.

    The output is a folder of part files written in parallel (never coalesced to one task).
    """
    writer = df.select(line.alias("value")).write.mode(mode).option("lineSep", line_sep)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = " ", *, mode: str = "overwrite") -> None:
    """All columns of ``df`` as unquoted ``sep``-delimited lines."""
    write_lines(df, delimited_line(df.columns, sep), path, mode=mode)


def write_tuples(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """All columns of ``df`` as ``(a,b,...)`` lines."""
    write_lines(df, tuple_line(df.columns), path, mode=mode)


def file_row_counts(spark, path: str) -> DataFrame:
    """One row per text file under ``path``: file_path and its number of lines."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file_path"))
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))


def write_chunked(df: DataFrame, line: Column, path: str, max_rows: int) -> None:
    """Write lines to files holding at most ``max_rows`` each; the last, shorter chunk of each task is written
    too. The job commits all files at once, so a retried task or job leaves no duplicates."""
    write_lines(df, line, path, mode="overwrite", max_records_per_file=max_rows)
