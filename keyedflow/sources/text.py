"""Text file sources: bounded folders of text files and watched folders, one row per line.

Lines split on ``\\n``, ``\\r\\n`` or ``\\r``; a missing final newline is fine. Line numbers are derived without a
pass over a whole file in one task: within a file split the reader's row order is the line order, so each line is
numbered inside its split and the line counts of the file's earlier splits are added (a keyed running count with
the split as bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.running import r_count, running
from keyedflow.streaming.runner import run_available


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: file_name (full path), line_no (1-based) and line."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    numbered = running(raw, ["file_name"], ["__block", "__pos"], {"line_no": r_count()}, bucket=F.col("__block"))
    return numbered.select("file_name", "line_no", "line")


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, line_sep: str | None = None
) -> DataFrame:
    """Lines of text files as they land in ``folder``: file_name and line. ``line_sep`` is the only line end if given. For
    a socket source use
    ``spark.readStream.format("socket")`` instead; it cannot be replayed after a failure, a folder can."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def collect_stream_lines(spark: SparkSession, folder: str, output: str, checkpoint: str) -> None:
    """Copy the lines that arrived in ``folder`` since the last call into a parquet table at ``output``."""
    sink = stream_lines(spark, folder).writeStream.format("parquet").option("path", output)
    run_available(sink, checkpoint)
