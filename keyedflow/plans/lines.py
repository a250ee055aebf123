"""Jobs over lines of text files (``text_lines``): whole-line frequencies, running counts and sketches.

The whole line is the key: no splitting into words, trimming, case folding or Unicode normalisation. Only lines
longer than one code point are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions import code_point_length
from keyedflow.operators.running import number_bucket, r_count, running
from keyedflow.operators.sketches import frequent_items
from keyedflow.session import fresh_dir
from keyedflow.sinks.text import delimited_line, write_lines
from keyedflow.sources.tables import read_table
from keyedflow.streaming.snapshots import key_bucket

# Running counts in line-id order scan one block of this many ids per task and line.
LINE_ID_BUCKET = 100_000


def kept(lines: DataFrame) -> DataFrame:
    return lines.filter(code_point_length("line") > 1)


def line_frequencies(lines: DataFrame) -> DataFrame:
    return kept(lines).groupBy("line").agg(F.count(F.lit(1)).alias("count"))


def line_frequency_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Count each whole line longer than one character and write ``line count`` text lines to ``output_path``
    (unquoted, replacing earlier output; a new folder under the checkpoint root when not given)."""
    counts = line_frequencies(read_table(spark, data_dir, "text_lines"))
    write_lines(counts, delimited_line(["line", "count"], " "), output_path or fresh_dir(spark, "line_frequency"))
    return counts


LINE_FREQUENCY_SQL = "SELECT line, count(*) AS count FROM text_lines WHERE length(line) > 1 GROUP BY line"


def line_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kept line within each file."""
    rows = kept(read_table(spark, data_dir, "text_lines"))
    return rows.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("count"))


LINE_FREQUENCY_PER_FILE_SQL = """
SELECT file_name, line, count(*) AS count FROM text_lines WHERE length(line) > 1 GROUP BY file_name, line
"""


def running_line_counts(lines: DataFrame) -> DataFrame:
    bucket = number_bucket("line_id", LINE_ID_BUCKET)
    out = running(kept(lines), ["line"], ["line_id"], {"count": r_count()}, bucket=bucket)
    return out.select("line_id", "line", "count")


def line_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every kept line, how many times that exact line has occurred up to it in line-id order."""
    return running_line_counts(read_table(spark, data_dir, "text_lines"))


LINE_RUNNING_COUNT_SQL = """
SELECT line_id, line, count(*) OVER (PARTITION BY line ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS count
FROM text_lines WHERE length(line) > 1
"""


def approx_distinct_lines(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per file and over all files (file_name null): exact line count and estimated distinct lines
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    rows = read_table(spark, data_dir, "text_lines")
    return rows.rollup("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("line", rsd).alias("distinct_lines")
    )


EXACT_DISTINCT_LINES_SQL = """
SELECT file_name, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM text_lines GROUP BY ROLLUP (file_name)
"""


def approx_frequent_lines(
    spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Lines making up at least ``support`` of all lines, with counts that are high by at most ``error`` of all
    lines, from one pass with bounded memory (no line below ``support - error`` is reported)."""
    rows = read_table(spark, data_dir, "text_lines").select("line")
    return frequent_items(rows, "line", support=support, error=error).select(
        "line", F.col("count_estimate").cast("bigint").alias("count_estimate")
    )


EXACT_FREQUENT_LINES_SQL = """
SELECT line, count(*) AS count_estimate FROM text_lines GROUP BY line
HAVING count(*) >= 0.01 * (SELECT count(*) FROM text_lines)
"""


WORD_INDEX_SCHEMA = "word string, file_name string, occurrences bigint, first_line_no bigint, files bigint, bucket int"
WORD_BUCKETS = 64


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Per word and file how often the word occurs and in which line first. Words are runs without white space (ASCII)
    of at least two code points, exactly as they stand."""
    words = F.regexp_extract_all("line", F.lit(r"[^ \t\n\x0B\f\r]+"), F.lit(0))
    rows = lines.select("file_name", "line_no", F.explode(words).alias("word")).filter(code_point_length("word") > 1)
    return rows.groupBy("word", "file_name").agg(F.count("*").alias("occurrences"), F.min("line_no").alias("first_line_no"))


def write_word_index(lines: DataFrame, path: str, buckets: int = WORD_BUCKETS) -> None:
    """Write the word index of ``lines`` to ``path``, replacing an earlier one: a folder for each bucket of words.

    One shuffle by bucket serves both the number of files of each word and the folders; choose ``buckets`` so that one of
    them fits a task."""
    counts = word_occurrences(lines).withColumn("bucket", key_bucket("word", buckets)).repartition("bucket")
    index = counts.withColumn("files", F.count("*").over(Window.partitionBy("bucket", "word")))
    index.sortWithinPartitions("bucket", "word", "file_name").write.mode("overwrite").partitionBy("bucket").parquet(path)


def look_up_word(spark: SparkSession, path: str, word: str, buckets: int = WORD_BUCKETS) -> DataFrame:
    """The files that hold ``word``, from the index at ``path``; reads one bucket only."""
    bucket = spark.range(1).select(key_bucket(F.lit(word), buckets)).first()[0]
    index = spark.read.schema(WORD_INDEX_SCHEMA).parquet(path)
    return index.filter((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")


def text_word_index_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Index the words of all text lines and return the index: word, file_name, occurrences, first_line_no, files."""
    path = output_path or fresh_dir(spark, "word_index")
    write_word_index(read_table(spark, data_dir, "text_lines"), path)
    return spark.read.schema(WORD_INDEX_SCHEMA).parquet(path).drop("bucket")


TEXT_WORD_INDEX_SQL = r"""
WITH w AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM text_lines),
c AS (SELECT word, file_name, count(*) AS occurrences, min(line_no) AS first_line_no FROM w
      WHERE length(word) > 1 GROUP BY word, file_name)
SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c
"""
