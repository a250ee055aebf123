"""Loading the raw feeds into clean tables, with unusable deliveries set aside and every received row accounted for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import before_first, drop_trailing_cr, fields
from keyedflow.plans import profits, readings
from keyedflow.session import fresh_dir
from keyedflow.sinks.partitions import merge_rows, stored
from keyedflow.sources.tables import SCHEMAS, read_table

FEEDS = ["readings", "profit_feed", "employee_records", "resignations"]


def with_reason(deliveries: DataFrame, feed: str) -> DataFrame:
    """Add ``reason``: the first one why a delivery of ``feed`` can't be used, null for a valid one."""
    if feed == "readings":
        return deliveries.withColumn("reason", readings.reading_problem())
    if feed == "profit_feed":
        return profits.with_fields(deliveries, dedup=False).withColumn("reason", F.nullif(profits.outcome(), F.lit("valid")))
    record = F.coalesce(drop_trailing_cr("record"), F.lit(""))
    if feed == "employee_records":
        return deliveries.withColumn("reason", F.when(F.size(fields(record)) < 4, F.lit("short")))
    return deliveries.withColumn("reason", F.when(before_first(record) == "", F.lit("no_id")))


def _schema(feed: str) -> str:
    return f"{SCHEMAS[feed]}, reason string, rows_by_file map<string,bigint>, hour bigint, outcome string"


def load_feed(rows: DataFrame, feed: str, path: str, source: Column | None = None) -> None:
    """Add raw rows of ``feed`` to its table below ``path``: one row for each delivery (``seq``), however often it came.

    The table is partitioned by hour of arrival and outcome: ``loaded`` holds the clean deliveries, ``quarantined`` the
    others with their reason. Each delivery keeps how many rows of it every input file held, so loading a file again
    changes nothing, while a copy in another file is counted. Only hours that occur in the input are read and written.
    ``source`` names the input file, by default that of the row.
    """
    raw = [c.split()[0] for c in SCHEMAS[feed].split(", ")]
    rows = rows.select(*raw, (source if source is not None else F.col("_metadata.file_path")).alias("file"))
    counts = rows.groupBy(*raw, "file").agg(F.count("*").alias("rows")).groupBy(*raw)
    new = counts.agg(F.map_from_entries(F.collect_list(F.struct("file", "rows"))).alias("new"))
    new = with_reason(new, feed).withColumn("hour", F.floor(F.unix_seconds("arrived_at") / 3600))

    hours = [row[0] for row in rows.select(F.floor(F.unix_seconds("arrived_at") / 3600)).distinct().collect()]
    known = stored(rows.sparkSession, f"{path}/{feed}", _schema(feed)).filter(F.col("hour").isin(hours))
    known = known.select("seq", "hour", F.col("rows_by_file").alias("old"))
    old = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,bigint>")), lambda file, n: ~F.map_contains_key("new", file))
    merged = new.join(known, ["seq", "hour"], "left").withColumns({
        "rows_by_file": F.map_concat("new", old),
        "outcome": F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")),
    })
    merge_rows(merged.select(*raw, "reason", "rows_by_file", "hour", "outcome"), f"{path}/{feed}", _schema(feed), ["seq", "hour"], ["hour", "outcome"])


def clean_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The valid deliveries of a loaded feed, each once, with the feed's own columns."""
    rows = stored(spark, f"{path}/{feed}", _schema(feed)).filter("outcome = 'loaded'")
    return rows.select(*[c.split()[0] for c in SCHEMAS[feed].split(", ")])


def quarantined(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The deliveries of a loaded feed that can't be used: feed, its raw columns and the reason."""
    rows = stored(spark, f"{path}/{feed}", _schema(feed)).filter("outcome = 'quarantined'")
    return rows.select(F.lit(feed).alias("feed"), *[c.split()[0] for c in SCHEMAS[feed].split(", ")], "reason")


def load_account(spark: SparkSession, path: str) -> DataFrame:
    """Per feed and hour of arrival: rows received, copies among them, and deliveries loaded and quarantined."""

    def account(feed: str) -> DataFrame:
        rows = stored(spark, f"{path}/{feed}", _schema(feed))
        received = F.aggregate(F.map_values("rows_by_file"), F.lit(0).cast("bigint"), lambda a, n: a + n)
        return rows.groupBy(F.lit(feed).alias("feed"), F.timestamp_seconds(F.col("hour") * 3600).alias("hour")).agg(
            F.sum(received).alias("received"),
            (F.sum(received) - F.count("*")).alias("copies"),
            F.count_if(F.col("reason").isNull()).alias("loaded"),
            F.count("reason").alias("quarantined"),
        )

    return reduce(DataFrame.unionByName, map(account, FEEDS))


def feed_load_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load all four feeds of ``data_dir`` into the tables below ``output_path`` and return the account of all loads."""
    path = output_path or fresh_dir(spark, "feeds")
    for feed in FEEDS:
        load_feed(read_table(spark, data_dir, feed), feed, path)
    return load_account(spark, path)


FEED_LOAD_SQL = r"""
WITH a AS (
  SELECT 'readings' AS feed, seq, arrived_at, sensor_id IS NOT NULL AND event_ms BETWEEN -62135596800000 AND 253402300799999
         AND regexp_full_match(trim(reading), '-?[0-9]+') AND TRY_CAST(trim(reading) AS BIGINT) IS NOT NULL AS ok FROM readings
  UNION ALL
  SELECT 'profit_feed', seq, arrived_at, len(f) >= 5 AND regexp_full_match(trim(f[5]), '-?[0-9]+')
         AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM profit_feed)
  UNION ALL
  SELECT 'employee_records', seq, arrived_at, len(string_split(regexp_replace(record, '\r$', ''), ',')) >= 4 FROM employee_records
  UNION ALL
  SELECT 'resignations', seq, arrived_at, split_part(regexp_replace(record, '\r$', ''), ',', 1) <> '' FROM resignations)
SELECT feed, date_trunc('hour', arrived_at) AS hour, count(*) AS received, count(*) - count(DISTINCT seq) AS copies,
       count(DISTINCT seq) FILTER (coalesce(ok, false)) AS loaded, count(DISTINCT seq) FILTER (NOT coalesce(ok, false)) AS quarantined
FROM a GROUP BY ALL
"""
