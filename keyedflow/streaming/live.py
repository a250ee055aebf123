"""Tables that stay current while a stream runs: product rankings and the latest reading of every sensor.

The jobs take any stream with the columns they name, whatever its source, and run until stopped unless another trigger
is given. Each micro-batch publishes the whole table (see snapshots.py), which can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions import field
from keyedflow.plans import profits, readings
from keyedflow.streaming.runner import start_stream
from keyedflow.streaming.snapshots import SnapshotTable, key_bucket

# ------------------------------------------------------------------------------------ product ranking

RANKING_SCHEMA = "month string, rank int, product string, profit_sum bigint, row_count bigint"


def product_totals(lines: DataFrame) -> DataFrame:
    """Profit and number of valid profit lines for each month and product; every row of ``line`` counts."""
    rows = profits.with_fields(lines.select("line"), dedup=False).filter("profit is not null")
    keys = [field(F.col("__f"), 1).alias("month"), field(F.col("__f"), 2).alias("product")]
    return rows.groupBy(*keys).agg(F.sum("profit").alias("profit_sum"), F.count("*").alias("row_count"))


def top_products(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` products of each month with the largest profit; equal ones in code point order."""
    best = Window.partitionBy("month").orderBy(F.desc("profit_sum"), "product")
    ranked = totals.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "product", "profit_sum", "row_count")


def product_ranking_job(lines: DataFrame, output: str, checkpoint: str, k: int = 10, **trigger) -> StreamingQuery:
    """Keep each month's ``k`` most profitable products current from a stream of profit lines (column ``line``).

    The state holds one total for each month and product; a total can fall, so every micro-batch ranks all of them.
    """
    table = SnapshotTable(lines.sparkSession, output, RANKING_SCHEMA)
    totals = product_totals(lines).writeStream.outputMode("complete")
    return start_stream(totals.foreachBatch(lambda df, batch_id: table.publish(top_products(df, k), batch_id)), checkpoint, **trigger)


def product_ranking(spark: SparkSession, output: str) -> DataFrame:
    """The ranking as last published."""
    return SnapshotTable(spark, output, RANKING_SCHEMA).current()


PRODUCT_RANKING_SQL = r"""
WITH l AS (SELECT unnest(string_split(line, chr(10))) AS line FROM profit_feed WHERE line IS NOT NULL),
s AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM l),
p AS (SELECT f[1] AS month, f[2] AS product, TRY_CAST(trim(f[5]) AS INTEGER) AS profit FROM s
      WHERE len(f) >= 5 AND regexp_full_match(trim(f[5]), '-?[0-9]+')),
t AS (SELECT month, product, CAST(sum(profit) AS BIGINT) AS profit_sum, count(*) AS row_count
      FROM p WHERE profit IS NOT NULL GROUP BY month, product),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY profit_sum DESC, product) AS INTEGER) AS rank FROM t)
SELECT month, rank, product, profit_sum, row_count FROM r WHERE rank <= 10
"""

# ------------------------------------------------------------------------------------- latest readings

LATEST_COLUMNS = ["sensor_id", "seq", "event_time", "arrived_at", "value"]
LATEST_SCHEMA = "sensor_id bigint, seq bigint, event_time timestamp, arrived_at timestamp, value bigint, bucket int"
SENSOR_BUCKETS = 64


def latest_readings(rows: DataFrame) -> DataFrame:
    """Each sensor's reading with the largest event time; of equal ones that with the latest arrival, then seq."""
    newest = F.max(F.struct("event_time", "arrived_at", "seq", "value")).alias("r")
    return rows.groupBy("sensor_id").agg(newest).select("sensor_id", "r.seq", "r.event_time", "r.arrived_at", "r.value")


def latest_reading_job(feed: DataFrame, output: str, checkpoint: str, buckets: int = SENSOR_BUCKETS, **trigger) -> StreamingQuery:
    """Keep a table with the latest valid reading of every sensor of a stream of raw readings.

    Taking the larger of two readings gives the same in any order and however often, so late files and repeated rows
    need no state of their own. A hot sensor's rows shrink to one in each task before they are shuffled.
    """
    table = SnapshotTable(feed.sparkSession, output, LATEST_SCHEMA, by=["bucket"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = table.before(batch_id).select(*LATEST_COLUMNS)
        merged = latest_readings(known.unionByName(latest_readings(batch)))
        table.publish(merged.withColumn("bucket", key_bucket("sensor_id", buckets)).repartition("bucket"), batch_id)

    rows = readings.parse(feed, dedup=False)
    return start_stream(rows.writeStream.foreachBatch(merge), checkpoint, **trigger)


def latest_reading_table(spark: SparkSession, output: str) -> DataFrame:
    """The latest reading of every sensor as last published."""
    return SnapshotTable(spark, output, LATEST_SCHEMA).current().select(*LATEST_COLUMNS)


def latest_reading(spark: SparkSession, output: str, sensor_id: int, buckets: int = SENSOR_BUCKETS) -> DataFrame:
    """One sensor's latest reading; only the bucket that holds the sensor is read."""
    rows = SnapshotTable(spark, output, LATEST_SCHEMA).current()
    bucket = spark.range(1).select(key_bucket(F.lit(sensor_id).cast("bigint"), buckets)).first()[0]
    return rows.filter((F.col("bucket") == bucket) & (F.col("sensor_id") == sensor_id)).select(*LATEST_COLUMNS)


LATEST_READING_SQL = f"""
SELECT sensor_id, seq, event_time, arrived_at, value FROM ({readings.READING_PARSE_SQL})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, arrived_at DESC, seq DESC) = 1
"""
