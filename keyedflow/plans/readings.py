"""Jobs over the sensor feed ``readings``: parsing, deduplication, running and windowed aggregates, watermarks.

A delivery is one ``seq`` (redelivered copies are whole-row duplicates). Arrival order is ``(arrived_at, seq)``.
Which rows a job uses depends on what it needs:

* valid (``reading_parse``): sensor, event time and an exact 64-bit integer reading;
* timed: event time and reading (sensor ignored) - event-time windows and watermarks;
* counted: sensor and reading (event time ignored) - keyed running aggregates in arrival order;
* valued: a reading alone - arrival-time windows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions import ms_to_timestamp, strict_int, window_start_ms
from keyedflow.operators.dedup import one_per_key
from keyedflow.operators.running import r_count, r_max, r_min, r_sum, running, time_bucket
from keyedflow.operators.sessions import session_bounds
from keyedflow.session import fresh_dir
from keyedflow.sinks.fanout import fan_out
from keyedflow.sinks.text import tuple_line
from keyedflow.sources.tables import SCHEMAS, read_table
from keyedflow.streaming.runner import batch_path, read_batches, write_batch

ARRIVAL = ["arrived_at", "seq"]

# Running aggregates in arrival order scan one slice of arrival time per task and key.
ARRIVAL_BUCKET_SECONDS = 60.0

# The years 1 to 9999 in epoch milliseconds.
FIRST_EVENT_MS, LAST_EVENT_MS = -62_135_596_800_000, 253_402_300_799_999


def arrival_bucket():
    return time_bucket("arrived_at", ARRIVAL_BUCKET_SECONDS)


# ----------------------------------------------------------------------------------------------- parsing


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery (distinct ``seq``), columns unchanged."""
    return one_per_key(raw, ["seq"])


def typed(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Deliveries with the parsed reading as ``value`` (null when unusable). ``dedup=False`` is for input already
    reduced to one row per delivery (a stream deduplicates under its watermark instead)."""
    return (deliveries(raw) if dedup else raw).withColumn("value", strict_int("reading", 64))


def has_event_time() -> F.Column:
    """Whether ``event_ms`` is a moment of the years 1 to 9999, the range of a timestamp; false for null."""
    return F.coalesce(F.col("event_ms").between(FIRST_EVENT_MS, LAST_EVENT_MS), F.lit(False))


def reading_problem() -> F.Column:
    """The first reason a delivery cannot be used as a valid reading, or null."""
    return (
        F.when(F.col("sensor_id").isNull(), F.lit("no_sensor"))
        .when(F.col("event_ms").isNull(), F.lit("no_event_time"))
        .when(~has_event_time(), F.lit("bad_event_time"))
        .when(strict_int("reading", 64).isNull(), F.lit("bad_reading"))
    )


def valid(raw: DataFrame, dedup: bool = True) -> DataFrame:
    t = typed(raw, dedup)
    return t.filter(F.col("sensor_id").isNotNull() & has_event_time() & F.col("value").isNotNull())


def timed(raw: DataFrame, dedup: bool = True) -> DataFrame:
    return typed(raw, dedup).filter(has_event_time() & F.col("value").isNotNull())


def counted(raw: DataFrame, dedup: bool = True) -> DataFrame:
    return typed(raw, dedup).filter(F.col("sensor_id").isNotNull() & F.col("value").isNotNull())


def valued(raw: DataFrame, dedup: bool = True) -> DataFrame:
    return typed(raw, dedup).filter(F.col("value").isNotNull())


def parse(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed valid readings: seq, arrived_at, sensor_id, event_time, value."""
    return valid(raw, dedup).select(
        "seq", "arrived_at", "sensor_id", ms_to_timestamp("event_ms").alias("event_time"), "value"
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Deliveries that cannot be used, with the raw fields and the first reason."""
    return (
        deliveries(raw)
        .withColumn("reason", reading_problem())
        .filter(F.col("reason").isNotNull())
        .select("seq", "arrived_at", "sensor_id", "event_ms", "reading", "reason")
    )


def reading_parse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Valid readings (seq, arrived_at, sensor_id, event_time, value), with the unusable deliveries set aside.

    One pass: every delivery is written once to ``output_path`` (a new folder under the checkpoint root when not
    given), partitioned by ``outcome`` - 'valid' or the first reason it cannot be used - so the quarantine is
    the table's other partitions. The valid rows are read back from the 'valid' partition. A bad row never fails
    the job."""
    path = output_path or fresh_dir(spark, "readings_parsed")
    d = typed(read_table(spark, data_dir, "readings"))
    outcome = F.coalesce(reading_problem(), F.lit("valid"))
    d = d.withColumn("event_time", F.when(has_event_time(), ms_to_timestamp("event_ms"))).withColumn("outcome", outcome)
    d.write.mode("overwrite").partitionBy("outcome").parquet(path)
    parsed = spark.read.schema(d.schema).parquet(path)
    return parsed.filter(F.col("outcome") == "valid").select("seq", "arrived_at", "sensor_id", "event_time", "value")


READING_PARSE_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(reading), '-?[0-9]+')
                     THEN TRY_CAST(trim(reading) AS BIGINT) END AS value FROM d)
SELECT seq, arrived_at, sensor_id, epoch_ms(event_ms) AS event_time, value
FROM t WHERE sensor_id IS NOT NULL AND event_ms BETWEEN -62135596800000 AND 253402300799999 AND value IS NOT NULL
"""


def reading_redelivery_dedup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Each delivery once with all columns unchanged, written to the table at ``table_path`` (replaced, so a rerun
    on the same input leaves the same table; a new folder under the checkpoint root when not given)."""
    path = table_path or fresh_dir(spark, "reading_deliveries")
    deliveries(read_table(spark, data_dir, "readings")).write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["readings"]).parquet(path)


READING_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT seq, arrived_at, sensor_id, event_ms, reading FROM readings"


# ---------------------------------------------------------------------------------------------- quality


def quality_by_sensor(raw: DataFrame, delay_ms: int = 3500) -> DataFrame:
    # Copies are equal in every column, so grouping by all of them counts them and combines before the shuffle.
    copies = raw.groupBy("seq", "arrived_at", "sensor_id", "event_ms", "reading").agg(F.count("*").alias("copies"))
    traced = running(copies, [], ARRIVAL, {"prev_max": r_max("event_ms")}, bucket=arrival_bucket(), inclusive=False)
    # Event times may lie at the ends of the 64-bit range, where their difference doesn't fit.
    behind = F.col("prev_max").cast("decimal(20,0)") - F.col("event_ms").cast("decimal(20,0)")
    late = F.col("event_ms").isNotNull() & (behind > delay_ms)
    return traced.groupBy("sensor_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.count_if(F.col("event_ms").isNull()).alias("no_event_time"),
        F.count_if(strict_int("reading", 64).isNull()).alias("bad_reading"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )


def reading_quality_by_sensor(spark: SparkSession, data_dir: str, delay_ms: int = 3500) -> DataFrame:
    return quality_by_sensor(read_table(spark, data_dir, "readings"), delay_ms)


READING_QUALITY_BY_SENSOR_SQL = """
WITH c AS (SELECT seq, count(*) AS copies, any_value(arrived_at) AS arrived_at, any_value(sensor_id) AS sensor_id,
                  any_value(event_ms) AS event_ms, any_value(reading) AS reading FROM readings GROUP BY seq),
w AS (SELECT *, max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM c)
SELECT sensor_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS deliveries,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicates,
       count(*) FILTER (WHERE event_ms IS NULL) AS no_event_time,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(reading), '-?[0-9]+')
                                  AND TRY_CAST(trim(reading) AS BIGINT) IS NOT NULL, false)) AS bad_reading,
       count(*) FILTER (WHERE event_ms IS NOT NULL AND pm - event_ms > 3500) AS late
FROM w GROUP BY sensor_id
"""


# ------------------------------------------------------------------------------------ running, by sensor


def running_totals(raw: DataFrame) -> DataFrame:
    """Counted readings in arrival order with the sensor's running total and count (copies dropped in the scan)."""
    aggs = {"total": r_sum("value"), "row_count": r_count()}
    return running(counted(raw, dedup=False), ["sensor_id"], ARRIVAL, aggs, bucket=arrival_bucket(), copies_of="seq")


def sensor_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every counted reading, the sensor's running total and count."""
    return running_totals(read_table(spark, data_dir, "readings")).select("seq", "sensor_id", "total", "row_count")


_COUNTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(reading), '-?[0-9]+')
                     THEN TRY_CAST(trim(reading) AS BIGINT) END AS value FROM d),
c AS (SELECT * FROM t WHERE sensor_id IS NOT NULL AND value IS NOT NULL)
"""

SENSOR_RUNNING_TOTAL_SQL = _COUNTED_SQL + """
SELECT seq, sensor_id,
       CAST(sum(value) OVER w AS BIGINT) AS total, count(*) OVER w AS row_count
FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
"""


def running_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every counted reading, the sensor's smallest and largest reading so far."""
    rows = counted(read_table(spark, data_dir, "readings"), dedup=False)
    aggs = {"min_value": r_min("value"), "max_value": r_max("value")}
    out = running(rows, ["sensor_id"], ARRIVAL, aggs, bucket=arrival_bucket(), copies_of="seq")
    return out.select("seq", "sensor_id", "min_value", "max_value")


RUNNING_MIN_MAX_SQL = _COUNTED_SQL + """
SELECT seq, sensor_id, min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
"""


def sensor_count_trigger(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """At every n-th counted reading of a sensor, its cumulative total and count (never reset)."""
    out = running_totals(read_table(spark, data_dir, "readings"))
    return out.filter(F.col("row_count") % n == 0).select("seq", "sensor_id", "total", "row_count")


SENSOR_COUNT_TRIGGER_SQL = f"SELECT * FROM ({SENSOR_RUNNING_TOTAL_SQL}) WHERE row_count % 5 = 0"


def ten_sums(rows: DataFrame, n: int = 10, copies_of: str | None = None) -> DataFrame:
    """Sum of each complete group of ``n`` rows per sensor in arrival order; short last groups give nothing."""
    numbered = running(rows, ["sensor_id"], ARRIVAL, {"k": r_count()}, bucket=arrival_bucket(), copies_of=copies_of)
    grouped = numbered.withColumn("batch_no", F.floor((F.col("k") - 1) / n).cast("bigint") + 1)
    sums = grouped.groupBy("sensor_id", "batch_no").agg(F.sum("value").alias("sum"), F.count(F.lit(1)).alias("c"))
    return sums.filter(F.col("c") == n).select("sensor_id", "batch_no", "sum")


def sensor_ten_sum(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ten_sums(counted(read_table(spark, data_dir, "readings"), dedup=False), n, copies_of="seq")


SENSOR_TEN_SUM_SQL = _COUNTED_SQL + """
, k AS (SELECT sensor_id, value,
               (row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) - 1) // 10 + 1 AS batch_no FROM c)
SELECT sensor_id, CAST(batch_no AS BIGINT) AS batch_no, CAST(sum(value) AS BIGINT) AS sum
FROM k GROUP BY sensor_id, batch_no HAVING count(*) = 10
"""


def open_sums(rows: DataFrame, n: int = 10, copies_of: str | None = None) -> DataFrame:
    """The rows after each sensor's last complete group of ``n``: open_count (1 to n-1) and open_sum."""
    numbered = running(rows, ["sensor_id"], ARRIVAL, {"k": r_count()}, bucket=arrival_bucket(), copies_of=copies_of)
    grouped = numbered.withColumn("batch_no", F.floor((F.col("k") - 1) / n).cast("bigint") + 1)
    sums = grouped.groupBy("sensor_id", "batch_no").agg(
        F.count(F.lit(1)).alias("open_count"), F.sum("value").alias("open_sum")
    )
    return sums.filter(F.col("open_count") < n).select("sensor_id", "open_count", "open_sum")


def sensor_open_sums(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Batch twin of the open-group lookup: per sensor, the counted readings after its last complete group of
    ``n`` (open_count 1 to n-1 and open_sum); sensors at an exact multiple of ``n`` have no row."""
    return open_sums(counted(read_table(spark, data_dir, "readings"), dedup=False), n, copies_of="seq")


# ------------------------------------------------------------------------------------ event-time windows


def tumbling_sums(rows: DataFrame, size_ms: int, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    start = window_start_ms("event_ms", size_ms)
    agg = rows.groupBy(*keys, start.alias("ws")).agg(
        F.sum("value").alias("sum"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.select(
        *keys,
        ms_to_timestamp("ws").alias("window_start"),
        ms_to_timestamp(F.col("ws") + size_ms).alias("window_end"),
        "sum",
        "row_count",
    )


def tumbling_sum(spark: SparkSession, data_dir: str, size_ms: int = 3000) -> DataFrame:
    """Sum and count of all timed readings per epoch-aligned event-time window; no lateness rule."""
    return tumbling_sums(timed(read_table(spark, data_dir, "readings")), size_ms)


_TIMED_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(reading), '-?[0-9]+')
                     THEN TRY_CAST(trim(reading) AS BIGINT) END AS value FROM d),
u AS (SELECT * FROM t WHERE event_ms IS NOT NULL AND value IS NOT NULL)
"""

TUMBLING_SUM_SQL = _TIMED_SQL + """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end,
       CAST(sum(value) AS BIGINT) AS sum, count(*) AS row_count
FROM (SELECT *, event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws FROM u) GROUP BY ws
"""


def sensor_tumbling_stats(spark: SparkSession, data_dir: str, size_ms: int = 60000) -> DataFrame:
    """Per sensor and event-time window: sum, count, min and max of its valid readings."""
    rows = valid(read_table(spark, data_dir, "readings"))
    start = window_start_ms("event_ms", size_ms)
    agg = rows.groupBy("sensor_id", start.alias("ws")).agg(
        F.sum("value").alias("sum"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.select(
        "sensor_id",
        ms_to_timestamp("ws").alias("window_start"),
        ms_to_timestamp(F.col("ws") + size_ms).alias("window_end"),
        "sum",
        "row_count",
        "min_value",
        "max_value",
    )


_VALID_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(reading), '-?[0-9]+')
                     THEN TRY_CAST(trim(reading) AS BIGINT) END AS value FROM d),
v AS (SELECT * FROM t WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND value IS NOT NULL)
"""

SENSOR_TUMBLING_STATS_SQL = _VALID_SQL + """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       CAST(sum(value) AS BIGINT) AS sum, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, event_ms - ((event_ms % 60000) + 60000) % 60000 AS ws FROM v) GROUP BY sensor_id, ws
"""


def sliding_averages(rows: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Per sensor, row count and average value over event-time windows of ``size_ms`` that start every ``slide_ms``.

    Readings are summed in slots that make up the windows, and each window is put together where its first slot is: the
    slots alone are shuffled, not a copy of every reading for each window that holds it.
    """
    slot_ms = math.gcd(size_ms, slide_ms)
    slots = rows.groupBy("sensor_id", F.floor(F.col("event_ms") / slot_ms).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )
    last, step = size_ms // slot_ms - 1, slide_ms // slot_ms
    in_order = Window.partitionBy("sensor_id").orderBy("slot")
    here = slots.select(
        "sensor_id",
        "slot",
        F.lag("slot").over(in_order).alias("before"),
        F.collect_list(F.struct("slot", "n", "s")).over(in_order.rangeBetween(0, last)).alias("slots"),
    )
    # The windows whose first slot with readings is this one start after the slot before it.
    first = F.greatest(F.col("slot") - last, F.col("before") + 1)
    lowest, highest = F.ceil(first / step) * step, F.floor(F.col("slot") / step) * step
    starts = F.when(lowest <= highest, F.sequence(lowest, highest, F.lit(step).cast("bigint")))
    windows = here.select("sensor_id", "slots", F.explode(starts).alias("start"))
    held = F.filter("slots", lambda x: x["slot"] <= F.col("start") + last)

    def total(name: str) -> Column:
        return F.aggregate(held, F.lit(0).cast("bigint"), lambda a, x: a + x[name])

    return windows.select(
        "sensor_id",
        ms_to_timestamp(F.col("start") * slot_ms).alias("window_start"),
        ms_to_timestamp(F.col("start") * slot_ms + size_ms).alias("window_end"),
        total("n").alias("row_count"),
        (total("s") / total("n")).alias("avg_value"),
    )


def sensor_sliding_average(
    spark: SparkSession, data_dir: str, size: str = "60 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Per sensor, row count and average reading over sliding event-time windows."""
    size_ms, slide_ms = (pd.Timedelta(x) // pd.Timedelta(milliseconds=1) for x in (size, slide))
    rows = valid(read_table(spark, data_dir, "readings"), dedup=False)
    return sliding_averages(rows.select("seq", "sensor_id", "event_ms", "value").distinct(), size_ms, slide_ms)


SENSOR_SLIDING_AVERAGE_SQL = _VALID_SQL + """
, k AS (SELECT * FROM v, range(6) r(i))
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       count(*) AS row_count, sum(value) / count(*) AS avg_value
FROM (SELECT *, event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS ws FROM k)
GROUP BY sensor_id, ws
"""


def approx_distinct_sensors_per_window(
    spark: SparkSession, data_dir: str, size_ms: int = 60000, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct sensors per event-time window (HyperLogLog++, relative error ``rsd``)."""
    # Redelivered copies don't change a distinct count.
    rows = valid(read_table(spark, data_dir, "readings"), dedup=False)
    start = window_start_ms("event_ms", size_ms)
    agg = rows.groupBy(start.alias("ws")).agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"))
    return agg.select(
        ms_to_timestamp("ws").alias("window_start"),
        ms_to_timestamp(F.col("ws") + size_ms).alias("window_end"),
        "sensors",
    )


def session_sum(spark: SparkSession, data_dir: str, gap_ms: int = 10000) -> DataFrame:
    """Sessions over all timed readings: a new one starts after a gap of more than ``gap_ms`` in event time."""
    rows = timed(read_table(spark, data_dir, "readings"), dedup=False)
    s = session_bounds(rows, [], "event_ms", gap_ms, tiebreak=["seq"], copies_of="seq")
    agg = s.groupBy("session_ms").agg(
        F.max("event_ms").alias("last_ms"), F.sum("value").alias("sum"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.select(
        ms_to_timestamp("session_ms").alias("session_start"),
        ms_to_timestamp(F.col("last_ms") + gap_ms).alias("session_end"),
        "sum",
        "row_count",
    )


SESSION_SUM_SQL = _TIMED_SQL + """
, g AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (ORDER BY event_ms, seq) <= 10000 THEN 0 ELSE 1 END AS s
        FROM u),
n AS (SELECT *, sum(s) OVER (ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 10000) AS session_end,
       CAST(sum(value) AS BIGINT) AS sum, count(*) AS row_count
FROM n GROUP BY sid
"""


def sensor_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 10000) -> DataFrame:
    """Per sensor, sessions of valid readings split where event time jumps by more than ``gap_ms``."""
    rows = valid(read_table(spark, data_dir, "readings"), dedup=False)
    s = session_bounds(rows, ["sensor_id"], "event_ms", gap_ms, tiebreak=["seq"], copies_of="seq")
    agg = s.groupBy("sensor_id", "session_ms").agg(
        F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("sum")
    )
    return agg.select(
        "sensor_id",
        ms_to_timestamp("session_ms").alias("session_start"),
        ms_to_timestamp(F.col("last_ms") + gap_ms).alias("session_end"),
        "row_count",
        "sum",
    )


SENSOR_SESSIONS_SQL = _VALID_SQL + """
, g AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms, seq) <= 10000
                       THEN 0 ELSE 1 END AS s FROM v),
n AS (SELECT *, sum(s) OVER (PARTITION BY sensor_id ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 10000) AS session_end,
       count(*) AS row_count, CAST(sum(value) AS BIGINT) AS sum
FROM n GROUP BY sensor_id, sid
"""


# ---------------------------------------------------------------------------------- arrival-time windows


def sliding_sum(spark: SparkSession, data_dir: str, size: str = "3 seconds", slide: str = "1 second") -> DataFrame:
    """Sum and count of readings per sliding window of arrival time."""
    rows = valued(read_table(spark, data_dir, "readings"))
    agg = rows.groupBy(F.window("arrived_at", size, slide).alias("w")).agg(
        F.sum("value").alias("sum"), F.count(F.lit(1)).alias("row_count")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sum", "row_count")


SLIDING_SUM_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(reading), '-?[0-9]+')
                     THEN TRY_CAST(trim(reading) AS BIGINT) END AS value FROM d),
u AS (SELECT epoch_us(arrived_at) AS us, value FROM t WHERE value IS NOT NULL),
k AS (SELECT us - us % 1000000 - i * 1000000 AS ws, value FROM u, range(3) r(i))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS sum, count(*) AS row_count
FROM k GROUP BY ws
"""


# ---------------------------------------------------------------------------------------- watermarks


def watermark_trace(rows: DataFrame, delay_ms: int, copies_of: str | None = None) -> DataFrame:
    """Add ``watermark_ms``: the largest event_ms among earlier rows in arrival order minus ``delay_ms``
    (null for the first row). Runs as a parallel prefix scan, not on one task."""
    out = running(
        rows, [], ARRIVAL, {"prev_max": r_max("event_ms")}, bucket=arrival_bucket(), inclusive=False,
        copies_of=copies_of,
    )
    return out.withColumn("watermark_ms", F.col("prev_max") - F.lit(delay_ms)).drop("prev_max")


def reading_watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 3500) -> DataFrame:
    """For every timed reading, the bounded-disorder watermark in force when it arrived and whether it is behind."""
    out = watermark_trace(timed(read_table(spark, data_dir, "readings"), dedup=False), delay_ms, copies_of="seq")
    behind = F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False))
    return out.select("seq", "event_ms", "watermark_ms", behind.alias("behind"))


READING_WATERMARK_TRACE_SQL = _TIMED_SQL + """
, w AS (SELECT seq, event_ms,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3500
                 AS watermark_ms FROM u)
SELECT seq, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS behind FROM w
"""


def late_flags(rows: DataFrame, size_ms: int, copies_of: str | None = None) -> DataFrame:
    """Flag rows whose epoch-aligned window of ``size_ms`` was closed by the ascending watermark (largest earlier
    event time minus 1 ms) when they arrived."""
    out = watermark_trace(rows, 1, copies_of)
    ws = window_start_ms("event_ms", size_ms)
    late = F.coalesce((ws + F.lit(size_ms - 1)) <= F.col("watermark_ms"), F.lit(False))
    return out.withColumn("ws", ws).withColumn("late", late)


def late_readings(spark: SparkSession, data_dir: str, size_ms: int = 3000) -> DataFrame:
    out = late_flags(timed(read_table(spark, data_dir, "readings"), dedup=False), size_ms, copies_of="seq")
    return out.select("seq", ms_to_timestamp("ws").alias("window_start"), "late")


LATE_READINGS_SQL = _TIMED_SQL + """
, w AS (SELECT seq, event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
                 AS wm FROM u)
SELECT seq, epoch_ms(ws) AS window_start, coalesce(ws + 2999 <= wm, false) AS late FROM w
"""


def late_readings_by_sensor(spark: SparkSession, data_dir: str, delay_ms: int = 3500) -> DataFrame:
    """Per sensor: used deliveries, how many were behind the bounded-disorder watermark, and the worst lag."""
    out = watermark_trace(timed(read_table(spark, data_dir, "readings"), dedup=False), delay_ms, copies_of="seq")
    behind = F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False))
    return (
        out.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("used"),
            F.count_if(behind).alias("behind"),
            F.max(F.when(behind, F.col("watermark_ms") - F.col("event_ms"))).alias("max_lag_ms"),
        )
    )


LATE_READINGS_BY_SENSOR_SQL = _TIMED_SQL + """
, w AS (SELECT sensor_id, event_ms,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3500
                 AS wm FROM u)
SELECT sensor_id, count(*) AS used, count(*) FILTER (WHERE event_ms <= wm) AS behind,
       max(wm - event_ms) FILTER (WHERE event_ms <= wm) AS max_lag_ms
FROM w WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def watermark_kept_window_sums(
    rows: DataFrame, size_ms: int, delay_ms: int = 1, keys: list[str] | None = None, copies_of: str | None = None
) -> DataFrame:
    """Window sums of the rows that the watermark (largest earlier event time minus ``delay_ms``) did not drop,
    by the exact per-row rule; the batch form of the streaming window jobs."""
    keys = keys or []
    traced = watermark_trace(rows, delay_ms, copies_of)
    ws = window_start_ms("event_ms", size_ms)
    late = F.coalesce((ws + F.lit(size_ms - 1)) <= F.col("watermark_ms"), F.lit(False))
    kept = traced.withColumn("ws", ws).filter(~late)
    agg = kept.groupBy(*keys, "ws").agg(F.sum("value").alias("sum"))
    return agg.select(
        *keys,
        ms_to_timestamp("ws").alias("window_start"),
        ms_to_timestamp(F.col("ws") + size_ms).alias("window_end"),
        "sum",
    )


def watermark_window_sums(spark: SparkSession, data_dir: str, size_ms: int = 3000) -> DataFrame:
    """Batch twin of the all-sensor window stream: window sums of timed readings that the ascending watermark
    (largest earlier event time minus 1 ms) did not drop when they arrived."""
    rows = timed(read_table(spark, data_dir, "readings"), dedup=False)
    return watermark_kept_window_sums(rows, size_ms, 1, copies_of="seq")


def sensor_watermark_window_sums(
    spark: SparkSession, data_dir: str, size_ms: int = 3000, delay_ms: int = 3500
) -> DataFrame:
    """Batch twin of the per-sensor window stream: per sensor and window, the sum of valid readings not behind the
    bounded-disorder watermark of all sensors (largest earlier event time minus ``delay_ms``)."""
    rows = valid(read_table(spark, data_dir, "readings"), dedup=False)
    return watermark_kept_window_sums(rows, size_ms, delay_ms, ["sensor_id"], copies_of="seq")


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that cannot be used as valid readings, with the raw fields and the first reason."""
    return quarantine(read_table(spark, data_dir, "readings"))


READING_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
r AS (SELECT *, CASE WHEN sensor_id IS NULL THEN 'no_sensor' WHEN event_ms IS NULL THEN 'no_event_time'
                     WHEN event_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_event_time'
                     WHEN NOT coalesce(regexp_full_match(trim(reading), '-?[0-9]+')
                                       AND TRY_CAST(trim(reading) AS BIGINT) IS NOT NULL, false) THEN 'bad_reading'
                END AS reason FROM d)
SELECT seq, arrived_at, sensor_id, event_ms, reading, reason FROM r WHERE reason IS NOT NULL
"""


WATERMARK_WINDOW_SUMS_SQL = _TIMED_SQL + """
, w AS (SELECT value, event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
                 AS wm FROM u)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, CAST(sum(value) AS BIGINT) AS sum
FROM w WHERE NOT coalesce(ws + 2999 <= wm, false) GROUP BY ws
"""

SENSOR_WATERMARK_WINDOW_SUMS_SQL = _VALID_SQL + """
, w AS (SELECT sensor_id, value, event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3500
                 AS wm FROM v)
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, CAST(sum(value) AS BIGINT) AS sum
FROM w WHERE NOT coalesce(ws + 2999 <= wm, false) GROUP BY sensor_id, ws
"""

OPEN_SUMS_SQL = _COUNTED_SQL + """
, k AS (SELECT sensor_id, value,
               (row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) - 1) // 10 AS b FROM c),
g AS (SELECT sensor_id, b, count(*) AS open_count, CAST(sum(value) AS BIGINT) AS open_sum FROM k GROUP BY sensor_id, b)
SELECT sensor_id, open_count, open_sum FROM g WHERE open_count < 10
"""


# ------------------------------------------------------------------------------------------- fan-out


def fan_out_window_sums(
    spark: SparkSession, data_dir: str, output_root: str | None = None, size_ms: int = 3000, batch_id: int = 0
) -> DataFrame:
    """Tumbling window sums computed once and written to two outputs: ``<root>/text`` as ``(start_ms,sum)`` lines
    and ``<root>/table`` as a parquet table, both under their batch id so a retry leaves no duplicates. Returns
    the rows of the table output."""
    root = output_root or fresh_dir(spark, "fan_out_window_sums")
    sums = tumbling_sums(timed(read_table(spark, data_dir, "readings")), size_ms)
    text_path, table_path = f"{root}/text", f"{root}/table"

    def to_text(df: DataFrame, bid: int) -> None:
        df.select(tuple_line([F.unix_millis("window_start"), "sum"]).alias("value")).write.mode("overwrite").text(
            batch_path(text_path, bid)
        )

    fan_out(sums, {"text": to_text, "table": lambda df, bid: write_batch(df, table_path, bid)}, batch_id)
    schema = "window_start timestamp, window_end timestamp, sum bigint, row_count bigint"
    return read_batches(spark, table_path, schema).drop("batch_id")
