"""Reports for those who run the sensors and their streams: hourly levels, outlying readings, and how long a window
stream has to wait for late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions import ms_to_timestamp, window_start_ms
from keyedflow.operators.ranks import values_at_ranks
from keyedflow.plans.readings import _TIMED_SQL, _VALID_SQL, ARRIVAL, LAST_EVENT_MS, reading_parse, timed, valid, watermark_trace
from keyedflow.session import fresh_dir
from keyedflow.sources.tables import read_table

HOUR_MS = 3_600_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back, for tables read more than once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------------------------------- hourly levels


def hourly_levels(rows: DataFrame, hold_ms: int = HOUR_MS) -> DataFrame:
    """Per sensor and UTC hour the average of its values, each weighted by the milliseconds it was in force.

    A value holds until the sensor's next event time, ``hold_ms`` at most. So the next event only matters within the
    same or the following stretch of ``hold_ms``, and a sensor's history is split into such stretches: a task orders one
    value per millisecond of a stretch at most. Of values at the same event time the last to arrive counts.
    """
    part = window_start_ms("event_ms", hold_ms)
    firsts = rows.groupBy("sensor_id", (part - hold_ms).alias("part")).agg(F.min("event_ms").alias("following"))
    values = rows.groupBy("sensor_id", "event_ms").agg(F.max_by("value", F.struct(*ARRIVAL)).alias("value"))
    own = Window.partitionBy("sensor_id", "part").orderBy("event_ms")
    values = values.withColumn("part", part).withColumn("next", F.lead("event_ms").over(own))
    # Null entries don't count in least(); the last one keeps the hours within the range of a timestamp.
    until = F.least(F.coalesce("next", "following"), F.col("event_ms") + hold_ms, F.lit(LAST_EVENT_MS + 1))
    held = values.join(firsts, ["sensor_id", "part"], "left").withColumn("until", until)
    first, last = window_start_ms("event_ms", HOUR_MS), window_start_ms(F.col("until") - 1, HOUR_MS)
    held = held.withColumn("hour", F.explode(F.sequence(first, last, F.lit(HOUR_MS).cast("long"))))
    ms = F.least("until", F.col("hour") + HOUR_MS) - F.greatest("event_ms", "hour")
    held = held.select("sensor_id", "hour", ms.alias("ms"), (F.col("value").cast("decimal(19,0)") * ms.cast("decimal(12,0)")).alias("weighted"))
    sums = held.groupBy("sensor_id", "hour").agg(F.sum("ms").alias("covered_ms"), F.sum("weighted").alias("total"))
    # Whole part and rest apart: the average of equal values is then that value, however large.
    covered = F.col("covered_ms").cast("decimal(19,0)")
    level = F.expr("total div cast(covered_ms AS decimal(19,0))").cast("double") + (F.col("total") % covered).cast("double") / F.col("covered_ms")
    return sums.select("sensor_id", ms_to_timestamp("hour").alias("hour_start"), "covered_ms", level.alias("level"))


def sensor_hourly_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly levels of all valid readings; bursts of readings don't distort them."""
    # Redelivered copies need no removal: of equal rows any may be the last.
    return hourly_levels(valid(read_table(spark, data_dir, "readings"), dedup=False))


SENSOR_HOURLY_LEVEL_SQL = _VALID_SQL + """
, l AS (SELECT sensor_id, event_ms, arg_max(value, (arrived_at, seq)) AS value FROM v GROUP BY sensor_id, event_ms),
n AS (SELECT *, least(lead(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms), event_ms + 3600000) AS until
      FROM l),
h AS (SELECT *, unnest([event_ms // 3600000, event_ms // 3600000 + 1]) AS hour FROM n),
m AS (SELECT sensor_id, hour, value, least(until, (hour + 1) * 3600000) - greatest(event_ms, hour * 3600000) AS ms
      FROM h)
SELECT sensor_id, epoch_ms(hour * 3600000) AS hour_start, CAST(sum(ms) AS BIGINT) AS covered_ms,
       CAST(sum(value::HUGEINT * ms) AS DOUBLE) / sum(ms) AS level
FROM m WHERE ms > 0 GROUP BY sensor_id, hour
"""


# ---------------------------------------------------------------------------------------------- outliers


def outliers(rows: DataFrame) -> DataFrame:
    """Rows whose value lies more than 1.5 times the distance of the quartiles outside their sensor's quartiles.

    ``rows`` is read twice. The quartiles are exact, and so is the comparison, over the whole 64-bit range.
    """
    counts = stored(rows.groupBy("sensor_id", "value").agg(F.count("*").alias("n")), "value_counts")
    wanted = [F.struct(F.lit(f"q{k}").alias("name"), F.expr(f"({k} * sum(n) + 3) div 4").alias("rank")) for k in (1, 3)]
    ranks = counts.groupBy("sensor_id").agg(F.array(*wanted).alias("wanted")).select("sensor_id", F.inline("wanted"))
    found = values_at_ranks(counts, ranks, "sensor_id")
    quartiles = found.groupBy("sensor_id").agg(*(F.max(F.when(F.col("name") == q, F.col("value"))).alias(q) for q in ("q1", "q3")))
    value, q1, q3 = (F.col(c).cast("decimal(19,0)") for c in ("value", "q1", "q3"))
    return rows.join(quartiles, "sensor_id").filter(F.greatest(q1 - value, value - q3) * 2 > (q3 - q1) * 3)


def sensor_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings far outside their own sensor's usual range, with that sensor's quartiles."""
    return outliers(reading_parse(spark, data_dir)).select("seq", "sensor_id", "event_time", "value", "q1", "q3")


SENSOR_OUTLIER_SQL = _VALID_SQL + """
, r AS (SELECT sensor_id, value, row_number() OVER (PARTITION BY sensor_id ORDER BY value) AS place,
               count(*) OVER (PARTITION BY sensor_id) AS n FROM v),
q AS (SELECT sensor_id, min(value) FILTER (4 * place >= n) AS q1, min(value) FILTER (4 * place >= 3 * n) AS q3
      FROM r GROUP BY sensor_id)
SELECT seq, sensor_id, epoch_ms(event_ms) AS event_time, value, q1, q3 FROM v JOIN q USING (sensor_id)
WHERE 2 * (q1::HUGEINT - value) > 3 * (q3::HUGEINT - q1) OR 2 * (value::HUGEINT - q3) > 3 * (q3::HUGEINT - q1)
"""


# ---------------------------------------------------------------------------------------- watermark delay


def delay_choices(rows: DataFrame, limits: list[int], size_ms: int = 3000, copies_of: str | None = None) -> DataFrame:
    """For each limit of lost rows per thousand the smallest watermark delay that keeps to it, and what is lost then.

    A row is lost if its window has closed when it arrives. ``needs`` is the largest delay that still loses it, -1 if
    none does; the delay for a limit follows from one rank among these numbers. Limits are below 1000. No rows, no result.
    """
    start = window_start_ms("event_ms", size_ms)
    needs = F.greatest(F.col("watermark_ms") - start - size_ms + 1, F.lit(-1))
    needed = watermark_trace(rows, 0, copies_of).groupBy(start.alias("start"), needs.alias("value")).agg(F.count("*").alias("n"))
    needed = stored(needed.withColumn("all", F.lit(0)), "needed_delays")
    wanted = [F.struct(F.lit(x).alias("name"), F.expr(f"sum(n) - {x} * sum(n) div 1000").alias("rank")) for x in limits]
    ranks = needed.groupBy("all").agg(F.array(*wanted).alias("wanted")).select("all", F.inline("wanted"))
    # One row per limit comes to the driver.
    delays = {r["name"]: r["value"] + 1 for r in values_at_ranks(needed, ranks, "all").collect()}
    lost = [F.coalesce(F.sum(F.when(F.col("value") >= d, F.col("n"))), F.lit(0)).alias(f"lost_{x}") for x, d in delays.items()]
    windows = needed.groupBy("all", "start").agg(F.count("*"), *lost)
    choices = [
        F.struct(
            F.lit(x).alias("max_lost_permille"),
            F.lit(d).cast("long").alias("delay_ms"),
            F.sum(f"lost_{x}").alias("lost_rows"),
            F.count_if(F.col(f"lost_{x}") > 0).alias("damaged_windows"),
        )
        for x, d in delays.items()
    ]
    if not choices:
        return rows.sparkSession.createDataFrame([], "max_lost_permille int, delay_ms long, lost_rows long, damaged_windows long")
    return windows.groupBy("all").agg(F.array(*choices).alias("choices")).select(F.inline("choices"))


def watermark_delay_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays at which 3 s windows over all sensors lose at most 10 %, 1 %, 0.1 % and none of the timed readings."""
    return delay_choices(timed(read_table(spark, data_dir, "readings"), dedup=False), [100, 10, 1, 0], copies_of="seq")


WATERMARK_DELAY_CHOICE_SQL = _TIMED_SQL + """
, w AS (SELECT event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws,
               max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
        FROM u),
s AS (SELECT ws, greatest(coalesce(top - ws - 2999, -1), -1) AS needs FROM w),
r AS (SELECT needs, row_number() OVER (ORDER BY needs DESC) AS place, count(*) OVER () AS n FROM s),
c AS (SELECT permille, max(needs) + 1 AS delay_ms FROM r, (VALUES (100), (10), (1), (0)) AS t(permille)
      WHERE place * 1000 > permille * n GROUP BY permille)
SELECT permille AS max_lost_permille, delay_ms, count(ws) AS lost_rows, count(DISTINCT ws) AS damaged_windows
FROM c LEFT JOIN s ON needs >= delay_ms GROUP BY permille, delay_ms
"""
