"""Window sums that are published once their time is up and corrected when late readings turn up.

The table holds one row for each event-time window of readings: ``published_sum`` (of the readings in time, null if there
were none), ``late_rows``, ``corrected_sum`` (of all its readings, so the current sum) and ``corrected_at`` (arrival of the
last late one). It is partitioned by the hour of the window, and only hours with a changed window are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import ms_to_timestamp, window_start_ms
from keyedflow.plans.readings import _TIMED_SQL, timed
from keyedflow.session import fresh_dir
from keyedflow.sinks.partitions import merge_rows, stored
from keyedflow.sources.tables import read_table

SCHEMA = (
    "window_start timestamp, window_end timestamp, published_sum bigint, late_rows bigint, corrected_sum bigint, "
    "corrected_at timestamp, hour bigint"
)


def _late(size_ms: int, delay_ms: int) -> Column:
    """Whether a reading arrives when its window's sum is already published, ``delay_ms`` after the window's end."""
    published = window_start_ms("event_ms", size_ms) + F.lit(size_ms + delay_ms)
    return F.unix_micros("arrived_at") >= published * 1000


def window_states(rows: DataFrame, size_ms: int = 3000, delay_ms: int = 3500) -> DataFrame:
    """The table's rows as they follow from ``rows`` (arrived_at, event_ms, value; each delivery once)."""
    late = _late(size_ms, delay_ms)
    sums = rows.groupBy(window_start_ms("event_ms", size_ms).alias("ws")).agg(
        F.sum(F.when(~late, F.col("value"))).alias("published_sum"),
        F.count_if(late).alias("late_rows"),
        F.sum("value").alias("corrected_sum"),
        F.max(F.when(late, F.col("arrived_at"))).alias("corrected_at"),
    )
    times = [ms_to_timestamp("ws").alias("window_start"), ms_to_timestamp(F.col("ws") + size_ms).alias("window_end")]
    return sums.select(*times, "published_sum", "late_rows", "corrected_sum", "corrected_at", F.floor(F.col("ws") / 3_600_000).alias("hour"))


def _merge(states: DataFrame, path: str, replace: bool) -> int:
    known = stored(states.sparkSession, path, SCHEMA).select("window_start", F.col("late_rows").alias("known_rows"), F.col("corrected_sum").alias("known_sum"))
    new = states.join(known, "window_start", "left")
    same = F.col("known_rows").eqNullSafe(F.col("late_rows")) & F.col("known_sum").eqNullSafe(F.col("corrected_sum"))
    changed = new.filter(~same if replace else F.col("known_rows").isNull()).select(*states.columns)
    return merge_rows(changed, path, SCHEMA, ["window_start"], ["hour"])


def publish_windows(rows: DataFrame, path: str, size_ms: int = 3000, delay_ms: int = 3500) -> int:
    """Add the sums of windows that the table doesn't have yet, from the readings in time. Returns the hours written."""
    return _merge(window_states(rows.filter(~_late(size_ms, delay_ms)), size_ms, delay_ms), path, replace=False)


def correct_windows(rows: DataFrame, path: str, size_ms: int = 3000, delay_ms: int = 3500) -> int:
    """Restate the windows that have late readings, where the table doesn't say so already. Returns the hours written.

    ``rows`` must hold all readings of these windows: sums are worked out anew, never added to, so that a repeated run
    corrects nothing twice."""
    return _merge(window_states(rows, size_ms, delay_ms).filter("late_rows > 0"), path, replace=True)


def restated_windows(spark: SparkSession, path: str) -> DataFrame:
    """The windows of the table whose sum had to be restated."""
    return stored(spark, path, SCHEMA).filter("late_rows > 0").drop("hour")


def window_restatement_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish the 3-second sums of all sensors, correct those with late readings, and list the restated windows."""
    path = table_path or fresh_dir(spark, "window_sums")
    rows = timed(read_table(spark, data_dir, "readings"))
    publish_windows(rows, path)
    correct_windows(rows, path)
    return restated_windows(spark, path)


WINDOW_RESTATEMENT_SQL = _TIMED_SQL + """
, w AS (SELECT *, event_ms - ((event_ms % 3000) + 3000) % 3000 AS ws FROM u),
l AS (SELECT *, epoch_us(arrived_at) >= (ws + 6500) * 1000 AS late FROM w)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end,
       CAST(sum(value) FILTER (NOT late) AS BIGINT) AS published_sum, count(*) FILTER (late) AS late_rows,
       CAST(sum(value) AS BIGINT) AS corrected_sum, max(arrived_at) FILTER (late) AS corrected_at
FROM l GROUP BY ws HAVING count(*) FILTER (late) > 0
"""
