import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import readings as R
from keyedflow.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = {
    "reading_parse": (R.reading_parse, R.READING_PARSE_SQL),
    "reading_redelivery_dedup": (R.reading_redelivery_dedup, R.READING_REDELIVERY_DEDUP_SQL),
    "reading_quality_by_sensor": (R.reading_quality_by_sensor, R.READING_QUALITY_BY_SENSOR_SQL),
    "sensor_running_total": (R.sensor_running_total, R.SENSOR_RUNNING_TOTAL_SQL),
    "running_min_max": (R.running_min_max, R.RUNNING_MIN_MAX_SQL),
    "sensor_count_trigger": (R.sensor_count_trigger, R.SENSOR_COUNT_TRIGGER_SQL),
    "sensor_ten_sum": (R.sensor_ten_sum, R.SENSOR_TEN_SUM_SQL),
    "tumbling_sum": (R.tumbling_sum, R.TUMBLING_SUM_SQL),
    "sensor_tumbling_stats": (R.sensor_tumbling_stats, R.SENSOR_TUMBLING_STATS_SQL),
    "sensor_sliding_average": (R.sensor_sliding_average, R.SENSOR_SLIDING_AVERAGE_SQL),
    "session_sum": (R.session_sum, R.SESSION_SUM_SQL),
    "sensor_sessions": (R.sensor_sessions, R.SENSOR_SESSIONS_SQL),
    "sliding_sum": (R.sliding_sum, R.SLIDING_SUM_SQL),
    "reading_watermark_trace": (R.reading_watermark_trace, R.READING_WATERMARK_TRACE_SQL),
    "late_readings": (R.late_readings, R.LATE_READINGS_SQL),
    "late_readings_by_sensor": (R.late_readings_by_sensor, R.LATE_READINGS_BY_SENSOR_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, data):
    fn, sql = CASES[name]
    d = sf_dir(data)
    assert_same_rows(fn(spark, d).toPandas(), duck(d, sql))


EXTRA = {
    "watermark_window_sums": (R.watermark_window_sums, R.WATERMARK_WINDOW_SUMS_SQL),
    "sensor_watermark_window_sums": (R.sensor_watermark_window_sums, R.SENSOR_WATERMARK_WINDOW_SUMS_SQL),
    "reading_quarantine": (R.reading_quarantine, R.READING_QUARANTINE_SQL),
    "sensor_open_sums": (R.sensor_open_sums, R.OPEN_SUMS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXTRA))
def test_twins_and_quarantine_match_sql(spark, name, data):
    fn, sql = EXTRA[name]
    d = sf_dir(data)
    assert_same_rows(fn(spark, d).toPandas(), duck(d, sql))


def test_quality_of_event_times_at_the_ends_of_their_range(spark):
    first, second = dt.datetime(2026, 5, 4, 1), dt.datetime(2026, 5, 4, 2)
    rows = [(1, first, 1, 2**63 - 1, "1"), (2, second, 1, -(2**63), "2"), (2, second, 1, -(2**63), "2")]
    found = R.quality_by_sensor(spark.createDataFrame(rows, SCHEMAS["readings"])).first()
    assert tuple(found) == (1, 3, 2, 1, 0, 0, 1)


def test_sliding_averages_shuffle_slots_and_give_every_window_once(spark):
    rows = spark.createDataFrame([(1, -5, 1), (1, 0, 2), (1, 9, 3), (1, 34, 4), (2, 61, 5)], "sensor_id long, event_ms long, value long")
    for size, slide in ((30, 10), (25, 10), (20, 20)):
        found = R.sliding_averages(rows, size, slide)
        want = {}
        for r in rows.collect():
            for start in range(-100, 100, slide):
                if start <= r.event_ms < start + size:
                    want.setdefault((r.sensor_id, start), []).append(r.value)
        got = {(r.sensor_id, r.start): (r.row_count, r.avg_value) for r in found.withColumn("start", F.unix_millis("window_start")).collect()}
        assert got == {k: (len(v), sum(v) / len(v)) for k, v in want.items()} and found.count() == len(want)
