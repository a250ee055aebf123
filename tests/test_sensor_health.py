import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.ranks import values_at_ranks
from keyedflow.plans import sensor_health as H
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = {
    "hourly_level": (H.sensor_hourly_level_job, H.SENSOR_HOURLY_LEVEL_SQL),
    "outlier": (H.sensor_outlier_job, H.SENSOR_OUTLIER_SQL),
    "watermark_delay_choice": (H.watermark_delay_choice_job, H.WATERMARK_DELAY_CHOICE_SQL),
}
LEAST, MOST = -(2**63), 2**63 - 1
HOUR = 3_600_000


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, data):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf_dir(data)).toPandas(), duck(sf_dir(data), sql))


def readings(spark, rows):
    """Rows of (sensor_id, event_ms, value) arriving one second apart."""
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(seconds=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, "seq long, arrived_at timestamp, sensor_id long, event_ms long, value long")


def test_values_at_ranks_equal_the_sorted_list(spark):
    rng = random.Random(5)
    values = {1: [rng.randrange(LEAST, MOST) for _ in range(200)], 2: [LEAST, -1, -1, 0, 0, 0, 65536, MOST], 3: [7]}
    rows = [(k, v) for k, own in values.items() for v in own]
    counts = spark.createDataFrame(rows, "key long, value long").groupBy("key", "value").agg(F.count("*").alias("n"))
    ranks = [(k, str(r), r) for k, own in values.items() for r in {1, len(own) // 3 + 1, len(own), len(own) + 1}]
    found = values_at_ranks(counts, spark.createDataFrame(ranks, "key long, name string, rank long"), "key").collect()
    want = {(k, name): sorted(values[k])[r - 1] for k, name, r in ranks if r <= len(values[k])}
    assert {(r["key"], r["name"]): r["value"] for r in found} == want and len(found) == len(want)


def test_levels_weigh_values_by_the_time_they_hold(spark):
    rows = [
        (1, HOUR // 2, 10), (1, HOUR + 100, 40), (1, HOUR + 100, 20),  # the last of two at one time counts
        (1, 9 * HOUR, MOST), (1, -1, 5),
    ]
    found = {r["hour"]: (r["covered_ms"], r["level"]) for r in
             H.hourly_levels(readings(spark, rows)).withColumn("hour", F.unix_millis("hour_start") / HOUR).collect()}
    assert found.pop(0) == (HOUR, pytest.approx((5 + 10) / 2))
    assert found.pop(1) == (HOUR, pytest.approx((10 * 100 + 20 * (HOUR - 100)) / HOUR))
    assert found == {-1: (1, 5.0), 2: (100, 20.0), 9: (HOUR, float(MOST))}


def test_outliers_are_exact_at_the_ends_of_the_range(spark):
    rows = [(1, 0, v) for v in (0, 10, 10, 20, 20, 35, 36, -5, -6)] + [(2, 0, v) for v in (MOST, MOST, MOST, MOST - 1, LEAST)]
    found = {(r["sensor_id"], r["value"]) for r in H.outliers(readings(spark, rows)).collect()}
    # Sensor 1 has the quartiles 0 and 20, so only values beyond -30 and 50 would stand out.
    assert found == {(2, LEAST)}


def test_delay_choice_keeps_its_laws(spark):
    rng = random.Random(8)
    times = [i * 500 - rng.choice([0, 0, 0, 2000, 9000]) for i in range(300)]
    found = {r["max_lost_permille"]: r for r in H.delay_choices(readings(spark, [(1, t, 0) for t in times]), [100, 10, 0]).collect()}

    def lost(delay):
        return [t // 3000 for i, t in enumerate(times) if i and t // 3000 * 3000 + 2999 <= max(times[:i]) - delay]

    for limit, r in found.items():
        assert (r["lost_rows"], r["damaged_windows"]) == (len(lost(r["delay_ms"])), len(set(lost(r["delay_ms"]))))
        assert r["lost_rows"] * 1000 <= limit * len(times)
        assert r["delay_ms"] == 0 or len(lost(r["delay_ms"] - 1)) * 1000 > limit * len(times)
    assert sorted(found) == [0, 10, 100] and H.delay_choices(readings(spark, []), [0]).count() == 0
