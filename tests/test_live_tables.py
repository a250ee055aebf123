"""Tables that streams keep current, and stored tables that take corrections; all feeds are made up here."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import employees, feeds, lines, restatements
from keyedflow.sources.tables import SCHEMAS, stream_table
from keyedflow.sources.text import stream_lines
from keyedflow.streaming import live
from keyedflow.streaming.snapshots import SnapshotTable
from tests.conftest import assert_same_rows, duck, sf_dir

T0 = dt.datetime(2026, 5, 4)

CASES = {
    "headcount_history": (employees.headcount_history, employees.HEADCOUNT_HISTORY_SQL),
    "text_word_index": (lines.text_word_index_job, lines.TEXT_WORD_INDEX_SQL),
    "feed_load": (feeds.feed_load_job, feeds.FEED_LOAD_SQL),
    "window_restatement": (restatements.window_restatement_job, restatements.WINDOW_RESTATEMENT_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, data):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir(data)).toPandas(), duck(sf_dir(data), sql))


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def written_files(path):
    return {x: os.stat(x).st_mtime_ns for x in glob.glob(f"{path}/**/*.parquet", recursive=True)}


# ------------------------------------------------------------------------------------ product ranking


def land_text(path, name, texts):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/.{name}", "w", newline="") as f:
        f.write("\n".join(texts))
    os.rename(f"{path}/.{name}", f"{path}/{name}")


def test_ranking_can_be_read_while_lines_come_in(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    land_text(source, "a.txt", ["Jan,pen,x,,5", "Jan,cup,x,,5\r", "Jan,bat,x,,9", "Feb,tv,x,,1", "junk", "Jan,cup,x,,1.5"])
    query = live.product_ranking_job(stream_lines(spark, source, line_sep="\n"), out, f"{tmp_path}/ck", k=2, processingTime="0 seconds")
    try:
        query.processAllAvailable()
        first = rows_of(live.product_ranking(spark, out))
        land_text(source, "b.txt", ["Jan,bat,x,,-9", "Jan,bat,x,,1", "Feb,tv,x,,1"])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert first == [("Feb", 1, "tv", 1, 1), ("Jan", 1, "bat", 9, 1), ("Jan", 2, "cup", 5, 1)]
    assert rows_of(live.product_ranking(spark, out)) == [("Feb", 1, "tv", 2, 2), ("Jan", 1, "cup", 5, 1), ("Jan", 2, "pen", 5, 1)]


# ------------------------------------------------------------------------------------- latest readings


def land_readings(spark, path, rows):
    spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(path)


def ms(seconds):
    return int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def follow(spark, tmp_path, parts, name="out", **options):
    for part in parts:
        land_readings(spark, f"{tmp_path}/{name}_in", part)
        feed = stream_table(spark, f"{tmp_path}/{name}_in", "readings")
        live.latest_reading_job(feed, f"{tmp_path}/{name}", f"{tmp_path}/{name}_ck", availableNow=True, **options).awaitTermination()
    return rows_of(live.latest_reading_table(spark, f"{tmp_path}/{name}"))


def test_latest_reading_does_not_depend_on_order_or_repeats(spark, tmp_path):
    new, old = (3, at(9), 1, ms(8), "30"), (1, at(10), 1, ms(2), "10")
    tie = (4, at(9), 1, ms(8), "31")
    other, bad = (5, at(1), 2, ms(1), "7"), (6, at(99), 2, ms(98), "n/a")
    want = [(1, 4, at(8), at(9), 31), (2, 5, at(1), at(1), 7)]
    assert follow(spark, tmp_path, [[new, tie], [old, other, bad], [new, old]], "a") == want
    assert follow(spark, tmp_path, [[old, bad], [tie, other, new]], "b") == want


def test_one_lookup_reads_one_bucket(spark, tmp_path):
    follow(spark, tmp_path, [[(k, at(k), k, ms(k), str(k)) for k in range(1, 200)]], buckets=16)
    found = live.latest_reading(spark, f"{tmp_path}/out", 77, buckets=16)
    assert rows_of(found) == [(77, 77, at(77), at(77), 77)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and len(found.inputFiles()) > 0
    pruned = spark.read.parquet(*glob.glob(f"{tmp_path}/out/run=*/batch=0")).filter(F.col("sensor_id") == 77)
    assert pruned.select("bucket").distinct().count() == 1


def test_a_repeated_batch_and_a_fresh_stream_start_from_the_right_snapshot(spark, tmp_path):
    def table():
        return SnapshotTable(spark, f"{tmp_path}/t", "n bigint")

    one, two = spark.range(1).toDF("n"), spark.range(2).toDF("n")
    first = table()
    assert first.current().count() == 0 and first.before(0).count() == 0
    first.publish(one, 0)
    first.publish(two, 1)
    again = table()
    again.run += 1
    assert again.before(1).count() == 1 and again.current().count() == 2
    again.publish(one, 1)
    assert again.current().count() == 1 and again.before(0).count() == 0
    with pytest.raises(FileNotFoundError):
        again.before(7)


# --------------------------------------------------------------------------------------------- loads


def test_loading_again_changes_nothing_and_late_copies_are_counted(spark, tmp_path):
    def load(rows, name):
        feeds.load_feed(spark.createDataFrame(rows, SCHEMAS["resignations"]), "resignations", str(tmp_path), F.lit(name))
        return rows_of(feeds.load_account(spark, str(tmp_path)))

    monday = [(1, at(0), "a,x"), (1, at(0), "a,x"), (3, at(10), ",x"), (5, at(4000), "b")]
    want = [("resignations", at(0), 3, 1, 1, 1), ("resignations", at(3600), 1, 0, 1, 0)]
    assert load(monday, "monday") == want
    before = written_files(f"{tmp_path}/resignations/hour={int(ms(3600) / 3_600_000)}")
    assert load(monday, "monday") == want
    assert load([(1, at(0), "a,x"), (7, at(20), "c\r")], "tuesday") == [("resignations", at(0), 5, 2, 2, 1), want[1]]
    assert len(before) == 1
    assert [r["seq"] for r in feeds.clean_feed(spark, str(tmp_path), "resignations").orderBy("seq").collect()] == [1, 5, 7]
    assert rows_of(feeds.quarantined(spark, str(tmp_path), "resignations")) == [("resignations", 3, at(10), ",x", "no_id")]


def test_only_hours_with_late_readings_are_restated_and_only_once(spark, tmp_path):
    path = f"{tmp_path}/sums"

    def readings(rows):
        return spark.createDataFrame(rows, "arrived_at timestamp, event_ms bigint, value bigint")

    in_time = [(at(1), ms(1), 10), (at(2), ms(1), 1), (at(4000), ms(4000), 5)]
    assert restatements.publish_windows(readings(in_time), path) == 2
    other_hour = written_files(f"{path}/hour={ms(4000) // 3_600_000}")
    late = [(at(6.5), ms(2), 100), (at(50), ms(30), 7)]
    assert restatements.correct_windows(readings(in_time + late), path) == 1
    want = [(at(0), at(3), 11, 1, 111, at(6.5)), (at(30), at(33), None, 1, 7, at(50))]
    assert rows_of(restatements.restated_windows(spark, path)) == want
    assert written_files(f"{path}/hour={ms(4000) // 3_600_000}") == other_hour
    assert restatements.publish_windows(readings(in_time), path) == 0
    assert restatements.correct_windows(readings(in_time + late), path) == 0


# ------------------------------------------------------------------------------- headcount, word index


def test_headcount_ends_as_the_active_headcount(spark):
    history = employees.headcount_history(spark, sf_dir()).toPandas()
    last = history[history["hour_end"] == history["hour_end"].max()].drop(columns="hour_end")
    assert_same_rows(last.reset_index(drop=True), employees.active_headcount_by_department(spark, sf_dir()).toPandas())


def test_looking_up_a_word_reads_one_bucket(spark, tmp_path):
    rows = [("a", 1, "Oak oak  oak,"), ("a", 2, "x oak"), ("b", 5, "\toak\r")]
    lines.write_word_index(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), str(tmp_path), 8)
    found = lines.look_up_word(spark, str(tmp_path), "oak", 8)
    assert rows_of(found) == [("oak", "a", 2, 1, 2), ("oak", "b", 1, 5, 2)]
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()
