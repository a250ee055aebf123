"""Jobs on empty tables, unusable event times, repeated merges and sides too large to broadcast; all rows are made up."""

import datetime as dt

import pytest

from keyedflow.operators.joins import equi_join
from keyedflow.operators.sketches import frequent_items
from keyedflow.plans import employees, profits, readings
from keyedflow.sources.tables import SCHEMAS
from keyedflow.streaming.runner import read_batches

NOON = dt.datetime(2024, 1, 1, 12)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_parse_jobs_return_no_rows_for_empty_feeds(spark, tmp_path):
    write(spark, tmp_path, "readings", [])
    write(spark, tmp_path, "profit_feed", [])
    assert readings.reading_parse(spark, str(tmp_path)).collect() == []
    assert profits.profit_line_parse(spark, str(tmp_path)).collect() == []


def test_event_times_out_of_range_are_set_aside(spark, tmp_path):
    rows = [(1, NOON, 7, 2**63 - 1, "5"), (2, NOON, 7, 1000, "6"), (3, NOON, 7, -(2**63), "5"), (4, NOON, 7, None, "5")]
    write(spark, tmp_path, "readings", rows)
    assert [r.seq for r in readings.reading_parse(spark, str(tmp_path)).collect()] == [2]
    reasons = {r.seq: r.reason for r in readings.reading_quarantine(spark, str(tmp_path)).collect()}
    assert reasons == {1: "bad_event_time", 3: "bad_event_time", 4: "no_event_time"}
    assert [r["sum"] for r in readings.tumbling_sum(spark, str(tmp_path)).collect()] == [6]


def test_second_merge_keeps_the_ids_of_the_first(spark, tmp_path):
    table = str(tmp_path / "list")
    for seq, name in ((1, "A"), (2, "B")):
        write(spark, tmp_path, "resignations", [(seq, NOON, f"{name},x,2024")])
        merged = employees.resignation_list_upsert(spark, str(tmp_path), table)
    assert sorted(r.emp_id for r in merged.collect()) == ["A", "B"]


def test_missing_state_is_empty(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "n BIGINT").collect() == []


def test_large_side_is_not_broadcast_on_request(spark):
    left, right = spark.range(1000), spark.range(1000)
    joined = equi_join(left, right, "id", strategy="broadcast_right", broadcast_bytes=100)
    assert "Hint" not in joined._jdf.queryExecution().logical().toString()
    assert joined.count() == 1000


@pytest.mark.parametrize("rows", [[], [(None,)] * 5, [("a",), (None,), ("a",)]])
def test_frequent_items_take_nulls_and_empty_tables(spark, rows):
    found = frequent_items(spark.createDataFrame(rows, "line string"), "line", support=0.5, error=0.1)
    assert [tuple(r) for r in found.collect()] == [("a", 2)] * (("a",) in rows)
