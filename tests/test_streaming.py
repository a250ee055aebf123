"""Streaming jobs on small made-up feeds, each delivered in several files and incremental runs."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors.exceptions.captured import StreamingQueryException
from pyspark.sql import functions as F

from keyedflow.sources.tables import SCHEMAS
from keyedflow.streaming import event_sessions
from keyedflow.streaming import jobs as J
from keyedflow.streaming import processors as P
from keyedflow.streaming.runner import write_batch

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="kf-stream-")


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_running_reduce_continues_across_runs(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "profit_feed", [(1, at(0), "Jan,bat,sport,x,10"), (2, at(500), "Feb,pen,office,x,7"),
                                     (2, at(500), "Feb,pen,office,x,7")])
    J.running_reduce_job(spark, src, out, ck)
    land(spark, src, "profit_feed", [(3, at(1999), "Jan,tv,home,x,20"), (4, at(2000), "Jan,mug,home,x,-3\r"),
                                     (5, at(2100), "Jan,bad,home,x,1.5")])
    J.running_reduce_job(spark, src, out, ck)
    got = {tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect()}
    assert got == {
        (1, "Jan", "bat", "sport", 10, 1),
        (2, "Feb", "pen", "office", 7, 1),
        (3, "Jan", "bat", "sport", 30, 2),
        (4, "Jan", "bat", "sport", 27, 3),
    }


def test_only_invalid_profit_lines_are_remembered_when_set_aside(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    rows = [(1, at(0), "Jan,bat,sport,x,10"), (2, at(500), "Jan,bad"), (2, at(500), "Jan,bad"), (3, at(600), None), (4, at(700), "Feb,pen,office,x,1.5")]
    land(spark, src, "profit_feed", rows)
    J.profit_quarantine_job(spark, src, out, ck)
    land(spark, src, "profit_feed", [rows[1], rows[3], (5, at(800), ""), (6, at(900), "Feb,pen,office,x,7"), (7, None, "Feb"), (7, None, "Feb")])
    J.profit_quarantine_job(spark, src, out, ck)
    got = sorted((r.seq, r.line, r.reason) for r in spark.read.parquet(out).collect())
    assert got == [(2, "Jan,bad", "short"), (3, None, "null"), (4, "Feb,pen,office,x,1.5", "bad_profit"), (5, "", "empty"), (7, "Feb", "short")]
    assert spark.read.format("statestore").load(ck).count() == 5


def test_files_that_land_late_count_once(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    hour = 3_600_000
    first = [(1, at(0), "Jan,a,b,x,1"), (2, at(hour), "Jan,a,b,x,2")]
    late = [(3, at(hour // 3), "Jan,a,b,x,4"), (1, at(0), "Jan,a,b,x,1"), (4, at(hour + 60_000), "Jan,a,b,x,8")]
    for rows in (first, late, late[:1]):
        land(spark, src, "profit_feed", rows)
        J.running_reduce_job(spark, src, out, ck)
    got = spark.read.parquet(out)
    assert sorted(r.seq for r in got.collect()) == [1, 2, 3, 4]
    assert got.agg(F.max("profit_sum")).first()[0] == 15


def test_arrival_windows_include_the_last_open_window(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "profit_feed", [(1, at(0), "Jan,bat,sport,x,10"), (2, at(500), "Feb,pen,office,x,7")])
    J.arrival_window_job(spark, src, out, ck)
    land(spark, src, "profit_feed", [(3, at(1999), "Jan,tv,home,x,20"), (4, at(2000), "Jan,mug,home,x,-3")])
    J.arrival_window_job(spark, src, out, ck)
    rows = J.arrival_windows(spark, out).collect()
    got = {(r.month, r.window_start, r.product, r.profit_sum, r.row_count) for r in rows}
    assert got == {("Jan", at(0), "bat", 30, 2), ("Feb", at(0), "pen", 7, 1), ("Jan", at(2000), "mug", -3, 1)}


def test_ten_sums_and_open_state(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    rows = [(i, at(i * 100), 1, i, str(i)) for i in range(1, 26)]
    land(spark, src, "readings", rows[:7])
    J.ten_sum_job(spark, src, out, ck)
    land(spark, src, "readings", rows[7:])
    J.ten_sum_job(spark, src, out, ck)
    assert sorted(tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect()) == [(1, 1, 55), (1, 2, 155)]
    assert [tuple(r) for r in J.open_sums_from_state(spark, ck).collect()] == [(1, 5, 115)]


def test_ten_sums_know_earlier_deliveries_without_a_state_store(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    rows = [(i, at(i * 100), 1, i, str(i)) for i in range(1, 13)]
    for part in (rows[:4] + rows[:2], rows[2:8] + rows[5:8], rows[:12]):
        land(spark, src, "readings", part)
        J.ten_sum_job(spark, src, out, ck)
    assert [tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect()] == [(1, 1, 55)]
    assert [tuple(r) for r in J.open_sums_from_state(spark, ck).collect()] == [(1, 2, 23)]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_headcount_applies_resignations_as_of_arrival(spark, work):
    recs, res, out, state, ck = (os.path.join(work, p) for p in ("recs", "res", "out", "state", "ck"))
    # Made-up roster rows: ids A, B, C with departments Ops and Legal.
    land(spark, recs, "employee_records", [(2, at(1000), "A,Ann,Clerk,Ops,OP1\r")])
    land(spark, res, "resignations", [(3, at(2000), "A")])
    J.headcount_job(spark, recs, res, out, state, ck)
    land(spark, recs, "employee_records", [(4, at(3000), "A,Ann,Clerk,Ops,OP1"), (6, at(5000), "B,Bo,Clerk,Ops,OP1"),
                                           (8, at(6000), "B,Bo,Clerk,Ops,OP1"), (10, at(7000), "C,Cy,Aide,Legal,LG1")])
    land(spark, res, "resignations", [(5, at(4000), "C,Cy,Aide,Legal,LG1")])
    J.headcount_job(spark, recs, res, out, state, ck)
    got = sorted(tuple(r) for r in J.headcounts(spark, out).collect())
    assert got == [(2, "Ops", 1), (6, "Ops", 2), (8, "Ops", 3)]


def test_exact_tumbling_watermark_drops_late_rows(spark, work):
    src, out, prog, ck = (os.path.join(work, p) for p in ("in", "out", "progress", "ck"))
    batches = [[(1000, 1), (5000, 2)], [(2000, 4)], [(2500, 8), (3500, 16)], [(6000, 32)]]
    seq = 0
    for batch in batches:
        rows = []
        for ms, v in batch:
            seq += 1
            rows.append((seq, at(seq * 10), 1, ms, str(v)))
        land(spark, src, "readings", rows)
        J.watermark_window_job(spark, src, out, prog, ck, size_ms=3000, delay_ms=1)
    got = {(r.window_start, r.sum) for r in J.watermark_windows(spark, out, 3000).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {(epoch, 1), (epoch + dt.timedelta(seconds=3), 18), (epoch + dt.timedelta(seconds=6), 32)}


@pytest.mark.parametrize("by_sensor", [True, False])
def test_window_sums_know_earlier_deliveries_without_a_state_store(spark, work, by_sensor):
    src, out, prog, ck = (os.path.join(work, p) for p in ("in", "out", "progress", "ck"))
    first, second, late = (1, at(10), 1, 1000, "1"), (2, at(30), 1, 1500, "2"), (3, at(20), 1, 2000, "4")
    for rows in ([first, first, second], [second, late, late], [first, late]):
        land(spark, src, "readings", rows)
        J.watermark_window_job(spark, src, out, prog, ck, by_sensor=by_sensor)
    assert [r["sum"] for r in J.watermark_windows(spark, out, by_sensor=by_sensor).collect()] == [7]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_sessions_under_bounded_watermark_close_at_end(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "readings", [(1, at(10), 1, 1000, "1"), (2, at(20), 1, 11000, "2"), (3, at(30), 1, 21001, "4")])
    J.session_job(spark, src, out, ck)
    land(spark, src, "readings", [(4, at(40), 1, 60000, "8"), (5, at(50), 1, 1500, "100")])
    J.session_job(spark, src, out, ck)
    epoch = dt.datetime(1970, 1, 1)
    def ms(v):
        return epoch + dt.timedelta(milliseconds=v)
    got = {tuple(r) for r in J.sessions(spark, out).collect()}
    assert got == {(ms(1000), ms(21000), 3), (ms(21001), ms(31001), 4), (ms(60000), ms(70000), 8)}


def test_line_counts_emit_one_row_per_line(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    lines = ["oak", "a", "", "oak tree", "Oak", "oak"]
    rows = [(i + 1, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    land(spark, src, "text_lines", rows[:3])
    J.line_count_job(spark, src, out, ck)
    land(spark, src, "text_lines", rows[3:])
    J.line_count_job(spark, src, out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, "oak", 1), (4, "oak tree", 1), (5, "Oak", 1), (6, "oak", 2)]


def test_one_step_counts_many_lines():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, found = State(), []
    for rows in ([(2, "elm"), (1, "oak"), (3, "oak")], [(5, "oak"), (4, "ash")]):
        part = pd.DataFrame(rows, columns=["line_id", "line"])
        found += [tuple(r) for x in P.line_count_step((7,), iter([part]), state) for r in x.itertuples(index=False)]
    assert found == [(1, "oak", 1), (2, "elm", 1), (3, "oak", 2), (4, "ash", 1), (5, "oak", 3)]


def test_seed_routes_and_iteration_outputs(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "seeds", [(1, -3), (2, -2), (3, 0), (4, 1), (5, 4), (6, None)])
    J.route_stream_job(spark, src, out, ck)
    even = sorted(r.value for r in spark.read.parquet(os.path.join(out, "even")).collect())
    odd = sorted(r.value for r in spark.read.parquet(os.path.join(out, "odd")).collect())
    assert (even, odd) == ([-2, 0, 4], [-3, 1])

    src2, out2, ck2 = (os.path.join(work, p) for p in ("in2", "out2", "ck2"))
    land(spark, src2, "seeds", [(1, 10), (2, -2), (3, 11), (4, None)])
    J.iterate_stream_job(spark, src2, out2, ck2)
    conv = {(r.seed_id, r.value, r.steps) for r in spark.read.parquet(os.path.join(out2, "converged")).collect()}
    stuck = {(r.seed_id, r.value, r.steps) for r in spark.read.parquet(os.path.join(out2, "not_converged")).collect()}
    assert conv == {(1, 10, 0), (2, 10, 12)} and stuck == {(3, 31, 20)}


def test_fixed_exclusion_stream(spark, work):
    recs, out, ck = (os.path.join(work, p) for p in ("recs", "out", "ck"))
    ids = os.path.join(work, "ids")
    # Made-up roster rows; 'B ' with a trailing space must not match 'B'.
    land(spark, ids, "resignations", [(1, at(0), "A,x"), (3, at(0), "B ")])
    land(spark, recs, "employee_records", [(2, at(1), "A,Ann,Clerk,Ops,OP1"), (4, at(2), "B,Bo,Clerk,Ops,OP1")])
    J.exclude_fixed_stream_job(spark, recs, ids, out, ck)
    land(spark, recs, "employee_records", [(6, at(3), "C,Cy,Aide,Legal"), (8, at(4), "short,row")])
    J.exclude_fixed_stream_job(spark, recs, ids, out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(4, "B", "Ops"), (6, "C", "Legal")]


def test_replayed_batch_leaves_no_duplicates(spark, work):
    from keyedflow.streaming.runner import read_batches, write_batch

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write_batch(df, os.path.join(work, "t"), 0)
    write_batch(df, os.path.join(work, "t"), 0)
    write_batch(df.filter(F.col("k") == 1), os.path.join(work, "t"), 1)
    assert read_batches(spark, os.path.join(work, "t"), "k long, v string").count() == 3


def test_line_frequencies_update_across_runs(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "text_lines", [(1, "f", 1, "oak"), (2, "f", 2, "a"), (3, "f", 3, "elm")])
    J.line_frequency_stream_job(spark, src, out, ck)
    land(spark, src, "text_lines", [(4, "g", 1, "oak"), (5, "g", 2, "oak "), (6, "g", 3, "oak")])
    J.line_frequency_stream_job(spark, src, out, ck)
    got = sorted(tuple(r) for r in J.line_frequencies(spark, out).collect())
    assert got == [("elm", 1), ("oak", 3), ("oak ", 1)]


def test_sensor_sessions_keep_a_watermark_per_sensor(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    land(spark, src, "readings", [(1, at(10), 1, 1000, "1"), (2, at(20), 2, 90000, "5"), (3, at(30), 1, 11000, "2")])
    J.sensor_session_job(spark, src, out, ck)
    # Sensor 2 is far ahead, but sensor 1's row at 1500 ms is judged by sensor 1's own watermark and kept.
    land(spark, src, "readings", [(4, at(40), 1, 1500, "100"), (5, at(50), 2, 1000, "7")])
    J.sensor_session_job(spark, src, out, ck)
    epoch = dt.datetime(1970, 1, 1)

    def ms(v):
        return epoch + dt.timedelta(milliseconds=v)

    got = {tuple(r) for r in J.sensor_sessions_of(spark, out).collect()}
    assert got == {(1, ms(1000), ms(21000), 103), (2, ms(90000), ms(100000), 5)}


@pytest.mark.parametrize("by_sensor", [False, True])
def test_late_rows_move_the_start_of_an_open_session_in_turn(spark, work, by_sensor):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    job, result = (J.sensor_session_job, J.sensor_sessions_of) if by_sensor else (J.session_job, J.sessions)
    events = [100000, 120000, 94000, 112000, 103000, 94000, 83999, 84000]
    rows = [(i, at(i), 1, event, str(1 << i)) for i, event in enumerate(events)]
    for part in (rows[:5], rows[3:]):
        land(spark, src, "readings", part)
        job(spark, src, out, ck)
    ms = F.unix_millis
    got = result(spark, out).select(ms("session_start"), ms("session_end"), "sum").collect()
    # The first row at 94000 came too early to touch the open session, and 83999 lies one too far back.
    assert sorted(tuple(r) for r in got) == [(84000, 130000, 2 + 8 + 16 + 32 + 128), (100000, 110000, 1)]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_open_sessions_are_looked_up_only_for_rows_behind_the_watermark(spark):
    events = [100000, 101000, 130000, 131000, 117000, 160000]
    rows = spark.createDataFrame([(i, at(i), 1, event, 1) for i, event in enumerate(events)], "seq long, arrived_at timestamp, sensor_id long, event_ms long, value long")
    known = spark.createDataFrame([], f"sensor_id long, {event_sessions.OPEN_SESSIONS}")
    traced = event_sessions.traced_rows(rows, known, ["sensor_id"], 60_000)
    located = event_sessions.located_rows(traced, ["sensor_id"], 10000, 3500, 60_000)
    assert {r["largest"] for r in located.filter("probe = 1").collect()} == {131000}


def test_arrival_sessions_continue_across_runs(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    first = [(1, at(0), "Jan,a,c,x,1"), (2, at(2000), "Feb,b,c,x,2"), (3, at(9000), "Jan,a,c,x,4")]
    land(spark, src, "profit_feed", first)
    J.arrival_session_job(spark, src, out, ck)
    second = [(4, at(12000), "Mar,d,c,x,8"), (5, at(16000), "Jan,bad"), (6, at(20000), "Jan,a,c,x,16")]
    land(spark, src, "profit_feed", second)
    J.arrival_session_job(spark, src, out, ck)
    got = sorted(tuple(r) for r in J.arrival_sessions(spark, out).collect())
    assert got == [(at(0), at(5000), 3, 2), (at(9000), at(15000), 12, 2), (at(20000), at(23000), 16, 1)]


def test_bounded_micro_batches_give_the_same_counts(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    for i, words in enumerate([["oak", "elm"], ["oak", "ash"], ["oak"]]):
        land(spark, src, "text_lines", [(10 * i + j, "f", 10 * i + j, w) for j, w in enumerate(words)])
    J.line_count_job(spark, src, out, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(0, "oak", 1), (1, "elm", 1), (10, "oak", 2), (11, "ash", 1), (20, "oak", 3)]


def test_arrival_sessions_take_in_files_that_land_late(spark, work):
    src, out, ck = (os.path.join(work, p) for p in ("in", "out", "ck"))
    parts = [[(1, at(0), "Jan,a,c,x,1"), (2, at(2000), "Jan,a,c,x,2"), (3, at(60000), "Jan,a,c,x,4")],
             [(4, at(1000), "Jan,a,c,x,8"), (5, at(5000), "Jan,a,c,x,16")],
             [(6, at(8500), "Jan,a,c,x,32")], [(7, at(7000), "Jan,a,c,x,64")]]
    for rows in parts:
        land(spark, src, "profit_feed", rows)
        J.arrival_session_job(spark, src, out, ck)
    assert sorted(tuple(r) for r in J.arrival_sessions(spark, out).collect()) == [(at(0), at(11500), 123, 6), (at(60000), at(63000), 4, 1)]


def test_output_alone_holds_the_windows_after_a_fresh_run_and_a_crash(spark, work, monkeypatch):
    src, out, prog = (os.path.join(work, p) for p in ("in", "out", "progress"))

    def rows():
        return sorted((r.window_start.second, r["sum"]) for r in spark.read.parquet(out).collect())

    def run(ck):
        J.watermark_window_job(spark, src, out, prog, os.path.join(work, ck), size_ms=3000, delay_ms=1)

    land(spark, src, "readings", [(1, at(1), 1, 1000, "1"), (2, at(2), 1, 4000, "2")])
    run("ck")
    assert rows() == [(0, 1), (3, 2)]
    land(spark, src, "readings", [(3, at(3), 1, 5000, "4"), (4, at(4), 1, 9000, "8")])

    def broken(df, path, batch_id, fmt="parquet"):
        if path.endswith("max_event"):
            raise RuntimeError("stopped inside the batch")
        write_batch(df, path, batch_id, fmt)

    monkeypatch.setattr(J, "write_batch", broken)
    with pytest.raises(StreamingQueryException):
        run("ck")
    monkeypatch.undo()
    run("ck")
    assert rows() == [(0, 1), (3, 6), (9, 8)]

    # A new checkpoint starts over: nothing of the earlier stream stays.
    land(spark, src + "2", "readings", [(9, at(9), 1, 30000, "5")])
    J.watermark_window_job(spark, src + "2", out, prog, os.path.join(work, "ck2"), size_ms=3000, delay_ms=1)
    assert rows() == [(30, 5)]


def test_a_fresh_headcount_run_replaces_the_earlier_one(spark, work):
    recs, res, out, state = (os.path.join(work, p) for p in ("recs", "res", "out", "state"))
    land(spark, res, "resignations", [(3, at(2000), "A")])
    for seq in (2, 4):
        land(spark, recs, "employee_records", [(seq, at(seq), f"B{seq},Bo,Clerk,Ops,OP1")])
        J.headcount_job(spark, recs, res, out, state, os.path.join(work, "ck"))
    land(spark, recs + "2", "employee_records", [(8, at(8), "C,Cy,Clerk,Law,L1")])
    J.headcount_job(spark, recs + "2", res, out, state, os.path.join(work, "ck2"))
    assert [tuple(r) for r in J.headcounts(spark, out).collect()] == [(8, "Law", 1)]
