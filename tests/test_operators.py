"""Operators on small made-up inputs, checked against brute-force results."""

import contextlib
import io
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedflow.functions import drop_trailing_cr, strict_int
from keyedflow.operators.exclusion import exclude, exclude_as_of
from keyedflow.operators.iterate import iterate_until
from keyedflow.operators.joins import equi_join
from keyedflow.operators.routing import even_odd, route
from keyedflow.operators.running import number_bucket, r_count, r_first, r_max, r_min, r_sum, running
from keyedflow.operators.sessions import session_bounds
from keyedflow.operators.sketches import frequent_items
from keyedflow.sinks import partitions
from keyedflow.sinks.fanout import fan_out
from keyedflow.sinks.text import delimited_line, file_row_counts, tuple_line, write_chunked, write_delimited, write_lines
from keyedflow.sources.text import read_lines, stream_lines
from keyedflow.streaming.runner import start_stream


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)
        value = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((key if rnd.random() > 0.02 else None, i, value))
    return rows


def test_running_matches_one_window_per_key(spark):
    df = spark.createDataFrame(skewed_rows(), "k long, o long, v long")
    got = running(
        df,
        ["k"],
        ["o"],
        {"s": r_sum("v"), "c": r_count(), "lo": r_min("v"), "hi": r_max("v"), "f": r_first(F.col("v"), ["o"])},
        bucket=number_bucket("o", 97),
    ).select("o", "s", "c", "lo", "hi", F.col("f.v").alias("f"))
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.select(
        "o",
        F.sum("v").over(w).alias("s"),
        F.count(F.lit(1)).over(w).alias("c"),
        F.min("v").over(w).alias("lo"),
        F.max("v").over(w).alias("hi"),
        F.first("v").over(w).alias("f"),
    )
    a = got.toPandas().sort_values("o").reset_index(drop=True)
    e = exp.toPandas().sort_values("o").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, e, check_dtype=False)


def test_running_exclusive_over_all_rows(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(500)], "o long, v long")
    got = running(df, [], ["o"], {"m": r_max("v")}, bucket=number_bucket("o", 50), inclusive=False)
    rows = sorted(got.collect(), key=lambda r: r.o)
    best = None
    for r in rows:
        assert r.m == best
        best = r.v if best is None else max(best, r.v)


def test_sessions_match_sequential_rule(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2]), i, rnd.randint(0, 200_000)) for i in range(800)]
    df = spark.createDataFrame(rows, "k long, seq long, t long")
    got = session_bounds(df, ["k"], "t", 10_000, tiebreak=["seq"], bucket_width=7_000)
    got = {(r.k, r.seq): r.session_ms for r in got.collect()}
    for key in (1, 2):
        pts = sorted((t, s) for k, s, t in rows if k == key)
        start = prev = None
        for t, s in pts:
            if prev is None or t - prev > 10_000:
                start = t
            assert got[(key, s)] == start
            prev = t


def test_exclusion_fixed_and_as_of(spark):
    # Made-up records (seq, id, time) and control rows (id, time).
    rows = spark.createDataFrame(
        [(1, "A", 1), (3, "A", 3), (5, "B", 5), (6, "B", 6), (7, "C", 7)], "seq long, id string, t long"
    )
    ctl = spark.createDataFrame([("A", 2), ("C", 4), ("C", 9), ("Z", 0)], "id string, t long")
    assert sorted(r.seq for r in exclude(rows, ctl, "id").collect()) == [5, 6]
    assert sorted(r.seq for r in exclude_as_of(rows, ctl, "id", "t").collect()) == [1, 5, 6]
    tie = spark.createDataFrame([("B", 5)], "id string, t long")
    assert sorted(r.seq for r in exclude_as_of(rows, tie, "id", "t").collect()) == [1, 3, 7]


def test_routing_allows_several_routes(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (1,), (4,), (None,)], "value long")
    routes = dict(even_odd("value"), big=F.col("value") > 2)
    got = sorted((r.value, r.route) for r in route(df, routes).collect())
    assert got == [(-3, "odd"), (-2, "even"), (0, "even"), (1, "odd"), (4, "big"), (4, "even")]


def test_iteration_bound_and_flag(spark):
    df = spark.createDataFrame([(10,), (-2,), (11,), (5,), (-10,), (-11,)], "value long")
    out = iterate_until(df, "value", lambda v: v + 1, lambda v: v == 10, 20)
    got = {r.value: (r.value_out, r.steps, r.converged) for r in out.collect()}
    assert got == {10: (10, 0, True), -2: (10, 12, True), 11: (31, 20, False), 5: (10, 5, True),
                   -10: (10, 20, True), -11: (9, 20, False)}


def test_strict_integers_and_line_ends(spark):
    vals = ["12", " -7 ", "+1", "12.5", "NaN", "", None, "007", "9223372036854775808", "2147483648", "1\n"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(strict_int("s", 64).alias("a"), strict_int("s", 32).alias("b")).collect()
    assert [r.a for r in got] == [12, -7, None, None, None, None, None, 7, None, 2147483648, None]
    assert [r.b for r in got] == [12, -7, None, None, None, None, None, 7, None, None, None]
    cr = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "s string").select(drop_trailing_cr("s").alias("c"))
    assert [r.c for r in cr.collect()] == ["a", "a\r", "a"]


def test_frequent_items_guarantee_on_skewed_data(spark):
    rnd = random.Random(11)
    words = ["hot"] * 3000 + ["warm"] * 400 + [f"w{rnd.randint(0, 5000)}" for _ in range(26600)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "line string").repartition(8)
    got = {r.line: r.count_estimate for r in frequent_items(df, "line", support=0.01, error=0.001).collect()}
    n = len(words)
    truth = pd.Series(words).value_counts()
    assert {"hot", "warm"} <= set(got)
    for w, c in got.items():
        assert truth[w] >= 0.009 * n and 0 <= c - truth[w] <= 0.001 * n


@pytest.mark.parametrize(
    "strategy,node",
    [(None, "Join"), ("broadcast_left", "BroadcastHashJoin"), ("broadcast_right", "BroadcastHashJoin"),
     ("shuffle_hash_left", "ShuffledHashJoin"), ("shuffle_hash_right", "ShuffledHashJoin"), ("merge", "SortMergeJoin")],
)
def test_join_strategies_pick_the_named_plan(spark, strategy, node):
    a = spark.createDataFrame([(1, "Ada"), (2, "Bo"), (3, "Cy")], "person_id long, name string")
    b = spark.createDataFrame(
        [(1, "San Jose"), (1, "Lima"), (2, "Oslo"), (9, "Rome")], "person_id long, location string"
    )
    joined = equi_join(a, b, "person_id", strategy=strategy)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        joined.explain()
    assert node in buf.getvalue()
    assert sorted((r.person_id, r.location) for r in joined.collect()) == [(1, "Lima"), (1, "San Jose"), (2, "Oslo")]


def test_text_sinks_and_chunks(spark):
    work = tempfile.mkdtemp(prefix="kf-sink-")
    df = spark.createDataFrame([(1, "Ada", "San Jose"), (2, None, "Oslo")], "id long, name string, location string")
    write_lines(df, delimited_line(df.columns, " "), os.path.join(work, "d"))
    assert sorted(r.value for r in spark.read.text(os.path.join(work, "d")).collect()) == ["1 Ada San Jose", "2  Oslo"]
    write_lines(df, tuple_line(["id", "location"]), os.path.join(work, "t"))
    assert sorted(r.value for r in spark.read.text(os.path.join(work, "t")).collect()) == ["(1,San Jose)", "(2,Oslo)"]
    seven = spark.createDataFrame([(f"k{i}", i) for i in range(7)], "key string, value long").coalesce(1)
    write_chunked(seven, delimited_line(["key", "value"], ","), os.path.join(work, "c"), 3)
    assert sorted(r.row_count for r in file_row_counts(spark, os.path.join(work, "c")).collect()) == [1, 3, 3]


def test_fan_out_writes_each_output_once(spark):
    work = tempfile.mkdtemp(prefix="kf-fan-")
    df = spark.createDataFrame([(1,), (2,)], "v long")
    outs = {name: os.path.join(work, name) for name in ("a", "b")}

    def writer(path):
        return lambda d, bid: d.write.mode("overwrite").parquet(f"{path}/batch_id={bid}")

    for _ in range(2):
        fan_out(df, {n: writer(p) for n, p in outs.items()}, batch_id=0)
    assert all(spark.read.parquet(p).count() == 2 for p in outs.values())


def test_read_lines_numbers_lines_per_file(spark):
    work = tempfile.mkdtemp(prefix="kf-text-")
    with open(os.path.join(work, "a.txt"), "w", newline="") as f:
        f.write("one\r\ntwo\nthree")
    with open(os.path.join(work, "b.txt"), "w", newline="") as f:
        f.write("x\n\ny\n")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in read_lines(spark, work).collect())
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three"),
                   ("b.txt", 1, "x"), ("b.txt", 2, ""), ("b.txt", 3, "y")]


def test_sequence_includes_both_ends_and_ingestion_stamp(spark):
    from keyedflow.sources.tables import sequence, with_ingestion_time

    got = with_ingestion_time(sequence(spark, 0, 5)).collect()
    assert sorted(r.value for r in got) == [0, 1, 2, 3, 4, 5]
    assert len({r.ingested_at for r in got}) == 1


def test_scalar_rules(spark):
    from keyedflow.functions import code_point_length, field, fields

    df = spark.createDataFrame([("a,,b,",), ("x",), ("\U0001f600",)], "s string")
    out = df.select(
        F.size(fields("s")).alias("n"), field(fields("s"), 4).alias("f4"), code_point_length("s").alias("len")
    ).collect()
    assert [(r.n, r.f4, r.len) for r in out] == [(4, "", 5), (1, None, 1), (1, None, 1)]
    mod = spark.createDataFrame([(-3,), (-2,)], "v long").select((F.col("v") % 2).alias("m")).collect()
    assert [r.m for r in mod] == [-1, 0]


def test_write_modes_replace_or_refuse(spark, tmp_path):
    path = f"{tmp_path}/out"
    rows = spark.createDataFrame([("a", 1)], "word string, n int")
    write_delimited(rows, path)
    write_delimited(rows.withColumn("n", F.lit(2)), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a 2"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_delimited(rows, path, mode="errorifexists")
    assert [r.value for r in spark.read.text(path).collect()] == ["a 2"]


def test_rows_of_a_stream_can_be_shown_on_the_console(spark, tmp_path, capsys):
    spark.createDataFrame([("oak",)], "value string").write.text(f"{tmp_path}/in")
    lines = stream_lines(spark, f"{tmp_path}/in").select("line")
    shown = lines.writeStream.foreachBatch(lambda df, batch_id: df.show())
    start_stream(shown, f"{tmp_path}/ck", availableNow=True).awaitTermination()
    assert "| oak|" in capsys.readouterr().out
    query = start_stream(lines.writeStream.format("console"), f"{tmp_path}/ck2", availableNow=True)
    query.awaitTermination()
    assert query.exception() is None and query.lastProgress["sink"]["numOutputRows"] == 1


def test_hashed_side_is_dealt_over_small_tables(spark):
    left = spark.range(200).withColumnRenamed("id", "k")
    right = spark.range(400).selectExpr("id % 300 AS k", "id AS v")
    for strategy in ("shuffle_hash_left", "shuffle_hash_right"):
        joined = equi_join(left, right, "k", strategy=strategy, hash_bytes=100)
        assert joined.count() == 300 and joined.rdd.getNumPartitions() >= 17
        assert "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_new_partitions_are_written_without_a_merged_copy(spark, monkeypatch):
    names, write = [], partitions.written
    monkeypatch.setattr(partitions, "written", lambda df, name: names.append(name) or write(df, name))
    path, schema = os.path.join(tempfile.mkdtemp(prefix="kf-merge-"), "t"), "v string, k bigint, part bigint"
    for rows in ([("a", 1, 1), ("b", 2, 1)], [("c", 3, 2)], [("d", 2, 1)]):
        partitions.merge_rows(spark.createDataFrame(rows, schema), path, schema, ["k", "part"], ["part"])
    assert names == ["changes", "changes", "changes", "merged"]
    assert sorted(tuple(r) for r in partitions.stored(spark, path, schema).collect()) == [("a", 1, 1), ("c", 3, 2), ("d", 2, 1)]
