"""Structured Streaming jobs over watched folders of the input feeds.

Every job reads parquet files of one feed as they land in a folder, keeps its state in the checkpoint (Spark's
state store, or snapshots of a table beside it) or in batch-id keyed tables next to its output, and runs incrementally: each call processes what
arrived since the previous call and stops (``availableNow``), and the next call with the same checkpoint continues.
A stop or a failure between calls loses nothing and repeats nothing.

Redelivered copies of one ``seq`` are removed however late their file lands: most jobs compare a micro-batch with the
table of deliveries taken before (see deliveries.py). Jobs whose later steps are Spark's own streaming ones use a streaming
deduplication without a watermark, which would drop first deliveries with the copies; its state is one small entry for
each delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyedflow.functions import code_point_length
from keyedflow.operators.exclusion import exclude_as_of
from keyedflow.operators.running import number_bucket, r_count, r_max, running, time_bucket
from keyedflow.operators.sessions import session_bounds
from keyedflow.plans import employees, profits, readings, seeds
from keyedflow.plans import lines as lines_plan
from keyedflow.sources.tables import stream_table
from keyedflow.streaming import processors as P
from keyedflow.streaming.deliveries import new_deliveries
from keyedflow.streaming.event_sessions import OPEN_SESSIONS, finished_sessions
from keyedflow.streaming.runner import read_batches, run_available, write_batch
from keyedflow.streaming.snapshots import SnapshotTable, key_bucket


def deduplicated(feed: DataFrame) -> DataFrame:
    """One row per delivery of a streamed feed, however late its file lands."""
    return feed.dropDuplicates(["seq", "arrived_at"])


def _keyed(df: DataFrame, key: str, step, output: str, state: str) -> DataFrame:
    return df.groupBy(key).applyInPandasWithState(step, output, state, "append", GroupStateTimeout.NoTimeout)


def _file_sink(df: DataFrame, output: str):
    return df.writeStream.format("parquet").option("path", output).outputMode("append")


# ------------------------------------------------------------------------------------ profit reductions


MONTH_TOTALS = "month string, product string, category string, profit_sum bigint, row_count bigint"


def _continued_reductions(spark: SparkSession, output: str, checkpoint: str, result):
    """Per micro-batch: the running reduction of its records by the parallel scan of the batch job, continued from each
    month's totals so far, which are kept beside the stream's checkpoint. ``result`` turns the rows into the output's."""
    table = SnapshotTable(spark, f"{checkpoint}/month_totals", MONTH_TOTALS)

    def process(batch: DataFrame, batch_id: int) -> None:
        known = table.before(batch_id)
        rows = profits.running_reduction(batch).join(known.select("month", F.struct("*").alias("known")), "month", "left")
        first = {c: F.when(F.col("known").isNull(), F.col(c)).otherwise(F.col(f"known.{c}")) for c in ("product", "category")}
        sums = {c: F.col(c) + F.coalesce(F.col(f"known.{c}"), F.lit(0)) for c in ("profit_sum", "row_count")}
        rows = rows.withColumns(first | sums).select("seq", "month", "product", "category", "profit_sum", "row_count")
        write_batch(result(rows), output, batch_id)

        # The earlier totals count as the month's first record.
        place = F.struct(F.lit(1).alias("new"), "arrived_at", "seq", "product", "category")
        new = batch.select("month", place.alias("first"), F.col("profit").cast("bigint").alias("s"), F.lit(1).cast("bigint").alias("n"))
        none = [F.lit(0).alias("new"), F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("bigint").alias("seq")]
        old = known.select("month", F.struct(*none, "product", "category").alias("first"), F.col("profit_sum").alias("s"), F.col("row_count").alias("n"))
        totals = new.union(old).groupBy("month").agg(F.min("first").alias("f"), F.sum("s").alias("profit_sum"), F.sum("n").alias("row_count"))
        table.publish(totals.select("month", "f.product", "f.category", "profit_sum", "row_count"), batch_id)

    return process


def _reduce_profits(spark: SparkSession, source: str, output: str, checkpoint: str, most_files: int | None, result) -> None:
    feed = stream_table(spark, source, "profit_feed", max_files_per_trigger=most_files)
    process = new_deliveries(_continued_reductions(spark, output, checkpoint, result), checkpoint)
    run_available(profits.parse(feed, dedup=False).writeStream.foreachBatch(process), checkpoint)


def running_reduce_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running per-month reduction: seq, month, first product and category, profit_sum, row_count."""
    _reduce_profits(spark, source, output, checkpoint, max_files_per_trigger, lambda rows: rows)


def running_average_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Running per-month average profit after every valid record: seq, month, avg_profit."""
    average = (F.col("profit_sum") / F.col("row_count")).alias("avg_profit")
    _reduce_profits(spark, source, output, checkpoint, max_files_per_trigger, lambda rows: rows.select("seq", "month", average))


def every_nth_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    n: int = 5,
    max_files_per_trigger: int | None = None,
) -> None:
    """Cumulative per-month sum and count at every n-th valid record."""
    _reduce_profits(spark, source, output, checkpoint, max_files_per_trigger, lambda rows: rows.filter(F.col("row_count") % n == 0))


def profit_quarantine_job(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Invalid deliveries of the streamed profit feed with their reason, set aside instead of failing.

    Copies are looked for among the invalid deliveries only, so the state does not grow with the valid ones."""
    invalid = profits.quarantine(stream_table(spark, source, "profit_feed"), dedup=False)
    run_available(_file_sink(deduplicated(invalid), output), checkpoint)


def arrival_window_job(spark: SparkSession, source: str, output: str, checkpoint: str, size: str = "2 seconds") -> None:
    """Per month and tumbling window of arrival time: first product and category, profit sum and count.

    A built-in streaming aggregation in update mode: each micro-batch writes the windows it changed (their
    complete aggregate so far) under its batch id. There is no watermark, so that late files still count; the state
    keeps one row for each month and window.
    :func:`arrival_windows` reads the latest row of each window.
    """
    feed = deduplicated(stream_table(spark, source, "profit_feed"))
    windows = profits.arrival_window_reduce(profits.parse(feed, dedup=False), size)
    writer = (
        windows.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
    )
    run_available(writer, checkpoint)


ARRIVAL_WINDOW_SCHEMA = (
    "month string, window_start timestamp, window_end timestamp, product string, category string, "
    "profit_sum bigint, row_count bigint"
)


def arrival_windows(spark: SparkSession, output: str) -> DataFrame:
    """The current row of every window written by :func:`arrival_window_job`."""
    rows = read_batches(spark, output, ARRIVAL_WINDOW_SCHEMA)
    cols = ["window_end", "product", "category", "profit_sum", "row_count"]
    latest = rows.groupBy("month", "window_start").agg(
        F.max_by(F.struct(*cols), "batch_id").alias("l")
    )
    return latest.select("month", "window_start", *[F.col(f"l.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------------------------------ line counts


# Lines are counted in this many groups: a step for each distinct line would cost far more than the counting.
LINE_BUCKETS = 4096


def line_count_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """For every streamed line longer than one character, its running count: line_id, line, count."""
    lines = stream_table(spark, source, "text_lines", max_files_per_trigger=max_files_per_trigger).filter(code_point_length("line") > 1)
    lines = lines.select(key_bucket("line", LINE_BUCKETS).alias("bucket"), "line_id", "line")
    out = _keyed(lines, "bucket", P.line_count_step, P.LINE_COUNT_OUTPUT, P.COUNT_STATE)
    run_available(_file_sink(out, output), checkpoint)


def line_frequency_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Whole-line counts (lines longer than one character) kept up to date as text lines arrive.

    A built-in streaming aggregation in update mode: counts combine map-side before the shuffle, so a line
    holding a large share of all lines is not gathered on one task. Each micro-batch writes the lines it changed,
    with their new totals, under its batch id; :func:`line_frequencies` reads the latest total per line. The state
    holds one count per distinct line."""
    counts = lines_plan.line_frequencies(stream_table(spark, source, "text_lines"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, output, bid))
    run_available(writer, checkpoint)


def line_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every line written by :func:`line_frequency_stream_job`."""
    rows = read_batches(spark, output, "line string, count bigint")
    return rows.groupBy("line").agg(F.max_by("count", "batch_id").alias("count"))


# ------------------------------------------------------------------------------------------- ten sums


OPEN_GROUPS = "sensor_id bigint, open_count bigint, open_sum bigint, batches bigint"


def _grouped_sums(spark: SparkSession, output: str, checkpoint: str, n: int):
    """Per micro-batch: number every sensor's readings by the parallel scan of the batch job, continued from its open
    group, and write the sums of the groups that are complete. The open groups are kept beside the checkpoint."""
    table = SnapshotTable(spark, f"{checkpoint}/open_groups", OPEN_GROUPS)

    def process(batch: DataFrame, batch_id: int) -> None:
        known = table.before(batch_id)
        numbered = running(
            batch, ["sensor_id"], readings.ARRIVAL, {"k": r_count()}, bucket=readings.arrival_bucket(), copies_of="seq"
        )
        rows = numbered.join(known, "sensor_id", "left")
        group = F.floor((F.coalesce("open_count", F.lit(0)) + F.col("k") - 1) / n).cast("bigint") + F.coalesce("batches", F.lit(0)) + 1
        rows = rows.select("sensor_id", group.alias("batch_no"), F.lit(1).cast("bigint").alias("count"), F.col("value").alias("sum"))
        rows = rows.union(known.select("sensor_id", F.col("batches") + 1, "open_count", "open_sum"))
        groups = rows.groupBy("sensor_id", "batch_no").agg(F.sum("count").alias("count"), F.sum("sum").alias("sum")).persist()
        try:
            write_batch(groups.filter(F.col("count") == n).select("sensor_id", "batch_no", "sum"), output, batch_id)
            last = groups.groupBy("sensor_id").agg(F.max(F.struct("batch_no", "count", "sum")).alias("l"))
            full = F.col("l.count") == n
            still_open = [F.when(full, 0).otherwise(F.col(f"l.{c}")).cast("bigint").alias(f"open_{c}") for c in ("count", "sum")]
            done = F.when(full, F.col("l.batch_no")).otherwise(F.col("l.batch_no") - 1).alias("batches")
            table.publish(last.select("sensor_id", *still_open, done), batch_id)
        finally:
            groups.unpersist()

    return process


def ten_sum_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
) -> None:
    """Per sensor, the sum of each complete group of ``n`` counted readings: sensor_id, batch_no, sum. The open
    group of every sensor can be read with :func:`open_sums_from_state`."""
    feed = stream_table(spark, source, "readings", max_files_per_trigger=max_files_per_trigger)
    rows = readings.counted(feed, dedup=False).select("seq", "arrived_at", "sensor_id", "value")
    process = new_deliveries(_grouped_sums(spark, output, checkpoint, n), checkpoint, distinct=False)
    run_available(rows.writeStream.foreachBatch(process), checkpoint)


def open_sums_from_state(spark: SparkSession, checkpoint: str, sensor_ids: list[int] | None = None) -> DataFrame:
    """The open group of every sensor as of the last micro-batch, read from the job's state: sensor_id, open_count
    (1 to n-1) and open_sum. Sensors at an exact multiple of n have no row."""
    groups = SnapshotTable(spark, f"{checkpoint}/open_groups", OPEN_GROUPS).current()
    out = groups.filter(F.col("open_count") > 0).select("sensor_id", "open_count", "open_sum")
    if sensor_ids is not None:
        out = out.filter(F.col("sensor_id").isin(list(sensor_ids)))
    return out


# ------------------------------------------------------------------------------------ department counts


def _tagged_feeds(spark: SparkSession, records_source: str, resignations_source: str) -> DataFrame:
    """Employee records and resignations of two watched folders as one stream: kind 1 is a record (with its
    department), kind 0 a resignation."""
    recs = employees.keyed_records(stream_table(spark, records_source, "employee_records")).select(
        F.lit(1).alias("kind"), "seq", "arrived_at", "emp_id", "department"
    )
    ids = employees.resignation_ids(stream_table(spark, resignations_source, "resignations")).select(
        F.lit(0).alias("kind"), "seq", "arrived_at", "emp_id", F.lit(None).cast("string").alias("department")
    )
    return recs.unionByName(ids)


RESIGNED_SCHEMA = "emp_id string, arrived_at timestamp"
COUNTS_SCHEMA = "department string, n bigint"


def _count_departments(output: str, counts: str, resigned: str):
    """Per micro-batch: drop records whose id resigned earlier (in an earlier batch, or earlier in this one; a
    resignation wins a tie), number the rest per department in arrival order continuing from the totals of
    earlier batches, and store this batch's new resignations and department totals. Every write is keyed by
    batch id, so a replayed batch rewrites exactly its own rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            records = batch.filter(F.col("kind") == 1).drop("kind")
            new_ids = batch.filter(F.col("kind") == 0).select("emp_id", "arrived_at")
            earlier_ids = read_batches(spark, resigned, RESIGNED_SCHEMA, before=batch_id).drop("batch_id")
            kept = exclude_as_of(records, earlier_ids.unionByName(new_ids), "emp_id", "arrived_at")
            earlier = read_batches(spark, counts, COUNTS_SCHEMA, before=batch_id)
            carry = earlier.groupBy("department").agg(F.sum("n").alias("carry"))
            numbered = running(
                kept, ["department"], employees.ARRIVAL, {"local": r_count()}, bucket=employees.arrival_bucket()
            )
            rows = numbered.join(carry, "department", "left").select(
                "seq", "department", (F.coalesce(F.col("carry"), F.lit(0)) + F.col("local")).alias("count")
            )
            write_batch(rows, output, batch_id)
            write_batch(kept.groupBy("department").agg(F.count(F.lit(1)).alias("n")), counts, batch_id)
            write_batch(new_ids.groupBy("emp_id").agg(F.min("arrived_at").alias("arrived_at")), resigned, batch_id)
        finally:
            batch.unpersist()

    return process


def headcount_job(
    spark: SparkSession,
    records_source: str,
    resignations_source: str,
    output: str,
    state_dir: str,
    checkpoint: str,
) -> None:
    """Running count per department of records that arrive while their employee has not resigned.

    Records and resignations are merged in arrival order (a resignation first at equal times); resignations
    never expire. The resignation list and the department totals are kept in ``state_dir`` keyed by micro-batch,
    next to the stream's checkpoint, and every step runs as parallel DataFrame operations."""
    merged = _tagged_feeds(spark, records_source, resignations_source)
    process = _count_departments(output, f"{state_dir}/counts", f"{state_dir}/resigned")
    run_available(merged.writeStream.outputMode("append").foreachBatch(process), checkpoint)


def headcounts(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "seq bigint, department string, count bigint").drop("batch_id")


def exclude_fixed_stream_job(
    spark: SparkSession, records_source: str, resignations_path: str, output: str, checkpoint: str
) -> None:
    """Records of a stream minus those whose id is on a fixed resignation list read once at start (a
    stream-static anti-join; the list side is broadcast only when the planner measures it small)."""
    recs = employees.keyed_records(stream_table(spark, records_source, "employee_records"))
    ids = employees.resignation_ids(spark.read.schema("seq BIGINT, arrived_at TIMESTAMP, record STRING").parquet(
        resignations_path
    ))
    kept = recs.join(ids.select("emp_id"), "emp_id", "left_anti").select("seq", "emp_id", "department")
    run_available(_file_sink(kept, output), checkpoint)


# --------------------------------------------------------------------------------- event-time windows


def _finished_windows(output: str, progress: str, size_ms: int, delay_ms: int, keys: list[str]):
    """Per micro-batch: drop rows whose window was closed by the watermark when they arrived (the largest event time
    of earlier rows, this batch's and earlier batches', minus ``delay_ms``), add the rest to the open windows, and write
    the windows that are closed now to the output. The open ones and the largest event time go to ``progress``, from
    where the next batch takes them.

    The open windows are written to the output too, as the next batch, which will replace them: so at any time, and at
    the end of the input, the output holds every window once with its sum so far."""
    open_schema = ("sensor_id bigint, " if keys else "") + "ws bigint, sum bigint"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = None
        if batch_id:
            before = read_batches(spark, f"{progress}/max_event", "max_event bigint", only=batch_id - 1).agg(F.max("max_event")).first()[0]
        traced = running(
            batch,
            [],
            readings.ARRIVAL,
            {"prev": r_max("event_ms")},
            bucket=time_bucket("arrived_at", readings.ARRIVAL_BUCKET_SECONDS),
            inclusive=False,
            copies_of="seq",
        )
        prev = F.greatest(F.col("prev"), F.lit(before).cast("bigint")) if before is not None else F.col("prev")
        ws = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
        late = F.coalesce(ws + F.lit(size_ms - 1) <= prev - F.lit(delay_ms), F.lit(False))
        kept = traced.filter(~late).select(*keys, ws.alias("ws"), F.col("value").alias("sum"))
        earlier = read_batches(spark, f"{progress}/open", open_schema, only=batch_id - 1).select(*keys, "ws", "sum")
        sums = kept.unionByName(earlier).groupBy(*keys, "ws").agg(F.sum("sum").alias("sum")).persist()
        try:
            latest = max((x for x in (before, batch.agg(F.max("event_ms")).first()[0]) if x is not None), default=None)
            closed = F.lit(False) if latest is None else F.col("ws") + (size_ms - 1) <= F.lit(latest - delay_ms)
            write_batch(_window_rows(sums.filter(closed), keys, size_ms), output, batch_id)
            write_batch(_window_rows(sums.filter(~closed), keys, size_ms), output, batch_id + 1)
            write_batch(sums.filter(~closed), f"{progress}/open", batch_id)
            write_batch(spark.range(1).select(F.lit(latest).cast("bigint").alias("max_event")), f"{progress}/max_event", batch_id)
        finally:
            sums.unpersist()

    return process


def _window_rows(sums: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    start, end = F.timestamp_millis("ws"), F.timestamp_millis(F.col("ws") + size_ms)
    return sums.select(*keys, start.alias("window_start"), end.alias("window_end"), "sum")


def watermark_window_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    checkpoint: str,
    *,
    size_ms: int = 3000,
    delay_ms: int = 1,
    by_sensor: bool = False,
) -> None:
    """Tumbling event-time window sums of streamed readings that drops late rows by the exact per-row rule.

    Unkeyed (``by_sensor=False``) it uses every timed reading and the ascending watermark (largest event time
    minus 1 ms); by sensor it uses valid readings, with the watermark over all sensors. The per-row rule is
    evaluated as a parallel prefix scan inside each micro-batch, continued from the largest event time of
    earlier batches, so no single task sees all rows."""
    feed = stream_table(spark, source, "readings")
    rows = readings.valid(feed, dedup=False) if by_sensor else readings.timed(feed, dedup=False)
    keys = ["sensor_id"] if by_sensor else []
    rows = rows.select("seq", "arrived_at", "sensor_id", "event_ms", "value")
    process = new_deliveries(_finished_windows(output, progress, size_ms, delay_ms, keys), checkpoint, distinct=False)
    run_available(rows.writeStream.outputMode("append").foreachBatch(process), checkpoint)


def watermark_windows(spark: SparkSession, output: str, size_ms: int = 3000, by_sensor: bool = False) -> DataFrame:
    """The rows that :func:`watermark_window_job` wrote: closed windows and, last, those still open."""
    schema = ("sensor_id bigint, " if by_sensor else "") + "window_start timestamp, window_end timestamp, sum bigint"
    return read_batches(spark, output, schema).drop("batch_id")


# ----------------------------------------------------------------------------------- event-time sessions


def _run_sessions(
    spark: SparkSession, rows: DataFrame, output: str, checkpoint: str, gap_ms: int, delay_ms: int, keys: dict[str, str]
) -> None:
    """Write sessions as they close, and those still open at the end of the run with the next batch's number: the next run
    replaces them. The open ones are kept beside the stream's checkpoint."""
    schema = ", ".join([*(f"{k} {t}" for k, t in keys.items()), OPEN_SESSIONS])
    table = SnapshotTable(spark, f"{checkpoint}/open_sessions", schema)
    step = finished_sessions(table, output, list(keys), gap_ms, delay_ms)
    rows = rows.select(*keys, "seq", "arrived_at", "event_ms", "value")
    run_available(rows.writeStream.foreachBatch(new_deliveries(step, checkpoint, distinct=False)), checkpoint)


def session_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, gap_ms: int = 10000, delay_ms: int = 3500
) -> None:
    """Event-time sessions over all sensors under a bounded-disorder watermark, late rows dropped silently."""
    rows = readings.timed(stream_table(spark, source, "readings"), dedup=False)
    _run_sessions(spark, rows, output, checkpoint, gap_ms, delay_ms, {})


def sensor_session_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, gap_ms: int = 10000, delay_ms: int = 3500
) -> None:
    """Per-sensor event-time sessions of valid readings; each sensor's watermark trails its own largest event time
    by ``delay_ms``, and its late rows are dropped silently."""
    rows = readings.valid(stream_table(spark, source, "readings"), dedup=False)
    _run_sessions(spark, rows, output, checkpoint, gap_ms, delay_ms, {"sensor_id": "bigint"})


def sensor_sessions_of(spark: SparkSession, output: str) -> DataFrame:
    """The sessions that :func:`sensor_session_job` wrote, those still open when it ended included."""
    return read_batches(spark, output, "sensor_id bigint, session_start timestamp, session_end timestamp, sum bigint").drop("batch_id")


def sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions that :func:`session_job` wrote, those still open when it ended included."""
    return read_batches(spark, output, "session_start timestamp, session_end timestamp, sum bigint").drop("batch_id")


# ------------------------------------------------------------------------------------ arrival sessions

ARRIVAL_SESSION_SCHEMA = "start_us bigint, last_us bigint, profit_sum bigint, row_count bigint"


def joined_sessions(sessions: DataFrame, gap_us: int) -> DataFrame:
    """Sessions (start_us, last_us, profit_sum, row_count) with those joined that lie no more than the gap apart.

    ``source`` tells sessions with equal bounds apart. The sessions are scanned hour by hour in parallel."""
    order, hour = ["start_us", "last_us", "source"], number_bucket("start_us", 3_600_000_000)
    seen = running(sessions, [], order, {"reach": r_max("last_us")}, bucket=hour, inclusive=False)
    starts = F.when(F.col("reach").isNull() | (F.col("start_us") > F.col("reach") + gap_us), F.col("start_us"))
    marked = running(seen.withColumn("starts", starts), [], order, {"session": r_max("starts")}, bucket=hour)
    return marked.groupBy("session").agg(
        F.min("start_us").alias("start_us"),
        F.max("last_us").alias("last_us"),
        F.sum("profit_sum").alias("profit_sum"),
        F.sum("row_count").alias("row_count"),
    ).drop("session")


def _arrival_sessions(table: SnapshotTable, gap_us: int):
    """Per micro-batch: make sessions of the batch's records in parallel and join them with the stored ones they
    touch, wherever these lie: a file may land long after its records arrived."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.unix_micros("arrived_at").alias("us"), "seq", F.col("profit").cast("bigint").alias("profit"))
        marked = session_bounds(rows, [], "us", gap_us, tiebreak=["seq"], bucket_width=60_000_000)
        new = marked.groupBy(F.col("session_ms").alias("start_us")).agg(
            F.max("us").alias("last_us"), F.sum("profit").alias("profit_sum"), F.count("*").alias("row_count")
        )
        known = table.before(batch_id).withColumn("source", F.lit(0))
        table.publish(joined_sessions(known.unionByName(new.withColumn("source", F.lit(1))), gap_us), batch_id)

    return process


def arrival_session_job(spark: SparkSession, source: str, output: str, checkpoint: str, gap_seconds: float = 3.0) -> None:
    """Sessions of valid profit records by arrival time over all months, on a stream: a new session starts after
    a gap of more than ``gap_seconds``. Each micro-batch publishes all sessions so far; their number grows with the time
    the feed covers, at most one for each gap, not with its rows."""
    rows = profits.parse(stream_table(spark, source, "profit_feed"), dedup=False)
    step = _arrival_sessions(SnapshotTable(spark, output, ARRIVAL_SESSION_SCHEMA), int(gap_seconds * 1_000_000))
    process = new_deliveries(step, checkpoint)
    run_available(rows.writeStream.outputMode("append").foreachBatch(process), checkpoint)


def arrival_sessions(spark: SparkSession, output: str, gap_seconds: float = 3.0) -> DataFrame:
    """All sessions of :func:`arrival_session_job` as last published."""
    end = F.timestamp_micros(F.col("last_us") + int(gap_seconds * 1_000_000))
    start = F.timestamp_micros("start_us")
    rows = SnapshotTable(spark, output, ARRIVAL_SESSION_SCHEMA).current()
    return rows.select(start.alias("session_start"), end.alias("session_end"), "profit_sum", "row_count")


# ---------------------------------------------------------------------------------------------- seeds


def _split_outputs(output: str, column: str, values: dict[str, object]):
    """Per micro-batch: compute the rows once and write each group of ``column`` to its own folder."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, value in values.items():
                write_batch(batch.filter(F.col(column) == F.lit(value)), f"{output}/{name}", batch_id)
        finally:
            batch.unpersist()

    return process


def route_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Streamed seeds routed even and odd into ``<output>/even`` and ``<output>/odd`` in one pass."""
    routed = seeds.routed(stream_table(spark, source, "seeds"))
    writer = routed.writeStream.foreachBatch(_split_outputs(output, "route", {"even": "even", "odd": "odd"}))
    run_available(writer, checkpoint)


def iterate_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str, max_iter: int = 20) -> None:
    """Streamed seeds run through the bounded increment-to-ten loop; converged and non-converged rows go to
    ``<output>/converged`` and ``<output>/not_converged``."""
    out = seeds.increments_to_target(stream_table(spark, source, "seeds"), 10, max_iter)
    writer = out.writeStream.foreachBatch(
        _split_outputs(output, "converged", {"converged": True, "not_converged": False})
    )
    run_available(writer, checkpoint)
