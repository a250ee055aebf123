"""Event-time sessions under an exact per-row watermark, worked out for a whole micro-batch in parallel.

The rule reads row by row: a session closes once the watermark passes it, and a row behind the watermark counts only
if it touches a session that is still open. Three facts make it parallel:

* Rows that are not behind the watermark always count. A later row joins an earlier one to its session if it lies
  within the gap and came before that session closed, so the last event of every session follows from these rows alone.
* A row behind the watermark can only join the earliest session then open, at or after that session's start.
* Only such rows just before a session's start depend on each other, since each may move the start back. These few are
  taken one after another, each session's on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.running import number_bucket, r_max, r_min, running
from keyedflow.streaming.runner import write_batch
from keyedflow.streaming.snapshots import SnapshotTable

# Sessions without a start tell the largest event time of their key.
OPEN_SESSIONS = "session_start_ms bigint, session_last_ms bigint, sum bigint"

# The arrival of what earlier micro-batches left open: before every row.
BEFORE = -(1 << 62)


def _after(place: str) -> Column:
    """Whether a row arrived after the one at ``place``."""
    return (F.col("at") > F.col(f"{place}.at")) | ((F.col("at") == F.col(f"{place}.at")) & (F.col("seq") > F.col(f"{place}.seq")))


def traced_rows(batch: DataFrame, known: DataFrame, keys: Sequence[str], slice_ms: int) -> DataFrame:
    """The rows of a micro-batch and the sessions left open, each with the ``largest`` event time before it.

    An open session counts as one row at its last event that reaches down to ``low``, its start."""
    new = batch.select(*keys, F.unix_micros("arrived_at").alias("at"), "seq", "event_ms", F.col("event_ms").alias("low"), "value")
    last = F.col("session_last_ms")
    # Numbered so that no two are taken for copies of one delivery.
    number = F.when(F.col("session_start_ms").isNull(), last + 1).otherwise(last)
    old = known.select(
        *keys, F.lit(BEFORE).alias("at"), number.alias("seq"), last.alias("event_ms"),
        F.col("session_start_ms").alias("low"), F.col("sum").alias("value"),
    )
    return running(
        new.unionByName(old),
        keys,
        ["at", "seq"],
        {"largest": r_max("event_ms")},
        bucket=number_bucket("at", slice_ms * 1000),
        inclusive=False,
        copies_of="seq",
    )


def late_rows(traced: DataFrame, gap_ms: int, delay_ms: int) -> DataFrame:
    """The rows behind the watermark."""
    return traced.filter((F.col("at") != BEFORE) & (F.col("event_ms") <= F.col("largest") - (gap_ms + delay_ms - 1)))


def located_rows(traced: DataFrame, keys: Sequence[str], gap_ms: int, delay_ms: int, slice_ms: int) -> DataFrame:
    """The rows that are not behind the watermark, each with the last event of its ``session``; and for every ``largest``
    event time that a row behind the watermark met, the sessions that it may have found open (``probe`` is 1)."""
    behind = gap_ms + delay_ms - 1
    old = F.col("at") == BEFORE
    closed = F.coalesce("largest", F.lit(0)) - behind
    # Nothing is closed before the first row, which has no largest event time before it.
    joins_from = F.when(old, F.col("low") - gap_ms).otherwise(F.greatest(F.col("event_ms") - gap_ms, F.col("largest") - behind + 1))
    on_time = traced.filter(F.col("low").isNotNull() & (old | (F.col("event_ms") > closed)))
    points = on_time.withColumns({"probe": F.lit(0), "joins_from": joins_from, "largest": F.lit(None).cast("bigint")})
    met = late_rows(traced, gap_ms, delay_ms).select(*keys, "largest").distinct()
    probes = met.withColumn("event_ms", F.explode(F.array(F.col("largest"), F.col("largest") - (behind - 1))))
    none = {c: F.lit(None).cast("bigint") for c in ("at", "seq", "low", "value", "joins_from")}
    probes = probes.withColumns({"probe": F.lit(1)} | none)

    # From the latest event back: an event that no later one joins is the last of its session.
    order = ["back", "probe", "at", "seq"]
    rows = points.unionByName(probes).withColumn("back", -F.col("event_ms"))
    bucket = number_bucket("back", slice_ms)
    rows = running(rows, keys, order, {"joined": r_min("joins_from")}, bucket=bucket, inclusive=False).localCheckpoint()
    is_last = (F.col("probe") == 0) & (F.col("joined").isNull() | (F.col("joined") > F.col("event_ms")))
    rows = rows.withColumn("last", F.when(is_last, F.col("event_ms")))
    return running(rows, keys, order, {"session": r_min("last")}, bucket=bucket).drop("back", "joined", "last", "joins_from")


def _taken_in_turn(rows: DataFrame, session: Sequence[str], gap_ms: int) -> DataFrame:
    """Start and added sum of sessions whose start moves back, taking their ``rows`` in order of arrival."""
    steps = F.sort_array(F.collect_list(F.struct("at", "seq", "late", "event_ms", "value")))

    def step(so_far: Column, row: Column) -> Column:
        taken = ~row["late"] | (row["event_ms"] >= so_far["start"] - gap_ms)
        start = F.when(taken, F.least(so_far["start"], row["event_ms"])).otherwise(so_far["start"])
        return F.struct(start.alias("start"), (so_far["sum"] + F.when(taken, row["value"]).otherwise(F.lit(0))).alias("sum"))

    begin = F.struct(F.col("first.low").alias("start"), F.lit(0).cast("bigint").alias("sum"))
    folded = rows.groupBy(*session, "first").agg(steps.alias("steps")).select(*session, F.aggregate("steps", begin, step).alias("s"))
    return folded.select(*session, "s.start", "s.sum")


def watermark_sessions(traced: DataFrame, located: DataFrame, keys: Sequence[str], gap_ms: int, delay_ms: int) -> DataFrame:
    """All sessions of :func:`traced_rows`: the keys, session_start_ms, session_last_ms and sum."""
    session = [*keys, "session"]
    on_time = located.filter("probe = 0")
    found = on_time.groupBy(*session).agg(F.min("low").alias("start"), F.sum("value").alias("sum"))

    # Only sessions that a row behind the watermark may have found open need to know which of their rows came first.
    met = located.filter("probe = 1 and session is not null").select(*session, "largest").distinct()
    own = on_time.join(met.select(session).distinct(), session)
    begun = own.groupBy(*session).agg(F.min(F.struct("at", "seq", "low")).alias("first"), F.min("low").alias("start")).localCheckpoint()
    late = late_rows(traced, gap_ms, delay_ms).drop("low").join(met.join(begun, session), [*keys, "largest"])
    late = late.filter(_after("first")).withColumn("late", F.lit(True)).localCheckpoint()
    near = late.filter(F.col("event_ms") >= F.col("start") - gap_ms)
    # Rows further back count only after a late row has moved the start.
    moved = near.filter(F.col("event_ms") < F.col("start")).groupBy(*session).agg(F.min(F.struct("at", "seq")).alias("moved"))
    far = late.filter(F.col("event_ms") < F.col("start") - gap_ms).join(moved, session).filter(_after("moved"))
    inside = F.col("event_ms") >= F.col("first.low")
    early = own.join(begun.filter(F.col("start") < F.col("first.low")), session).filter(F.col("low") < F.col("first.low"))
    early = early.withColumns({"late": F.lit(False), "value": F.lit(0).cast("bigint")})

    columns = [*session, "first", "at", "seq", "late", "event_ms", "value"]
    in_turn = near.filter(~inside).select(columns).unionByName(far.select(columns)).unionByName(early.select(columns))
    added = near.filter(inside).select(*session, F.col("event_ms").alias("start"), F.col("value").alias("sum"))
    added = added.unionByName(_taken_in_turn(in_turn, session, gap_ms))
    added = added.groupBy(*session).agg(F.min("start").alias("late_start"), F.sum("sum").alias("late_sum"))
    start = F.least("start", "late_start").alias("session_start_ms")
    total = (F.col("sum") + F.coalesce("late_sum", F.lit(0))).alias("sum")
    return found.join(added, session, "left").select(*keys, start, F.col("session").alias("session_last_ms"), total)


def session_rows(sessions: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    start, end = F.timestamp_millis("session_start_ms"), F.timestamp_millis(F.col("session_last_ms") + gap_ms)
    return sessions.select(*keys, start.alias("session_start"), end.alias("session_end"), "sum")


def finished_sessions(table: SnapshotTable, output: str, keys: Sequence[str], gap_ms: int, delay_ms: int):
    """Per micro-batch: write the sessions that are closed now, and keep the open ones in ``table`` for the next.

    The open ones are written to the output too, as the next batch, which will replace them."""
    # A key holds few rows of a minute, all keys together many.
    slice_ms = 3_600_000 if keys else 60_000

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each step reads the one before several times: planned as one query, they would take longer to plan than to run.
        traced = traced_rows(batch, table.before(batch_id), keys, slice_ms).localCheckpoint()
        located = located_rows(traced, keys, gap_ms, delay_ms, slice_ms).localCheckpoint()
        latest = traced.groupBy(*keys).agg(F.max("event_ms").alias("latest")).filter("latest is not null")
        sessions = watermark_sessions(traced, located, keys, gap_ms, delay_ms)
        sessions = (sessions.join(latest, list(keys)) if keys else sessions.crossJoin(latest)).persist()
        try:
            closed = F.col("session_last_ms") <= F.col("latest") - (gap_ms + delay_ms - 1)
            still_open = sessions.filter(~closed).drop("latest")
            write_batch(session_rows(sessions.filter(closed), keys, gap_ms), output, batch_id)
            write_batch(session_rows(still_open, keys, gap_ms), output, batch_id + 1)
            none = F.lit(None).cast("bigint")
            marks = latest.select(*keys, none.alias("session_start_ms"), F.col("latest").alias("session_last_ms"), none.alias("sum"))
            table.publish(still_open.unionByName(marks), batch_id)
        finally:
            sessions.unpersist()

    return process
