"""Gap-based sessions in batch, keyed or over all rows, without sending a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import number_bucket, slice_join, slices


def session_bounds(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    *,
    tiebreak: Sequence[str] = (),
    bucket_width: int = 60_000,
    copies_of: str | None = None,
) -> DataFrame:
    """Add ``session_ms``: the start time of the session each row falls in.

    Rows of a key are taken in ``time_col`` order (``tiebreak`` makes the order unique). A new session starts
    where a row's time exceeds the previous row's by more than ``gap``; rows exactly ``gap`` apart share one.
    ``time_col`` is an integer time and ``bucket_width`` (same unit) the slice of time one task scans per key,
    so a key holding most rows is still split. ``copies_of`` drops whole-row copies inside the scan.

    One pass over the rows: inside each (key, bucket) slice the starts after its first row are local; a small
    table of slice totals (first and last time, last local start) then tells, per slice, the largest earlier
    time (so whether the slice's first row starts a session) and the last start before the slice.
    """
    order = [time_col, *tiebreak]
    staged, slice_cols, null_safe = slices(df, keys, order, number_bucket(time_col, bucket_width), copies_of)
    t = F.col(time_col)
    w = Window.partitionBy(*slice_cols).orderBy(*order)
    prev_local = F.max(t).over(w.rowsBetween(Window.unboundedPreceding, -1))
    local = staged.withColumn("__kf_prev", prev_local).withColumn(
        "__kf_inner_start", F.when(F.col("__kf_prev").isNotNull() & ((t - F.col("__kf_prev")) > gap), t)
    ).withColumn("__kf_last_inner", F.max("__kf_inner_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    totals = local.groupBy(*slice_cols).agg(
        F.min(t).alias("__kf_first"), F.max(t).alias("__kf_last"), F.max("__kf_inner_start").alias("__kf_inner")
    )
    key_cols = [c for c in slice_cols if c != "__kf_bucket"]
    earlier = Window.partitionBy(*key_cols).orderBy("__kf_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried_max = F.max("__kf_last").over(earlier)
    with_max = totals.withColumn("__kf_cmax", carried_max).withColumn(
        "__kf_first_starts", F.col("__kf_cmax").isNull() | ((F.col("__kf_first") - F.col("__kf_cmax")) > gap)
    )
    slice_last_start = F.greatest(F.col("__kf_inner"), F.when(F.col("__kf_first_starts"), F.col("__kf_first")))
    carry = with_max.withColumn("__kf_slice_start", slice_last_start).select(
        *[F.col(c).alias(f"__kf_c{j}") for j, c in enumerate(slice_cols)],
        "__kf_first",
        "__kf_first_starts",
        F.max("__kf_slice_start").over(earlier).alias("__kf_cstart"),
    )
    joined = local.join(carry, on=slice_join(slice_cols, null_safe), how="left")
    session = F.coalesce(
        F.col("__kf_last_inner"), F.when(F.col("__kf_first_starts"), F.col("__kf_first")), F.col("__kf_cstart")
    )
    return joined.withColumn("session_ms", session).select(*df.columns, "session_ms")
