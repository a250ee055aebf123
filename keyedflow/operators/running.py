"""Keyed running aggregates in arrival order that scale past hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task, so a key holding a third
of the data holds up the job. Here each row also gets a bucket: a deterministic expression that never decreases
along the order (arrival minute, a block of ids). Each (key, bucket) slice is scanned by its own task, a small
table of per-slice totals is scanned per key to get the carry-in from earlier buckets, and that carry-in is joined
back (a two-level parallel prefix scan). Every aggregate used here (sum, min, max, and first/last/arg-min/arg-max
written as min/max over structs) is associative, so the two-level result equals the one-pass one.

The bucket is an expression rather than a range partition on purpose: both branches of the plan recompute it and
must agree, and a sampled range partitioning can differ between two scans of the same input. The carry join
matches on the very columns the slices are partitioned by, so it adds no shuffle of the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__kf_bucket"

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``max`` of ``expr``."""

    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in _AGG:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def r_sum(c: Column | str) -> Agg:
    return Agg("sum", F.col(c) if isinstance(c, str) else c)


def r_count() -> Agg:
    return Agg("sum", F.lit(1).cast("bigint"))


def r_min(c: Column | str) -> Agg:
    return Agg("min", F.col(c) if isinstance(c, str) else c)


def r_max(c: Column | str) -> Agg:
    return Agg("max", F.col(c) if isinstance(c, str) else c)


def r_first(value: Column, order: Sequence[str]) -> Agg:
    """Value of the earliest row in ``order``; read the result's field ``v``."""
    return Agg("min", F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], value.alias("v")))


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(carried + local)
    if kind == "min":
        return F.least(carried, local)
    return F.greatest(carried, local)


def time_bucket(c: Column | str, seconds: float = 60.0) -> Column:
    """Bucket of a timestamp column: whole periods of ``seconds`` since the epoch."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(c) / F.lit(int(seconds * 1_000_000)))


def number_bucket(c: Column | str, width: int) -> Column:
    """Bucket of an integer column: blocks of ``width`` consecutive values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width))


def _default_for(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    return None


def slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, copies_of: str | None = None
) -> tuple[DataFrame, list[str], list[str]]:
    """Add the slice columns of a two-level scan: the bucket, then per key its value with nulls replaced and a
    null flag. Windows partition on them and the carry join matches on them with plain equality, so the join
    reuses the windows' shuffle. Returns the frame, the slice columns and the keys that stay null-safe (types
    without a default value). With ``copies_of``, whole-row copies are dropped inside the slices."""
    staged = df.withColumn(_BUCKET, bucket)
    slice_cols, null_safe = [_BUCKET], []
    for i, k in enumerate(keys):
        default = _default_for(df.schema[k].dataType)
        if default is None:
            slice_cols.append(k)
            null_safe.append(k)
            continue
        staged = staged.withColumns({f"__kf_p{i}": F.coalesce(F.col(k), default), f"__kf_n{i}": F.col(k).isNull()})
        slice_cols += [f"__kf_p{i}", f"__kf_n{i}"]
    if copies_of is not None:
        before = F.lag(copies_of).over(Window.partitionBy(*slice_cols).orderBy(*order))
        staged = (
            staged.withColumn("__kf_before", before)
            .filter(F.col("__kf_before").isNull() | (F.col("__kf_before") != F.col(copies_of)))
            .drop("__kf_before")
        )
    return staged, slice_cols, null_safe


def slice_join(slice_cols: Sequence[str], null_safe: Sequence[str], prefix: str = "__kf_c") -> list[Column]:
    """Join condition between slice columns and their copies renamed ``<prefix><position>``."""
    return [
        F.col(c).eqNullSafe(F.col(f"{prefix}{j}")) if c in null_safe else F.col(c) == F.col(f"{prefix}{j}")
        for j, c in enumerate(slice_cols)
    ]


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, Agg],
    *,
    bucket: Column,
    inclusive: bool = True,
    copies_of: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over the key's rows up to this row in ``order``.

    ``order`` must be unique within a key and ``bucket`` must never decrease along it; the bucket width bounds
    the rows one task scans for one key. With ``inclusive=False`` the current row is left out, so the first row
    of a key gets null. ``keys`` may be empty for one running aggregate over all rows; it still runs in parallel.
    Key columns are matched null-safely.

    ``copies_of`` names a column (part of ``order``) whose equal values mark whole-row copies of one delivery;
    only the first is kept. Copies fall into the same slice and sit next to each other in its sort, so they are
    removed inside the scan's own shuffle and sort instead of by a separate deduplication shuffle.
    """
    keys, order = list(keys), list(order)
    values = {name: f"__kf_v_{name}" for name in aggs}
    staged = df.withColumns({values[name]: a.expr for name, a in aggs.items()})
    staged, slice_cols, null_safe = slices(staged, keys, order, bucket, copies_of)

    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*slice_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = staged.withColumns(
        {f"__kf_l_{name}": _AGG[a.kind](values[name]).over(local_w) for name, a in aggs.items()}
    )

    totals = staged.groupBy(*slice_cols).agg(
        *[_AGG[a.kind](values[name]).alias(f"__kf_t_{name}") for name, a in aggs.items()]
    )
    key_cols = [c for c in slice_cols if c != _BUCKET]
    carry_w = Window.partitionBy(*key_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(c).alias(f"__kf_c{j}") for j, c in enumerate(slice_cols)],
        *[_AGG[a.kind](f"__kf_t_{name}").over(carry_w).alias(f"__kf_c_{name}") for name, a in aggs.items()],
    )
    # A slice with nothing carried (a key's first slice, so every key seen in one slice only) needs no carry row:
    # the left join leaves its carries null, which the combine treats as nothing carried.
    anything = [F.col(f"__kf_c_{name}").isNotNull() for name in aggs]
    carry = carry.filter(reduce(lambda a, b: a | b, anything))
    joined = local.join(carry, on=slice_join(slice_cols, null_safe), how="left")
    out = joined.withColumns(
        {name: _combine(a.kind, F.col(f"__kf_c_{name}"), F.col(f"__kf_l_{name}")) for name, a in aggs.items()}
    )
    return out.select(*df.columns, *aggs.keys())
