"""Bounded iteration of a per-row step until a condition holds, as one expression (no loop over jobs).

The loop is unrolled with ``aggregate(sequence(1, max_iter), ...)``: every row carries ``(value, steps, done)`` and
a finished row stops changing. No shuffle, no state and no feedback edge are needed, and a row that does not
converge within ``max_iter`` steps is flagged instead of looping forever.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_until(
    df: DataFrame,
    value: str,
    step: Callable[[Column], Column],
    done: Callable[[Column], Column],
    max_iter: int,
) -> DataFrame:
    """Add ``value_out``, ``steps`` (int) and ``converged`` by applying ``step`` to ``value`` until ``done``."""
    start = F.struct(F.col(value).alias("v"), F.lit(0).alias("n"), done(F.col(value)).alias("d"))

    def body(acc: Column, _: Column) -> Column:
        nxt = step(acc["v"])
        return F.when(acc["d"], acc).otherwise(
            F.struct(nxt.alias("v"), (acc["n"] + 1).alias("n"), done(nxt).alias("d"))
        )

    res = F.aggregate(F.sequence(F.lit(1), F.lit(max_iter)), start, body) if max_iter > 0 else start
    return df.withColumn("__kf_it", res).withColumns(
        {
            "value_out": F.col("__kf_it.v"),
            "steps": F.col("__kf_it.n").cast("int"),
            "converged": F.col("__kf_it.d"),
        }
    ).drop("__kf_it")
