"""Frequent items in one pass with bounded memory.

The built-in frequent-items sketch keeps a fixed number of counters per task and merges them, so one aggregate gives
both the candidates and the number of rows. Its counts are never low, and high by at most 3.5 rows in as many as the
sketch has counters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, *, support: float, error: float) -> DataFrame:
    """Items of ``column`` that make up at least ``support`` of all rows: the item and ``count_estimate``, which is
    above the true count by at most ``error`` of all rows. No item with a true share below ``support - error`` is
    returned. Nulls count as rows, but are no items."""
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # One place more than items can reach the share, as nulls may take one.
    most = math.ceil(1 / (support - error)) + 1
    counters = max(most, math.ceil(3.5 / error))
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(counters))
    found = df.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.explode("top").alias("t"))
    found = found.filter(F.col("t.item").isNotNull() & (F.col("t.count") >= support * F.col("total")))
    return found.select(F.col("t.item").alias(column), F.col("t.count").alias("count_estimate"))
