"""Exact values at given ranks per key, such as quartiles, without sorting a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(counts: DataFrame, ranks: DataFrame, key: str) -> DataFrame:
    """The value at each rank (from 1, smallest value first) among the rows of its key: ``key``, name, value.

    ``counts`` has one row per (``key``, value) with its number of rows ``n``; value is a 64-bit integer. ``ranks`` has
    ``key``, name and rank; a rank beyond the key's rows gives no row. Each of four steps narrows a value down by 16
    bits, so no task orders more than 65,536 sums for a rank, however many rows and values a key has. ``counts`` is read
    four times: pass a stored table.
    """
    on = [key]
    for shift in (48, 32, 16, 0):
        known = counts if shift == 48 else counts.withColumn("above", F.shiftright("value", shift + 16))
        sums = known.join(ranks, on).groupBy(key, "name", "rank", F.shiftright("value", shift).alias("part")).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(key, "name").orderBy("part"))
        here = sums.withColumn("before", upto - F.col("n")).filter(F.col("rank").between(F.col("before") + 1, F.col("before") + F.col("n")))
        ranks = here.select(key, "name", (F.col("rank") - F.col("before")).alias("rank"), F.col("part").alias("above"))
        on = [key, "above"]
    return ranks.select(key, "name", F.col("above").alias("value"))
