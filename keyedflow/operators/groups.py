"""Groups of rows that hang together through shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import fresh_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that rounds don't pile up in the plan."""
    path = fresh_dir(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chained_groups(rows: DataFrame, member: str, keys: Sequence[str]) -> DataFrame:
    """(member, group_id) for every member that shares all ``keys`` with another one, directly or through a chain.

    ``group_id`` is the group's smallest member. Members with equal keys are tied to the smallest of them, so a key with
    many members gives one link each, not all pairs. Members then take the smallest id that their links lead to, and
    that one's own, until nothing changes; a chain's length about halves with each round. Null keys tie nothing.

    All joins merge sorted sides: the stored tables are small as files but not in memory, so none is sent to every task.
    """
    rows = rows.select(F.col(member).alias("a"), *keys).dropna().distinct()
    hubs = rows.groupBy(*keys).agg(F.min("a").alias("b"))
    links = rows.join(hubs.hint("merge"), list(keys)).filter("a <> b").select("a", "b")
    links = _stored(links.union(links.select("b", "a")).distinct())
    found = links.groupBy("a").agg(F.least("a", F.min("b")).alias("group_id"))
    while True:
        found = _stored(found)
        near = links.join(found.withColumnRenamed("a", "b").hint("merge"), "b").groupBy("a").agg(F.min("group_id").alias("near"))
        moved = found.join(near.hint("merge"), "a").select("a", F.col("group_id").alias("was"), F.least("group_id", "near").alias("next"))
        ends = found.select(F.col("a").alias("next"), F.col("group_id").alias("end"))
        moved = _stored(moved.join(ends.hint("merge"), "next").select("a", "was", F.col("end").alias("group_id")))
        found = moved.select("a", "group_id")
        if moved.filter("group_id <> was").isEmpty():
            return found.withColumnRenamed("a", member)
