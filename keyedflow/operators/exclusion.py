"""Exclusion of rows whose key is on a control list: a fixed list, or a list that grows over time.

Neither form collects the list to the driver. The planner broadcasts the list side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by adaptive execution); a larger list
is joined by shuffle, so the list may grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude(rows: DataFrame, control: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` equals no ``key`` of ``control`` (exact match; a null key is never excluded)."""
    return rows.join(control.select(key), on=key, how="left_anti")


def exclude_as_of(rows: DataFrame, control: DataFrame, key: str, time_col: str) -> DataFrame:
    """Rows kept unless a control row with the same ``key`` came at or before their ``time_col``.

    Control rows never expire and are never retracted, so only each key's earliest control time matters: one
    aggregate of the list, then one left join.
    """
    first = control.groupBy(key).agg(F.min(time_col).alias("__kf_first"))
    joined = rows.join(first, on=key, how="left")
    return joined.filter(F.col("__kf_first").isNull() | (F.col("__kf_first") > F.col(time_col))).drop("__kf_first")
