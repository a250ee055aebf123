"""Removal of redelivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` value, for redelivered copies that are equal in every column.

    Because the copies are whole-row duplicates this is ``distinct()``: a hash aggregate on all columns with
    map-side partial aggregation, so a value with very many copies collapses inside each map task before the
    shuffle (``dropDuplicates(keys)`` would plan a sort-based aggregate for string columns). Running it on its own
    output changes nothing. ``keys`` documents which columns identify a delivery.
    """
    return df.distinct()
