"""Time conversions between epoch milliseconds and Spark timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions.parsing import col


def ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col(c))


def epoch_ms(c: Column | str) -> Column:
    """A timestamp to epoch milliseconds (sub-millisecond digits are truncated)."""
    return F.unix_millis(col(c))


def window_start_ms(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms`` (floor division, so negative times work)."""
    m = col(ms) - F.lit(offset_ms)
    return m - F.pmod(m, F.lit(size_ms)) + F.lit(offset_ms)
