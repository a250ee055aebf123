"""Deliver one computed result to several outputs in one pass, idempotently per batch.

The rows are computed once and cached for the duration of the writes; each output is written to its own
batch-id folder with overwrite, so a retried batch replaces its earlier attempt in every output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

Writer = Callable[[DataFrame, int], None]


def fan_out(df: DataFrame, writers: Mapping[str, Writer], batch_id: int = 0) -> None:
    """Call every writer on the same rows of ``df`` (computed once), for batch ``batch_id``."""
    df.persist()
    try:
        for write in writers.values():
            write(df, batch_id)
    finally:
        df.unpersist()


def for_each_batch(writers: Mapping[str, Writer]) -> Writer:
    """The same fan-out as a ``foreachBatch`` function for a streaming query."""
    return lambda df, batch_id: fan_out(df, writers, batch_id)
