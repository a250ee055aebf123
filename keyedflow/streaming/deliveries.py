"""Redelivered copies on streams: the deliveries taken so far are a table beside the checkpoint, not state in memory.

A copy has the arrival time of its original, so a micro-batch is compared only with earlier deliveries of the time it
covers. Files that land in order cover a time of their own, and nothing is compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.streaming.runner import read_batches, write_batch

DELIVERY = ["seq", "arrived_at"]


def unseen(batch: DataFrame, batch_id: int, taken: str) -> DataFrame:
    """The rows of a micro-batch whose delivery no earlier one held."""
    if not batch_id:
        return batch
    first, last = batch.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    earlier = read_batches(batch.sparkSession, taken, "seq bigint, arrived_at timestamp", before=batch_id).select(*DELIVERY)
    earlier = earlier.filter(F.col("arrived_at").between(F.lit(first), F.lit(last)))
    return batch if earlier.isEmpty() else batch.join(earlier, DELIVERY, "left_anti")


def new_deliveries(
    step: Callable[[DataFrame, int], None], checkpoint: str, distinct: bool = True
) -> Callable[[DataFrame, int], None]:
    """``step`` for ``foreachBatch``, called with each delivery once, however late its file lands.

    With ``distinct=False`` copies within one micro-batch are left to ``step``, which can often drop them in a shuffle of
    its own. The rows are kept while it runs, so it may read them several times.
    """
    taken = f"{checkpoint}/taken"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = (batch.distinct() if distinct else batch).persist()
        new = unseen(batch, batch_id, taken).persist()
        try:
            step(new, batch_id)
            write_batch(new.select(*DELIVERY), taken, batch_id)
        finally:
            new.unpersist()
            batch.unpersist()

    return process
