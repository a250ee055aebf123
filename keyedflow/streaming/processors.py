"""Per-key stateful steps for streams, run with ``groupBy(key).applyInPandasWithState``.

Each step receives one key's new rows of a micro-batch, puts them in arrival order, continues from the key's state
and emits one output row per input row (where Spark's update mode would emit one row per key per micro-batch).
The work inside a step is vectorised pandas (cumulative sums, not a loop per row). Spark keeps the state in its
checkpointed state store, so a stopped job resumes where it left off, and the state can be read back as a table.

A key's rows of one micro-batch are handled by one task, so ``maxFilesPerTrigger`` on the source bounds the memory
and time that a very frequent key takes per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState


def _rows(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


# ----------------------------------------------------------------------------------------- line counts

COUNT_STATE = "lines array<string>, counts array<long>"
LINE_COUNT_OUTPUT = "line_id long, line string, count long"


def line_count_step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For a bucket of lines: how many times each has arrived so far, after every arrival (line-id order)."""
    pdf = _rows(pdfs, ["line_id"])
    known = dict(zip(*state.get)) if state.exists else {}
    before = pdf["line"].map(known).fillna(0).astype("int64")
    counts = before + pdf.groupby("line").cumcount() + 1
    known.update(zip(pdf["line"], counts.tolist()))
    state.update((list(known), list(known.values())))
    yield pd.DataFrame({"line_id": pdf["line_id"].astype("int64"), "line": pdf["line"], "count": counts})
