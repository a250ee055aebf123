"""Equi-joins with an optional, explicit join strategy.

Without a strategy the planner chooses (broadcasting a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; adaptive execution re-checks sizes at run time and splits skewed
partitions of a sort-merge join). A strategy asks for a plan for one side. A side is only broadcast after its rows were
measured and found small enough; otherwise the planner chooses. A side that is hashed is measured too and dealt over so
many partitions that each task holds a small table; only the rows of one key stay together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest side, in bytes of its rows as text, that a strategy may broadcast.
BROADCAST_BYTES = 64 << 20

# The bytes of rows as text that a task of a hash join holds, about.
HASH_BYTES = 16 << 20

# Strategy name -> (hint, side the hint is put on).
STRATEGIES = {
    "broadcast_left": ("broadcast", "left"),
    "broadcast_right": ("broadcast", "right"),
    "shuffle_hash_left": ("shuffle_hash", "left"),
    "shuffle_hash_right": ("shuffle_hash", "right"),
    "merge": ("merge", "both"),
}


def text_bytes(df: DataFrame) -> int:
    """The bytes that the rows of ``df`` take when written as text, by one distributed sum."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits(df: DataFrame, most_bytes: int) -> bool:
    """Whether the rows of ``df``, written as text, take at most ``most_bytes``."""
    return text_bytes(df) <= most_bytes


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Join on equal key columns. ``strategy`` is None (planner's choice) or one of :data:`STRATEGIES`; a side larger
    than ``broadcast_bytes`` is not broadcast on request, and one larger than ``hash_bytes`` is hashed in parts."""
    if strategy is not None:
        hint, side = STRATEGIES[strategy]
        if hint == "broadcast" and not fits(left if side == "left" else right, broadcast_bytes):
            return left.join(right, on=on, how=how)
        if hint == "shuffle_hash":
            parts = math.ceil(text_bytes(left if side == "left" else right) / hash_bytes)
            if parts > 1:
                keys = [on] if isinstance(on, str) else list(on)
                left, right = left.repartition(parts, *keys), right.repartition(parts, *keys)
        if side in ("left", "both"):
            left = left.hint(hint)
        if side in ("right", "both"):
            right = right.hint(hint)
    return left.join(right, on=on, how=how)
