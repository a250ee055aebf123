"""Routing rows to named outputs by predicates; a row may match several routes or none."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, routes: Mapping[str, Column], route_col: str = "route") -> DataFrame:
    """One row per input row and route whose predicate is true, tagged with the route name in ``route_col``.

    A null predicate result counts as false. Built from ``array``, ``array_compact`` and ``explode``, so it stays in
    generated code and needs no shuffle; write with ``partitionBy(route_col)`` to get one folder per route.
    """
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()])
    return df.withColumn(route_col, F.explode(F.array_compact(names)))


def even_odd(value: str = "value") -> dict[str, Column]:
    """The default routes: 'even' when divisible by 2 and 'odd' otherwise (negatives too; -3 is odd)."""
    v = F.col(value)
    return {"even": v % 2 == 0, "odd": v % 2 != 0}
