"""Jobs over integer seeds (``seeds``): routing by named predicates and the bounded increment-to-target loop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.iterate import iterate_until
from keyedflow.operators.routing import even_odd, route
from keyedflow.session import fresh_dir
from keyedflow.sources.tables import read_table


def routed(seeds: DataFrame, routes: Mapping[str, Column] | None = None) -> DataFrame:
    return route(seeds, routes or even_odd("value")).select("seed_id", "value", "route")


def route_even_odd(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    routes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Seeds routed by named predicates (default even and odd), written with one folder per route under
    ``output_path`` (a new folder under the checkpoint root when not given)."""
    out = routed(read_table(spark, data_dir, "seeds"), routes)
    out.write.mode("overwrite").partitionBy("route").parquet(output_path or fresh_dir(spark, "routes"))
    return out


ROUTE_EVEN_ODD_SQL = """
SELECT seed_id, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS route FROM seeds WHERE value IS NOT NULL
"""


def increments_to_target(seeds: DataFrame, target: int = 10, max_iter: int = 20) -> DataFrame:
    """Add 1 to each non-null seed until it equals ``target``, at most ``max_iter`` times."""
    rows = seeds.filter(F.col("value").isNotNull())
    out = iterate_until(rows, "value", lambda v: v + 1, lambda v: v == target, max_iter)
    return out.select(
        "seed_id", F.col("value").alias("start"), F.col("value_out").alias("value"), "steps", "converged"
    )


def iterate_to_ten(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    return increments_to_target(read_table(spark, data_dir, "seeds"), 10, max_iter)


ITERATE_UNTIL_SQL = """
SELECT seed_id, value AS start,
       CASE WHEN value <= 10 AND value >= 10 - 20 THEN 10 ELSE value + 20 END AS value,
       CAST(CASE WHEN value <= 10 AND value >= 10 - 20 THEN 10 - value ELSE 20 END AS INTEGER) AS steps,
       value <= 10 AND value >= 10 - 20 AS converged
FROM seeds WHERE value IS NOT NULL
"""
