"""DataFrame operators: running aggregates, sessions, joins, exclusion, routing, iteration and sketches."""

from keyedflow.operators.dedup import one_per_key
from keyedflow.operators.exclusion import exclude, exclude_as_of
from keyedflow.operators.iterate import iterate_until
from keyedflow.operators.joins import STRATEGIES, equi_join
from keyedflow.operators.routing import even_odd, route
from keyedflow.operators.running import (
    Agg,
    number_bucket,
    r_count,
    r_first,
    r_max,
    r_min,
    r_sum,
    running,
    time_bucket,
)
from keyedflow.operators.sessions import session_bounds
from keyedflow.operators.sketches import frequent_items

__all__ = [
    "Agg",
    "STRATEGIES",
    "equi_join",
    "even_odd",
    "exclude",
    "exclude_as_of",
    "frequent_items",
    "iterate_until",
    "number_bucket",
    "one_per_key",
    "r_count",
    "r_first",
    "r_max",
    "r_min",
    "r_sum",
    "route",
    "running",
    "session_bounds",
    "time_bucket",
]
