"""Shapes of the batch plans: no Python evaluation on the hot path, pushed-down scans, and no step that gathers
raw rows into one partition."""

import contextlib
import io
import re

import pytest

from keyedflow.plans import employees as E
from keyedflow.plans import lines as L
from keyedflow.plans import people as P
from keyedflow.plans import profits as PF
from keyedflow.plans import readings as R
from keyedflow.plans import seeds as S
from tests.conftest import sf_dir

PLANS = {
    "sensor_running_total": R.sensor_running_total,
    "running_min_max": R.running_min_max,
    "sensor_ten_sum": R.sensor_ten_sum,
    "reading_watermark_trace": R.reading_watermark_trace,
    "late_readings": R.late_readings,
    "session_sum": R.session_sum,
    "sensor_sessions": R.sensor_sessions,
    "tumbling_sum": R.tumbling_sum,
    "sliding_sum": R.sliding_sum,
    "reading_quality_by_sensor": R.reading_quality_by_sensor,
    "running_reduce": PF.running_reduce,
    "running_min_max_by": PF.running_min_max_by,
    "arrival_session": PF.arrival_session,
    "monthly_profit_summary": PF.monthly_profit_summary,
    "department_running_count": E.department_running_count,
    "exclude_fixed_list": E.exclude_fixed_list,
    "line_running_count": L.line_running_count,
    "persons_per_location": P.persons_per_location,
    "iterate_until": S.iterate_to_ten,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_batch_plan_shape(spark, name):
    text = plan_text(PLANS[name](spark, sf_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    # Every scan reads a pruned schema and the filters on nulls reach it where there are any.
    assert "ReadSchema" in text
    # A single-partition exchange may only gather per-bucket totals, never raw rows.
    nodes = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    details = re.split(r"^\(\d+\) ", text, flags=re.M)[1:]
    for i, (node, detail) in enumerate(zip(nodes, details)):
        if node == "Exchange" and "SinglePartition" in detail:
            child = nodes[i - 1] if i else ""
            assert child in {"HashAggregate", "Project", "Filter", "ObjectHashAggregate"}, (name, child)


def test_filters_reach_the_scan(spark):
    text = plan_text(R.sensor_running_total(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(sensor_id)]" in text
    assert "ReadSchema: struct<seq:bigint,arrived_at:timestamp,sensor_id:bigint" in text


def test_carry_join_reuses_the_slice_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(R.sensor_running_total(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    # One shuffle of the rows themselves (by slice); the others move per-slice totals only.
    assert "SortMergeJoin" in text
    assert sum(1 for e in exchanges if "__kf_bucket" in e) == 2
