import pytest

from keyedflow.plans import employees as E
from keyedflow.plans import lines as L
from keyedflow.plans import people as P
from keyedflow.plans import profits as PF
from keyedflow.plans import seeds as S
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = {
    "profit_line_parse": (PF.profit_line_parse, PF.PROFIT_LINE_PARSE_SQL),
    "profit_line_validation": (PF.profit_line_validation, PF.PROFIT_LINE_VALIDATION_SQL),
    "monthly_profit_summary": (PF.monthly_profit_summary, PF.MONTHLY_PROFIT_SUMMARY_SQL),
    "month_category_profit": (PF.month_category_profit, PF.MONTH_CATEGORY_PROFIT_SQL),
    "running_reduce": (PF.running_reduce, PF.RUNNING_REDUCE_SQL),
    "running_average": (PF.running_average, PF.RUNNING_AVERAGE_SQL),
    "running_min_max_by": (PF.running_min_max_by, PF.RUNNING_MIN_MAX_BY_SQL),
    "arrival_session": (PF.arrival_session, PF.ARRIVAL_SESSION_SQL),
    "arrival_windows": (PF.arrival_windows, PF.ARRIVAL_WINDOWS_SQL),
    "department_key_extract": (E.department_key_extract, E.DEPARTMENT_KEY_EXTRACT_SQL),
    "exclude_fixed_list": (E.exclude_fixed_list, E.EXCLUDE_FIXED_LIST_SQL),
    "exclude_as_of": (E.exclude_as_of_arrival, E.EXCLUDE_AS_OF_SQL),
    "department_counts_after_exclusion": (E.department_counts_after_exclusion, E.DEPARTMENT_COUNTS_AFTER_EXCLUSION_SQL),
    "department_running_count": (E.department_running_count, E.DEPARTMENT_RUNNING_COUNT_SQL),
    "active_headcount_by_department": (E.active_headcount_by_department, E.ACTIVE_HEADCOUNT_BY_DEPARTMENT_SQL),
    "repeated_employee_records": (E.repeated_employee_records, E.REPEATED_EMPLOYEE_RECORDS_SQL),
    "unmatched_resignations": (E.unmatched_resignations, E.UNMATCHED_RESIGNATIONS_SQL),
    "resignation_list": (E.resignation_list, E.RESIGNATION_LIST_UPSERT_SQL),
    "department_turnover": (E.department_turnover, E.DEPARTMENT_TURNOVER_SQL),
    "line_frequency_job": (L.line_frequency_job, L.LINE_FREQUENCY_SQL),
    "line_frequency_per_file": (L.line_frequency_per_file, L.LINE_FREQUENCY_PER_FILE_SQL),
    "line_running_count": (L.line_running_count, L.LINE_RUNNING_COUNT_SQL),
    "person_location_join_job": (P.person_location_join_job, P.PERSON_LOCATION_JOIN_SQL),
    "persons_per_location": (P.persons_per_location, P.PERSONS_PER_LOCATION_SQL),
    "location_orphans": (P.location_orphans, P.LOCATION_ORPHANS_SQL),
    "route_even_odd": (S.route_even_odd, S.ROUTE_EVEN_ODD_SQL),
    "iterate_until": (S.iterate_to_ten, S.ITERATE_UNTIL_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, data):
    fn, sql = CASES[name]
    d = sf_dir(data)
    assert_same_rows(fn(spark, d).toPandas(), duck(d, sql))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_lines_within_bounds(spark, data):
    d = sf_dir(data)
    got = L.approx_distinct_lines(spark, d).toPandas()
    exact = duck(d, L.EXACT_DISTINCT_LINES_SQL)
    m = got.merge(exact, on="file_name", how="outer", suffixes=("", "_x"))
    assert len(m) == len(exact) == len(got)
    assert (m["lines"] == m["lines_x"]).all()
    err = (m["distinct_lines"] - m["distinct_lines_x"]).abs()
    ok = (err <= 0.05 * m["distinct_lines_x"]) | ((m["distinct_lines_x"] < 40) & (err <= 2))
    assert ok.all(), m[~ok]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_frequent_lines_meet_guarantees(spark, data):
    d = sf_dir(data)
    got = L.approx_frequent_lines(spark, d).toPandas().set_index("line")["count_estimate"]
    truth = duck(d, "SELECT line, count(*) AS c FROM text_lines GROUP BY line").set_index("line")["c"]
    n = int(truth.sum())
    must = set(truth[truth >= 0.01 * n].index)
    assert must <= set(got.index)
    assert all(truth[line] >= 0.009 * n for line in got.index)
    assert all(abs(got[line] - truth[line]) <= 0.001 * n for line in got.index)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_profit_quarantine_matches_sql(spark, data):
    d = sf_dir(data)
    assert_same_rows(PF.profit_quarantine(spark, d).toPandas(), duck(d, PF.PROFIT_QUARANTINE_SQL))


def test_chunked_sink_round_trip(spark):
    import tempfile

    from pyspark.sql import functions as F

    d = sf_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="kf-chunks-") + "/out"
    files = PF.chunked_sink(spark, d, path, n=1000).collect()
    assert files and all(0 < f.row_count <= 1000 for f in files)
    written = spark.read.text(path).select(F.split("value", ",")[0].cast("long").alias("seq"))
    seqs = [r.seq for r in written.collect()]
    expected = {r.seq for r in PF.profit_line_parse(spark, d).select("seq").collect()}
    assert len(seqs) == len(set(seqs)) == len(expected) and set(seqs) == expected


def test_resignation_list_merges_in_any_ordered_split(spark):
    import tempfile

    from pyspark.sql import functions as F

    from keyedflow.sources.tables import read_table

    d = sf_dir("sf0.01")
    feed = read_table(spark, d, "resignations")
    cuts = feed.agg(F.percentile_approx("arrived_at", [0.3, 0.7])).first()[0]
    bounds = [None, *cuts, None]
    path = tempfile.mkdtemp(prefix="kf-list-") + "/list"
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = feed
        if lo is not None:
            part = part.filter(F.col("arrived_at") >= lo)
        if hi is not None:
            part = part.filter(F.col("arrived_at") < hi)
        E.upsert_resignations(spark, path, part, i)
    merged = E.stored_list(spark, path).toPandas()
    assert_same_rows(merged, E.resignation_list(spark, d).toPandas())


def test_fan_out_retry_leaves_no_duplicates(spark):
    import tempfile

    from keyedflow.plans import readings as R

    d = sf_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="kf-fanout-") + "/out"
    first = R.fan_out_window_sums(spark, d, root, batch_id=0).count()
    again = R.fan_out_window_sums(spark, d, root, batch_id=0)
    windows = R.tumbling_sum(spark, d).count()
    lines = spark.read.text(root + "/text").collect()
    assert first == again.count() == windows == len(lines)
    assert all(r.value.startswith("(") and r.value.endswith(")") and r.value.count(",") == 1 for r in lines)
