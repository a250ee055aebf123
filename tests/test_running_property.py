"""Property: the two-level running scan equals a plain per-key cumulative aggregate for any bucketing."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedflow.operators.running import number_bucket, r_count, r_max, r_min, r_sum, running

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "", None]), st.one_of(st.none(), st.integers(-1000, 1000))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.integers(1, 25))
def test_running_equals_cumulative(spark, data, width):
    pdf = pd.DataFrame(
        {"k": [k for k, _ in data], "o": range(len(data)), "v": pd.array([v for _, v in data], dtype="Int64")}
    )
    df = spark.createDataFrame(
        [(k, i, v) for i, (k, v) in enumerate(data)], "k string, o long, v long"
    )
    aggs = {"s": r_sum("v"), "c": r_count(), "lo": r_min("v"), "hi": r_max("v")}
    got = running(df, ["k"], ["o"], aggs, bucket=number_bucket("o", width)).toPandas().sort_values("o")
    key = pdf["k"].fillna("<null>")
    g = pdf.groupby(key, sort=False)["v"]
    exp_s = g.transform(lambda s: s.cumsum().where(s.notna().cumsum() > 0))
    exp_c = pdf.groupby(key, sort=False).cumcount() + 1
    exp_lo = g.cummin()
    exp_hi = g.cummax()
    for col, exp in (("s", exp_s), ("c", exp_c), ("lo", exp_lo), ("hi", exp_hi)):
        a = got[col].astype("Float64").reset_index(drop=True)
        e = pd.Series(exp).astype("Float64").reset_index(drop=True)
        if col in ("lo", "hi"):
            e = e.groupby(key.reset_index(drop=True)).ffill()
        assert a.equals(e) or ((a.isna() & e.isna()) | (a == e)).all(), (col, list(a), list(e))
