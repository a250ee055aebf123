import os
import tempfile

import duckdb
import pandas as pd
import pytest

from keyedflow.session import build_session

PROJECT_TABLES = [
    "readings", "profit_feed", "text_lines", "people", "locations", "employee_records", "resignations", "seeds",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kf-test-"))
    yield s
    s.stop()


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].where(df[c].notna(), None)
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Compare two results ignoring row order; float columns within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalize(actual), _normalize(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    exact = [c for c in a.columns if c not in floats]

    def ordered(d: pd.DataFrame) -> pd.DataFrame:
        k = d[exact].astype(str) if exact else d.astype(str)
        for c in floats:
            k[c] = d[c].astype(float).round(6).astype(str)
        return d.loc[k.sort_values(list(k.columns)).index].reset_index(drop=True)

    a2, e2 = ordered(a), ordered(e)
    for c in exact:
        mism = a2[c].astype(str) != e2[c].astype(str)
        assert not mism.any(), f"column {c} differs:\n{a2[mism].head()}\n{e2[mism].head()}"
    for c in floats:
        x, y = a2[c].astype(float), e2[c].astype(float)
        bad = ((x - y).abs() > float_tol * (1 + y.abs())) & ~(x.isna() & y.isna())
        bad |= x.isna() != y.isna()
        assert not bad.any(), f"column {c} differs:\n{a2[bad].head()}\n{e2[bad].head()}"
