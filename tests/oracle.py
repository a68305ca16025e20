"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    return v


def rows(pdf: pd.DataFrame, digits: int) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((isinstance(x, float), x is None, str(x)) for x in sorted(r, key=lambda x: isinstance(x, float))))


def same(a, b, digits: int) -> bool:
    """Equal, but for numbers that rounding may have sent to different sides."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5 * 10 ** -digits)
    return a == b


def assert_matches(spark_df, base: str, sql: str, digits: int = 6):
    got = spark_df.toPandas()
    want = duck(base, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert same(a, b, digits), (a, b)
