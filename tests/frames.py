"""Comparison of Spark results with DuckDB results, row sets with float tolerance."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["session_sources", "conversions", "session_costs", "attribution_customer_journey",
          "scorer_responses", "scorer_requests", "scorer_rechecks"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if not os.path.exists(f"{tables_dir}/{t}.parquet"):
            continue  # tests write only the tables they need
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key=None):
    """Equal row sets; rows are matched on ``key`` columns (default: all non-float)."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    g, e = rows(got, columns), rows(expected, columns)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if key is None:
        key = [c for c, t in spark_df.dtypes if t not in ("double", "float")]
    idx = [columns.index(k) for k in key]
    gk = {tuple(_key((r[i],))[0] for i in idx): r for r in g}
    ek = {tuple(_key((r[i],))[0] for i in idx): r for r in e}
    assert len(gk) == len(g) and len(ek) == len(e), "key is not unique"
    missing = set(ek) - set(gk)
    assert not missing, f"{len(missing)} expected keys missing, e.g. {sorted(missing)[:3]}"
    bad = [(ek[k], gk[k]) for k in ek if not all(_same(a, b) for a, b in zip(ek[k], gk[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. expected {bad[0][0]} got {bad[0][1]}"
