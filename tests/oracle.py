"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FLEET_TABLES = ("depots", "drivers", "routes", "trips", "telemetry_reports", "routing_responses")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) for v in t)


def assert_same(spark_df, con, sql: str, cols=None, rel=1e-9, abs_tol=1e-6, ordered=False):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), floats within tolerance."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    cols = cols or list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"row {i} {c}: {x} != {y}"
                if x is None:
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} {c}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} {c}: {x!r} != {y!r}\n{a}\n{b}"
