"""Profiling queries agree with their reference SQL; edge cases of bins and correlations."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlens.operators.profiling import equal_width_histogram, pearson_matrix
from fleetlens.plans import profiling as P
from tests.oracle import assert_same, duck

CASES = [
    (P.table_shape, P.TABLE_SHAPE_SQL),
    (P.column_summary, P.COLUMN_SUMMARY_SQL),
    (P.describe_table, P.DESCRIBE_TABLE_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.score_histogram, P.SCORE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    xs = np.concatenate([rng.normal(size=500), [0.0, 1.0, -1.0]])
    df = spark.createDataFrame([(float(x),) for x in xs] + [(None,), (float("nan"),)], "x double")
    got = equal_width_histogram(df, "x", 30).orderBy("bin").toPandas()
    counts, edges = np.histogram(xs, bins=30)
    assert got["count"].tolist() == counts.tolist()
    assert np.allclose(got.lo, edges[:-1]) and np.allclose(got.hi, edges[1:])


def test_constant_column_histogram_and_correlation(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "a double, b double")
    h = equal_width_histogram(df, "a", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [0, 0, 3, 0] and h[0].lo == 4.5 and h[-1].hi == 5.5
    r = {(x.col_a, x.col_b): x.r for x in pearson_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] is None and r[("b", "b")] == 1.0


def test_quantiles_within_rank_error(spark, data_root):
    import duckdb
    data_dir = f"{data_root}/sf0.01"
    got = P.trip_quantiles_approx(spark, data_dir).toPandas()
    con = duck(data_dir)
    vals = con.sql(f"""
        WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1)
        SELECT distance_km, 100e0 * total_fuel_liters / distance_km AS fuel_per_100km,
               epoch_us(stop_date - start_date) / 60e6 AS duration_minutes
        FROM t WHERE distance_km IS NOT NULL AND start_date IS NOT NULL AND stop_date IS NOT NULL
          AND stop_date >= start_date AND distance_km > 0""").df()
    assert isinstance(con, duckdb.DuckDBPyConnection)
    for r in got.itertuples():
        col = vals[r.column_name].dropna().sort_values().to_numpy()
        n = len(col)
        lo = np.searchsorted(col, r.value, side="left")
        hi = np.searchsorted(col, r.value, side="right")
        target = r.quantile * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r, lo, hi, target)


def test_data_quality_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = P.data_quality_report(spark, data_dir).toPandas().set_index(["table_name", "column_name"])
    con = duck(data_dir)
    want = con.sql("""SELECT count(*) AS rows, count(*) FILTER (WHERE driven_km IS NULL) AS nulls,
                      count(*) FILTER (WHERE isnan(driven_km)) AS nans,
                      count(*) FILTER (WHERE NOT isnan(driven_km) AND (driven_km < 5000 OR driven_km > 35000)) AS oor
                      FROM drivers""").fetchall()[0]
    row = got.loc[("drivers", "driven_km")]
    assert (row.rows, row.nulls, row.nans, row.out_of_range) == want
    dup = con.sql("SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM trips GROUP BY trip_id HAVING n > 1)").fetchall()[0][0]
    assert (got.loc["trips"].duplicate_keys == dup).all()
    assert got.ready.nunique() == 1
