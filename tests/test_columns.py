"""Column helpers: null-safe clip, half-even rounding and fixed-point text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetlens.functions import clip, fixed, r2, signed_fixed

VALUES = [0.0, -0.0, 0.125, 0.375, 2.675, -2.675, 1.005, 33.17, -0.004, 0.004, 99.995, -12.5, 1e6 + 0.015]


def test_fixed_point_text_matches_numpy_rounding(spark):
    import numpy as np
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    got = df.select("x", fixed("x").alias("f"), signed_fixed("x").alias("s")).collect()
    for row in got:
        want = f"{float(np.round(row.x, 2)):.2f}"
        assert row.f == want, row.x
        assert row.s == ("+" if row.x > 0 else "") + want, row.x


def test_signed_text_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(signed_fixed("x").alias("s")).first().s is None


def test_clip_keeps_null_and_nan_unknown(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-5.0,), (150.0,), (42.0,)], "x double")
    got = [r.c for r in df.select(clip("x").alias("c")).collect()]
    assert got[:2] == [None, None] and got[2:] == [0.0, 100.0, 42.0]


def test_r2_rounds_half_to_even_like_numpy(spark):
    import numpy as np
    xs = [i / 1000 for i in range(0, 100001, 7)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(r2("x").alias("r")).orderBy("x").collect()]
    want = [float(np.round(x, 2)) for x in sorted(xs)]
    assert all(math.isclose(a, b, abs_tol=0) for a, b in zip(got, want))


def test_command_line_resolves_queries_and_jobs():
    import pytest
    from fleetlens.__main__ import resolve
    from fleetlens.plans import jobs, scoring
    from fleetlens.streaming import jobs as streaming_jobs
    assert resolve("scoring.top_drivers") is scoring.top_drivers
    assert resolve("jobs.fleet_scoring_run") is jobs.fleet_scoring_run
    assert resolve("streaming.jobs.trips_stream_upsert") is streaming_jobs.trips_stream_upsert
    with pytest.raises(SystemExit):
        resolve("scoring.no_such_query")
