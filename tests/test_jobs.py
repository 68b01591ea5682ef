"""Table-writing jobs: scoring, matching, dashboard and the resumable nightly run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs as J
from fleetlens.plans import matching as PM
from fleetlens.plans.outputs import table_dir
from tests.oracle import assert_same, duck


@pytest.fixture()
def fresh_output(spark):
    spark.conf.set("spark.fleetlens.outputDir", tempfile.mkdtemp(prefix="fleetlens-jobs-"))


def test_driver_scoring_writes_table_and_report(spark, sf001, fresh_output):
    got = J.driver_scoring(spark, sf001)
    assert_same(got, duck(sf001), J.DRIVER_SCORING_SQL)
    rows = got.count()
    report = spark.read.json(table_dir(spark, sf001, "scoring_report_drivers")).first()
    assert report.drivers == rows
    # Re-running overwrites instead of appending.
    assert J.driver_scoring(spark, sf001).count() == rows


def test_route_scoring_on_odd_rows(spark, data_root, fresh_output):
    data_dir = f"{data_root}/odd"
    assert_same(J.route_scoring(spark, data_dir), duck(data_dir), J.ROUTE_SCORING_SQL)
    report = spark.read.json(table_dir(spark, data_dir, "scoring_report_routes")).first()
    assert sorted(report.routes_per_tier.asDict()) == ["Easy", "Expert", "Hard", "Medium"]


def test_matching_job_is_an_optimal_per_depot_assignment(spark, sf001, fresh_output):
    got = J.matching(spark, sf001)
    rows = got.collect()
    assert [r.match_score for r in rows] == sorted((r.match_score for r in rows), reverse=True)
    assert len({r.route_id for r in rows}) == len(rows) == len({r.driver_id for r in rows})
    # Same optimal total per depot as the standalone query over the landed tables.
    want = PM.optimal_assignment(spark, sf001).groupBy("depot_id").agg(F.sum("match_score").alias("want"))
    have = got.groupBy("depot_id").agg(F.sum("match_score").alias("have"))
    both = want.join(have, "depot_id", "full")
    assert both.where(F.abs(F.col("want") - F.col("have")) > 1e-6).count() == 0
    assert both.where(F.col("want").isNull() | F.col("have").isNull()).count() == 0
    status = spark.read.parquet(table_dir(spark, sf001, "assignment_status"))
    assert status.where("status = 'Optimal'").agg(F.sum("assigned")).first()[0] == len(rows)
    report = spark.read.json(table_dir(spark, sf001, "matching_report")).first()
    assert report.assigned == len(rows)


def test_dashboard_writes_its_tables(spark, sf001, fresh_output):
    summary = J.dashboard(spark, sf001).first()
    for name in ("dashboard_top_matches", "dashboard_top_drivers", "dashboard_tier_counts",
                 "dashboard_map_points", "dashboard_compatibility_histogram"):
        assert spark.read.parquet(table_dir(spark, sf001, name)).count() > 0, name
    hist = spark.read.parquet(table_dir(spark, sf001, "dashboard_compatibility_histogram"))
    pairs = PM.compatibility_pairs(spark, sf001).count()
    assert hist.agg(F.sum("pairs")).first()[0] == pairs
    assert summary.assigned == spark.read.parquet(table_dir(spark, sf001, "assignments")).count()


def test_nightly_run_resumes_after_a_failure(spark, sf001, fresh_output):
    calls = []

    def counted(name, fn):
        def run(s, d):
            calls.append(name)
            return fn(s, d)
        return run

    def broken(s, d):
        raise RuntimeError("stage failed")

    stages = [(n, counted(n, f)) for n, f in J.RUN_STAGES]
    failing = [(n, broken if n == "route_scoring" else f) for n, f in stages]
    with pytest.raises(RuntimeError):
        J.fleet_scoring_run(spark, sf001, run="night-1", stages=failing)
    done_before = list(calls)
    assert done_before == ["trips_ingest", "telemetry_features", "drivers_current",
                           "route_metrics_refresh", "driver_scoring"]
    calls.clear()
    resumed = J.fleet_scoring_run(spark, sf001, run="night-1", stages=stages)
    assert calls == ["route_scoring", "matching"]
    calls.clear()
    again = J.fleet_scoring_run(spark, sf001, run="night-1", stages=stages)
    assert calls == []
    assert again.exceptAll(resumed).count() == 0
    got = resumed.groupBy().agg(F.sum("match_score")).first()[0]
    # A clean run in its own folder reaches the same optimal total.
    spark.conf.set("spark.fleetlens.outputDir", tempfile.mkdtemp(prefix="fleetlens-clean-"))
    clean = J.fleet_scoring_run(spark, sf001, run="night-2")
    assert got == pytest.approx(clean.groupBy().agg(F.sum("match_score")).first()[0], abs=1e-6)
    assert os.path.isdir(J.stage_marker(spark, sf001, "night-2", "matching"))


def test_each_night_begins_a_new_run_after_a_finished_one(spark, sf001, fresh_output):
    pairs = spark.createDataFrame([("D", "R", 1.0)], "driver_id string, route_id string, match_score double")
    calls = []
    load = lambda s, d: calls.append("load")
    match = lambda s, d: (calls.append("match"), J.save(s, d, "assignments", pairs))
    broken = lambda s, d: 1 / 0
    with pytest.raises(ZeroDivisionError):
        J.fleet_scoring_run(spark, sf001, stages=(("load", load), ("match", broken)))
    J.fleet_scoring_run(spark, sf001, stages=(("load", load), ("match", match)))
    assert calls == ["load", "match"]
    J.fleet_scoring_run(spark, sf001, stages=(("load", load), ("match", match)))
    assert calls == ["load", "match"] * 2
