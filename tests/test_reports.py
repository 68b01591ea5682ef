"""Reports against reference SQL on the stored tables, and worked out by hand on small ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import auction as AU
from fleetlens.operators.assignment_kernel import match_weights, max_weight_assignment
from fleetlens.plans import matching as PM
from fleetlens.plans import reports as R
from fleetlens.plans.outputs import table_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("query,sql", [
    (R.route_histograms, R.ROUTE_HISTOGRAMS_SQL), (R.fleet_esg_report, R.FLEET_ESG_REPORT_SQL),
    (R.match_outcome_validation, R.MATCH_OUTCOME_VALIDATION_SQL),
    (R.route_driver_coverage, R.ROUTE_DRIVER_COVERAGE_SQL)], ids=["routes", "esg", "outcomes", "coverage"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_low_mileage_preference(spark, sf001):
    rows = {(r.depot_id, r.preference): r for r in R.mileage_preference_impact(spark, sf001).collect()}
    x = PM.MatchInputs(spark, sf001)
    drivers, routes = x.drivers.toPandas(), x.routes.toPandas()
    assert {d for d, _ in rows} == set(routes.depot_id)
    for (depot, preference), row in rows.items():
        d, r = drivers[drivers.depot_id == depot], routes[routes.depot_id == depot]
        assert row.routes == len(r)
        if len(r) > len(d):
            assert (row.assigned, row.total_weight, row.mean_driven_km) == (0, None, None)
            continue
        w = match_weights(d.driver_score_adjusted, d.km_balance, d.safety_score, r.route_score_final,
                          r.peligrosity_score, preference == "low_km")
        chosen, _ = max_weight_assignment(w)
        assert row.assigned == len(r)
        assert row.total_weight == pytest.approx(w[np.arange(len(r)), chosen].sum(), abs=1e-6)
        assert rows[depot, "low_km"].mean_driven_km <= rows[depot, "coded"].mean_driven_km + 0.01
    assert spark.read.parquet(table_dir(spark, sf001, "assignment_low_km")).count() > 0


def test_pruning_follows_the_mileage_preference(spark):
    """Two equal drivers but for mileage: ``km_balance`` is the fleet mean minus the driver's own."""
    drivers = spark.createDataFrame([("busy", 1, 50.0, -4000.0, 50.0), ("idle", 1, 50.0, 4000.0, 50.0)],
                                    "driver_id string, depot_id long, driver_score_adjusted double, "
                                    "km_balance double, safety_score double")
    routes = spark.createDataFrame([("R", 1, 50.0, 10.0)],
                                   "route_id string, depot_id long, route_score_final double, peligrosity_score double")
    for low, best in ((False, "busy"), (True, "idle")):
        row = AU.optimal_assignment(drivers, routes, prefer_low_km=low).first()
        assert (row.driver_id, row.match_score) == (best, 114.0)


DETAIL = "depot_id long, route_id string, driver_id string, match_score double, score_difference double"


@pytest.fixture(scope="module")
def detail(spark):
    rows = [(60.0, -10.01), (70.0, -10.0), (80.0, 0.0), (90.0, 10.0), (100.0, 10.01)]
    return spark.createDataFrame([(1, f"R{i}", f"D{i}", m, g) for i, (m, g) in enumerate(rows)], DETAIL)


def test_fit_classes_include_their_bounds(detail):
    assert {r.fit: (r.assignments, r.percent) for r in PM.fit_analysis_of(detail).collect()} == {
        "over_qualified": (1, 20.0), "well_matched": (3, 60.0), "under_qualified": (1, 20.0)}


def test_top_matches_are_ranked(detail):
    top = PM.top_matches_of(detail, 2).orderBy("rank").collect()
    assert [(r.rank, r.route_id) for r in top] == [(1, "R4"), (2, "R3")]


def test_assignment_histograms(spark, detail):
    got = R.assignment_histograms_of(detail, 4).where("measure = 'match_score'").orderBy("bin").collect()
    assert [(r.lo, r.hi, r.assignments) for r in got] == [(60, 70, 1), (70, 80, 1), (80, 90, 1), (90, 100, 2)]
    assert R.assignment_histograms_of(detail.limit(0)).count() == 0


def test_assignment_reports_agree(spark, sf001):
    """Every report over the assignment covers the same routes."""
    pairs = PM.optimal_assignment(spark, sf001).toPandas()
    n = len(pairs)
    summary = PM.matching_summary(spark, sf001).first()
    assert (summary.assigned, summary.unassigned) == (n, summary.drivers - n)
    assert summary.mean_match_score == pytest.approx(pairs.match_score.mean())
    assert PM.assignment_detail(spark, sf001).count() == n
    assert PM.unassigned_drivers(spark, sf001).count() == summary.unassigned
    assert PM.unassigned_summary(spark, sf001).first().unassigned == summary.unassigned
    assert PM.dashboard_summary(spark, sf001).first().assigned == n
    ordered = PM.sorted_assignments(spark, sf001).orderBy("position").toPandas()
    assert ordered.position.tolist() == list(range(1, n + 1)) and ordered.match_score.is_monotonic_decreasing
    low = PM.low_match_alerts(spark, sf001, threshold=100.0)
    assert low.count() == (pairs.match_score < 100.0).sum()
    counts = R.assignment_histograms(spark, sf001).groupBy("measure").agg(F.sum("assignments").alias("n")).collect()
    assert [r.n for r in counts] == [n, n]


def test_segment_names_follow_the_gaps(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 2)], "driver_id string, cluster int")
    drivers = spark.createDataFrame([("a", 90.0, 80.0, 10.0), ("b", 90.0, 80.0, 30.0), ("c", 20.0, 30.0, 90.0),
                                     ("d", 80.0, 10.0, 10.0), ("unlabelled", 0.0, 0.0, 0.0)],
                                    "driver_id string, safety_score double, efficiency_score double, driven_km double")
    got = {r.cluster: (r.segment_name, r.drivers, r.safety_gap, r.km_gap)
           for r in R.profile_names(labels, drivers).collect()}
    assert got == {0: ("conservative, less experienced", 2, 20.0, -15.0), 1: ("risky, experienced", 1, -50.0, 55.0),
                   2: ("balanced, less experienced", 1, 10.0, -25.0)}


def test_driver_profiles_cover_every_driver(spark, sf001):
    rows = R.driver_profiles(spark, sf001).toPandas()
    drivers = duck(sf001).sql("SELECT count(DISTINCT driver_id) FROM drivers").fetchall()[0][0]
    assert len(rows) == drivers
    assert rows.driver_id.is_unique and set(rows.segment_name.dropna()) >= {"conservative", "risky"}
    fleet = spark.read.json(table_dir(spark, sf001, "fleet_emissions")).first()
    assert rows.total_co2_kg.sum() == pytest.approx(fleet.fleet_co2_kg)
    known = rows.dropna(subset=["co2_per_km"])
    gap = 100 * (known.co2_per_km / fleet.fleet_co2_per_km - 1)
    assert np.allclose(gap, known.co2_vs_fleet_percent)
