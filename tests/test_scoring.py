"""Scoring queries agree with their reference SQL, and hand-worked cases hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import scoring as S
from tests.oracle import assert_same, duck

CASES = [
    (S.drivers_current, S.CURRENT_DRIVERS_SQL),
    (S.routes_current, S.CURRENT_ROUTES_SQL),
    (S.driver_safety_score, S.DRIVER_SAFETY_SCORE_SQL),
    (S.driver_efficiency_score, S.DRIVER_EFFICIENCY_SCORE_SQL),
    (S.driver_compliance_score, S.DRIVER_COMPLIANCE_SCORE_SQL),
    (S.driver_overall_score, S.DRIVER_OVERALL_SCORE_SQL),
    (S.km_balance, S.KM_BALANCE_SQL),
    (S.driver_adjusted_score, S.DRIVER_ADJUSTED_SCORE_SQL),
    (S.driver_score_summary, S.DRIVER_SCORE_SUMMARY_SQL),
    (S.km_balancing_impact, S.KM_BALANCING_IMPACT_SQL),
    (S.top_drivers, S.TOP_DRIVERS_SQL),
    (S.route_danger_score, S.ROUTE_DANGER_SCORE_SQL),
    (S.route_efficiency_score, S.ROUTE_EFFICIENCY_SCORE_SQL),
    (S.route_complexity_score, S.ROUTE_COMPLEXITY_SCORE_SQL),
    (S.route_final_score, S.ROUTE_FINAL_SCORE_SQL),
    (S.difficulty_tier, S.DIFFICULTY_TIER_SQL),
    (S.route_score_summary, S.ROUTE_SCORE_SUMMARY_SQL),
    (S.tier_distribution, S.TIER_DISTRIBUTION_SQL),
    (S.top_routes, S.TOP_ROUTES_SQL),
    (S.routes_in_tier, S.ROUTES_IN_TIER_SQL),
    (S.tier_counts, S.TIER_COUNTS_SQL),
    (S.preview, S.PREVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_hand_worked_driver(spark):
    from fleetlens.operators.scoring import driver_overall_scores
    df = spark.createDataFrame(
        [("D1", 85.93, 5.03, 2, 17169.0, -7.88, 3, 3343.89, 40.72, 81.84)],
        "driver_id string, dispatch_compliance double, route_deviations double, "
        "unauthorized_stops long, driven_km double, eta_difference double, "
        "unplanned_absences long, carbon_footprint double, driving_aggressiveness double, "
        "energy_efficiency double")
    row = driver_overall_scores(df).first()
    assert row.safety_score == 71.72
    assert row.efficiency_score == 67.94
    assert row.compliance_score == 78.94


def test_tier_boundaries(spark):
    from fleetlens.operators.scoring import tier_of
    df = spark.createDataFrame([(0.0,), (40.0,), (40.004,), (60.0,), (80.0,), (100.0,), (None,)],
                               "u double")
    got = [r.t for r in df.select(tier_of(F.col("u")).alias("t")).collect()]
    assert got == [None, "Easy", "Medium", "Medium", "Hard", "Expert", None]


def test_single_driver_gets_no_adjustment(spark):
    from fleetlens.operators.scoring import driver_scores
    df = spark.createDataFrame(
        [("D1", 85.0, 5.0, 2, 17169.0, -7.0, 3, 3000.0, 40.0, 80.0, None)],
        "driver_id string, dispatch_compliance double, route_deviations double, "
        "unauthorized_stops long, driven_km double, eta_difference double, "
        "unplanned_absences long, carbon_footprint double, driving_aggressiveness double, "
        "energy_efficiency double, depot_id long")
    row = driver_scores(df).first()
    assert row.km_balance_scaled == 0.0
    assert row.driver_score_adjusted == row.driver_score_final


def test_nan_metric_gives_null_scores(spark):
    from fleetlens.operators.scoring import driver_scores
    df = spark.createDataFrame(
        [("D1", 85.0, 5.0, 2, float("nan"), -7.0, 3, 3000.0, 40.0, 80.0),
         ("D2", 80.0, 4.0, 1, 15000.0, 3.0, 1, 2000.0, 30.0, 70.0),
         ("D3", 70.0, 6.0, 1, 12000.0, 3.0, 1, 2000.0, 30.0, 70.0)],
        "driver_id string, dispatch_compliance double, route_deviations double, "
        "unauthorized_stops long, driven_km double, eta_difference double, "
        "unplanned_absences long, carbon_footprint double, driving_aggressiveness double, "
        "energy_efficiency double")
    rows = {r.driver_id: r for r in driver_scores(df).collect()}
    assert rows["D1"].driver_score_adjusted is None and rows["D1"].km_balance is None
    assert rows["D2"].km_balance == -1500.0
