"""Trip, emissions, routing and telematics queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from fleetlens.plans import telemetry as TQ
from fleetlens.plans import trips as T
from tests.oracle import assert_same, duck

CASES = [
    (T.trip_metrics, T.TRIP_METRICS_SQL),
    (T.trip_emissions, T.TRIP_EMISSIONS_SQL),
    (T.route_history_features, T.ROUTE_HISTORY_FEATURES_SQL),
    (T.driver_rollup, T.DRIVER_ROLLUP_SQL),
    (T.fleet_emissions, T.FLEET_EMISSIONS_SQL),
    (T.emissions_by_period, T.EMISSIONS_BY_PERIOD_SQL),
    (T.co2_savings_projection, T.CO2_SAVINGS_PROJECTION_SQL),
    (T.trip_co2_estimate, T.TRIP_CO2_ESTIMATE_SQL),
    (T.route_static_features, T.ROUTE_STATIC_FEATURES_SQL),
    (T.route_metrics_refresh, T.ROUTE_METRICS_REFRESH_SQL),
    (TQ.telemetry_features, TQ.TELEMETRY_FEATURES_SQL),
    (TQ.driver_monthly_telemetry, TQ.DRIVER_MONTHLY_TELEMETRY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_engine_time_and_zero_distance(spark):
    from fleetlens.operators.trips import trip_metrics
    df = spark.createDataFrame(
        [(1, "125:30:10", 0.0, 3, 10.0, 1.0, 0.0), (2, "1:5:00", 100.0, 3, 10.0, 1.0, 50.0)],
        "trip_id long, engine_running_time string, distance_km double, harsh_braking_count long, "
        "total_fuel_liters double, fuel_idling_liters double, cruise_control_km double"
    ).selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS start_date",
                 "timestamp_ntz'2024-01-01 02:00:00' AS stop_date")
    rows = {r.trip_id: r for r in trip_metrics(df).collect()}
    assert rows[1].engine_seconds == 451810
    assert rows[1].fuel_per_100km is None and rows[1].harsh_braking_per_100km is None
    assert rows[1].cruise_share is None and rows[1].duration_hours == 2.0
    assert rows[2].engine_seconds is None and rows[2].speed_kmh is None


def test_published_emission_example(spark):
    from fleetlens.operators.trips import trip_emissions
    df = spark.createDataFrame([(1, 242.25, 850.0, 10.0)],
                               "trip_id long, total_fuel_liters double, distance_km double, "
                               "fuel_idling_liters double")
    r = trip_emissions(df).first()
    assert r.co2_kg == pytest.approx(649.23) and r.co2_per_km == pytest.approx(0.7638, abs=1e-4)
    assert r.carbon_score == pytest.approx(73.27, abs=0.01)


def test_reach_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = T.route_driver_reach_approx(spark, data_dir).toPandas().set_index("route_id").drivers
    want = duck(data_dir).sql(f"""SELECT route_id, count(DISTINCT upper(trim(driver_id))) AS n
                                  FROM {T.CURRENT_TRIPS} WHERE route_id IS NOT NULL GROUP BY 1""").df()
    want = want.set_index("route_id").n
    assert set(got.index) == set(want.index)
    for rid, n in want.items():
        assert abs(got[rid] - n) <= max(0.05 * n, 0 if n >= 100 else 5)


def test_bad_payloads_are_quarantined(spark):
    from fleetlens.operators.telemetry import telemetry_features
    # Made-up report payloads for the test: one good, one cut off, one not an object.
    rows = [(1, '{"DriverRef":" DRV1 ","Distance":"1.234,5","AverageFuelConsumption":"25,6",'
                '"HarshBrakeApplications":"--","EngineRunningTime":"30:00:01","EvaluationVehicles":null}'),
            (2, '{"DriverRef":"DRV2","Distance":12'),
            (3, '[1, 2]')]
    df = spark.createDataFrame(rows, "report_id long, payload string").selectExpr(
        "report_id", "timestamp_ntz'2024-02-01 00:00:00' AS received_at", "date'2024-01-01' AS period_start",
        "'f.json' AS source_file", "payload")
    good, bad = telemetry_features(df)
    g = good.collect()
    assert [r.report_id for r in g] == [1]
    assert g[0].driver_ref == "DRV1" and g[0].fuel_per_100km == 25.6 and g[0].harsh_braking_count is None
    assert g[0].engine_seconds == 108001 and g[0].vehicle_count == 0 and g[0].distance_km is None
    assert sorted(r.report_id for r in bad.collect()) == [2, 3]
