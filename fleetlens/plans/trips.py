"""Trip-history, emissions and routing queries, with reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import sql as Q
from fleetlens.operators import routing as R
from fleetlens.operators import trips as TR
from fleetlens.operators.current import current_drivers, current_routes, current_trips, valid_trips
from fleetlens.operators.scoring import route_scores
from fleetlens.plans.outputs import save, table_dir
from fleetlens.plans.scoring import _route_scores_sql
from fleetlens.session import checkpoint_dir
from fleetlens.sources.landing import LandedTable
from fleetlens.sources.tables import TRIPS, read_table, table_path
from fleetlens.streaming.batches import is_finished


def _current_trips(spark, data_dir, columns: list[str] | None = None) -> DataFrame:
    return current_trips(read_table(spark, data_dir, "trips"), columns)


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trip_metrics(valid_trips(_current_trips(spark, data_dir, TR.METRIC_COLUMNS)))


def trip_emissions(spark, data_dir, slope: float = TR.CARBON_SLOPE) -> DataFrame:
    return TR.trip_emissions(valid_trips(_current_trips(spark, data_dir, TR.EMISSION_COLUMNS)), slope)


def route_history_features(spark, data_dir) -> DataFrame:
    return TR.route_history_features(_current_trips(spark, data_dir, TR.ROUTE_HISTORY_COLUMNS))


def driver_rollup_frame(spark, data_dir) -> DataFrame:
    return TR.driver_rollup(_current_trips(spark, data_dir, TR.ROLLUP_COLUMNS))


def driver_rollup(spark, data_dir) -> DataFrame:
    """Per-driver trip rollup, written as the driver rollup table.

    Only trip files that landed or changed since the last call are read. Their
    trips are added to the stored totals, and the versions that they replace are
    taken out. Totals are stored for each batch of files, so a stop at any point
    costs that batch only.
    """
    trips = LandedTable(spark, table_dir(spark, data_dir, "driver_trips"), TRIPS, "trip_id", "ingested_at",
                        columns=["trip_id", "ingested_at", *TR.ROLLUP_COLUMNS])
    newest = trips.load(table_path(data_dir, "trips"))
    folder = table_dir(spark, data_dir, "driver_totals")
    stored = next((n for n in range(newest, -1, -1) if is_finished(spark, f"{folder}/{n}")), -1)
    if stored < 0:
        totals = TR.driver_totals(trips.current())
    elif stored < newest:
        checkpoint_dir(spark)
        keys = trips.changed_keys(stored).checkpoint()
        totals = TR.changed_totals(spark.read.parquet(f"{folder}/{stored}"), trips.current(stored, keys), trips.current(keys=keys))
    if stored < newest:
        totals.write.mode("overwrite").parquet(f"{folder}/{newest}")
    totals = spark.read.parquet(f"{folder}/{newest}") if newest >= 0 else totals
    return save(spark, data_dir, "driver_rollup", TR.rollup_of_totals(totals))


def fleet_emissions(spark, data_dir) -> DataFrame:
    return TR.fleet_emissions(_current_trips(spark, data_dir, TR.ROLLUP_COLUMNS))


def emissions_by_period(spark, data_dir, period: str = "month") -> DataFrame:
    return TR.emissions_by_period(_current_trips(spark, data_dir, TR.ROLLUP_COLUMNS), period)


def co2_savings_projection(spark, data_dir, reduction: float = 0.2) -> DataFrame:
    return TR.co2_savings_projection(driver_rollup_frame(spark, data_dir), reduction)


def trip_co2_estimate(spark, data_dir) -> DataFrame:
    drivers = current_drivers(read_table(spark, data_dir, "drivers"))
    routes = current_routes(read_table(spark, data_dir, "routes"))
    return TR.trip_co2_estimate(driver_rollup_frame(spark, data_dir), drivers, routes)


def route_driver_reach_approx(spark, data_dir) -> DataFrame:
    return TR.route_driver_reach(_current_trips(spark, data_dir, TR.REACH_COLUMNS))


def route_static_features(spark, data_dir) -> DataFrame:
    return R.route_static_features(read_table(spark, data_dir, "routing_responses"))


def refreshed_routes(spark, data_dir) -> DataFrame:
    routes = current_routes(read_table(spark, data_dir, "routes"))
    return R.refresh_route_metrics(routes, route_static_features(spark, data_dir),
                                   route_history_features(spark, data_dir))


def route_metrics_refresh(spark, data_dir) -> DataFrame:
    """Refresh route metrics from routing answers and trip history, then rescore.

    Writes the refreshed route table and the scored routes built from it.
    """
    refreshed = save(spark, data_dir, "routes_refreshed", refreshed_routes(spark, data_dir))
    scored = save(spark, data_dir, "routes_refreshed_scored", route_scores(refreshed))
    return scored.select("route_id", "total_distance_km", "avg_compliance_index", "route_score_final",
                         "difficulty_tier")


# ------------------------------------------------------------------ reference SQL

CURRENT_TRIPS = Q.latest("trips", "trip_id", "ingested_at")
VALID_TRIPS = (f"(SELECT * FROM {CURRENT_TRIPS} WHERE distance_km IS NOT NULL AND start_date IS NOT NULL "
               "AND stop_date IS NOT NULL AND stop_date >= start_date)")
EMISSION_TRIPS = (f"(SELECT *, upper(trim(driver_id)) AS driver_key FROM {CURRENT_TRIPS} "
                  "WHERE distance_km > 0 AND total_fuel_liters IS NOT NULL AND start_date IS NOT NULL "
                  "AND upper(trim(driver_id)) IS NOT NULL)")


def div(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) END)"


def hms_sql(x: str) -> str:
    pat = r"'^(\d+):([0-5]\d):([0-5]\d)$'"
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_matches({t}, {pat}) THEN "
            f"CAST(regexp_extract({t}, {pat}, 1) AS BIGINT) * 3600 + "
            f"CAST(regexp_extract({t}, {pat}, 2) AS BIGINT) * 60 + "
            f"CAST(regexp_extract({t}, {pat}, 3) AS BIGINT) END)")


TRIP_METRICS_SQL = f"""
SELECT trip_id, epoch_us(stop_date - start_date) / 1e6 / 3600e0 AS duration_hours,
       {hms_sql('engine_running_time')} AS engine_seconds,
       {div('distance_km', hms_sql('engine_running_time') + ' / 3600e0')} AS speed_kmh,
       {div('100e0 * harsh_braking_count', 'distance_km')} AS harsh_braking_per_100km,
       {div('100e0 * total_fuel_liters', 'distance_km')} AS fuel_per_100km,
       {div('fuel_idling_liters', 'total_fuel_liters')} AS idle_fuel_share,
       {div('cruise_control_km', 'distance_km')} AS cruise_share
FROM {VALID_TRIPS}"""

TRIP_EMISSIONS_SQL = f"""
SELECT trip_id, 2.68e0 * total_fuel_liters AS co2_kg,
       {div('2.68e0 * total_fuel_liters', 'distance_km')} AS co2_per_km,
       2.68e0 * fuel_idling_liters AS idle_co2_kg,
       {Q.clip('100e0 - 35e0 * ' + div('2.68e0 * total_fuel_liters', 'distance_km'))} AS carbon_score
FROM {VALID_TRIPS}"""

ROUTE_HISTORY_FEATURES_SQL = f"""
SELECT route_id, CAST(count(*) AS BIGINT) AS trips,
       {div('avg(actual_time_minutes)', 'avg(planned_time_minutes)')} AS avg_compliance_index,
       stddev_samp(actual_time_minutes) AS time_variability_min,
       {div('CAST(count(*) FILTER (WHERE had_breakdown) AS DOUBLE)', 'CAST(count(had_breakdown) AS DOUBLE)')}
         AS normalized_breakdown_rate,
       avg(CASE WHEN total_fuel_liters IS NOT NULL AND distance_km > 0 THEN total_fuel_liters / distance_km END)
         AS fuel_efficiency_lt_km
FROM {CURRENT_TRIPS} WHERE route_id IS NOT NULL GROUP BY route_id"""

DRIVER_ROLLUP_SQL = f"""
WITH a AS (SELECT driver_key, count(*) AS trips, sum(distance_km) AS total_km,
                  sum(total_fuel_liters) AS total_fuel_liters, sum(harsh_braking_count) AS brakes,
                  sum(CASE WHEN harsh_braking_count IS NOT NULL THEN distance_km END) AS brake_km,
                  avg(driver_support_score) AS mean_driver_support
           FROM {EMISSION_TRIPS} GROUP BY driver_key)
SELECT driver_key, CAST(trips AS BIGINT) AS trips, total_km, total_fuel_liters,
       2.68e0 * total_fuel_liters AS co2_kg, {div('2.68e0 * total_fuel_liters', 'total_km')} AS co2_per_km,
       {div('100e0 * brakes', 'brake_km')} AS harsh_braking_per_100km, mean_driver_support,
       {Q.clip('100e0 - 35e0 * ' + div('2.68e0 * total_fuel_liters', 'total_km'))} AS carbon_score
FROM a"""

FLEET_EMISSIONS_SQL = f"""
WITH r AS ({DRIVER_ROLLUP_SQL}),
f AS (SELECT sum(co2_kg) AS fleet_co2_kg, {div('sum(co2_kg)', 'sum(total_km)')} AS fleet_co2_per_km FROM r),
s AS (SELECT date_diff('day', CAST(min(start_date) AS DATE), CAST(max(start_date) AS DATE)) + 1 AS days
      FROM {EMISSION_TRIPS})
SELECT driver_key, co2_per_km, {div('100e0 * (co2_per_km - fleet_co2_per_km)', 'fleet_co2_per_km')} AS gap_percent,
       fleet_co2_kg, fleet_co2_per_km, {div('fleet_co2_kg * 365e0', 'CAST(days AS DOUBLE)')} AS annual_co2_kg
FROM r, f, s"""

EMISSIONS_BY_PERIOD_SQL = f"""
WITH p AS (SELECT driver_key, CAST(date_trunc('month', start_date) AS DATE) AS period_start,
                  sum(distance_km) AS km, 2.68e0 * sum(total_fuel_liters) AS co2_kg
           FROM {EMISSION_TRIPS} GROUP BY 1, 2),
q AS (SELECT *, {div('co2_kg', 'km')} AS co2_per_km FROM p),
f AS (SELECT period_start, {div('sum(co2_kg)', 'sum(km)')} AS fleet_co2_per_km FROM q GROUP BY 1)
SELECT driver_key, period_start, co2_kg, co2_per_km, fleet_co2_per_km,
       CAST(rank() OVER (PARTITION BY period_start ORDER BY co2_per_km ASC NULLS LAST) AS INTEGER) AS eco_rank,
       co2_per_km - lag(co2_per_km) OVER (PARTITION BY driver_key ORDER BY period_start) AS trend
FROM q JOIN f USING (period_start)"""

CO2_SAVINGS_PROJECTION_SQL = f"""
SELECT sum(total_fuel_liters) AS fuel_liters, 0.2e0 * sum(total_fuel_liters) AS saved_liters,
       2.68e0 * (0.2e0 * sum(total_fuel_liters)) / 1000e0 AS saved_co2_tonnes,
       45e0 * (2.68e0 * (0.2e0 * sum(total_fuel_liters)) / 1000e0) AS trees,
       163e0 * (2.68e0 * (0.2e0 * sum(total_fuel_liters)) / 1000e0) / 750e0 AS car_years
FROM ({DRIVER_ROLLUP_SQL})"""

TRIP_CO2_ESTIMATE_SQL = f"""
WITH r AS ({DRIVER_ROLLUP_SQL}),
d AS (SELECT c.driver_id, c.depot_id, {div('100e0 * r.total_fuel_liters', 'r.total_km')} AS f100
      FROM {Q.latest('drivers', 'driver_id', 'updated_at')} c JOIN r ON r.driver_key = upper(trim(c.driver_id))
      WHERE c.depot_id IS NOT NULL),
m AS (SELECT avg(f100) AS mf FROM d),
rt AS (SELECT route_id, depot_id, total_distance_km FROM {Q.latest('routes', 'route_id', 'updated_at')}
       WHERE total_distance_km IS NOT NULL AND depot_id IS NOT NULL)
SELECT driver_id, route_id, total_distance_km / 100e0 * f100 * 2.68e0 AS co2_kg,
       total_distance_km / 100e0 * f100 * 2.68e0 - total_distance_km / 100e0 * mf * 2.68e0 AS gap_kg
FROM d JOIN rt USING (depot_id), m"""

ROUTE_STATIC_FEATURES_SQL = """
WITH ok AS (SELECT * FROM routing_responses WHERE status = 'OK' AND len(routes) > 0
            QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT route_id, request_id, routes[1].distance / 1000e0 AS total_distance_km,
       CASE WHEN routes[1].duration = 0 THEN NULL
            ELSE (routes[1].distance / 1000e0) / (routes[1].duration / 3600e0) END AS avg_speed_kmh,
       CAST(len(routes[1].legs[1].steps) AS INTEGER) AS navigation_steps_count
FROM ok"""

_REFRESHED_ROUTES_SQL = f"""
(SELECT c.route_id, c.depot_id, c.origin, c.destination,
        CASE WHEN s.route_id IS NOT NULL THEN s.total_distance_km ELSE c.total_distance_km END AS total_distance_km,
        CASE WHEN s.route_id IS NOT NULL THEN s.avg_speed_kmh ELSE c.avg_speed_kmh END AS avg_speed_kmh,
        CASE WHEN s.route_id IS NOT NULL THEN CAST(s.navigation_steps_count AS BIGINT)
             ELSE c.navigation_steps_count END AS navigation_steps_count,
        coalesce(h.avg_compliance_index, c.avg_compliance_index) AS avg_compliance_index,
        coalesce(h.time_variability_min, c.time_variability_min) AS time_variability_min,
        coalesce(h.normalized_breakdown_rate, c.normalized_breakdown_rate) AS normalized_breakdown_rate,
        coalesce(h.fuel_efficiency_lt_km, c.fuel_efficiency_lt_km) AS fuel_efficiency_lt_km,
        c.lat, c.lon, c.updated_at
 FROM {Q.latest('routes', 'route_id', 'updated_at')} c
 LEFT JOIN ({ROUTE_STATIC_FEATURES_SQL}) s ON s.route_id = c.route_id
 LEFT JOIN ({ROUTE_HISTORY_FEATURES_SQL}) h ON h.route_id = c.route_id)"""

ROUTE_METRICS_REFRESH_SQL = (f"SELECT route_id, total_distance_km, avg_compliance_index, route_score_final, "
                             f"difficulty_tier FROM ({_route_scores_sql(_REFRESHED_ROUTES_SQL)})")
