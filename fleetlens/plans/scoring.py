"""Scoring queries over current drivers and routes, with reference SQL for tests.

Each ``*_SQL`` constant states in DuckDB SQL, over views named after the landed
tables, what the query of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import safe_div
from fleetlens.functions import sql as Q
from fleetlens.operators.current import current_drivers, current_routes
from fleetlens.operators.scoring import TIERS, driver_scores, route_scores
from fleetlens.plans.outputs import save, table_dir
from fleetlens.sources.landing import LandedTable
from fleetlens.sources.tables import KEYS, SCHEMAS, read_table, table_path


# ---------------------------------------------------------------- dimensions

def landed_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of a landed table that count, those of files that have been archived since included."""
    table = LandedTable(spark, table_dir(spark, data_dir, f"{name}_landed"), SCHEMAS[name], KEYS[name], "updated_at")
    table.load(table_path(data_dir, name))
    return table.versions().drop("landed_as")


def drivers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest evaluation row per driver, with ``known_depot``, written as the driver table.

    New files add to the table and update it; a driver whose file has been archived stays.
    """
    return save(spark, data_dir, "drivers_current",
                current_drivers(landed_rows(spark, data_dir, "drivers"), read_table(spark, data_dir, "depots")))


def routes_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per route, written as the route table; routes whose files have been archived stay."""
    return save(spark, data_dir, "routes_current", current_routes(landed_rows(spark, data_dir, "routes")))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current drivers in id order."""
    return (current_drivers(read_table(spark, data_dir, "drivers"))
            .orderBy("driver_id").limit(n))


def scored_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current drivers with every driver score (the scored-driver table)."""
    return driver_scores(current_drivers(read_table(spark, data_dir, "drivers")))


def scored_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current routes with every route score and tier (the scored-route table)."""
    return route_scores(current_routes(read_table(spark, data_dir, "routes")))


# ---------------------------------------------------------------- driver scores

def driver_safety_score(spark, data_dir):
    return scored_drivers_standalone(spark, data_dir).select("driver_id", "safety_score")


def driver_efficiency_score(spark, data_dir):
    return scored_drivers_standalone(spark, data_dir).select("driver_id", "efficiency_score")


def driver_compliance_score(spark, data_dir):
    return scored_drivers_standalone(spark, data_dir).select("driver_id", "compliance_score")


def driver_overall_score(spark, data_dir):
    return scored_drivers_standalone(spark, data_dir).select(
        "driver_id", "driver_score_base", "driver_score_final")


def km_balance(spark, data_dir):
    """Mileage gap to the fleet mean; the mean covers every usable mileage."""
    return scored_drivers_standalone(spark, data_dir).select(
        "driver_id", "km_balance", "km_balance_scaled")


def driver_adjusted_score(spark, data_dir):
    return scored_drivers_standalone(spark, data_dir).select(
        "driver_id", "driver_score_final", "km_balance_scaled", "driver_score_adjusted")


def scored_drivers_standalone(spark, data_dir):
    """Per-score view: every driver with usable mileage enters the fleet mean."""
    return driver_scores(current_drivers(read_table(spark, data_dir, "drivers")),
                         complete_only_mean=False)


def driver_score_summary(spark, data_dir):
    d = scored_drivers(spark, data_dir)
    return d.agg(F.count("*").alias("drivers"),
                 F.avg("driver_score_base").alias("base_mean"),
                 F.stddev_samp("driver_score_base").alias("base_std"),
                 F.avg("driver_score_final").alias("final_mean"),
                 F.stddev_samp("driver_score_final").alias("final_std"),
                 F.avg("driver_score_adjusted").alias("adjusted_mean"),
                 F.stddev_samp("driver_score_adjusted").alias("adjusted_std"))


def km_balancing_impact(spark, data_dir):
    d = scored_drivers(spark, data_dir)
    usable = F.col("driven_km").isNotNull() & ~F.isnan("driven_km")
    return d.agg(F.avg(F.when(usable, F.col("driven_km"))).alias("mean_driven_km"),
                 F.avg("km_balance").alias("mean_km_balance"),
                 F.avg(F.abs(F.col("driver_score_adjusted") - F.col("driver_score_final")))
                 .alias("mean_abs_adjustment"))


def top_drivers(spark, data_dir, k: int = 10):
    """The ``k`` best drivers by adjusted score; ties go to the smaller id."""
    return top_drivers_of(scored_drivers(spark, data_dir), k)


def top_drivers_of(scored: DataFrame, k: int = 10) -> DataFrame:
    d = scored.where(F.col("driver_score_adjusted").isNotNull())
    top = d.orderBy(F.desc("driver_score_adjusted"), F.asc("driver_id")).limit(k)
    return _ranked(top, ["driver_score_adjusted", "driver_id"], [True, False]).select(
        "rank", "driver_id", "driver_score_adjusted", "safety_score", "efficiency_score",
        "compliance_score")


def _ranked(top: DataFrame, cols, descending) -> DataFrame:
    """Number an already-limited top-k (at most k rows, so one small window)."""
    from pyspark.sql import Window
    order = [F.desc(c) if d else F.asc(c) for c, d in zip(cols, descending)]
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- route scores

def route_danger_score(spark, data_dir):
    return scored_routes(spark, data_dir).select("route_id", "peligrosity_score")


def route_efficiency_score(spark, data_dir):
    return scored_routes(spark, data_dir).select("route_id", "efficiency_score")


def route_complexity_score(spark, data_dir):
    return scored_routes(spark, data_dir).select("route_id", "operational_complexity_score")


def route_final_score(spark, data_dir):
    return scored_routes(spark, data_dir).select("route_id", "route_score_final")


def difficulty_tier(spark, data_dir):
    return scored_routes(spark, data_dir).select(
        "route_id", "route_score_final", "difficulty_tier", "tier_order")


def route_score_summary(spark, data_dir):
    r = scored_routes(spark, data_dir)
    return r.agg(F.count("*").alias("routes"), F.avg("route_score_final").alias("score_mean"),
                 F.stddev_samp("route_score_final").alias("score_std"))


def tier_distribution(spark, data_dir):
    """All four tiers with route counts and percent of all current routes."""
    r = scored_routes(spark, data_dir)
    counts = r.agg(*[F.count_if(F.col("difficulty_tier") == F.lit(name)).alias(name)
                     for name, _, _ in TIERS], F.count("*").alias("_all"))
    stack = ", ".join(f"'{name}', {order}, `{name}`" for name, order, _ in TIERS)
    return (counts.selectExpr(f"stack({len(TIERS)}, {stack}) AS (difficulty_tier, tier_order, routes)",
                              "_all")
            .select("difficulty_tier", F.col("tier_order").cast("int"),
                    F.col("routes").cast("long"),
                    safe_div(F.lit(100.0) * F.col("routes"), "_all").alias("percent")))


def top_routes(spark, data_dir, k: int = 5):
    r = scored_routes(spark, data_dir).where(F.col("route_score_final").isNotNull())
    top = r.orderBy(F.desc("route_score_final"), F.asc("route_id")).limit(k)
    return _ranked(top, ["route_score_final", "route_id"], [True, False]).select(
        "rank", "route_id", "route_score_final", "difficulty_tier", "total_distance_km")


def routes_in_tier(spark, data_dir, tier: str = "Hard"):
    r = scored_routes(spark, data_dir)
    return r.where(F.col("difficulty_tier") == F.lit(tier)).select(
        "route_id", "depot_id", "route_score_final", "difficulty_tier")


def tier_counts(spark, data_dir):
    return tier_counts_of(scored_routes(spark, data_dir))


def tier_counts_of(r: DataFrame) -> DataFrame:
    return (r.groupBy("difficulty_tier").agg(F.count("*").alias("routes"))
            .orderBy(F.desc("routes"), F.asc_nulls_last("difficulty_tier")))


# ---------------------------------------------------------------- reference SQL

def _driver_scores_sql(complete_only_mean: bool) -> str:
    dev, stops, aggr = "route_deviations", "unauthorized_stops", "driving_aggressiveness"
    safety = Q.clip(f"0.4e0 * (100e0 - {Q.clip(f'5e0 * {dev}')}) + 0.3e0 * (100e0 - "
                    f"{Q.clip(f'10e0 * {stops}')}) + 0.3e0 * (100e0 - {aggr})")
    eff = Q.clip(f"0.4e0 * energy_efficiency + 0.3e0 * (100e0 - 2e0 * abs(eta_difference)) + "
                 f"0.3e0 * (100e0 - {Q.clip('carbon_footprint / 50e0')})")
    comp = Q.clip(f"0.5e0 * dispatch_compliance + 0.3e0 * (100e0 - "
                  f"{Q.clip('10e0 * unplanned_absences')}) + 0.2e0 * (100e0 - "
                  f"{Q.clip(f'5e0 * {dev}')})")
    metrics = ["dispatch_compliance", "route_deviations", "unauthorized_stops", "driven_km",
               "eta_difference", "unplanned_absences", "carbon_footprint",
               "driving_aggressiveness", "energy_efficiency"]
    complete = " AND ".join(Q.is_number(m) for m in metrics)
    mean_filter = f"{complete}" if complete_only_mean else Q.is_number("driven_km")
    scaled = (f"CASE WHEN NOT {Q.is_number('driven_km')} THEN NULL "
              f"WHEN st.sd IS NULL OR st.sd = 0 THEN 0e0 "
              f"ELSE {Q.clip('(st.m - driven_km) / st.sd * 5e0', -10, 10)} END")
    gate = (lambda x: f"CASE WHEN complete THEN {x} END") if complete_only_mean else (lambda x: x)
    return f"""
WITH cur AS {Q.latest('drivers', 'driver_id', 'updated_at')},
c1 AS (SELECT *, {safety} AS s_, {eff} AS e_, {comp} AS c_, ({complete}) AS complete FROM cur),
c2 AS (SELECT *, {Q.r2('s_')} AS rs, {Q.r2('e_')} AS re, {Q.r2('c_')} AS rc,
              0.4e0 * s_ + 0.35e0 * e_ + 0.25e0 * c_ AS base_ FROM c1),
c3 AS (SELECT *, 0.4e0 * rs + 0.35e0 * re + 0.25e0 * rc AS final_ FROM c2),
st AS (SELECT avg(driven_km) FILTER (WHERE {mean_filter}) AS m,
              stddev_samp(driven_km) FILTER (WHERE {mean_filter}) AS sd FROM c3),
c4 AS (SELECT c3.*, CASE WHEN {Q.is_number('driven_km')} THEN st.m - driven_km END AS bal_,
              {scaled} AS scaled_ FROM c3, st)
SELECT driver_id, depot_id, driven_km, driving_aggressiveness, energy_efficiency,
       {gate('rs')} AS safety_score, {gate('re')} AS efficiency_score,
       {gate('rc')} AS compliance_score, {gate(Q.r2('base_'))} AS driver_score_base,
       {gate(Q.r2('final_'))} AS driver_score_final, {gate(Q.r2('bal_'))} AS km_balance,
       {gate(Q.r2('scaled_'))} AS km_balance_scaled,
       {gate(Q.r2(Q.clip('final_ + 0.15e0 * scaled_')))} AS driver_score_adjusted
FROM c4"""


SCORED_DRIVERS_SQL = _driver_scores_sql(True)
STANDALONE_DRIVER_SCORES_SQL = _driver_scores_sql(False)


def _route_scores_sql(source: str | None = None) -> str:
    bd, var, km, speed = ("normalized_breakdown_rate", "time_variability_min",
                          "total_distance_km", "avg_speed_kmh")
    idx, fuel, steps = "avg_compliance_index", "fuel_efficiency_lt_km", "navigation_steps_count"
    danger = Q.clip(f"0.35e0 * {Q.clip(f'250e0 * {bd}')} + 0.3e0 * {Q.clip(f'{var} / 1.2e0')} + "
                    f"0.2e0 * {Q.clip(f'{km} / 20e0')} + 0.15e0 * (100e0 - {Q.clip(f'{speed} / 1.1e0')})")
    eff = Q.clip(f"0.35e0 * {Q.clip(f'{speed} / 1.1e0')} + 0.35e0 * (100e0 - 100e0 * abs({idx} - 1e0)) + "
                 f"0.3e0 * {Q.clip(f'200e0 * (0.5e0 - {fuel})')}")
    cplx = Q.clip(f"0.4e0 * {Q.clip(f'{steps} / 2e0')} + 0.35e0 * {Q.clip(f'{var} / 1.2e0')} + "
                  f"0.25e0 * {Q.clip(f'100e0 * ({idx} - 1e0)')}")
    tier = ("CASE WHEN u > 0e0 AND u <= 40e0 THEN 'Easy' WHEN u > 40e0 AND u <= 60e0 THEN 'Medium' "
            "WHEN u > 60e0 AND u <= 80e0 THEN 'Hard' WHEN u > 80e0 AND u <= 100e0 THEN 'Expert' END")
    return f"""
WITH cur AS {source or Q.latest('routes', 'route_id', 'updated_at')},
c1 AS (SELECT *, {Q.r2(danger)} AS peligrosity_score, {Q.r2(eff)} AS efficiency_score,
              {Q.r2(cplx)} AS operational_complexity_score FROM cur),
c2 AS (SELECT *, {Q.clip('0.4e0 * efficiency_score + 0.3e0 * operational_complexity_score + 0.3e0 * peligrosity_score')} AS u FROM c1),
c3 AS (SELECT *, {tier} AS difficulty_tier FROM c2)
SELECT route_id, depot_id, origin, destination, total_distance_km, avg_speed_kmh,
       navigation_steps_count, avg_compliance_index, time_variability_min,
       normalized_breakdown_rate, fuel_efficiency_lt_km, lat, lon,
       peligrosity_score, efficiency_score, operational_complexity_score,
       {Q.r2('u')} AS route_score_final, difficulty_tier,
       CAST(CASE difficulty_tier WHEN 'Easy' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Hard' THEN 3
            WHEN 'Expert' THEN 4 END AS INTEGER) AS tier_order
FROM c3"""


SCORED_ROUTES_SQL = _route_scores_sql()

CURRENT_DRIVERS_SQL = f"""
SELECT d.*, (p.depot_id IS NOT NULL) AS known_depot
FROM {Q.latest('drivers', 'driver_id', 'updated_at')} d
LEFT JOIN (SELECT DISTINCT depot_id FROM depots) p ON d.depot_id = p.depot_id"""

CURRENT_ROUTES_SQL = f"SELECT * FROM {Q.latest('routes', 'route_id', 'updated_at')}"

PREVIEW_SQL = (f"SELECT * FROM {Q.latest('drivers', 'driver_id', 'updated_at')} "
               "ORDER BY driver_id LIMIT 5")

DRIVER_SAFETY_SCORE_SQL = f"SELECT driver_id, safety_score FROM ({STANDALONE_DRIVER_SCORES_SQL})"
DRIVER_EFFICIENCY_SCORE_SQL = f"SELECT driver_id, efficiency_score FROM ({STANDALONE_DRIVER_SCORES_SQL})"
DRIVER_COMPLIANCE_SCORE_SQL = f"SELECT driver_id, compliance_score FROM ({STANDALONE_DRIVER_SCORES_SQL})"
DRIVER_OVERALL_SCORE_SQL = (f"SELECT driver_id, driver_score_base, driver_score_final "
                            f"FROM ({STANDALONE_DRIVER_SCORES_SQL})")
KM_BALANCE_SQL = f"SELECT driver_id, km_balance, km_balance_scaled FROM ({STANDALONE_DRIVER_SCORES_SQL})"
DRIVER_ADJUSTED_SCORE_SQL = (f"SELECT driver_id, driver_score_final, km_balance_scaled, "
                             f"driver_score_adjusted FROM ({STANDALONE_DRIVER_SCORES_SQL})")

DRIVER_SCORE_SUMMARY_SQL = f"""
SELECT count(*) AS drivers, avg(driver_score_base) AS base_mean,
       stddev_samp(driver_score_base) AS base_std, avg(driver_score_final) AS final_mean,
       stddev_samp(driver_score_final) AS final_std, avg(driver_score_adjusted) AS adjusted_mean,
       stddev_samp(driver_score_adjusted) AS adjusted_std
FROM ({SCORED_DRIVERS_SQL})"""

KM_BALANCING_IMPACT_SQL = f"""
SELECT avg(driven_km) FILTER (WHERE {Q.is_number('driven_km')}) AS mean_driven_km,
       avg(km_balance) AS mean_km_balance,
       avg(abs(driver_score_adjusted - driver_score_final)) AS mean_abs_adjustment
FROM ({SCORED_DRIVERS_SQL})"""

TOP_DRIVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY driver_score_adjusted DESC, driver_id) AS INTEGER) AS rank,
       driver_id, driver_score_adjusted, safety_score, efficiency_score, compliance_score
FROM ({SCORED_DRIVERS_SQL}) WHERE driver_score_adjusted IS NOT NULL
ORDER BY driver_score_adjusted DESC, driver_id LIMIT 10"""

ROUTE_DANGER_SCORE_SQL = f"SELECT route_id, peligrosity_score FROM ({SCORED_ROUTES_SQL})"
ROUTE_EFFICIENCY_SCORE_SQL = f"SELECT route_id, efficiency_score FROM ({SCORED_ROUTES_SQL})"
ROUTE_COMPLEXITY_SCORE_SQL = f"SELECT route_id, operational_complexity_score FROM ({SCORED_ROUTES_SQL})"
ROUTE_FINAL_SCORE_SQL = f"SELECT route_id, route_score_final FROM ({SCORED_ROUTES_SQL})"
DIFFICULTY_TIER_SQL = (f"SELECT route_id, route_score_final, difficulty_tier, tier_order "
                       f"FROM ({SCORED_ROUTES_SQL})")
ROUTE_SCORE_SUMMARY_SQL = f"""
SELECT count(*) AS routes, avg(route_score_final) AS score_mean,
       stddev_samp(route_score_final) AS score_std FROM ({SCORED_ROUTES_SQL})"""
TIER_DISTRIBUTION_SQL = f"""
WITH r AS ({SCORED_ROUTES_SQL}),
t(difficulty_tier, tier_order) AS (VALUES ('Easy', 1), ('Medium', 2), ('Hard', 3), ('Expert', 4))
SELECT t.difficulty_tier, CAST(t.tier_order AS INTEGER) AS tier_order,
       CAST(count(r.route_id) AS BIGINT) AS routes,
       100e0 * count(r.route_id) / (SELECT count(*) FROM r) AS percent
FROM t LEFT JOIN r ON r.difficulty_tier = t.difficulty_tier
GROUP BY t.difficulty_tier, t.tier_order"""
TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY route_score_final DESC, route_id) AS INTEGER) AS rank,
       route_id, route_score_final, difficulty_tier, total_distance_km
FROM ({SCORED_ROUTES_SQL}) WHERE route_score_final IS NOT NULL
ORDER BY route_score_final DESC, route_id LIMIT 5"""
ROUTES_IN_TIER_SQL = (f"SELECT route_id, depot_id, route_score_final, difficulty_tier "
                      f"FROM ({SCORED_ROUTES_SQL}) WHERE difficulty_tier = 'Hard'")
TIER_COUNTS_SQL = (f"SELECT difficulty_tier, CAST(count(*) AS BIGINT) AS routes "
                   f"FROM ({SCORED_ROUTES_SQL}) GROUP BY difficulty_tier")
