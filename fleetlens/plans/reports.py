"""Reports over scored tables, assignments and trips, with reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import correlation, driver_key, is_number, safe_div
from fleetlens.functions import sql as Q
from fleetlens.operators import auction as AU
from fleetlens.operators import matching as M
from fleetlens.operators import recommend as RC
from fleetlens.operators.current import current_trips
from fleetlens.operators.frames import attach_one_row
from fleetlens.operators.profiling import equal_width_histogram
from fleetlens.operators.scoring import ROUTE_METRICS
from fleetlens.operators.segmentation import name_segments
from fleetlens.operators.trips import (
    CO2_PER_LITRE, ROLLUP_COLUMNS, TREES_PER_TONNE, against_fleet, driver_rollup)
from fleetlens.plans.matching import MatchInputs, assignment_detail_of
from fleetlens.plans.outputs import save
from fleetlens.plans.scoring import SCORED_DRIVERS_SQL, SCORED_ROUTES_SQL, scored_drivers, scored_routes
from fleetlens.plans.segmentation import driver_profiles_of, driver_segmenter
from fleetlens.plans.trips import DRIVER_ROLLUP_SQL, driver_rollup_frame, emissions_by_period
from fleetlens.sources.tables import read_table


# ------------------------------------------------------------------ distributions

def _melt(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*entries)))


def route_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of each route metric and of the final route score."""
    long = _melt(scored_routes(spark, data_dir), [*ROUTE_METRICS, "route_score_final"], "metric")
    return equal_width_histogram(long, "value", bins, group="metric").withColumnRenamed("count", "routes")


def assignment_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width bins of match score and score difference over the assigned pairs."""
    x = MatchInputs(spark, data_dir)
    detail = assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)).checkpoint(eager=True)
    return assignment_histograms_of(detail, bins)


def assignment_histograms_of(detail: DataFrame, bins: int = 40) -> DataFrame:
    long = _melt(detail, ["match_score", "score_difference"], "measure")
    return equal_width_histogram(long, "value", bins, group="measure").withColumnRenamed("count", "assignments")


# ------------------------------------------------------------------ emissions

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def esg_report(trips: DataFrame) -> DataFrame:
    """Tonnes, rate per km, idling and change per month, quarter and year.

    Trips are summed once per month; quarters and years add up their months. A
    period is compared with the calendar period just before it, if that has trips.
    """
    usable = trips.where(is_number("distance_km") & (F.col("distance_km") > 0) & is_number("total_fuel_liters")
                         & F.col("start_date").isNotNull())
    idle = F.when(is_number("fuel_idling_liters"), F.col("fuel_idling_liters"))
    months = usable.groupBy(F.to_date(F.date_trunc("month", "start_date")).alias("_month")).agg(
        F.count("*").alias("trips"), F.sum("distance_km").alias("total_km"),
        F.sum("total_fuel_liters").alias("_fuel"), F.coalesce(F.sum(idle), F.lit(0.0)).alias("_idle"))
    kinds = [F.struct(F.lit(kind).alias("period_type"), F.lit(n).alias("_months"),
                      F.to_date(F.date_trunc(kind, "_month")).alias("period_start"))
             for kind, n in PERIOD_MONTHS.items()]
    periods = (months.select("*", F.inline(F.array(*kinds))).groupBy("period_type", "_months", "period_start")
               .agg(*[F.sum(c).alias(c) for c in ("trips", "total_km", "_fuel", "_idle")]))
    periods = periods.withColumn("co2_per_km", F.lit(CO2_PER_LITRE) * F.col("_fuel") / F.col("total_km"))
    by_time = Window.partitionBy("period_type").orderBy("period_start")
    adjoins = F.add_months(F.lag("period_start").over(by_time), F.col("_months")) == F.col("period_start")
    before = F.when(adjoins, F.lag("co2_per_km").over(by_time))
    tonnes = F.lit(CO2_PER_LITRE) * F.col("_fuel") / F.lit(1000.0)
    return periods.select(
        "period_type", "period_start", "trips", "total_km", tonnes.alias("co2_tonnes"), "co2_per_km",
        (F.lit(CO2_PER_LITRE) * F.col("_idle") / F.lit(1000.0)).alias("idle_co2_tonnes"),
        safe_div(F.lit(100.0) * (F.col("co2_per_km") - before), before).alias("change_percent"),
        (F.lit(TREES_PER_TONNE) * tonnes).alias("trees"))


def fleet_esg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet emissions for clients and auditors; the drivers' monthly eco ranking is written beside it."""
    trips = current_trips(read_table(spark, data_dir, "trips"),
                          ["start_date", "distance_km", "total_fuel_liters", "fuel_idling_liters"])
    save(spark, data_dir, "driver_eco_ranking", emissions_by_period(spark, data_dir))
    return save(spark, data_dir, "fleet_esg_report", esg_report(trips))


# ------------------------------------------------------------------ matching

def match_outcomes(trips: DataFrame, drivers: DataFrame, routes: DataFrame, high: float = 80.0) -> DataFrame:
    """How trips went for driver-route pairs with a low and a high match score.

    Depots do not matter here. Of drivers whose ids differ only in case or outer
    spaces, the one evaluated last stands for all.
    """
    newest = Window.partitionBy("driver_key").orderBy(F.desc("updated_at"), "driver_id")
    d = (drivers.withColumn("driver_key", driver_key("driver_id"))
         .withColumn("_n", F.row_number().over(newest)).where("_n = 1")
         .select("driver_key", F.col("driver_score_adjusted").alias("s"), F.col("km_balance").alias("b"),
                 F.col("safety_score").alias("safety")).dropna())
    r = routes.select("route_id", F.col("route_score_final").alias("t"),
                      F.col("peligrosity_score").alias("danger")).dropna()
    scored = (trips.withColumn("driver_key", driver_key("driver_id")).join(d, "driver_key").join(r, "route_id")
              .withColumn("match_score", M.weight_expr()))
    outcomes = {
        "schedule_ratio": safe_div("actual_time_minutes", "planned_time_minutes"),
        "breakdown": F.col("had_breakdown").cast("double"),
        "harsh_braking_per_100km": safe_div(F.lit(100.0) * F.col("harsh_braking_count"), "distance_km"),
        "fuel_per_100km": safe_div(F.lit(100.0) * F.col("total_fuel_liters"), "distance_km")}
    values = scored.select("match_score", *[F.when(is_number(x), x).alias(n) for n, x in outcomes.items()])
    is_high = F.col("match_score") >= F.lit(float(high))
    stats = values.agg(*[F.struct(
        F.lit(n).alias("outcome"), F.count(n).alias("trips"), F.avg(F.when(~is_high, F.col(n))).alias("mean_low"),
        F.avg(F.when(is_high, F.col(n))).alias("mean_high"),
        correlation("match_score", n).alias("correlation")).alias(n) for n in outcomes])
    return stats.select(F.inline(F.array(*outcomes)))


def match_outcome_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether high match scores go with punctual, smooth and thrifty past trips."""
    trips = current_trips(read_table(spark, data_dir, "trips"),
                          ["driver_id", "route_id", "distance_km", "actual_time_minutes", "planned_time_minutes",
                           "had_breakdown", "harsh_braking_count", "total_fuel_liters"])
    return match_outcomes(trips, scored_drivers(spark, data_dir), scored_routes(spark, data_dir))


def mileage_preference_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depot: the best assignment when high mileage counts for a driver, and when low mileage does.

    The low-mileage assignment is also written as a table.
    """
    x = MatchInputs(spark, data_dir)
    low = save(spark, data_dir, "assignment_low_km", AU.optimal_assignment(x.drivers, x.routes, prefer_low_km=True))
    return preference_impact(x.drivers, x.routes, {"coded": AU.optimal_assignment(x.drivers, x.routes), "low_km": low})


def preference_impact(drivers: DataFrame, routes: DataFrame, assignments: dict[str, DataFrame]) -> DataFrame:
    per_depot = routes.groupBy("depot_id").agg(F.count("*").alias("routes"))
    km = drivers.select("driver_id", "driven_km")
    out = []
    for name, pairs in assignments.items():
        totals = pairs.join(km, "driver_id").groupBy("depot_id").agg(
            F.count("*").alias("assigned"), F.sum("match_score").alias("total_weight"),
            F.avg("driven_km").alias("mean_driven_km"))
        out.append(per_depot.join(totals, "depot_id", "left").select(
            "depot_id", F.lit(name).alias("preference"), "routes",
            F.coalesce("assigned", F.lit(0)).alias("assigned"), "total_weight", "mean_driven_km"))
    return out[0].unionByName(out[1])


def driver_coverage(drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: drivers at its depot, those who may take it, and the CO2 they would cause.

    The rules ask only whether a route is risky and whether it is long, so drivers
    are counted once per depot and rule class; no driver-route pair is formed.
    """
    risky, long = F.col("high_risk"), F.col("long_route")
    classes = F.inline(F.array(*[F.struct(F.lit(a).alias("high_risk"), F.lit(b).alias("long_route"))
                                 for a in (False, True) for b in (False, True)]))
    fuel = F.when((F.col("strong") | ~risky) & (F.col("efficient") | ~long), F.col("fuel_per_100km"))
    able = (RC.driver_terms(drivers).select("depot_id", "strong", "efficient", "fuel_per_100km", classes)
            .groupBy("depot_id", "high_risk", "long_route")
            .agg(F.count("*").alias("depot_drivers"), F.count(fuel).alias("eligible_drivers"),
                 F.min(fuel).alias("min"), F.avg(fuel).alias("mean"), F.max(fuel).alias("max")))
    per_litre = F.col("total_distance_km") / F.lit(100.0) * F.lit(CO2_PER_LITRE)
    none = F.lit(0).cast("long")
    return RC.route_terms(routes).join(able, ["depot_id", "high_risk", "long_route"], "left").select(
        "route_id", "depot_id", F.coalesce("depot_drivers", none).alias("depot_drivers"),
        F.coalesce("eligible_drivers", none).alias("eligible_drivers"),
        *[(per_litre * F.col(c)).alias(f"{c}_co2_kg") for c in ("min", "mean", "max")])


def route_driver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many drivers may take each route; routes nobody may drive show 0."""
    drivers = RC.candidate_drivers(scored_drivers(spark, data_dir), driver_rollup_frame(spark, data_dir))
    routes = scored_routes(spark, data_dir).where("depot_id IS NOT NULL AND peligrosity_score IS NOT NULL")
    return driver_coverage(drivers.where("depot_id IS NOT NULL"), routes)


# ------------------------------------------------------------------ drivers

def profile_names(labels: DataFrame, drivers: DataFrame) -> DataFrame:
    """Name each segment by how its safety, efficiency and mileage compare with all labelled drivers."""
    measures = {"safety_gap": "safety_score", "efficiency_gap": "efficiency_score", "km_gap": "driven_km"}
    rows = labels.join(drivers.select("driver_id", *measures.values()), "driver_id")
    fleet = rows.agg(*[F.avg(c).alias(f"_{c}") for c in measures.values()])
    means = rows.groupBy("cluster").agg(F.count("*").alias("drivers"), *[F.avg(c).alias(c) for c in measures.values()])
    gaps = attach_one_row(means, fleet).select(
        "cluster", "drivers", *[(F.col(c) - F.col(f"_{c}")).alias(gap) for gap, c in measures.items()])
    safe, thrifty = F.col("safety_gap") >= 0, F.col("efficiency_gap") >= 0
    style = F.when(safe & thrifty, "conservative").when(~safe & ~thrifty, "risky").otherwise("balanced")
    experience = F.when(F.col("km_gap") >= 0, "experienced").otherwise("less experienced")
    return gaps.select("cluster", F.concat_ws(", ", style, experience).alias("segment_name"), style.alias("style"),
                       experience.alias("experience"), "drivers", *measures)


def driver_cluster_naming_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable names for the driver segments."""
    return profile_names(driver_segmenter(spark, data_dir).labels(), scored_drivers(spark, data_dir))


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per driver: scores, trip history, CO2 against the fleet, and segment.

    Profiles and fleet totals are written as JSON. Drivers without trips or
    without a segment keep their row.
    """
    seg = driver_segmenter(spark, data_dir)
    segments = seg.labels().join(name_segments(driver_profiles_of(seg)), "cluster").select("driver_id", "segment_name")
    trips = current_trips(read_table(spark, data_dir, "trips"), ROLLUP_COLUMNS)
    rollup = driver_rollup(trips, with_span=True).checkpoint(eager=True)
    emissions = against_fleet(rollup)
    fleet = emissions.select("fleet_co2_kg", "fleet_co2_per_km",
                             (F.col("annual_co2_kg") / F.lit(1000.0)).alias("annual_co2_tonnes")).limit(1)
    save(spark, data_dir, "fleet_emissions", fleet, fmt="json")
    history = rollup.join(emissions.select("driver_key", "gap_percent"), "driver_key").drop("mean_driver_support")
    d = scored_drivers(spark, data_dir).withColumn("driver_key", driver_key("driver_id"))
    profiles = d.join(history, "driver_key", "left").join(segments, "driver_id", "left").select(
        "driver_id", "driver_name", F.col("driver_score_adjusted").alias("overall_score"), "safety_score",
        "efficiency_score", "segment_name", F.coalesce("trips", F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce("total_km", F.lit(0.0)).alias("total_distance_km"), "harsh_braking_per_100km",
        safe_div(F.lit(100.0) * F.col("total_fuel_liters"), F.col("total_km")).alias("fuel_per_100km"),
        F.col("co2_kg").alias("total_co2_kg"), "co2_per_km", "carbon_score",
        F.col("gap_percent").alias("co2_vs_fleet_percent")).checkpoint(eager=True)
    save(spark, data_dir, "driver_profiles", profiles, fmt="json")
    return profiles


# ------------------------------------------------------------------ reference SQL

_METRIC_ROWS = " UNION ALL ".join(f"SELECT '{c}' AS metric, CAST({c} AS DOUBLE) AS value FROM r"
                                  for c in [*ROUTE_METRICS, "route_score_final"])

ROUTE_HISTOGRAMS_SQL = f"""
WITH r AS ({SCORED_ROUTES_SQL}), long AS ({_METRIC_ROWS}),
{Q.histogram_sql('long', 'value', 30, 'routes', group='metric')}"""

FLEET_ESG_REPORT_SQL = """
WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
v AS (SELECT start_date, distance_km AS km, total_fuel_liters AS fuel,
             CASE WHEN isnan(fuel_idling_liters) THEN NULL ELSE fuel_idling_liters END AS idle
      FROM t WHERE distance_km > 0 AND NOT isnan(distance_km) AND NOT isnan(total_fuel_liters)
        AND start_date IS NOT NULL),
p AS (SELECT kind, step, CAST(date_trunc(kind, start_date) AS DATE) AS first_day, count(*) AS trips, sum(km) AS km,
             sum(fuel) AS fuel, coalesce(sum(idle), 0) AS idle, 2.68e0 * sum(fuel) / sum(km) AS rate
      FROM v, (VALUES ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 12 MONTH)) k(kind, step)
      GROUP BY ALL)
SELECT p.kind AS period_type, p.first_day AS period_start, p.trips, p.km AS total_km,
       2.68e0 * p.fuel / 1000 AS co2_tonnes, p.rate AS co2_per_km, 2.68e0 * p.idle / 1000 AS idle_co2_tonnes,
       100e0 * (p.rate - b.rate) / nullif(b.rate, 0) AS change_percent, 45e0 * 2.68e0 * p.fuel / 1000 AS trees
FROM p LEFT JOIN p b ON b.kind = p.kind AND b.first_day = p.first_day - p.step"""

MATCH_OUTCOME_VALIDATION_SQL = f"""
WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
d AS (SELECT upper(trim(driver_id)) AS k, driver_score_adjusted AS s, km_balance AS b, safety_score AS safety
      FROM ({SCORED_DRIVERS_SQL}) JOIN (SELECT driver_id, max(updated_at) AS updated_at FROM drivers GROUP BY driver_id)
           USING (driver_id)
      QUALIFY row_number() OVER (PARTITION BY upper(trim(driver_id)) ORDER BY updated_at DESC, driver_id) = 1),
r AS (SELECT route_id, route_score_final AS t, peligrosity_score AS danger FROM ({SCORED_ROUTES_SQL})),
w AS (SELECT t.*, 100e0 - abs(s - r.t) + CASE WHEN s >= r.t THEN 10 ELSE -20 END - b / 1000e0
             + CASE WHEN danger > 70 THEN 0.2e0 * safety ELSE 0 END AS score
      FROM t JOIN d ON upper(trim(t.driver_id)) = d.k JOIN r USING (route_id)
      WHERE safety IS NOT NULL AND danger IS NOT NULL),
o AS (SELECT 'schedule_ratio' AS outcome, score, actual_time_minutes / nullif(planned_time_minutes, 0) AS x FROM w
      UNION ALL SELECT 'breakdown', score, CAST(had_breakdown AS DOUBLE) FROM w
      UNION ALL SELECT 'harsh_braking_per_100km', score, 100e0 * harsh_braking_count / nullif(distance_km, 0) FROM w
      UNION ALL SELECT 'fuel_per_100km', score, 100e0 * total_fuel_liters / nullif(distance_km, 0) FROM w)
SELECT outcome, count(*) AS trips, avg(x) FILTER (score < 80) AS mean_low, avg(x) FILTER (score >= 80) AS mean_high,
       corr(score, x) AS correlation
FROM o WHERE score IS NOT NULL AND x IS NOT NULL AND NOT isnan(x) GROUP BY outcome"""

ROUTE_DRIVER_COVERAGE_SQL = f"""
WITH d AS (SELECT depot_id, driver_score_adjusted AS s, harsh_braking_per_100km AS brakes,
                  100e0 * total_fuel_liters / total_km AS fuel
           FROM ({SCORED_DRIVERS_SQL}) x JOIN ({DRIVER_ROLLUP_SQL}) h ON upper(trim(x.driver_id)) = h.driver_key
           WHERE depot_id IS NOT NULL AND driver_score_adjusted IS NOT NULL AND safety_score IS NOT NULL
             AND driven_km IS NOT NULL),
r AS (SELECT route_id, depot_id, total_distance_km AS km, peligrosity_score AS danger FROM ({SCORED_ROUTES_SQL})
      WHERE depot_id IS NOT NULL AND peligrosity_score IS NOT NULL),
p AS (SELECT r.*, d.fuel, d.depot_id IS NOT NULL AS here,
             d.depot_id IS NOT NULL AND (danger <= 70 OR (s > 85 AND coalesce(brakes <= 5, false)))
             AND (coalesce(km, 0) <= 1000 OR d.fuel < (SELECT avg(fuel) FROM d)) AS able
      FROM r LEFT JOIN d ON r.depot_id = d.depot_id)
SELECT route_id, depot_id, count(*) FILTER (here) AS depot_drivers, count(*) FILTER (able) AS eligible_drivers,
       min(km / 100 * fuel * 2.68e0) FILTER (able) AS min_co2_kg,
       avg(km / 100 * fuel * 2.68e0) FILTER (able) AS mean_co2_kg,
       max(km / 100 * fuel * 2.68e0) FILTER (able) AS max_co2_kg
FROM p GROUP BY route_id, depot_id"""
