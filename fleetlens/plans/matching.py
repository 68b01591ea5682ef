"""Matching queries: compatibility, per-depot optimal assignment and its reports.

Matching reads the scored tables of the scoring jobs (driver scores with the
mileage mean over complete rows). Pair-level queries whose exact rows depend on
which optimal pairing was chosen have no reference SQL; their tests check the
constraints and the optimal totals instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import sql as Q
from fleetlens.operators import auction as AU
from fleetlens.operators import matching as M
from fleetlens.operators.frames import attach_one_row, number_rows, ranked_top
from fleetlens.operators.profiling import equal_width_histogram
from fleetlens.plans.outputs import save
from fleetlens.plans.scoring import SCORED_DRIVERS_SQL, SCORED_ROUTES_SQL, scored_drivers, scored_routes
from fleetlens.session import checkpoint_dir


class MatchInputs:
    """Eligible drivers and routes of one data folder.

    ``drivers`` and ``routes`` default to scoring the landed tables; a job passes
    the scored tables it has already written instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str, drivers: DataFrame | None = None,
                 routes: DataFrame | None = None):
        if drivers is None or routes is None:
            # Scored from the landed tables: one row per driver or route, read by
            # many stages, so pinned once in the shared checkpoint folder.
            checkpoint_dir(spark)
        if drivers is None:
            drivers = scored_drivers(spark, data_dir).checkpoint(eager=True)
        if routes is None:
            routes = scored_routes(spark, data_dir).checkpoint(eager=True)
        self.drivers = M.eligible_drivers(drivers)
        self.routes = M.eligible_routes(routes)


def compatibility_pairs(spark, data_dir) -> DataFrame:
    """Weight of every same-depot (driver, route) pair."""
    x = MatchInputs(spark, data_dir)
    return M.compatibility_pairs(x.drivers, x.routes, "depot_id")


def compatibility_range(spark, data_dir) -> DataFrame:
    """Pair count and lowest and highest weight over all drivers times all routes.

    Computed from each route's best and worst driver on the score grid, so no
    pair is formed even though every pair is covered.
    """
    x = MatchInputs(spark, data_dir)
    d, r = M.driver_side(x.drivers), M.route_side(x.routes)
    hi = M.best_driver_per_route(d, r).agg(F.max("match_score").alias("max_match_score"))
    lo = M.best_driver_per_route(d, r, worst=True).agg(F.min("match_score").alias("min_match_score"))
    counts = attach_one_row(d.agg(F.count("*").alias("_n")), r.agg(F.count("*").alias("_m")))
    out = attach_one_row(attach_one_row(counts, lo), hi)
    return out.select((F.col("_n") * F.col("_m")).cast("long").alias("pairs"),
                      "min_match_score", "max_match_score")


def optimal_assignment(spark, data_dir) -> DataFrame:
    """One driver per route within each depot, maximising each depot's total weight.

    The pairs are written as a table, with each depot's status beside it.
    """
    x = MatchInputs(spark, data_dir)
    pairs = save(spark, data_dir, "optimal_assignment", AU.optimal_assignment(x.drivers, x.routes, "depot_id").select(
        "depot_id", "route_id", "driver_id", "match_score"))
    save(spark, data_dir, "optimal_assignment_status", M.assignment_status(x.drivers, x.routes, pairs, "depot_id"))
    return pairs


def assignment_status(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    a = AU.optimal_assignment(x.drivers, x.routes, "depot_id")
    return M.assignment_status(x.drivers, x.routes, a, "depot_id")


def assignment_upper_bound(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return M.assignment_upper_bound(x.drivers, x.routes, "depot_id").select(
        "depot_id", F.col("routes").cast("long"), "upper_bound")


def fleet_assignment(spark, data_dir, max_gap: float = 0.01) -> DataFrame:
    """Assignment of the whole fleet as one pool, ignoring depots, proven to lie within ``max_gap`` of the best.

    The pairs are written as a table, with the total weight and its proven upper bound beside it.
    """
    x = MatchInputs(spark, data_dir)
    pairs, report = AU.pool_assignment(x.drivers, x.routes, max_gap)
    save(spark, data_dir, "fleet_assignment_report", report)
    return save(spark, data_dir, "fleet_assignment", pairs)


def assignment_detail_of(x: MatchInputs, assignment: DataFrame) -> DataFrame:
    """Attach driver and route attributes and the score gap to assigned pairs."""
    d = x.drivers.select("driver_id", F.col("driver_score_adjusted").alias("driver_score"),
                         "km_balance", F.col("safety_score").alias("driver_safety"),
                         F.col("efficiency_score").alias("driver_efficiency"))
    r = x.routes.select("route_id", F.col("route_score_final").alias("route_score"),
                        F.col("difficulty_tier").alias("route_difficulty"),
                        F.col("total_distance_km").alias("route_distance_km"),
                        F.col("peligrosity_score").alias("route_peligrosity"))
    j = assignment.select("depot_id", "route_id", "driver_id", "match_score").join(
        d, "driver_id").join(r, "route_id")
    return j.select("driver_id", "route_id", "driver_score", "route_score", "match_score",
                    (F.col("driver_score") - F.col("route_score")).alias("score_difference"),
                    "km_balance", "driver_safety", "driver_efficiency", "route_difficulty",
                    "route_distance_km", "route_peligrosity", "depot_id")


def assignment_detail(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)).drop("depot_id")


def unassigned_of(x: MatchInputs, assignment: DataFrame) -> DataFrame:
    return (x.drivers.join(assignment.select("driver_id"), "driver_id", "left_anti")
            .select("driver_id", "depot_id", "driver_score_adjusted"))


def unassigned_drivers(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return unassigned_of(x, AU.optimal_assignment(x.drivers, x.routes))


def assignment_locations(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return assignment_locations_of(x, AU.optimal_assignment(x.drivers, x.routes))


def assignment_locations_of(x: MatchInputs, a: DataFrame) -> DataFrame:
    loc = x.routes.select("route_id", "lat", "lon")
    return a.join(loc, "route_id").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "route_id", "driver_id", "match_score", "lat", "lon")


# ------------------------------------------------------------------ reports

def matching_summary_of(x: MatchInputs, detail: DataFrame) -> DataFrame:
    counts = attach_one_row(x.drivers.agg(F.count("*").alias("drivers")),
                            x.routes.agg(F.count("*").alias("routes")))
    stats = detail.agg(F.count("*").alias("assigned"),
                       F.avg("match_score").alias("mean_match_score"),
                       F.avg("score_difference").alias("mean_difference"),
                       F.stddev_samp("score_difference").alias("std_difference"))
    return attach_one_row(counts, stats).select(
        "drivers", "routes", "assigned", (F.col("drivers") - F.col("assigned")).alias("unassigned"),
        "mean_match_score", "mean_difference", "std_difference")


def matching_summary(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return matching_summary_of(x, assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)))


def fit_analysis_of(detail: DataFrame) -> DataFrame:
    diff = F.col("score_difference")
    conds = {"over_qualified": diff > F.lit(10.0),
             "well_matched": (diff >= F.lit(-10.0)) & (diff <= F.lit(10.0)),
             "under_qualified": diff < F.lit(-10.0)}
    counts = detail.agg(F.count("*").alias("_all"),
                        *[F.count_if(c).alias(name) for name, c in conds.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in conds)
    return counts.selectExpr(f"stack(3, {stack}) AS (fit, assignments)", "_all").select(
        "fit", F.col("assignments").cast("long"),
        F.when(F.col("_all") > 0, F.lit(100.0) * F.col("assignments") / F.col("_all")).alias("percent"))


def fit_analysis(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return fit_analysis_of(assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)))


def assignments_by_tier(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    detail = assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes))
    return (detail.where(F.col("route_difficulty").isNotNull()).groupBy("route_difficulty")
            .agg(F.count("*").alias("assignments"), F.avg("driver_score").alias("mean_driver_score")))


def unassigned_summary(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    u = unassigned_of(x, AU.optimal_assignment(x.drivers, x.routes))
    s = u.agg(F.count("*").alias("unassigned"), F.avg("driver_score_adjusted").alias("mean_score"),
              F.min("driver_score_adjusted").alias("min_score"),
              F.max("driver_score_adjusted").alias("max_score"))
    return s.where(F.col("unassigned") > 0)


def dashboard_summary_of(x: MatchInputs, detail: DataFrame) -> DataFrame:
    fleet = attach_one_row(
        x.drivers.agg(F.count("*").alias("drivers"),
                      F.avg("driver_score_adjusted").alias("mean_driver_score")),
        x.routes.agg(F.count("*").alias("routes"), F.avg("route_score_final").alias("mean_route_score")))
    close = F.abs(F.col("score_difference")) < F.lit(10.0)
    stats = detail.agg(F.count("*").alias("assigned"), F.avg("match_score").alias("mean_match_score"),
                       F.count_if(close).alias("close_matches"))
    return attach_one_row(fleet, stats).select(
        "drivers", "routes", "assigned", "mean_match_score", "mean_driver_score", "mean_route_score",
        "close_matches",
        F.when(F.col("assigned") > 0, F.lit(100.0) * F.col("close_matches") / F.col("assigned"))
        .alias("close_percent"))


def dashboard_summary(spark, data_dir) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return dashboard_summary_of(x, assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)))


def sorted_assignments(spark, data_dir) -> DataFrame:
    """The whole assignment, best match first, numbered without a one-partition window."""
    x = MatchInputs(spark, data_dir)
    a = AU.optimal_assignment(x.drivers, x.routes)
    return number_rows(a, [F.desc("match_score"), F.asc("route_id")]).select(
        "position", "route_id", "driver_id", "match_score")


def top_matches_of(detail: DataFrame, k: int = 10) -> DataFrame:
    return ranked_top(detail, k, [F.desc("match_score"), F.asc("route_id")]).select(
        "rank", "route_id", "driver_id", "match_score", "score_difference")


def top_matches(spark, data_dir, k: int = 10) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    return top_matches_of(assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes)), k)


def low_match_alerts(spark, data_dir, threshold: float = 80.0) -> DataFrame:
    x = MatchInputs(spark, data_dir)
    detail = assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes))
    return detail.where(F.col("match_score") < F.lit(float(threshold))).select(
        "route_id", "driver_id", "depot_id", "match_score", "route_difficulty", "score_difference")


def compatibility_histogram_of(x: MatchInputs, bins: int = 40) -> DataFrame:
    weights = M.pair_weights(x.drivers, x.routes)
    return equal_width_histogram(weights, "match_score", bins, times="pairs").withColumnRenamed("count", "pairs")


def compatibility_histogram(spark, data_dir, bins: int = 40) -> DataFrame:
    """Same-depot pair weights in equal-width bins; alike routes are weighed once."""
    return compatibility_histogram_of(MatchInputs(spark, data_dir), bins)


# ------------------------------------------------------------------ reference SQL

_ELIGIBLE = f"""
ed AS (SELECT driver_id, depot_id, driver_score_adjusted AS s, km_balance AS b, safety_score AS safety
       FROM ({SCORED_DRIVERS_SQL}) WHERE driver_score_adjusted IS NOT NULL AND km_balance IS NOT NULL
       AND safety_score IS NOT NULL AND depot_id IS NOT NULL),
er AS (SELECT route_id, depot_id, route_score_final AS t, peligrosity_score AS danger
       FROM ({SCORED_ROUTES_SQL}) WHERE route_score_final IS NOT NULL
       AND peligrosity_score IS NOT NULL AND depot_id IS NOT NULL)"""

_WEIGHT = ("(((100e0 - abs(s - t)) + CASE WHEN s >= t THEN 10e0 ELSE -20e0 END) - b / 1000e0) + "
           "CASE WHEN danger > 70e0 THEN 0.2e0 * safety ELSE 0e0 END")

COMPATIBILITY_PAIRS_SQL = f"""
WITH {_ELIGIBLE}
SELECT ed.depot_id, driver_id, route_id, {_WEIGHT} AS match_score
FROM ed JOIN er ON ed.depot_id = er.depot_id"""

COMPATIBILITY_RANGE_SQL = f"""
WITH {_ELIGIBLE}
SELECT CAST(count(*) AS BIGINT) AS pairs, min({_WEIGHT}) AS min_match_score,
       max({_WEIGHT}) AS max_match_score
FROM ed, er"""

ASSIGNMENT_UPPER_BOUND_SQL = f"""
WITH {_ELIGIBLE},
best AS (SELECT er.depot_id, er.route_id, max({_WEIGHT}) AS w
         FROM ed JOIN er ON ed.depot_id = er.depot_id GROUP BY er.depot_id, er.route_id)
SELECT depot_id, CAST(count(*) AS BIGINT) AS routes, sum(w) AS upper_bound FROM best GROUP BY depot_id"""

COMPATIBILITY_HISTOGRAM_SQL = f"""
WITH {_ELIGIBLE},
p AS (SELECT {_WEIGHT} AS x FROM ed JOIN er ON ed.depot_id = er.depot_id),
{Q.histogram_sql('p', 'x', 40, 'pairs')}"""
