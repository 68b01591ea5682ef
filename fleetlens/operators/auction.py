"""One-to-one assignment of drivers to routes by a sale at a single price level for each group.

Where drivers stand above the routes, every route wants them in the same order:
``value = -s - b/1000`` (low-mileage rule: ``+ b/1000``) decides, and the rest of the
weight belongs to the route. So the best drivers are sold, one for each route, and
each costs what it is worth above the first driver that nobody gets. Sorting and
counting across the cluster give the prices; no task holds a group, and no pair is formed.

The prices also prove the result: no assignment can exceed the sum of all prices
and of each route's best weight less price. Where that bound is met, the total is
the greatest possible. It is missed in groups where drivers score below routes or
dangerous routes pay for safety, so callers solve those in another way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.frames import place_within
from fleetlens.operators.matching import (
    best_driver_per_route, blocked_assignment, driver_side, prune_candidates, route_side, solve_groups, weight_expr)
from fleetlens.session import checkpoint_dir

#: Share of the bound by which rounding may separate it from an optimal total.
ROUNDING = 1e-9


def sale(d: DataFrame, r: DataFrame, by: str, prefer_low_km: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(pairs, report)`` for the groups that have a driver for every route.

    ``pairs``: ``by, route_id, driver_id, match_score``. ``report``, a row for each
    group: ``routes, total_weight, upper_bound, gap, status``, where status is ``Optimal``
    if the bound is met and ``Feasible`` if a better assignment may exist.
    """
    checkpoint_dir(d.sparkSession)
    km = -F.col("b") if prefer_low_km else F.col("b")
    counts = (r.groupBy(by).agg(F.count("*").alias("routes"))
              .join(d.groupBy(by).agg(F.count("*").alias("drivers")), by).where("routes <= drivers"))
    value = -F.col("s") - km / F.lit(1000.0)
    offered = place_within(d.withColumn("value", value), [by], [F.desc("value"), "driver_id"]).join(counts, by)
    level = offered.where("place = least(routes + 1, drivers)").select(by, F.col("value").alias("level"))
    priced = offered.join(level, by).withColumn("price", F.greatest(F.lit(0.0), F.col("value") - F.col("level"))).checkpoint()

    # The highest route gets the highest of the drivers sold, so drivers stand above their routes if they can.
    sold = priced.where("place <= routes").select(by, F.lit("driver").alias("side"), F.col("s").alias("score"),
                                                  F.col("driver_id").alias("id"), "s", "b", "safety")
    asked = r.join(counts, by, "left_semi").select(by, F.lit("route").alias("side"), F.col("t").alias("score"),
                                                   F.col("route_id").alias("id"), "t", "danger")
    both = place_within(sold.unionByName(asked, allowMissingColumns=True), [by, "side"], [F.desc("score"), "id"])
    drivers = both.where("side = 'driver'").select(by, "place", F.col("id").alias("driver_id"), "s", "b", "safety")
    routes = both.where("side = 'route'").select(by, "place", F.col("id").alias("route_id"), "t", "danger")
    pairs = drivers.join(routes, [by, "place"]).select(
        by, "route_id", "driver_id", weight_expr(prefer_low_km=prefer_low_km).alias("match_score")).checkpoint()

    best = best_driver_per_route(priced.select(by, "driver_id", "s", "b", "safety", "price"), r.join(counts, by, "left_semi"),
                                 [by], price="price", prefer_low_km=prefer_low_km)
    report = (pairs.groupBy(by).agg(F.count("*").alias("routes"), F.sum("match_score").alias("total_weight"))
              .join(best.groupBy(by).agg(F.sum("priced_score").alias("_best")), by)
              .join(priced.groupBy(by).agg(F.sum("price").alias("_prices")), by)
              .withColumn("upper_bound", F.col("_best") + F.col("_prices"))
              .withColumn("gap", F.col("upper_bound") - F.col("total_weight")))
    met = F.col("gap") <= F.lit(ROUNDING) * F.greatest(F.lit(1.0), F.abs("upper_bound"))
    status = F.when(met, F.lit("Optimal")).otherwise(F.lit("Feasible"))
    return pairs, report.select(by, "routes", "total_weight", "upper_bound", "gap", status.alias("status")).checkpoint()


def optimal_assignment(drivers: DataFrame, routes: DataFrame, by: str = "depot_id",
                       prefer_low_km: bool = False) -> DataFrame:
    """Exact maximum-weight assignment within each ``by`` group.

    Every route of a feasible group gets one distinct driver of that group; a
    group with more routes than drivers is infeasible and yields no pairs. Groups
    for which the sale's total is not proven are solved one by one.
    Output: ``by, route_id, driver_id, match_score``, one row per assigned route.
    """
    d, r = driver_side(drivers), route_side(routes)
    pairs, report = sale(d, r, by, prefer_low_km)
    unproven = report.where("status <> 'Optimal'").select(by)
    if unproven.isEmpty():
        return pairs
    d, r = d.join(unproven, by, "left_semi"), r.join(unproven, by, "left_semi")
    solved = solve_groups(prune_candidates(d, r, [by], prefer_low_km), r, [by], prefer_low_km)
    return pairs.join(unproven, by, "left_anti").unionByName(solved)


def pool_assignment(drivers: DataFrame, routes: DataFrame, max_gap: float = 0.01, prefer_low_km: bool = False):
    """``(pairs, report)`` for all drivers and routes as one pool, within ``max_gap`` (a share) of the greatest total.

    A sale comes first at any size; ``blocked_assignment`` takes over where it is not proven to be the best.
    """
    pool = lambda side: side.drop("depot_id").withColumn("pool", F.lit(0))
    pairs, report = sale(pool(driver_side(drivers)), pool(route_side(routes)), "pool", prefer_low_km)
    if report.where("status = 'Optimal'").isEmpty():
        return blocked_assignment(drivers, routes, max_gap=max_gap, prefer_low_km=prefer_low_km)
    return pairs.drop("pool"), report.drop("pool")
