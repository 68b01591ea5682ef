"""Driver-route compatibility and one-to-one assignment.

* ``compatibility_pairs``: weight of every same-group (driver, route) pair.
* ``best_driver_per_route``: each route's best (or worst) driver without
  forming pairs, through a grid of the 10,001 possible 2-decimal scores.
* ``solve_groups``: exact maximum-weight assignment per group (depot): one
  shortest-augmenting-path solve per group, after lossless pruning in Spark.
* ``blocked_assignment``: near-optimal assignment of one large pool by solving
  hash-dealt blocks exactly and re-dealing them; never gets worse per round.

Notation: ``s`` adjusted driver score, ``b`` mileage balance, ``safety`` driver
safety, ``t`` route final score, ``danger`` route danger; all rounded scores in
[0, 100] at 2 decimals, which the grid relies on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.frames import attach_one_row, pairs_sharing
from fleetlens.operators.assignment_kernel import (
    Infeasible, match_weights, max_weight_assignment, top_candidates)

DANGER_THRESHOLD = 70.0
SCORE_LEVELS = 10001  # 0.00 .. 100.00 in steps of 0.01


def eligible_drivers(scored_drivers: DataFrame) -> DataFrame:
    """Drivers that can be matched: every input of the weight is known."""
    return scored_drivers.where(
        F.col("driver_score_adjusted").isNotNull() & F.col("km_balance").isNotNull()
        & F.col("safety_score").isNotNull() & F.col("depot_id").isNotNull())


def eligible_routes(scored_routes: DataFrame) -> DataFrame:
    """Routes that can be matched: final score, danger and depot are known."""
    return scored_routes.where(
        F.col("route_score_final").isNotNull() & F.col("peligrosity_score").isNotNull()
        & F.col("depot_id").isNotNull())


def driver_side(drivers: DataFrame) -> DataFrame:
    return drivers.select("driver_id", "depot_id", F.col("driver_score_adjusted").alias("s"),
                          F.col("km_balance").alias("b"), F.col("safety_score").alias("safety"))


def route_side(routes: DataFrame) -> DataFrame:
    return routes.select("route_id", "depot_id", F.col("route_score_final").alias("t"),
                         F.col("peligrosity_score").alias("danger"))


def weight_expr(s="s", t="t", b="b", safety="safety", danger="danger",
                prefer_low_km: bool = False, threshold: float = DANGER_THRESHOLD) -> Column:
    """``100 - |s-t| + (10 if s >= t else -20) - b/1000 + (0.2*safety if danger > 70)``.

    Not clipped or rounded. The mileage term follows the published formula
    (``b = mean - km`` so it favours high mileage); ``prefer_low_km`` flips it.
    """
    s, t, b, safety, danger = (F.col(x) for x in (s, t, b, safety, danger))
    km_term = -b / F.lit(1000.0) if prefer_low_km else b / F.lit(1000.0)
    w = F.lit(100.0) - F.abs(s - t)
    w = w + F.when(s >= t, F.lit(10.0)).otherwise(F.lit(-20.0))
    w = w - km_term
    return w + F.when(danger > F.lit(threshold), F.lit(0.2) * safety).otherwise(F.lit(0.0))


def compatibility_pairs(drivers: DataFrame, routes: DataFrame, by: str = "depot_id",
                        prefer_low_km: bool = False) -> DataFrame:
    """``(by, driver_id, route_id, match_score)`` for every pair sharing ``by``.

    Drivers are dealt to tasks by the number of pairs they make. The output is the pair
    set itself, so it grows with drivers times routes per group; statistics over
    pairs that do not need them listed use ``best_driver_per_route`` instead.
    """
    d, r = driver_side(drivers), route_side(routes)
    pairs = pairs_sharing(d, r, by, "driver_id")
    return pairs.select(by, "driver_id", "route_id",
                        weight_expr(prefer_low_km=prefer_low_km).alias("match_score"))


def pair_weights(drivers: DataFrame, routes: DataFrame, by: str = "depot_id") -> DataFrame:
    """``match_score, pairs``: the weights of all pairs sharing ``by``, without a row for each pair.

    Routes of one group with equal scores weigh the same for a driver, if both or
    neither are dangerous. There are at most two such kinds for each of the
    ``SCORE_LEVELS``, so the work for a driver stays level as routes are added.
    """
    hot = F.col("danger") > F.lit(DANGER_THRESHOLD)
    kinds = route_side(routes).groupBy(by, "t", hot.alias("_hot")).agg(F.count("*").alias("pairs")).withColumn(
        "danger", F.when(F.col("_hot"), F.lit(100.0)).otherwise(F.lit(0.0)))
    return driver_side(drivers).join(kinds, by).select(weight_expr().alias("match_score"), "pairs")


# ------------------------------------------------------------------ score grid

def _level(x: Column) -> Column:
    return F.rint(x * F.lit(100.0)).cast("int")


def best_driver_per_route(drivers: DataFrame, routes: DataFrame, by: list[str] | None = None,
                          price: str | None = None, worst: bool = False,
                          prefer_low_km: bool = False) -> DataFrame:
    """For each route, the weight of its best (``worst=True``: worst) driver of the same group.

    Drivers at one score level differ only through ``g = -b/1000 (+0.2*safety on
    dangerous routes) - price``, so each group keeps two champions per level, and
    a running max over the ordered levels gives the best driver above and below
    each route's score. Work is linear in drivers plus routes plus groups times
    10,001 levels; no (driver, route) pair is formed. ``price`` (per driver,
    optional) is subtracted, for dual bounds. Returns the route columns plus
    ``driver_id``, ``match_score`` and ``priced_score`` (score minus price).
    """
    by = list(by or [])
    d, r = drivers, routes
    pr = F.col(price) if price else F.lit(0.0)
    km = -F.col("b") if prefer_low_km else F.col("b")
    d = d.withColumns({"_lvl": _level(F.col("s")),
                       "_g0": -km / F.lit(1000.0) - pr,
                       "_g1": F.lit(0.2) * F.col("safety") - km / F.lit(1000.0) - pr,
                       "_price": pr})
    pick = F.min if worst else F.max

    def cand(g):
        return F.struct(F.col(g).alias("g"), F.col("driver_id").alias("id"),
                        "s", "b", "safety", "_price")

    def key(c, sign):
        # Above a route: best g - level over levels >= t; below: best g + level under t.
        return F.when(F.col(c).isNotNull(), F.struct(
            (F.col(f"{c}.g") + F.lit(float(sign)) * F.col(f"{c}.s")).alias("k"),
            F.col(c).alias("c")))

    per_level = d.groupBy(*by, "_lvl").agg(pick(cand("_g0")).alias("c0"),
                                           pick(cand("_g1")).alias("c1"))
    # A full grid of levels per group, so every route score finds its level row.
    levels = F.explode(F.sequence(F.lit(0), F.lit(SCORE_LEVELS - 1))).alias("_lvl")
    groups = d.select(*by).distinct() if by else d.sparkSession.range(1).select()
    grid = groups.select(*by, levels).join(per_level, [*by, "_lvl"], "left")
    down = Window.partitionBy(*by).orderBy(F.desc("_lvl")).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy(*by).orderBy("_lvl").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.select(*by, "_lvl",
                       pick(key("c0", -1)).over(down).alias("a0"),
                       pick(key("c1", -1)).over(down).alias("a1"),
                       pick(key("c0", 1)).over(up).alias("l0"),
                       pick(key("c1", 1)).over(up).alias("l1"))
    rr = r.withColumn("_lvl", _level(F.col("t")))
    j = rr.join(grid, [*by, "_lvl"], "left")
    hot = F.col("danger") > F.lit(DANGER_THRESHOLD)
    above = F.when(hot, F.col("a1.c")).otherwise(F.col("a0.c"))
    below = F.when(hot, F.col("l1.c")).otherwise(F.col("l0.c"))
    j = j.withColumns({"_above": above, "_below": below})

    def exact(c):
        return weight_expr(s=f"{c}.s", b=f"{c}.b", safety=f"{c}.safety",
                           prefer_low_km=prefer_low_km)
    j = j.withColumns({"_wa": exact("_above"), "_wb": exact("_below")})
    j = j.withColumns({"_pa": F.col("_wa") - F.col("_above._price"),
                       "_pb": F.col("_wb") - F.col("_below._price")})
    choose_above = (F.col("_below").isNull()
                    | ((F.col("_pa") <= F.col("_pb")) if worst else (F.col("_pa") >= F.col("_pb"))))
    choose_above = F.col("_above").isNotNull() & choose_above
    out = j.withColumns({
        "driver_id": F.when(choose_above, F.col("_above.id")).otherwise(F.col("_below.id")),
        "match_score": F.when(choose_above, F.col("_wa")).otherwise(F.col("_wb")),
        "priced_score": F.when(choose_above, F.col("_pa")).otherwise(F.col("_pb"))})
    return out.drop("_lvl", "a0", "a1", "l0", "l1", "_above", "_below", "_wa", "_wb", "_pa", "_pb")


# ------------------------------------------------------------------ exact assignment

PAIR_SCHEMA = T.StructType([T.StructField("route_id", T.StringType()),
                            T.StructField("driver_id", T.StringType()),
                            T.StructField("match_score", T.DoubleType()),
                            T.StructField("price", T.DoubleType())])


def prune_candidates(d: DataFrame, r: DataFrame, by: list[str], prefer_low_km: bool = False) -> DataFrame:
    """Drop drivers that no optimal assignment needs, before they are shuffled to a solve.

    At one score level a group's routes rank drivers by ``-b`` (ordinary routes)
    or ``0.2*safety - b/1000`` (dangerous routes), with ``b`` negated if low
    mileage is preferred. With ``m`` routes in the group,
    keeping the ``m`` best of each order at each level is lossless: a route held
    by a dropped driver can swap to one of ``m`` kept drivers of the same level
    that are at least as good, and at most ``m - 1`` of them are taken. The
    window limit is a literal (the largest group's route count), which Spark
    applies map-side before the shuffle as well.
    """
    counts = r.groupBy(*by).agg(F.count("*").alias("_m"))
    top = counts.agg(F.max("_m")).first()[0]
    if top is None:
        return d.limit(0)
    km = -F.col("b") if prefer_low_km else F.col("b")
    lvl = d.withColumns({"_lvl": _level(F.col("s")), "_g0": km,
                         "_g1": F.lit(0.2) * F.col("safety") - km / F.lit(1000.0)})
    w0 = Window.partitionBy(*by, "_lvl").orderBy(F.asc("_g0"), "driver_id")
    w1 = Window.partitionBy(*by, "_lvl").orderBy(F.desc("_g1"), "driver_id")
    r0 = lvl.withColumn("_rn", F.row_number().over(w0)).where(F.col("_rn") <= F.lit(int(top)))
    r1 = lvl.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= F.lit(int(top)))
    kept = r0.unionByName(r1).drop("_rn", "_lvl", "_g0", "_g1").dropDuplicates(["driver_id", *by])
    return kept.join(counts, by).drop("_m")


def _solve(drivers_pdf: pd.DataFrame, routes_pdf: pd.DataFrame,
           prefer_low_km: bool, partial: bool = False) -> pd.DataFrame:
    """Exact assignment of one group.

    A group with more routes than drivers is infeasible and gives no pairs, or
    with ``partial`` gives every driver its best route in a maximum-weight
    matching that uses all drivers.
    """
    empty = pd.DataFrame({"route_id": pd.Series([], dtype=object),
                          "driver_id": pd.Series([], dtype=object),
                          "match_score": pd.Series([], dtype="float64"),
                          "price": pd.Series([], dtype="float64")})
    m, n = len(routes_pdf), len(drivers_pdf)
    if m == 0 or n == 0 or (m > n and not partial):
        return empty
    dp = drivers_pdf.sort_values("driver_id", kind="stable").reset_index(drop=True)
    rp = routes_pdf.sort_values("route_id", kind="stable").reset_index(drop=True)
    w = match_weights(dp["s"], dp["b"], dp["safety"], rp["t"], rp["danger"], prefer_low_km)
    if np.isnan(w).any():
        raise ValueError("null weight input reached the assignment solve")
    if m > n:
        route_of, _ = max_weight_assignment(w.T)
        return pd.DataFrame({"route_id": rp["route_id"].to_numpy()[route_of],
                             "driver_id": dp["driver_id"].to_numpy(),
                             "match_score": w[route_of, np.arange(n)],
                             "price": np.zeros(n)})
    cols = top_candidates(w, m)
    try:
        rows, prices = max_weight_assignment(w[:, cols])
    except Infeasible:
        return empty
    chosen = cols[rows]
    price = np.zeros(n)
    price[cols] = prices
    return pd.DataFrame({"route_id": rp["route_id"].to_numpy(),
                         "driver_id": dp["driver_id"].to_numpy()[chosen],
                         "match_score": w[np.arange(m), chosen],
                         "price": price[chosen]})


def solve_groups(d: DataFrame, r: DataFrame, by: list[str], prefer_low_km: bool = False,
                 with_prices: bool = False, partial: bool = False) -> DataFrame:
    """Exact assignment inside each ``by`` group, through ``cogroup().applyInPandas``.

    Only ``n + m`` narrow rows per group are shuffled; the weight matrix is built
    inside the task. Output: ``by``, ``route_id``, ``driver_id``, ``match_score``.
    """
    schema = T.StructType([*[d.schema[c] for c in by], *PAIR_SCHEMA.fields])
    dcols, rcols = [*by, "driver_id", "s", "b", "safety"], [*by, "route_id", "t", "danger"]

    def run(key, dpdf, rpdf):
        out = _solve(dpdf, rpdf, prefer_low_km, partial)
        for name, value in zip(by, key):
            out.insert(len(out.columns) - 4, name, value)
        return out[[*by, "route_id", "driver_id", "match_score", "price"]]

    solved = (d.select(*dcols).groupBy(*by)
              .cogroup(r.select(*rcols).groupBy(*by))
              .applyInPandas(run, schema))
    return solved if with_prices else solved.drop("price")


def assignment_status(drivers: DataFrame, routes: DataFrame, assignment: DataFrame,
                      by: str = "depot_id") -> DataFrame:
    """Per group: eligible counts, Optimal or Infeasible, assigned count and total weight."""
    dc = drivers.groupBy(by).agg(F.count("*").alias("drivers"))
    rc = routes.groupBy(by).agg(F.count("*").alias("routes"))
    tot = assignment.groupBy(by).agg(F.sum("match_score").alias("_total"))
    s = (dc.join(rc, by, "full").join(tot, by, "left")
         .fillna(0, ["drivers", "routes"]))
    feasible = F.col("routes") <= F.col("drivers")
    return s.select(
        by, F.col("drivers").cast("long"), F.col("routes").cast("long"),
        F.when(feasible, F.lit("Optimal")).otherwise(F.lit("Infeasible")).alias("status"),
        F.when(feasible, F.col("routes")).otherwise(F.lit(0)).cast("long").alias("assigned"),
        (F.col("drivers") - F.when(feasible, F.col("routes")).otherwise(F.lit(0)))
        .cast("long").alias("unassigned_drivers"),
        F.when(~feasible, F.lit(None).cast("double"))
        .when(F.col("routes") == 0, F.lit(0.0))
        .otherwise(F.col("_total")).alias("total_weight"))


def assignment_upper_bound(drivers: DataFrame, routes: DataFrame, by: str = "depot_id") -> DataFrame:
    """Per group with a driver and a route: the sum over routes of their best weight."""
    best = best_driver_per_route(driver_side(drivers), route_side(routes), [by])
    return (best.where(F.col("driver_id").isNotNull()).groupBy(by)
            .agg(F.count("*").alias("routes"), F.sum("match_score").alias("upper_bound")))


# ------------------------------------------------------------------ blocked pool

def blocked_assignment(drivers: DataFrame, routes: DataFrame, block_routes: int = 1000, max_gap: float = 0.01,
                       rounds: int = 50, seed: int = 17, prefer_low_km: bool = False):
    """Near-optimal assignment of one pool (all groups together).

    Routes and drivers are dealt into blocks of about ``block_routes`` routes by
    a seeded hash and each block is solved exactly. Each later round re-deals
    matched pairs as units, so every block starts from a feasible part of the
    current solution and its exact solve can only keep or raise the total. Rounds
    go on until the total is proven to lie within ``max_gap`` (a share) of the
    optimum; without that proof after ``rounds`` rounds it is an error, and larger
    blocks help. A pool that fits one block is solved exactly. Rounds are
    checkpointed, so a lost executor recomputes one round at most.

    Returns ``(pairs, report)``: ``route_id, driver_id, match_score`` and one
    row with ``routes, total_weight, upper_bound, gap, status``; the bound is
    the priced-relaxation bound of the final prices, and status is ``Optimal``
    when it is met.
    """
    d = driver_side(drivers).drop("depot_id")
    r = route_side(routes).drop("depot_id")
    d = prune_candidates(d.withColumn("_pool", F.lit(0)), r.withColumn("_pool", F.lit(0)),
                         ["_pool"], prefer_low_km).drop("_pool")
    m = r.count()
    n = d.count()
    spark = drivers.sparkSession
    if m == 0 or m > n:
        empty = spark.createDataFrame([], "route_id string, driver_id string, match_score double")
        status = "Optimal" if m == 0 else "Infeasible"
        report = spark.createDataFrame([(m, 0.0 if m == 0 else None, None, None, status)],
                                       "routes long, total_weight double, upper_bound double, "
                                       "gap double, status string")
        return empty, report
    blocks = max(1, -(-m // block_routes))
    current = None
    for k in range(rounds):
        salt = F.lit(seed * 1009 + k)
        if current is None:
            db = d.withColumn("_blk", F.pmod(F.xxhash64("driver_id", salt), F.lit(blocks)))
            rb = r.withColumn("_blk", F.pmod(F.xxhash64("route_id", salt), F.lit(blocks)))
        else:
            # A matched pair moves as one unit (keyed by its route); free drivers alone.
            unit = current.select("route_id", "driver_id")
            rb = r.join(unit, "route_id", "left").withColumn(
                "_blk", F.pmod(F.xxhash64(F.coalesce("driver_id", "route_id"), salt), F.lit(blocks)))
            owner = unit.select("driver_id", F.lit(True).alias("_held"))
            db = d.join(owner, "driver_id", "left").withColumn(
                "_blk", F.pmod(F.xxhash64("driver_id", salt), F.lit(blocks))).drop("_held")
            rb = rb.drop("driver_id")
        solved = solve_groups(db, rb, ["_blk"], prefer_low_km, with_prices=True, partial=True)
        current = _repair(solved.drop("_blk").checkpoint(eager=True), d, r, prefer_low_km)
        report = _proof(current, d, r, prefer_low_km).checkpoint(eager=True)
        proof = report.first()
        if proof.gap <= max_gap * abs(proof.upper_bound) or proof.status == "Optimal":
            return current.select("route_id", "driver_id", "match_score"), report
    raise RuntimeError(f"after {rounds} rounds the assignment may still lie {proof.gap} below the optimum; "
                       "raise block_routes")


def _proof(current: DataFrame, d: DataFrame, r: DataFrame, prefer_low_km: bool) -> DataFrame:
    """One row: the total of an assignment, an upper bound of any total, and the gap between them."""
    priced = d.join(current.select("driver_id", "price"), "driver_id", "left").fillna(0.0, ["price"])
    best = best_driver_per_route(priced.withColumn("_pool", F.lit(0)), r.withColumn("_pool", F.lit(0)), ["_pool"],
                                 price="price", prefer_low_km=prefer_low_km)
    bound = attach_one_row(best.agg(F.sum("priced_score").alias("_a")),
                           priced.agg(F.sum("price").alias("_p")))
    totals = current.agg(F.count("*").alias("routes"), F.sum("match_score").alias("total_weight"))
    within = F.col("gap") <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("upper_bound"))
    return (attach_one_row(totals, bound)
            .select("routes", "total_weight", (F.col("_a") + F.col("_p")).alias("upper_bound"))
            .withColumn("gap", F.col("upper_bound") - F.col("total_weight"))
            .withColumn("status", F.when(within, F.lit("Optimal")).otherwise(F.lit("Feasible"))))


def _repair(current: DataFrame, d: DataFrame, r: DataFrame, prefer_low_km: bool) -> DataFrame:
    """Give any route still without a driver one of the free drivers, exactly among them."""
    missing = r.join(current.select("route_id"), "route_id", "left_anti")
    if missing.limit(1).count() == 0:
        return current
    free = d.join(current.select("driver_id"), "driver_id", "left_anti")
    extra = solve_groups(free.withColumn("_pool", F.lit(0)), missing.withColumn("_pool", F.lit(0)),
                         ["_pool"], prefer_low_km, with_prices=True).drop("_pool")
    return current.unionByName(extra)
