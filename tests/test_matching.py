"""Compatibility weights, exact assignment and blocked assignment."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import auction as AU
from fleetlens.operators import matching as M
from fleetlens.operators.assignment_kernel import match_weights, max_weight_assignment
from fleetlens.plans import matching as PM
from fleetlens.plans.outputs import table_dir
from tests.oracle import assert_same, duck

DRIVER_COLS = ("driver_id string, depot_id long, driver_score_adjusted double, km_balance double, "
               "safety_score double, efficiency_score double")
ROUTE_COLS = ("route_id string, depot_id long, route_score_final double, peligrosity_score double, "
              "difficulty_tier string, total_distance_km double, lat double, lon double")


def _drivers(spark, rows):
    return spark.createDataFrame([(i, dep, s, b, saf, 50.0) for i, dep, s, b, saf in rows], DRIVER_COLS)


def _routes(spark, rows):
    return spark.createDataFrame([(i, dep, t, dg, "Medium", 100.0, 0.0, 0.0) for i, dep, t, dg in rows],
                                 ROUTE_COLS)


HAND_DRIVERS = [("A", 1, 80.0, -25000.0, 90.0), ("B", 1, 60.0, 0.0, 70.0), ("C", 1, 50.0, 1000.0, 50.0)]
HAND_ROUTES = [("X", 1, 58.0, 70.0), ("Y", 1, 75.0, 80.0)]


def test_hand_worked_weights(spark):
    pairs = M.compatibility_pairs(_drivers(spark, HAND_DRIVERS), _routes(spark, HAND_ROUTES))
    got = {(r.route_id, r.driver_id): r.match_score for r in pairs.collect()}
    assert got == {("X", "A"): 113.0, ("X", "B"): 108.0, ("X", "C"): 71.0,
                   ("Y", "A"): 148.0, ("Y", "B"): 79.0, ("Y", "C"): 64.0}


def test_published_example_weight(spark):
    d = _drivers(spark, [("D", 1, 55.05, -2145.69, 60.0)])
    r = _routes(spark, [("R", 1, 41.82, 29.83)])
    w = M.compatibility_pairs(d, r).first().match_score
    assert w == pytest.approx(98.91569, abs=1e-9)


def test_both_routes_prefer_the_same_driver(spark):
    a = AU.optimal_assignment(_drivers(spark, HAND_DRIVERS), _routes(spark, HAND_ROUTES)).collect()
    assert {(r.route_id, r.driver_id) for r in a} == {("X", "B"), ("Y", "A")}
    assert sum(r.match_score for r in a) == pytest.approx(256.0)


def test_infeasible_depot_is_reported_and_others_unaffected(spark):
    d = _drivers(spark, HAND_DRIVERS + [("Z", 2, 70.0, 0.0, 50.0)])
    r = _routes(spark, HAND_ROUTES + [("P", 2, 50.0, 10.0), ("Q", 2, 55.0, 10.0)])
    a = AU.optimal_assignment(d, r)
    status = {x.depot_id: x for x in M.assignment_status(d, r, a).collect()}
    assert status[2].status == "Infeasible" and status[2].total_weight is None
    assert status[2].assigned == 0 and status[2].unassigned_drivers == 1
    assert status[1].status == "Optimal" and status[1].total_weight == pytest.approx(256.0)
    assert {x.route_id for x in a.collect()} == {"X", "Y"}


def test_a_depot_sold_at_one_price_is_never_solved_in_one_task(spark, monkeypatch):
    """Drivers above all routes: a proven optimum with ties, as many drivers as routes, and a depot with a single pair."""
    monkeypatch.setattr(AU, "solve_groups", None)
    rng = np.random.default_rng(11)
    drivers, routes = [], []
    for depot, n, m in ((1, 400, 90), (2, 30, 30), (3, 1, 1), (4, 2, 3)):
        drivers += [(f"D{depot}-{i:03d}", depot, float(rng.integers(600, 700)) / 10, float(rng.integers(-9, 9)) * 500.0, 50.0) for i in range(n)]
        routes += [(f"R{depot}-{i:03d}", depot, float(rng.integers(200, 500)) / 10, 60.0) for i in range(m)]
    for low in (False, True):
        got = AU.optimal_assignment(_drivers(spark, drivers), _routes(spark, routes), prefer_low_km=low).toPandas()
        assert got.driver_id.is_unique and got.route_id.is_unique and set(got.depot_id) == {1, 2, 3}
        for depot in (1, 2, 3):
            _, _, s, b, safety = zip(*[x for x in drivers if x[1] == depot])
            _, _, t, danger = zip(*[x for x in routes if x[1] == depot])
            w = match_weights(s, b, safety, t, danger, low)
            rows, _ = max_weight_assignment(w)
            own = got[got.depot_id == depot]
            assert len(own) == len(t)
            assert own.match_score.sum() == pytest.approx(w[np.arange(len(t)), rows].sum(), abs=1e-6)


def test_every_depot_of_the_largest_fleet_is_proven(spark, data_root):
    x = PM.MatchInputs(spark, f"{data_root}/sf0.1")
    _, report = AU.sale(M.driver_side(x.drivers), M.route_side(x.routes), "depot_id")
    rows = report.collect()
    assert len(rows) == 28 and all(r.status == "Optimal" and abs(r.gap) < 1e-6 for r in rows)


def test_alike_routes_are_weighed_once(spark):
    drivers = [(f"D{i}", 1 + i % 2, 40.0 + i, 10.0 * i, 50.0) for i in range(10)]
    routes = [(f"R{i:03d}", 1 + i % 2, 45.0, 90.0 if i % 3 else 10.0) for i in range(300)]
    weights = M.pair_weights(_drivers(spark, drivers), _routes(spark, routes))
    pairs = M.compatibility_pairs(_drivers(spark, drivers), _routes(spark, routes))
    assert weights.count() == 20
    assert {r.match_score: r.pairs for r in weights.groupBy("match_score").agg(F.sum("pairs").alias("pairs")).collect()} == {
        r.match_score: r["count"] for r in pairs.groupBy("match_score").count().collect()}


def _brute(w):
    m, n = w.shape
    return max(sum(w[i, p[i]] for i in range(m)) for p in itertools.permutations(range(n), m))


score = st.integers(0, 10000).map(lambda c: c / 100.0)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(score, st.integers(-300, 300).map(float), score), min_size=1, max_size=6),
       st.lists(st.tuples(score, score), min_size=1, max_size=4))
def test_assignment_equals_brute_force(spark, drivers, routes):
    dr = [(f"D{i:02d}", 1, s, b * 10, saf) for i, (s, b, saf) in enumerate(drivers)]
    rr = [(f"R{i:02d}", 1, t, dg) for i, (t, dg) in enumerate(routes)]
    got = AU.optimal_assignment(_drivers(spark, dr), _routes(spark, rr)).collect()
    if len(rr) > len(dr):
        assert got == []
        return
    w = match_weights([x[2] for x in dr], [x[3] for x in dr], [x[4] for x in dr],
                      [x[2] for x in rr], [x[3] for x in rr])
    assert len(got) == len(rr)
    assert len({g.driver_id for g in got}) == len(rr)
    assert sum(g.match_score for g in got) == pytest.approx(_brute(w), abs=1e-7)


def test_pruning_keeps_optimum_with_many_equal_scores(spark):
    # Many drivers share a score level, so level pruning actually drops rows.
    rng = np.random.default_rng(3)
    dr = [(f"D{i:03d}", 1, float(rng.choice([50.0, 60.0, 70.0])), float(rng.integers(-5000, 5000)),
           float(rng.integers(0, 100))) for i in range(120)]
    rr = [(f"R{i:02d}", 1, float(rng.integers(3000, 8000)) / 100, float(rng.choice([10.0, 90.0])))
          for i in range(6)]
    got = AU.optimal_assignment(_drivers(spark, dr), _routes(spark, rr)).collect()
    w = match_weights([x[2] for x in dr], [x[3] for x in dr], [x[4] for x in dr],
                      [x[2] for x in rr], [x[3] for x in rr])
    rows, _ = max_weight_assignment(w)
    assert sum(g.match_score for g in got) == pytest.approx(w[np.arange(len(rr)), rows].sum(), abs=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_depot_totals_are_optimal(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = PM.optimal_assignment(spark, data_dir).toPandas()
    assert got.route_id.is_unique and got.driver_id.is_unique
    pairs = duck(data_dir).sql(PM.COMPATIBILITY_PAIRS_SQL).df()
    for depot, grp in pairs.groupby("depot_id"):
        mat = grp.pivot(index="route_id", columns="driver_id", values="match_score")
        if mat.shape[0] > mat.shape[1]:
            assert (got.depot_id == depot).sum() == 0
            continue
        rows, _ = max_weight_assignment(mat.to_numpy())
        best = mat.to_numpy()[np.arange(mat.shape[0]), rows].sum()
        mine = got[got.depot_id == depot]
        assert len(mine) == mat.shape[0]
        assert mine.match_score.sum() == pytest.approx(best, abs=1e-6)
        for r in mine.itertuples():
            assert mat.loc[r.route_id, r.driver_id] == pytest.approx(r.match_score, abs=1e-9)


@pytest.mark.parametrize("query,sql", [(PM.compatibility_pairs, PM.COMPATIBILITY_PAIRS_SQL),
                                       (PM.compatibility_range, PM.COMPATIBILITY_RANGE_SQL),
                                       (PM.assignment_upper_bound, PM.ASSIGNMENT_UPPER_BOUND_SQL),
                                       (PM.compatibility_histogram, PM.COMPATIBILITY_HISTOGRAM_SQL)],
                         ids=["pairs", "range", "upper_bound", "histogram"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_blocked_assignment_near_optimal(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    x = PM.MatchInputs(spark, data_dir)
    pairs, report = M.blocked_assignment(x.drivers, x.routes, block_routes=12, max_gap=0.01)
    got = pairs.toPandas()
    d = x.drivers.toPandas().sort_values("driver_id")
    r = x.routes.toPandas().sort_values("route_id")
    w = match_weights(d.driver_score_adjusted, d.km_balance, d.safety_score,
                      r.route_score_final, r.peligrosity_score)
    rows, _ = max_weight_assignment(w)
    best = w[np.arange(len(r)), rows].sum()
    assert len(got) == len(r) and got.driver_id.is_unique and got.route_id.is_unique
    total = got.match_score.sum()
    assert total <= best + 1e-6
    assert total >= best - 0.01 * abs(best)
    rep = report.first()
    assert rep.upper_bound >= best - 1e-6
    assert rep.total_weight == pytest.approx(total)
    assert rep.gap <= 0.01 * rep.upper_bound


def test_fleet_assignment_is_written_with_its_proof(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    total = PM.fleet_assignment(spark, data_dir).agg(F.sum("match_score")).first()[0]
    proof = spark.read.parquet(table_dir(spark, data_dir, "fleet_assignment_report")).first()
    assert proof.status == "Optimal" and proof.total_weight == pytest.approx(total)
    assert spark.read.parquet(table_dir(spark, data_dir, "fleet_assignment")).count() == proof.routes


def test_a_small_pool_is_always_solved_exactly(spark):
    """Made-up pools: one is sold at one price, the other has a dangerous route that pays for safety."""
    drivers = [("A", 1, 60.0, 0.0, 10.0), ("B", 2, 61.0, 0.0, 90.0), ("C", 1, 62.0, 0.0, 100.0)]
    for danger, best in ((10.0, {"A", "B"}), (90.0, {"A", "C"})):
        pairs, report = AU.pool_assignment(_drivers(spark, drivers), _routes(spark, [("X", 1, 40.0, danger), ("Y", 2, 41.0, 10.0)]))
        assert {r.driver_id for r in pairs.collect()} == best
        assert report.first().status == "Optimal"
    pairs, report = AU.pool_assignment(_drivers(spark, drivers[:1]), _routes(spark, [("X", 1, 40.0, 1.0), ("Y", 2, 41.0, 1.0)]))
    assert pairs.count() == 0 and report.first().status == "Infeasible"


def test_blocked_assignment_single_block_is_exact(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    x = PM.MatchInputs(spark, data_dir)
    pairs, report = M.blocked_assignment(x.drivers, x.routes, block_routes=1000)
    d = x.drivers.toPandas().sort_values("driver_id")
    r = x.routes.toPandas().sort_values("route_id")
    w = match_weights(d.driver_score_adjusted, d.km_balance, d.safety_score,
                      r.route_score_final, r.peligrosity_score)
    rows, _ = max_weight_assignment(w)
    assert pairs.agg(F.sum("match_score")).first()[0] == pytest.approx(
        w[np.arange(len(r)), rows].sum(), abs=1e-6)
    assert report.first().status == "Optimal"
