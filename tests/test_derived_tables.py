"""Tables derived from the assignment and from the segments, recomputed with pandas from what they summarise."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetlens.operators import segmentation as SG
from fleetlens.plans import matching as PM
from fleetlens.plans import profiling as P
from fleetlens.plans import reports as R
from fleetlens.plans import scoring as S
from fleetlens.plans import segmentation as SQ
from fleetlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def assigned(spark, sf01):
    return PM.assignment_detail(spark, sf01).toPandas()


@pytest.fixture(scope="module")
def drivers(spark, sf01):
    """Scored drivers with their segment."""
    labels = SQ.driver_segments(spark, sf01).toPandas()
    return S.scored_drivers(spark, sf01).toPandas().merge(labels, on="driver_id")


@pytest.fixture(scope="module")
def routes(spark, sf01):
    labels = SQ.route_segments(spark, sf01).toPandas()
    return S.scored_routes(spark, sf01).toPandas().merge(labels, on="route_id")


def test_fit_of_the_assignment(spark, sf01, assigned):
    gap = assigned.score_difference
    expected = {"over_qualified": (gap > 10).sum(), "well_matched": gap.between(-10, 10).sum(), "under_qualified": (gap < -10).sum()}
    rows = PM.fit_analysis(spark, sf01).collect()
    assert {r.fit: r.assignments for r in rows} == expected and len(assigned) > 0
    assert {r.fit: r.percent for r in rows} == pytest.approx({k: 100 * n / len(assigned) for k, n in expected.items()})


def test_assignments_by_tier(spark, sf01, assigned):
    expected = assigned.groupby("route_difficulty").driver_score.agg(["size", "mean"])
    rows = {r.route_difficulty: (r.assignments, r.mean_driver_score) for r in PM.assignments_by_tier(spark, sf01).collect()}
    assert rows.keys() == set(expected.index)
    assert all(rows[t] == pytest.approx((e["size"], e["mean"])) for t, e in expected.iterrows())


def test_top_matches_and_locations(spark, sf01, assigned):
    best = assigned.sort_values(["match_score", "route_id"], ascending=[False, True]).head(10)
    assert [(r.rank, r.route_id, r.driver_id) for r in PM.top_matches(spark, sf01).orderBy("rank").collect()] == [
        (i, r.route_id, r.driver_id) for i, r in enumerate(best.itertuples(), 1)]
    places = S.scored_routes(spark, sf01).toPandas().set_index("route_id")
    rows = PM.assignment_locations(spark, sf01).collect()
    assert {r.route_id: r.driver_id for r in rows} == dict(zip(assigned.route_id, assigned.driver_id))
    assert all((r.lat, r.lon) == (places.lat[r.route_id], places.lon[r.route_id]) for r in rows)


def check_profiles(rows, table, columns, size):
    for r in rows:
        own = table[table.cluster == r.cluster]
        assert r[size] == len(own)
        assert [r[c] for c in columns] == pytest.approx([own[c].mean() for c in columns], abs=0.0051)
    assert [r.cluster for r in rows] == sorted(set(table.cluster))


def test_segment_profiles(spark, sf01, drivers, routes):
    check_profiles(SQ.cluster_profiles(spark, sf01).collect(), drivers, SQ.PROFILE_COLUMNS, "drivers")
    check_profiles(SQ.route_cluster_profiles(spark, sf01).collect(), routes, SQ.ROUTE_PROFILE_COLUMNS, "routes")
    assert (np.diff(routes.groupby("cluster").route_score_final.mean()) >= 0).all()


def test_names_of_segments_by_profile(spark, sf01, drivers):
    rows = R.driver_cluster_naming_by_profile(spark, sf01).collect()
    for r in rows:
        gaps = drivers[drivers.cluster == r.cluster][["safety_score", "efficiency_score", "driven_km"]].mean() - drivers[
            ["safety_score", "efficiency_score", "driven_km"]].mean()
        assert [r.safety_gap, r.efficiency_gap, r.km_gap] == pytest.approx(gaps.tolist(), abs=1e-6)
        assert r.style == {(True, True): "conservative", (False, False): "risky"}.get((gaps.iloc[0] >= 0, gaps.iloc[1] >= 0), "balanced")
        assert r.experience == ("experienced" if gaps.iloc[2] >= 0 else "less experienced")
    assert sum(r.drivers for r in rows) == len(drivers)


def test_assignments_between_segments(spark, sf01, assigned, drivers, routes):
    table = assigned.merge(drivers[["driver_id", "cluster"]], on="driver_id").merge(routes[["route_id", "cluster"]], on="route_id")
    expected = table.groupby(["cluster_x", "cluster_y", "route_difficulty"]).match_score.agg(["size", "mean"])
    rows = {(r.driver_cluster, r.route_cluster, r.route_difficulty): (r.assignments, r.mean_match_score)
            for r in SQ.segment_assignment_mix(spark, sf01).collect()}
    assert rows.keys() == set(expected.index)
    assert all(rows[k] == pytest.approx((e["size"], e["mean"])) for k, e in expected.iterrows())


def test_choice_of_k(spark, sf01, drivers):
    z = drivers[SG.DRIVER_FEATURES].to_numpy(dtype=float)
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    chosen = SQ.select_k(spark, sf01).first()
    assert chosen.k == drivers.cluster.nunique()
    estimates = {r.k: r.silhouette for r in SQ.silhouette_approx(spark, sf01).collect()}
    assert sorted(estimates) == list(range(2, 11)) and max(estimates.values()) <= chosen.silhouette + 0.01
    assert estimates[chosen.k] == pytest.approx(chosen.silhouette, rel=0.05)
    inertia = {r.k: r.inertia for r in SQ.elbow_curve(spark, sf01).collect()}
    own = sum(((z[drivers.cluster == c] - z[drivers.cluster == c].mean(axis=0)) ** 2).sum() for c in set(drivers.cluster))
    assert inertia[chosen.k] == pytest.approx(own) and (np.diff([inertia[k] for k in range(2, 11)]) < 0.01 * own).all()


def test_dataset_catalog(spark, sf01):
    rows = P.dataset_catalog(spark, sf01).toPandas()
    assert len(rows) == len(SCHEMAS["drivers"]) + len(SCHEMAS["routes"])
    counts = {name: pd.read_parquet(f"{sf01}/{name}.parquet")[key].nunique() for name, key in (("drivers", "driver_id"), ("routes", "route_id"))}
    assert dict(zip(rows.table_name, rows.row_count)) == counts
    ranges = rows.set_index("column_name")
    assert (ranges.range_min["energy_efficiency"], ranges.range_max["energy_efficiency"]) == (30, 100)
    assert ranges.data_type["driven_km"] == "double" and (rows.description != "").all()
