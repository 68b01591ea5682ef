"""Segmentation: standardisation, k-means fixed points, silhouette against brute force, PCA."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from fleetlens.operators import segmentation as SG
from fleetlens.plans import segmentation as SQ


def _silhouette_numpy(x, labels):
    out = []
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(5)
    centers = np.array([[0, 0, 0], [6, 6, 0], [0, 6, 6]], float)
    pts = np.concatenate([c + rng.normal(size=(40, 3)) for c in centers])
    truth = np.repeat([0, 1, 2], 40)
    df = spark.createDataFrame([(f"P{i:03d}", *map(float, p)) for i, p in enumerate(pts)],
                               "id string, z_a double, z_b double, z_c double")
    fits = SG.batched_kmeans(df, ["z_a", "z_b", "z_c"], [2, 3, 4], restarts=5)
    labels = SG.label_all(df, "id", ["z_a", "z_b", "z_c"], fits).where("labelling = 3").toPandas()
    labels = labels.sort_values("id").cluster.to_numpy()
    # Same partition as the planted one, whatever the numbering.
    assert len({(a, b) for a, b in zip(truth, labels)}) == 3
    assert fits[3][1] < fits[2][1]


def test_unfinished_centres_are_never_returned(spark):
    x = np.random.default_rng(3).normal(size=(2000, 2))
    df = spark.createDataFrame(x.tolist(), "z_a double, z_b double")
    with pytest.raises(RuntimeError, match="still move"):
        SG.batched_kmeans(df, ["z_a", "z_b"], [5], restarts=1, sample_size=20, max_iter=2)
    centers, inertia = SG.batched_kmeans(df, ["z_a", "z_b"], [5], restarts=1, sample_size=20)[5]
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    assert np.allclose(centers, [x[labels == c].mean(axis=0) for c in range(5)], atol=1e-9)
    assert inertia == pytest.approx(d.min(axis=1).sum())


def test_a_pass_sends_few_frames():
    x = np.random.default_rng(4).normal(size=(9000, 2))
    models = [x[:k] for k in (2, 3, 5)]
    frames = list(SG._step_partials(models, [np.inf, 0.1, 0.0], ["a", "b"])(iter([pd.DataFrame(x, columns=["a", "b"])])))
    # The rows near borders for all models, the sums and the counts by margin.
    assert len(frames) == 3
    rows = pd.concat(frames)
    counted = rows[rows.c > SG.MARGIN_COUNTS].groupby("m").n.sum()
    assert counted.tolist() == [9000, 9000, 9000]
    for m, centers in enumerate(models):
        d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assert rows[rows.m == m].sse.sum() == pytest.approx(d2.min(axis=1).sum())
        assert rows[(rows.m == m) & (rows.c > SG.MARGIN_COUNTS)].s0.sum() == pytest.approx(x[:, 0].sum())


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(60, 2))
    lab = (x[:, 0] > 0).astype(int) + (x[:, 1] > 1).astype(int)
    lab[0] = 3  # a singleton cluster scores 0
    pts = spark.createDataFrame([(f"P{i:02d}", float(a), float(b)) for i, (a, b) in enumerate(x)],
                                "id string, z_a double, z_b double")
    labels = spark.createDataFrame([(f"P{i:02d}", 1, int(c)) for i, c in enumerate(lab)],
                                   "id string, labelling int, cluster int")
    got = SG.silhouette(pts, "id", ["z_a", "z_b"], labels, block=16).first()
    assert got.silhouette == pytest.approx(_silhouette_numpy(x, lab), abs=1e-9)


def test_estimates_and_fits_hold_on_a_whole_fleet(spark, data_root):
    """Estimated silhouettes lie within 5 % of the exact ones, and inertia within 1 % of the best of ten restarts."""
    seg = SQ.driver_segmenter(spark, f"{data_root}/sf0.1", ks=[2, 3, 5])
    x = seg.zc.select(*seg.zcols).toPandas().to_numpy()
    estimates = seg.silhouettes({k: c for k, (c, _) in seg.fits.items()})
    for k, (centers, inertia) in seg.fits.items():
        labels = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        assert estimates[k] == pytest.approx(_silhouette_numpy(x, labels), rel=0.05)
        assert inertia <= 1.01 * min(_plain_kmeans(x, k, seed) for seed in range(10))
    assert seg.best[0] == max(estimates, key=estimates.get)


def _plain_kmeans(x, k, seed):
    c = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(200):
        labels = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        c = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(k)])
    return ((x - c[labels]) ** 2).sum()


def test_fewer_distinct_rows_than_segments(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 1.0), ("C", 2.0), ("D", 4.0)], "id string, z_a double")
    fits = SG.batched_kmeans(df, ["z_a"], [2, 3, 4], restarts=3)
    assert sorted(fits) == [2, 3] and fits[3][1] == pytest.approx(0.0)
    assert SG.batched_kmeans(df.limit(0), ["z_a"], [2]) == {}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_driver_segments_are_fixed_points(spark, data_root, folder):
    seg = SQ.driver_segmenter(spark, f"{data_root}/{folder}", restarts=5)
    k, s = seg.chosen
    z = seg.zc.toPandas().set_index("driver_id")
    lab = seg.labels().toPandas().set_index("driver_id").cluster
    x = z.loc[lab.index, seg.zcols].to_numpy()
    labels = lab.to_numpy()
    assert sorted(set(labels)) == list(range(k))
    means = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()
    assert s == pytest.approx(_silhouette_numpy(x, labels), abs=1e-9)
    safety = seg.values.toPandas().set_index("driver_id").loc[lab.index, "safety_score"]
    order = safety.groupby(labels).mean().to_numpy()
    assert (np.diff(order) >= 0).all()


def test_standardize_constant_feature_is_zero(spark):
    df = spark.createDataFrame([("A", 1.0, 5.0), ("B", 3.0, 5.0), ("C", None, 5.0)], "id string, x double, y double")
    z = {r.id: r for r in SG.standardize(df, "id", ["x", "y"]).collect()}
    assert set(z) == {"A", "B"} and z["A"].z_y == 0.0 and z["A"].z_x == -1.0 and z["B"].z_x == 1.0


def test_pca_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = SQ.pca_projection(spark, data_dir).toPandas().set_index("driver_id").sort_index()
    z = SQ.standardize(spark, data_dir).toPandas().set_index("driver_id").sort_index()
    x = np.array(z.features.tolist())
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for j in range(2):
        axis = vecs[:, order[j]]
        if axis[np.argmax(np.abs(axis))] < 0:
            axis = -axis
        assert np.allclose(got[f"pc{j + 1}"].to_numpy(), x @ axis, atol=1e-6)
        assert got[f"explained_{j + 1}"].iloc[0] == pytest.approx(vals[order[j]] / vals.sum(), abs=1e-6)


def test_names_follow_safety(spark):
    prof = spark.createDataFrame([(0, 70.0), (1, 90.0), (2, 80.0)], "cluster int, safety_score double")
    got = {r.cluster: (r.segment_name, r.safety_rank) for r in SG.name_segments(prof).collect()}
    assert got == {1: ("conservative", 1), 2: ("balanced", 2), 0: ("risky", 3)}
    contrast = SG.segment_contrast(prof, ["safety_score"]).first()
    assert contrast.gap == 20.0 and contrast.gap_percent == pytest.approx(100 * 20 / 70)


def test_tier_silhouette_matches_brute_force(spark, data_root):
    r = SQ.tier_silhouette(spark, f"{data_root}/sf0.1").first()
    routes = SQ.route_values(spark, f"{data_root}/sf0.1").select("difficulty_tier", *SG.ROUTE_FEATURES).toPandas().dropna()
    x = routes[SG.ROUTE_FEATURES].to_numpy(dtype=float)
    tiers = routes.difficulty_tier.to_numpy()
    assert r.tiers == len(set(tiers)) >= 2
    assert r.silhouette == pytest.approx(_silhouette_numpy((x - x.mean(axis=0)) / x.std(axis=0), tiers), abs=1e-9)


def test_fits_need_few_passes_over_the_table(spark, monkeypatch):
    """Steps are taken with the rows near the borders, and the result is still a fixed point of all rows."""
    x = np.random.default_rng(4).normal(size=(6000, 2))
    df = spark.createDataFrame(x.tolist(), "z_a double, z_b double")
    passes, steps = [], []
    body, between = SG._step_partials, SG._steps_between_passes
    monkeypatch.setattr(SG, "OPEN_ROWS", 1500)
    monkeypatch.setattr(SG, "_step_partials", lambda *a: passes.append(1) or body(*a))

    def counted(*args):
        centers, moved = between(*args)
        steps.append(moved)
        return centers, moved

    monkeypatch.setattr(SG, "_steps_between_passes", counted)
    centers, inertia = SG.finished_kmeans(df, ["z_a", "z_b"], {6: [x[:6]]})[6]
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    assert np.allclose(centers, [x[labels == c].mean(axis=0) for c in range(6)], atol=1e-9)
    assert inertia == pytest.approx(d.min(axis=1).sum())
    assert len(passes) < sum(steps) / 2


def test_passes_hardly_grow_with_the_table(spark, monkeypatch):
    """Where a pass can send few of the rows, estimated steps replace most passes, and the result is still a fixed point."""
    x = np.random.default_rng(9).normal(size=(20_000, 2))
    df = spark.createDataFrame(pd.DataFrame(x, columns=["z_a", "z_b"])).repartition(2).cache()
    passes, body = [], SG._step_partials
    monkeypatch.setattr(SG, "OPEN_ROWS", 1000)
    monkeypatch.setattr(SG, "_step_partials", lambda *a: passes.append(1) or body(*a))
    centers, inertia = SG.finished_kmeans(df, ["z_a", "z_b"], {6: [x[:6]]})[6]
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    assert np.allclose(centers, [x[labels == c].mean(axis=0) for c in range(6)], atol=1e-9)
    assert inertia == pytest.approx(d.min(axis=1).sum())
    assert len(passes) <= 12


def test_rows_sent_stand_for_all_rows():
    """Few rows far from borders are sent, each counts for several, and the sums of all rows stay exact."""
    x = np.random.default_rng(9).normal(size=(50_000, 2))
    parts = pd.concat(SG._step_partials([x[:4]], [0.01], ["a", "b"])(iter([pd.DataFrame(x, columns=["a", "b"])])))
    sent = parts[parts.c == SG.OPEN]
    assert len(sent) < 5000 and sent.n.min() == 1 and sent.n.max() > 16
    assert sent.n.sum() == pytest.approx(50_000, rel=0.1)
    assert parts[parts.c > SG.MARGIN_COUNTS].n.sum() == 50_000


def test_exact_silhouette_shuffles_in_proportion_to_the_points(spark, monkeypatch):
    """However many points there are, each is copied to a fixed number of blocks at most."""
    x = np.random.default_rng(6).normal(size=(200, 2))
    lab = (x[:, 0] > 0).astype(int)
    pts = spark.createDataFrame([(f"P{i:03d}", *map(float, p)) for i, p in enumerate(x)], "id string, z_a double, z_b double")
    labels = spark.createDataFrame([(f"P{i:03d}", 1, int(c)) for i, c in enumerate(lab)], "id string, labelling int, cluster int")
    monkeypatch.setattr(SG, "MOST_BLOCKS", 3)
    monkeypatch.setattr(SG, "TILE", 16)
    assert SG.silhouette(pts, "id", ["z_a", "z_b"], labels, block=5).first().silhouette == pytest.approx(
        _silhouette_numpy(x, lab), abs=1e-9)
