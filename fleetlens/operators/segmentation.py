"""Segmentation: standardised features, k-means with restarts over a k range,
the exact silhouette by blocks, PCA and segment profiles.

Feature rows are narrow (one per driver or route), so they are cached once, and
every pass of a fit reads the cached copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import is_number, r2
from fleetlens.operators.cells import CELLS, cell_weights, draw_cells, numeric_blocks, squared_distances
from fleetlens.operators.frames import attach_one_row

DRIVER_FEATURES = ["safety_score", "efficiency_score", "compliance_score", "driving_aggressiveness",
                   "energy_efficiency", "driven_km"]
ROUTE_FEATURES = ["total_distance_km", "avg_speed_kmh", "navigation_steps_count", "avg_compliance_index",
                  "time_variability_min", "normalized_breakdown_rate", "fuel_efficiency_lt_km"]
K_RANGE = range(2, 11)
SAMPLE_STEPS = 300
#: Of the restarts of each k, so many go on over all rows.
FINALISTS = 3
#: Means whose rows have not changed differ by less than this share when partial sums arrive in another order.
ROUNDING = 1e-12
#: Rows that a pass may bring to the Spark driver, for all models together.
OPEN_ROWS = 400_000
#: Rows that a pass compares with the centres of a model at once.
STEP_BLOCK = 2048
MARGINS = np.geomspace(1e-6, 100.0, 161)
OPEN, MARGIN_COUNTS = -1, -2
#: Blocks of points that meet pairwise for the exact silhouette, and the side of the tiles compared at once.
MOST_BLOCKS, TILE = 24, 512


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    cond = None
    for c in features:
        cond = is_number(c) if cond is None else cond & is_number(c)
    return df.where(cond)


def standardize(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``key, z_<feature>...`` with z = (x - mean) / population std; a constant feature gives 0.

    Rows missing any feature are left out. Mean and std come from one aggregate
    that is broadcast back as a single row.
    """
    rows = complete_rows(df, features)
    stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in features],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in features])
    j = attach_one_row(rows.select(key, *features), stats)
    z = {f"z_{c}": F.when(F.col(f"_s_{c}") == F.lit(0.0), F.lit(0.0))
         .otherwise((F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}")) for c in features}
    return j.select(key, *[v.alias(k) for k, v in z.items()])


def _kmeans_pp(x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on weighted points."""
    centers = [x[rng.choice(len(x), p=weights / weights.sum())]]
    d2 = ((x - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        chance = weights * d2
        if not chance.any():
            chance = weights
        centers.append(x[rng.choice(len(x), p=chance / chance.sum())])
        d2 = np.minimum(d2, ((x - centers[-1]) ** 2).sum(axis=1))
    return np.array(centers)


def _lloyd_local(x: np.ndarray, weights: np.ndarray, c: np.ndarray, iters: int) -> tuple[float, np.ndarray]:
    """Lloyd steps on weighted points until no centre moves (or ``iters`` steps): their inertia and centres."""
    k, dims = c.shape
    for _ in range(iters):
        d2 = squared_distances(x, c)
        lab = np.argmin(d2, axis=1)
        total = np.bincount(lab, weights=weights, minlength=k)
        sums = np.stack([np.bincount(lab, weights=weights * x[:, j], minlength=k) for j in range(dims)], axis=1)
        new = np.where(total[:, None] > 0, sums / np.where(total > 0, total, 1.0)[:, None], c)
        if np.array_equal(new, c):
            break
        c = new
    return float((weights * squared_distances(x, c).min(axis=1)).sum()), c


def exact_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of a few centres (first axis) to rows, summed from the differences, so that near ones are exact too."""
    total = np.zeros((len(centers), len(x)))
    for j in range(x.shape[1]):
        d = x[:, j] - centers[:, j, None]
        total += d * d
    return total


def row_draws(x: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row, which looks random but follows from the row and the seed."""
    mixed = np.full(len(x), seed, dtype=np.uint64)
    for column in x.T:
        mixed = (mixed ^ np.ascontiguousarray(column).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(11)) / float(1 << 53)


def quick_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """``exact_distances`` by one matrix product, so those of near rows are only good for an estimate."""
    return squared_distances(centers, x)


def _step_partials(models: list[np.ndarray], widths: list[float], zcols: list[str], seed: int = 0):
    """``mapInPandas`` body of one pass: what a task's rows add to each model's next step.

    A row's margin is how much further its second nearest centre is than its
    nearest. All rows with a margin up to the model's width go out (``c`` = ``OPEN``),
    and of those with a margin 2, 4, 8... times as wide about every 2nd, 4th, 8th..., which
    counts for so many (``n``). They leave together for all models and a whole batch, since
    small frames cost more than their rows. The sums of each cluster (``c`` from 0) hold
    what is missing from these to the exact sums of all rows. Row counts by margin
    follow (``c`` from ``MARGIN_COUNTS`` down).
    """
    dims = len(zcols)
    columns = ["m", "c", "n", *[f"s{j}" for j in range(dims)], "sse"]

    def frame(parts: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(np.concatenate(parts), columns=columns).astype({"m": "int32", "c": "int32", "n": "int64"})

    def run(batches):
        sums = [np.zeros((len(c), dims + 2)) for c in models]
        margins = np.zeros((len(models), len(MARGINS) + 1), dtype=np.int64)
        for batch in batches:
            near_borders = []
            for _, x in numeric_blocks([batch], zcols, STEP_BLOCK):
                draws = row_draws(x, seed)
                for m, c in enumerate(models):
                    d2 = exact_distances(x, c)
                    lab, rows = np.argmin(d2, axis=0), np.arange(len(x))
                    least = d2[lab, rows]
                    d2[lab, rows] = np.inf
                    margin = np.sqrt(d2.min(axis=0)) - np.sqrt(least)
                    margins[m] += np.bincount(np.searchsorted(MARGINS, margin), minlength=len(MARGINS) + 1)
                    settled = np.ones(len(x))
                    if widths[m]:
                        # Powers of two keep the sums exact.
                        stands_for = np.exp2(np.ceil(np.log2(np.fmax(margin / widths[m], 1.0))))
                        open_ = draws * stands_for < 1.0
                        n = stands_for[open_]
                        settled[open_] -= n
                        near_borders.append(np.column_stack([np.tile([m, OPEN], (len(n), 1)), n, x[open_] * n[:, None], least[open_] * n]))
                    for j, values in enumerate([settled, *(x * settled[:, None]).T, least * settled]):
                        sums[m][:, j] += np.bincount(lab, weights=values, minlength=len(c))
            if near_borders:
                yield frame(near_borders)
        yield frame([np.column_stack([np.full(len(own), m), np.arange(len(own)), own]) for m, own in enumerate(sums)])
        places = MARGIN_COUNTS - np.arange(margins.shape[1])
        yield frame([np.column_stack([np.full(len(own), m), places, own, np.zeros((len(own), dims + 1))])
                     for m, own in enumerate(margins)])
    return run


def _steps_between_passes(centers: np.ndarray, settled: np.ndarray, rows: np.ndarray, counts: np.ndarray, width: float,
                          tolerance: float, most: int, distances=exact_distances) -> tuple[np.ndarray, int]:
    """Lloyd steps while all rows with a margin above ``width`` provably keep their clusters: the new centres, and how many steps moved one.

    A row changes its cluster only if its nearest and its second nearest centre
    together move by more than its margin. With a greater width, steps go on and
    estimate where the centres come to rest, as far as the ``counts`` that ``rows`` stand for tell.
    """
    start, dims = centers, centers.shape[1]
    for step in range(most):
        lab = np.concatenate([np.zeros(0, dtype=np.int64), *[np.argmin(distances(rows[i:i + STEP_BLOCK], centers), axis=0)
                                                             for i in range(0, len(rows), STEP_BLOCK)]])
        total = settled[:, 0] + np.bincount(lab, weights=counts, minlength=len(centers))
        sums = settled[:, 1:dims + 1] + np.stack(
            [np.bincount(lab, weights=rows[:, j] * counts, minlength=len(centers)) for j in range(dims)], axis=1)
        new = np.where(total[:, None] > 0, sums / np.maximum(total, 1.0)[:, None], centers)
        if not (np.abs(new - centers) > tolerance).any():
            return centers, step
        centers = new
        if np.sqrt(((centers - start) ** 2).sum(axis=1)).max() > 0.499 * width:
            return centers, step + 1
    return centers, most


def _width_for(margin_counts: np.ndarray, most: float) -> float:
    """The greatest width with which a pass sends about ``most`` rows at most, given an earlier pass's row counts by margin."""
    counts = np.bincount((MARGIN_COUNTS - margin_counts[:, 1]).astype(int), weights=margin_counts[:, 2], minlength=len(MARGINS) + 1)
    least = np.concatenate([[0.0], MARGINS])
    widths = np.append(MARGINS, np.inf)
    sent = np.minimum(widths[:, None] / np.maximum(least, MARGINS[0]), 1.0) @ counts
    fitting = np.searchsorted(sent, most, side="right")
    return float(widths[fitting - 1]) if fitting else 0.0


def draft_centres(cells: np.ndarray, weights: np.ndarray, ks, restarts: int = 10, seed: int = 42) -> dict[int, list[np.ndarray]]:
    """The ``FINALISTS`` best of ``restarts`` seeded fits of each k to weighted cells, best first.

    A k above the number of cells has no fit.
    """
    drafts = {}
    for k in ks:
        if k <= len(cells):
            rngs = [np.random.default_rng(seed * 100003 + k * 1009 + r) for r in range(restarts)]
            tries = [_lloyd_local(cells, weights, _kmeans_pp(cells, weights, k, rng), SAMPLE_STEPS) for rng in rngs]
            drafts[k] = [centers for _, centers in sorted(tries, key=lambda t: t[0])[:FINALISTS]]
    return drafts


def batched_kmeans(points: DataFrame, zcols: list[str], ks, restarts: int = 10, seed: int = 42,
                   sample_size: int = CELLS, max_iter: int = 100_000):
    """Lowest-inertia k-means centres for every k, from ``restarts`` seeded runs each: ``{k: (centers, inertia)}``.

    Restarts run on at most ``sample_size`` cells, which are drawn over all rows and
    weighted by the rows nearest to them (k-means||), so the Spark driver never holds
    the table. A k above the number of distinct rows has no fit.
    """
    cells = draw_cells(points, zcols, sample_size, seed)
    if not len(cells):
        return {}
    return finished_kmeans(points, zcols, draft_centres(cells, cell_weights(points, zcols, cells), ks, restarts, seed), max_iter)


def finished_kmeans(points: DataFrame, zcols: list[str], drafts: dict[int, list[np.ndarray]], max_iter: int = 100_000):
    """The best of each k's drafts after Lloyd steps over all rows: ``{k: (centers, inertia)}``.

    A model takes steps until none of its centres moves, so every point is nearest
    the mean of its own cluster. All models share each distributed pass. Most rows
    lie far from any border between clusters, so a pass leaves their sums and at
    most about ``OPEN_ROWS`` rows, nearly all near the borders, and further steps need only
    those until a centre has moved too far. From there, steps are estimated, so that
    the number of passes hardly grows with the table. If they have not lowered the inertia,
    the next pass takes them back, and the next estimates reach less far. Models still
    moving after ``max_iter`` steps raise an error.
    """
    keys = [k for k, own in drafts.items() for _ in own]
    models = [centers for own in drafts.values() for centers in own]
    schema = T.StructType([T.StructField("m", T.IntegerType()), T.StructField("c", T.IntegerType()),
                           T.StructField("n", T.LongType()),
                           *[T.StructField(f"s{j}", T.DoubleType()) for j in range(len(zcols))],
                           T.StructField("sse", T.DoubleType())])
    sse, widths, steps = np.full(len(models), np.inf), np.zeros(len(models)), np.zeros(len(models), dtype=np.int64)
    certain, reach, passes = {}, np.full(len(models), np.inf), 0
    moving = list(range(len(models)))
    tolerance = ROUNDING * max(np.abs(c).max() for c in models)
    while moving:
        body = _step_partials([models[m] for m in moving], [widths[m] for m in moving], zcols, passes)
        passes += 1
        parts = points.select(*zcols).mapInPandas(body, schema).toPandas().to_numpy(dtype=np.float64)
        still_moving = []
        for i, m in enumerate(moving):
            own = parts[parts[:, 0] == i]
            inertia = own[:, -1].sum()
            if m in certain and inertia >= sse[m]:
                reach[m] = np.sqrt(((models[m] - certain[m]) ** 2).sum(axis=1)).max() / 4
                models[m] = certain.pop(m)
                still_moving.append(m)
                continue
            if certain.pop(m, None) is not None:
                reach[m] *= 2
            sse[m] = inertia
            settled = np.zeros((len(models[m]), len(zcols) + 1))
            sums = own[own[:, 1] >= 0]
            np.add.at(settled, sums[:, 1].astype(int), sums[:, 2:-1])
            sent = own[own[:, 1] == OPEN]
            counts, rows = sent[:, 2], sent[:, 3:-1] / sent[:, 2:3]
            models[m], moved = _steps_between_passes(models[m], settled, rows, counts, widths[m], tolerance, max_iter - steps[m])
            if not moved and steps[m] < max_iter:
                continue
            steps[m] += moved
            still_moving.append(m)
            if widths[m] < reach[m] and steps[m] < max_iter:
                further, moved = _steps_between_passes(models[m], settled, rows, counts, reach[m], tolerance,
                                                       min(SAMPLE_STEPS, max_iter - steps[m]), quick_distances)
                if moved:
                    certain[m], models[m] = models[m], further
                    steps[m] += moved
            widths[m] = _width_for(own[own[:, 1] <= MARGIN_COUNTS], OPEN_ROWS / len(moving))
        moving = still_moving
        if any(steps[m] >= max_iter for m in moving):
            raise RuntimeError(f"k-means: {len(moving)} of {len(models)} models still move after {max_iter} steps")
    best = {}
    for m, k in enumerate(keys):
        if k not in best or sse[m] < best[k][1]:
            best[k] = (models[m], float(sse[m]))
    return best


def label_all(z: DataFrame, key: str, zcols: list[str], fits: dict) -> DataFrame:
    """``key, labelling, cluster`` (nearest centre, first on ties) for every k's centres.

    One partition-local pass; each batch of points meets all centre sets in NumPy.
    """
    items = sorted(fits.items())
    key_type = z.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("labelling", T.IntegerType()),
                           T.StructField("cluster", T.IntegerType())])

    def run(batches):
        for pdf in batches:
            x = pdf[zcols].to_numpy(dtype=np.float64)
            for k, (centers, _) in items:
                d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
                yield pd.DataFrame({key: pdf[key].to_numpy(), "labelling": np.int32(k),
                                    "cluster": np.argmin(d2, axis=1).astype(np.int32)})

    return z.select(key, *zcols).mapInPandas(run, schema)


def renumber(labels: DataFrame, values: DataFrame, key: str, by: str) -> DataFrame:
    """Renumber each labelling's clusters 0.. by ascending mean of ``by`` (ties: old label).

    The mapping has one row per (labelling, cluster), so it is broadcast back.
    """
    means = (labels.join(values.select(key, by), key).groupBy("labelling", "cluster")
             .agg(F.avg(by).alias("_m")))
    w = Window.partitionBy("labelling").orderBy(F.asc_nulls_last("_m"), "cluster")
    order = means.select("labelling", "cluster", (F.row_number().over(w) - F.lit(1)).cast("int").alias("_new"))
    return (labels.join(F.broadcast(order), ["labelling", "cluster"])
            .withColumn("cluster", F.col("_new")).drop("_new"))


# ------------------------------------------------------------------ silhouette

def _distance_sums(x: np.ndarray, y: np.ndarray, x_clusters: np.ndarray, y_clusters: np.ndarray,
                   same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Summed distances of each row of ``x`` to each cluster of ``y``, and of each row of ``y`` to each cluster of ``x``.

    Clusters are columns of zeros and ones. Small tiles keep the distances in the processor's cache.
    """
    left = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
    right = np.column_stack([-2.0 * y, np.ones(len(y)), (y * y).sum(axis=1)]).T.copy()
    to_y, to_x = np.zeros((len(x), y_clusters.shape[1])), np.zeros((len(y), x_clusters.shape[1]))
    for i in range(0, len(x), TILE):
        for j in range(0, len(y), TILE):
            d = left[i:i + TILE] @ right[:, j:j + TILE]
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            if same and i == j:
                np.fill_diagonal(d, 0.0)
            to_y[i:i + TILE] += d @ y_clusters[j:j + TILE]
            if not same:
                to_x[j:j + TILE] += d.T @ x_clusters[i:i + TILE]
    return to_y, to_x


def silhouette(points: DataFrame, key: str, zcols: list[str], labels: DataFrame, block: int = 8192,
               seed: int = 11) -> DataFrame:
    """Exact mean silhouette (Euclidean) of one or more labellings of the same points.

    ``labels``: ``key, labelling (int), cluster (int)``. Points are dealt to blocks
    of about ``block``, or to ``MOST_BLOCKS`` larger ones. Each pair of blocks
    meets in one group, which compares every point of one with every point of the
    other once. Only a point's sums per cluster leave it, so what is shuffled grows
    with the points and the work with their square;
    ``cells.estimated_silhouettes`` is the way for large tables.
    Returns ``labelling, points, silhouette``.
    """
    rows = labels.select(F.col(key).cast("string").alias("_id"), F.col("labelling").cast("int").alias("_lab"),
                         F.col("cluster").cast("int").alias("_c")).join(
        points.select(F.col(key).cast("string").alias("_id"), *zcols), "_id").cache()
    sizes = {}
    for r in rows.groupBy("_lab", "_c").count().orderBy("_lab", "_c").collect():
        sizes.setdefault(r["_lab"], {})[r["_c"]] = r["count"]
    means = [_silhouette_of(rows.where(F.col("_lab") == lab), zcols, own, block, seed).first()[0] for lab, own in sizes.items()]
    rows.unpersist()
    return points.sparkSession.createDataFrame(
        [(lab, sum(own.values()), mean) for (lab, own), mean in zip(sizes.items(), means, strict=True)],
        "labelling int, points long, silhouette double")


def _silhouette_of(rows: DataFrame, zcols: list[str], sizes: dict[int, int], block: int, seed: int) -> DataFrame:
    """One row with the mean silhouette of ``_id, _c`` and coordinates; ``sizes`` has the points of each cluster."""
    blocks = min(MOST_BLOCKS, -(-sum(sizes.values()) // block))
    clusters = np.array(list(sizes))
    names = [f"_s{i}" for i in range(len(clusters))]
    own = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(blocks)).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (rows.select("_id", "_c", *zcols, own.alias("_own"), meets.alias("_other"))
             .withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
             .repartition(blocks * (blocks + 1) // 2, "_i", "_j"))

    def run(table: pa.Table) -> pa.Table:
        x = np.column_stack([table.column(c).to_numpy() for c in zcols])
        member = (table.column("_c").to_numpy()[:, None] == clusters[None, :]).astype(np.float64)
        first = table.column("_own").to_numpy() == table.column("_i")[0].as_py()
        sums = np.zeros_like(member)
        if first.all() and table.column("_j")[0].as_py() == table.column("_i")[0].as_py():
            sums, _ = _distance_sums(x, x, member, member, same=True)
        else:
            sums[first], sums[~first] = _distance_sums(x[first], x[~first], member[first], member[~first], same=False)
        return pa.table([table.column("_id"), table.column("_c"), *map(pa.array, sums.T)], names=["_id", "_c", *names])

    parts = dealt.groupBy("_i", "_j").applyInArrow(run, f"_id string, _c int, {', '.join(f'{n} double' for n in names)}")
    total = parts.groupBy("_id", "_c").agg(*[F.sum(n).alias(n) for n in names])
    inside, nearest = F.lit(None).cast("double"), [F.lit(None).cast("double")] * 2
    for name, (cluster, size) in zip(names, sizes.items(), strict=True):
        mine = F.col("_c") == F.lit(cluster)
        if size > 1:
            inside = F.when(mine, F.col(name) / F.lit(float(size - 1))).otherwise(inside)
        nearest.append(F.when(~mine, F.col(name) / F.lit(float(size))))
    s = total.select(inside.alias("a"), F.least(*nearest).alias("b"))
    # A point alone in its cluster, or without another cluster, counts as 0.
    return s.select(F.avg(F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0))
                          .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))))


# ------------------------------------------------------------------ PCA and profiles

def pca_projection(z: DataFrame, key: str, components: int = 2) -> DataFrame:
    """Coordinates on the first principal axes of the z-scores and each axis's variance share.

    MLlib fits the axes; each axis is signed so its largest-magnitude loading is
    positive, and the projection is a plain linear expression (z is centred).
    """
    zcols = [c for c in z.columns if c.startswith("z_")]
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = PCA(k=components, inputCol="features", outputCol="pca").fit(vec)
    pc = model.pc.toArray()
    share = model.explainedVariance.toArray()
    cols = []
    for j in range(components):
        axis = pc[:, j]
        if axis[np.argmax(np.abs(axis))] < 0:
            axis = -axis
        proj = None
        for w, c in zip(axis, zcols):
            term = F.lit(float(w)) * F.col(c)
            proj = term if proj is None else proj + term
        cols.append(proj.alias(f"pc{j + 1}"))
    return z.select(key, *cols, *[F.lit(float(share[j])).alias(f"explained_{j + 1}") for j in range(components)])


def cluster_profiles(labels: DataFrame, values: DataFrame, key: str, columns: list[str],
                     size_name: str) -> DataFrame:
    """Per cluster: size and the r2 mean of each raw column."""
    j = labels.select(key, "cluster").join(values.select(key, *columns), key)
    return j.groupBy("cluster").agg(F.count("*").alias(size_name),
                                    *[r2(F.avg(c)).alias(c) for c in columns]).orderBy("cluster")


SEGMENT_NAMES = ("conservative", "balanced", "risky")


def name_segments(profiles: DataFrame) -> DataFrame:
    """Rank segments by mean safety (highest first, ties smaller cluster) and name them:
    the first conservative, the last risky, any between balanced."""
    w = Window.orderBy(F.desc("safety_score"), F.asc("cluster"))
    ranked = profiles.select("cluster", F.row_number().over(w).cast("int").alias("safety_rank"),
                             F.count("*").over(Window.partitionBy(F.lit(1))).alias("_k"))
    name = (F.when(F.col("safety_rank") == 1, F.lit(SEGMENT_NAMES[0]))
            .when(F.col("safety_rank") == F.col("_k"), F.lit(SEGMENT_NAMES[2]))
            .otherwise(F.lit(SEGMENT_NAMES[1])))
    return ranked.select("cluster", name.alias("segment_name"), "safety_rank")


def segment_contrast(profiles: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: lowest and highest segment mean, their gap and gap relative to the lower."""
    long = profiles.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double")
                                                        .alias("v")) for c in features])).alias("_f")).select("_f.*")
    g = long.groupBy("feature").agg(F.min("v").alias("min_mean"), F.max("v").alias("max_mean"))
    return g.select("feature", "min_mean", "max_mean", (F.col("max_mean") - F.col("min_mean")).alias("gap"),
                    F.when(F.col("min_mean") != F.lit(0.0),
                           F.lit(100.0) * (F.col("max_mean") - F.col("min_mean")) / F.col("min_mean"))
                    .alias("gap_percent"))
