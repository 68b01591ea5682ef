"""Segmentation queries for drivers and routes, and the segmentation job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import auction as AU
from fleetlens.operators import segmentation as SG
from fleetlens.operators.cells import cell_weights, draw_cells, estimated_silhouettes
from fleetlens.plans.outputs import save
from fleetlens.plans.scoring import scored_drivers, scored_routes

#: How far the silhouette of centres fitted to cells may be from that of the finished ones.
DRAFT_ERROR = 0.02
#: Rows of a segmented table that one task handles.
TASK_ROWS = 20_000


class Segmenter:
    """Standardised features, the k sweep and the chosen labelling of one table.

    ``restarts`` seeded fits per k keep the lowest inertia; the estimated silhouette
    of each k's best labelling picks k (the smallest on ties), so the work for a
    row does not grow with the table.
    """

    def __init__(self, values: DataFrame, key: str, features: list[str], order_by: str,
                 extra: list[str] | None = None, ks=SG.K_RANGE, restarts: int = 20, seed: int = 42):
        cols = list(dict.fromkeys([key, order_by, *features, *(extra or [])]))
        self.values = values.select(*cols).cache()
        self.key, self.features, self.order_by = key, features, order_by
        self.ks, self.restarts, self.seed = list(ks), restarts, seed

    @cached_property
    def z(self) -> DataFrame:
        return SG.standardize(self.values, self.key, self.features)

    @cached_property
    def zc(self) -> DataFrame:
        # The rows are few bytes but much work, so they are spread by their number.
        parts = -(-self.values.count() // TASK_ROWS)
        return self.z.repartition(max(parts, 1), self.key).cache()

    @property
    def zcols(self):
        return [f"z_{c}" for c in self.features]

    @cached_property
    def cells(self):
        return draw_cells(self.zc, self.zcols, seed=self.seed)

    @cached_property
    def drafts(self):
        return SG.draft_centres(self.cells, cell_weights(self.zc, self.zcols, self.cells), self.ks, self.restarts, self.seed)

    @cached_property
    def fits(self) -> dict:
        """Each k's best fit, with centres that no longer move."""
        return SG.finished_kmeans(self.zc, self.zcols, self.drafts)

    def elbow(self) -> DataFrame:
        rows = [(k, float(cost)) for k, (_, cost) in self.fits.items()]
        return self.values.sparkSession.createDataFrame(rows, "k int, inertia double")

    def silhouettes(self, centers: dict) -> dict[int, float]:
        return estimated_silhouettes(self.zc, self.zcols, centers, self.cells)

    @cached_property
    def best(self):
        """The k with the highest estimated silhouette, and its centres.

        Only those k are fitted to the end whose drafts come within ``DRAFT_ERROR`` of the best one.
        """
        rough = self.silhouettes({k: own[0] for k, own in self.drafts.items()})
        close = {k: own for k, own in self.drafts.items() if rough[k] >= max(rough.values()) - DRAFT_ERROR}
        fits = ({k: self.fits[k] for k in close} if "fits" in self.__dict__
                else SG.finished_kmeans(self.zc, self.zcols, close))
        scores = self.silhouettes({k: c for k, (c, _) in fits.items()})
        k = min(scores, key=lambda k: (-scores[k], k))
        return k, fits[k]

    @cached_property
    def _labels(self) -> DataFrame:
        """``key, labelling (= k), cluster`` of the chosen fit, numbered by ``order_by``."""
        labels = SG.label_all(self.zc, self.key, self.zcols, dict([self.best]))
        return SG.renumber(labels, self.values, self.key, self.order_by).checkpoint(eager=True)

    @cached_property
    def chosen(self) -> tuple[int, float]:
        """The chosen k with its exact silhouette, which compares all pairs of rows."""
        return self.best[0], float(SG.silhouette(self.zc, self.key, self.zcols, self._labels).first().silhouette)

    def labels(self) -> DataFrame:
        return self._labels.select(self.key, "cluster")


def driver_segmenter(spark: SparkSession, data_dir: str, **kw) -> Segmenter:
    return Segmenter(scored_drivers(spark, data_dir), "driver_id", SG.DRIVER_FEATURES, "safety_score",
                     extra=["driver_score_base"], **kw)


def route_values(spark, data_dir) -> DataFrame:
    return scored_routes(spark, data_dir)


def route_segmenter(spark, data_dir, **kw) -> Segmenter:
    return Segmenter(route_values(spark, data_dir), "route_id", SG.ROUTE_FEATURES, "route_score_final", **kw)


def standardize(spark, data_dir) -> DataFrame:
    """Z-scores of the six driver features as an array, in the listed order."""
    z = SG.standardize(scored_drivers(spark, data_dir), "driver_id", SG.DRIVER_FEATURES)
    return z.select("driver_id", F.array(*[f"z_{c}" for c in SG.DRIVER_FEATURES]).alias("features"))


def elbow_curve(spark, data_dir) -> DataFrame:
    return driver_segmenter(spark, data_dir).elbow()


def select_k(spark, data_dir) -> DataFrame:
    k, s = driver_segmenter(spark, data_dir).chosen
    return spark.createDataFrame([(k, s)], "k int, silhouette double")


def driver_segments(spark, data_dir) -> DataFrame:
    """K-means driver segments, written as the clustered driver table."""
    labels = driver_segmenter(spark, data_dir).labels()
    return save(spark, data_dir, "drivers_clustered", labels)


def silhouette_approx(spark, data_dir) -> DataFrame:
    """Estimated mean silhouette of each k's best labelling; the work for a driver does not grow with the fleet."""
    segmenter = driver_segmenter(spark, data_dir)
    rows = list(segmenter.silhouettes({k: c for k, (c, _) in segmenter.fits.items()}).items())
    return spark.createDataFrame(rows, "k int, silhouette double")


def pca_projection(spark, data_dir) -> DataFrame:
    z = SG.standardize(scored_drivers(spark, data_dir), "driver_id", SG.DRIVER_FEATURES)
    return SG.pca_projection(z, "driver_id")


PROFILE_COLUMNS = SG.DRIVER_FEATURES + ["driver_score_base"]
ROUTE_PROFILE_COLUMNS = SG.ROUTE_FEATURES + ["route_score_final"]


def driver_profiles_of(seg: Segmenter) -> DataFrame:
    return SG.cluster_profiles(seg.labels(), seg.values, "driver_id", PROFILE_COLUMNS, "drivers")


def cluster_profiles(spark, data_dir) -> DataFrame:
    return driver_profiles_of(driver_segmenter(spark, data_dir))


def name_segments(spark, data_dir) -> DataFrame:
    return SG.name_segments(cluster_profiles(spark, data_dir))


def segment_contrast(spark, data_dir) -> DataFrame:
    return SG.segment_contrast(cluster_profiles(spark, data_dir), PROFILE_COLUMNS)


def route_segments(spark, data_dir) -> DataFrame:
    """K-means route segments, written as the clustered route table."""
    labels = route_segmenter(spark, data_dir).labels()
    return save(spark, data_dir, "routes_clustered", labels)


def route_cluster_profiles(spark, data_dir) -> DataFrame:
    seg = route_segmenter(spark, data_dir)
    return SG.cluster_profiles(seg.labels(), seg.values, "route_id", ROUTE_PROFILE_COLUMNS, "routes")


def tier_silhouette(spark, data_dir) -> DataFrame:
    """Mean silhouette of the difficulty tiers over metrics standardised on the routes that have a tier."""
    scored = (scored_routes(spark, data_dir).where(F.col("tier_order").isNotNull())
              .select("route_id", "tier_order", *SG.ROUTE_FEATURES).cache())
    z = SG.standardize(scored, "route_id", SG.ROUTE_FEATURES)
    tiers = (scored
             .select("route_id", F.lit(0).alias("labelling"), F.col("tier_order").alias("cluster"))
             .join(z.select("route_id"), "route_id"))
    zt = z.join(tiers.select("route_id"), "route_id")
    s = SG.silhouette(zt, "route_id", [f"z_{c}" for c in SG.ROUTE_FEATURES], tiers)
    count = tiers.agg(F.count_distinct("cluster").cast("int").alias("tiers"))
    return count.join(s, how="left").select(
        "tiers", F.when(F.col("tiers") >= 2, F.col("silhouette")).alias("silhouette"))


def segment_assignment_mix(spark, data_dir) -> DataFrame:
    """Assignments counted by driver segment, route segment and route tier."""
    from fleetlens.plans.matching import MatchInputs, assignment_detail_of
    x = MatchInputs(spark, data_dir)
    detail = assignment_detail_of(x, AU.optimal_assignment(x.drivers, x.routes))
    dl = driver_segmenter(spark, data_dir).labels().withColumnRenamed("cluster", "driver_cluster")
    rl = route_segmenter(spark, data_dir).labels().withColumnRenamed("cluster", "route_cluster")
    j = detail.join(dl, "driver_id").join(rl, "route_id")
    return j.groupBy("driver_cluster", "route_cluster", "route_difficulty").agg(
        F.count("*").alias("assignments"), F.avg("match_score").alias("mean_match_score"))
