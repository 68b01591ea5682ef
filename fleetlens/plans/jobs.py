"""Batch jobs that write tables: driver and route scoring, matching, the
dashboard tables, segmentation, and the nightly run that chains them.

Every job overwrites its tables under the session's output folder (see
``fleetlens.session.output_dir``) and returns its main table read back from
storage. Reading back cuts the lineage, so a later stage, or a retry after a
lost executor, starts from stored files instead of recomputing earlier stages.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import signed_fixed
from fleetlens.operators import auction as AU
from fleetlens.operators import matching as M
from fleetlens.operators import segmentation as SG
from fleetlens.operators.current import current_drivers, current_routes
from fleetlens.operators.profiling import describe_columns, pearson_matrix
from fleetlens.operators.scoring import ROUTE_METRICS
from fleetlens.plans import ingest, telemetry, trips
from fleetlens.plans import matching as MQ
from fleetlens.plans import scoring as SQ
from fleetlens.plans import segmentation as SEG
from fleetlens.plans.outputs import save, table_dir
from fleetlens.plans.profiling import DESCRIBE_COLUMNS
from fleetlens.sources.tables import read_table
from fleetlens.streaming.batches import is_finished

DRIVER_SCORE_COLUMNS = ["safety_score", "efficiency_score", "compliance_score", "driver_score_base",
                        "driver_score_final", "km_balance", "km_balance_scaled", "driver_score_adjusted"]
ROUTE_SCORE_COLUMNS = ["peligrosity_score", "efficiency_score", "operational_complexity_score",
                       "route_score_final", "difficulty_tier"]


# ------------------------------------------------------------------ scoring

def driver_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current drivers and write the scored-driver table and its report.

    Drivers with any unusable metric keep their row with null scores and stay
    out of the fleet mileage mean.
    """
    scored = SQ.scored_drivers(spark, data_dir)
    stored = save(spark, data_dir, "drivers_scored", scored)
    report = driver_report(stored)
    save(spark, data_dir, "scoring_report_drivers", report, fmt="json")
    return stored.select("driver_id", "depot_id", *DRIVER_SCORE_COLUMNS)


def driver_report(scored: DataFrame) -> DataFrame:
    """One row: count, mean and spread of each driver score and the levelling impact."""
    usable = F.col("driven_km").isNotNull() & ~F.isnan("driven_km")
    return scored.agg(
        F.count("*").alias("drivers"),
        F.avg("driver_score_base").alias("base_mean"), F.stddev_samp("driver_score_base").alias("base_std"),
        F.avg("driver_score_final").alias("final_mean"), F.stddev_samp("driver_score_final").alias("final_std"),
        F.avg("driver_score_adjusted").alias("adjusted_mean"),
        F.stddev_samp("driver_score_adjusted").alias("adjusted_std"),
        F.avg(F.when(usable, F.col("driven_km"))).alias("mean_driven_km"),
        F.avg("km_balance").alias("mean_km_balance"),
        F.avg(F.abs(F.col("driver_score_adjusted") - F.col("driver_score_final"))).alias("mean_abs_adjustment"))


def route_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current routes and write the scored-route table and its report."""
    scored = SQ.scored_routes(spark, data_dir).drop("tier_order")
    stored = save(spark, data_dir, "routes_scored", scored)
    save(spark, data_dir, "scoring_report_routes", route_report(stored), fmt="json")
    return stored.select("route_id", "depot_id", "total_distance_km", *ROUTE_SCORE_COLUMNS)


def route_report(scored: DataFrame) -> DataFrame:
    """Count, mean and spread of the route score, and routes per tier (all four listed)."""
    from fleetlens.operators.scoring import TIERS
    tiers = scored.sparkSession.createDataFrame([(name,) for name, _, _ in TIERS], "difficulty_tier string")
    per_tier = scored.groupBy("difficulty_tier").agg(F.count("*").alias("routes"))
    counts = tiers.join(F.broadcast(per_tier), "difficulty_tier", "left").select(
        "difficulty_tier", F.coalesce("routes", F.lit(0)).alias("routes"))
    by_tier = counts.agg(F.map_from_entries(F.collect_list(F.struct("difficulty_tier", "routes")))
                         .alias("routes_per_tier"))
    summary = scored.agg(F.count("*").alias("routes"), F.avg("route_score_final").alias("score_mean"),
                         F.stddev_samp("route_score_final").alias("score_std"))
    return summary.crossJoin(by_tier)


# ------------------------------------------------------------------ matching

MATCH_COLUMNS = ["driver_id", "route_id", "driver_score", "route_score", "match_score", "score_difference"]


def matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers and routes, then assign them per depot and write the results."""
    driver_scoring(spark, data_dir)
    route_scoring(spark, data_dir)
    return matching_from(spark, data_dir, _stored(spark, data_dir, "drivers_scored"),
                         _stored(spark, data_dir, "routes_scored"))


def matching_from(spark: SparkSession, data_dir: str, scored_drivers: DataFrame,
                  scored_routes: DataFrame) -> DataFrame:
    """Per-depot optimal assignment of already scored tables.

    Writes the pairs, the enriched assignment table, the per-depot status (a
    depot with more routes than drivers is reported infeasible, never fatal)
    and the matching report. Returns the assignment, best match first.
    """
    x = MQ.MatchInputs(spark, data_dir, scored_drivers, scored_routes)
    pairs = save(spark, data_dir, "assignment_pairs", AU.optimal_assignment(x.drivers, x.routes, "depot_id"))
    detail = save(spark, data_dir, "assignments", MQ.assignment_detail_of(x, pairs))
    save(spark, data_dir, "assignment_status", M.assignment_status(x.drivers, x.routes, pairs, "depot_id"))
    save(spark, data_dir, "matching_report", MQ.matching_summary_of(x, detail), fmt="json")
    save(spark, data_dir, "fit_analysis", MQ.fit_analysis_of(detail), fmt="json")
    rest = [c for c in detail.columns if c not in MATCH_COLUMNS]
    return detail.select(*MATCH_COLUMNS, *rest).orderBy(F.desc("match_score"), F.asc("route_id"))


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_dir(spark, data_dir, name))


# ------------------------------------------------------------------ dashboard

def dashboard(spark: SparkSession, data_dir: str, histogram_bins: int = 40) -> DataFrame:
    """Run matching, then write every table behind the assignment dashboard.

    Returns the one-row headline; the map points, top matches, top drivers,
    tier counts and compatibility histogram are written beside it.
    """
    matching(spark, data_dir)
    drivers = _stored(spark, data_dir, "drivers_scored")
    routes = _stored(spark, data_dir, "routes_scored")
    x = MQ.MatchInputs(spark, data_dir, drivers, routes)
    detail = _stored(spark, data_dir, "assignments")
    pairs = _stored(spark, data_dir, "assignment_pairs")
    fit = F.concat(signed_fixed("score_difference"), F.lit(" points"))
    save(spark, data_dir, "dashboard_top_matches", MQ.top_matches_of(detail).withColumn("fit", fit))
    save(spark, data_dir, "dashboard_top_drivers", SQ.top_drivers_of(drivers))
    save(spark, data_dir, "dashboard_tier_counts", SQ.tier_counts_of(routes))
    save(spark, data_dir, "dashboard_map_points", MQ.assignment_locations_of(x, pairs))
    save(spark, data_dir, "dashboard_compatibility_histogram", MQ.compatibility_histogram_of(x, histogram_bins))
    return save(spark, data_dir, "dashboard_summary", MQ.dashboard_summary_of(x, detail))


# ------------------------------------------------------------------ segmentation

def segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, sweep k, cluster, project and profile drivers and routes.

    Writes, for each of drivers and routes: the column description, the
    correlation matrix, the elbow curve, the chosen k with its silhouette, the
    two-component projection, the cluster profiles and the labelled table.
    Returns the driver labels.
    """
    drivers = current_drivers(read_table(spark, data_dir, "drivers"))
    routes = current_routes(read_table(spark, data_dir, "routes"))
    dseg = SEG.driver_segmenter(spark, data_dir)
    rseg = SEG.route_segmenter(spark, data_dir)
    sides = (("drivers", dseg, "driver_id", describe_columns(drivers, DESCRIBE_COLUMNS),
              pearson_matrix(dseg.values, SG.DRIVER_FEATURES), SEG.PROFILE_COLUMNS),
             ("routes", rseg, "route_id", describe_columns(routes, ROUTE_METRICS),
              pearson_matrix(routes, ROUTE_METRICS), SEG.ROUTE_PROFILE_COLUMNS))
    for name, seg, key, described, corr, profile_cols in sides:
        save(spark, data_dir, f"{name}_describe", described)
        save(spark, data_dir, f"{name}_correlation", corr)
        save(spark, data_dir, f"{name}_elbow", seg.elbow())
        k, s = seg.chosen
        save(spark, data_dir, f"{name}_select_k", spark.createDataFrame([(k, s)], "k int, silhouette double"))
        save(spark, data_dir, f"{name}_pca", SG.pca_projection(seg.z, key))
        labels = seg.labels()
        save(spark, data_dir, f"{name}_cluster_profiles",
             SG.cluster_profiles(labels, seg.values, key, profile_cols, name))
        save(spark, data_dir, f"{name}_clustered", seg.values.join(labels, key))
    return _stored(spark, data_dir, "drivers_clustered").select("driver_id", F.col("cluster").cast("int"))


# ------------------------------------------------------------------ nightly run

def _matching_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching_from(spark, data_dir, _stored(spark, data_dir, "drivers_scored"),
                         _stored(spark, data_dir, "routes_scored"))


RUN_STAGES = (
    ("trips_ingest", ingest.trips_ingest),
    ("telemetry_features", telemetry.telemetry_features),
    ("drivers_current", SQ.drivers_current),
    ("route_metrics_refresh", trips.route_metrics_refresh),
    ("driver_scoring", driver_scoring),
    ("route_scoring", route_scoring),
    ("matching", _matching_stage),
)


def stage_marker(spark: SparkSession, data_dir: str, run: str, stage: str) -> str:
    return table_dir(spark, data_dir, "_runs", run, stage)


def fleet_scoring_run(spark: SparkSession, data_dir: str, run: str | None = None,
                      stages=RUN_STAGES) -> DataFrame:
    """Ingest, refresh, rescore and rematch, in dependency order, resumably.

    Each stage writes its tables and then a completion marker for ``run`` in
    the shared output folder. A restarted run skips every stage whose marker
    exists, so an interruption at any stage costs only that stage. Without a
    name, the last numbered run is resumed if it is unfinished, and a new one
    begins if it is finished, so each night sees newly landed data. Returns the
    assignment pairs.
    """
    if run is None:
        names = (f"nightly-{night}" for night in count(1))
        run = next(r for r in names if not is_finished(spark, stage_marker(spark, data_dir, r, stages[-1][0])))
    for name, stage in stages:
        marker = stage_marker(spark, data_dir, run, name)
        if is_finished(spark, marker):
            continue
        stage(spark, data_dir)
        spark.createDataFrame([(run, name)], "run string, stage string").withColumn(
            "finished_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").json(marker)
    return _stored(spark, data_dir, "assignments").select("driver_id", "route_id", "match_score")


# ------------------------------------------------------------------ reference SQL

DRIVER_SCORING_SQL = (f"SELECT driver_id, depot_id, {', '.join(DRIVER_SCORE_COLUMNS)} "
                      f"FROM ({SQ.SCORED_DRIVERS_SQL})")
ROUTE_SCORING_SQL = (f"SELECT route_id, depot_id, total_distance_km, {', '.join(ROUTE_SCORE_COLUMNS)} "
                     f"FROM ({SQ.SCORED_ROUTES_SQL})")
