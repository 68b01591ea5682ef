"""Session helpers: a tuned local/cluster session and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.fleetlens.outputDir"


def build_session(app: str = "fleetlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on and the web UI off.

    On a cluster leave ``master`` unset so the launcher decides; shuffle
    partitions then default to AQE's coalescing from a generous initial count.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and restart markers.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. A local session without one uses a folder under the SQL
    warehouse. On a cluster that could be one machine's disk, so it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = _join(spark.conf.get("spark.sql.warehouse.dir"), "_fleetlens_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs: ``spark.fleetlens.outputDir``, else ``<checkpoint dir>/fleetlens``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(checkpoint_dir(spark), "fleetlens")
    return _join(root, *parts)


def _join(root: str, *parts: str) -> str:
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
