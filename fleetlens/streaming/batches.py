"""Tables that grow by whole batches; readers see the newest version of each row.

Each batch lands in a folder of its own and is never changed afterwards. Spark
marks the folder when its write has finished, and readers take marked folders
only, so a stop at any point loses nothing and shows nothing half written. A
batch that is loaded again finds its folder finished and is skipped. Versions of
one row may lie in any batches and partitions: reading keeps the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.operators.current import latest_per_key


def _hadoop(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True once a write to ``folder`` has finished."""
    marker, fs = _hadoop(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the batches that readers of the table at ``path`` see."""
    hpath, fs = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
    return [f"{path}/{n}" for n in names if n.startswith("batch=") and is_finished(spark, f"{path}/{n}")]


def add_batch(rows: DataFrame, path: str, batch: str | int, key: str, order: str,
              partition_by: str | None = None) -> None:
    """Store the newest version per ``key`` of ``rows`` as one batch of the table at ``path``.

    ``batch`` names the delivery: equal names must mean equal rows.
    """
    folder = f"{path}/batch={batch}"
    if is_finished(rows.sparkSession, folder):
        return
    newest = latest_per_key(rows, key, order)
    if partition_by is None:
        newest.write.mode("overwrite").parquet(folder)
    else:
        # One writer per partition value, more where a value is large.
        newest.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(folder)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, key: str, order: str) -> DataFrame:
    """The table at ``path``: the newest version per ``key`` over all finished batches.

    One batch holds each key once, so a table of a single batch is read as it lies.
    """
    folders = finished_batches(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
    return rows if len(folders) == 1 else latest_per_key(rows, key, order)
