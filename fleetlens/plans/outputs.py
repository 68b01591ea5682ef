"""Where jobs write: one folder per input data set under the session's output root."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import output_dir


def dataset_tag(data_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    norm = os.path.normpath(data_dir)
    return f"{os.path.basename(norm) or 'data'}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"


def table_dir(spark: SparkSession, data_dir: str, *names: str) -> str:
    return output_dir(spark, dataset_tag(data_dir), *names)


def save(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
         partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Overwrite the output table ``name`` with ``df`` and return it read back.

    Reading back cuts the lineage, so later stages start from stored files and a
    lost executor never recomputes earlier stages.
    """
    path = table_dir(spark, data_dir, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return spark.read.format(fmt).load(path)
