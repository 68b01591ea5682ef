"""Batch ingestion of landed trips into the clean trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import driver_key
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.landing import LandedTable
from fleetlens.sources.tables import TRIPS, table_path

TRIP_TABLE = "trips_clean"
TRIP_QUARANTINE = "trips_quarantine"


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Add ``driver_key``, ``trip_date``, ``valid`` and ``reason`` (why a row is invalid)."""
    reason = (F.when(F.col("distance_km").isNull(), F.lit("missing distance"))
              .when(F.col("start_date").isNull(), F.lit("missing start"))
              .when(F.col("stop_date").isNull(), F.lit("missing stop"))
              .when(F.col("stop_date") < F.col("start_date"), F.lit("stop before start"))
              .when(F.col("distance_km") <= F.lit(0.0), F.lit("distance not positive")))
    return trips.withColumns({"driver_key": driver_key("driver_id"),
                              "trip_date": F.to_date("start_date"),
                              "reason": reason}).withColumn("valid", F.col("reason").isNull())


def trip_table(spark: SparkSession, data_dir: str) -> LandedTable:
    """The clean trip table of one data folder, partitioned by trip date."""
    return LandedTable(spark, table_dir(spark, data_dir, TRIP_TABLE), TRIPS, "trip_id", "ingested_at",
                       prepare=prepare_trips, partition_by="trip_date")


def trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips landed since the last call and return the trip table: newest ``ingested_at`` per trip.

    A file that was replaced is loaded again, and its old rows no longer count.
    Invalid trips stay in the table flagged. The quarantine is rewritten with
    the trips that are invalid now, so a trip corrected into a valid one leaves it.
    """
    table = trip_table(spark, data_dir)
    table.load(table_path(data_dir, "trips"))
    trips = table.current()
    table.current_where(~F.col("valid")).write.mode("overwrite").parquet(table_dir(spark, data_dir, TRIP_QUARANTINE))
    cols = ["trip_id", "driver_id", "driver_key", "route_id", "vin", "start_date", "stop_date", "trip_date",
            "distance_km", "total_fuel_liters", "had_breakdown", "ingested_at", "valid"]
    return trips.select(*cols, *[c for c in trips.columns if c not in [*cols, "reason"]])


TRIPS_INGEST_SQL = """
SELECT *, upper(trim(driver_id)) AS driver_key, CAST(start_date AS DATE) AS trip_date,
       (distance_km IS NOT NULL AND start_date IS NOT NULL AND stop_date IS NOT NULL
        AND stop_date >= start_date AND distance_km > 0) AS valid
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1"""
