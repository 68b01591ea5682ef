"""Streaming jobs over landed files: trip upserts, telematics parsing, daily CO2 by depot.

Each job reads the landing folder as a file stream with a declared schema and
adds every micro-batch to a table in the shared output folder. The stream
checkpoint, kept inside the table's folder, records which files were processed.
A restart that replays the last epoch finds its batch stored already or writes
it whole. Readers take the newest version of each row, so corrections replace
earlier values and repeats never count twice, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import driver_key
from fleetlens.operators.current import latest_per_key
from fleetlens.operators.telemetry import feature_columns, parse_reports
from fleetlens.operators.trips import CO2_PER_LITRE
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.tables import SCHEMAS, read_table
from fleetlens.streaming.batches import add_batch, current_rows


def landed_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landed table ``name`` under ``data_dir`` as a file stream with its declared schema.

    ``<data_dir>/<name>.parquet`` may be a landing folder that receives new part
    files (each new file is picked up once) or a single landed file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def load_stream(stream: DataFrame, path: str, key: str, order: str) -> DataFrame:
    """Add everything landed by now to the table at ``path``, then return its current rows."""
    def store(batch: DataFrame, epoch_id: int) -> None:
        add_batch(batch, path, epoch_id, key, order)

    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{path}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_rows(stream.sparkSession, path, stream.schema, key, order)


# ------------------------------------------------------------------ trips

STREAM_TRIP_COLUMNS = ["trip_id", "driver_id", "route_id", "vin", "start_date", "stop_date", "distance_km",
                       "total_fuel_liters", "ingested_at"]


def trips_stream_upsert(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream landed trips into the trip table, newest ``ingested_at`` per ``trip_id`` winning.

    A late row or a correction counts whenever it arrives, also if it moves its
    trip to another day.
    """
    return stream_trips(spark, data_dir, "stream_trips", max_files).select(*STREAM_TRIP_COLUMNS)


def stream_trips(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    return load_stream(landed_stream(spark, data_dir, "trips", max_files), table_dir(spark, data_dir, table),
                       "trip_id", "ingested_at")


# ------------------------------------------------------------------ telematics

def telemetry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed telematics reports: latest delivery per report, parsed; bad payloads
    are kept only in the quarantine view."""
    reports = parse_reports(landed_stream(spark, data_dir, "telemetry_reports")).select(
        *feature_columns(), "received_at", "source_file", "_bad", "payload")
    landed = load_stream(reports, table_dir(spark, data_dir, "stream_telemetry"), "report_id", "received_at")
    quarantine = landed.where(F.col("_bad")).select("report_id", "received_at", "source_file", "payload",
                                                    F.lit("payload is not a valid JSON object").alias("reason"))
    quarantine.write.mode("overwrite").parquet(table_dir(spark, data_dir, "stream_telemetry_quarantine"))
    return landed.where(~F.col("_bad")).select("report_id", "driver_ref", "period_start", "distance_km",
                                               "total_fuel_liters", "fuel_per_100km", "harsh_braking_count",
                                               "harsh_braking_per_100km", "speeding_percentage",
                                               "anticipation_score", "engine_seconds", "vehicle_count")


# ------------------------------------------------------------------ daily emissions

def daily_totals(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per (trip date, depot of the trip's current driver): trips, km and CO2."""
    usable = trips.where((F.col("distance_km") > 0) & F.col("total_fuel_liters").isNotNull()
                         & F.col("start_date").isNotNull())
    usable = usable.withColumn("_k", driver_key("driver_id")).where(F.col("_k").isNotNull())
    depots = latest_per_key(drivers.select(driver_key("driver_id").alias("_k"), "updated_at", "depot_id"),
                            "_k", "updated_at")
    j = usable.join(depots, "_k", "left")
    return j.groupBy(F.to_date("start_date").alias("trip_date"), "depot_id").agg(
        F.count("*").alias("trips"), F.sum("distance_km").alias("distance_km"),
        (F.lit(CO2_PER_LITRE) * F.sum("total_fuel_liters")).alias("co2_kg"))


def daily_emissions_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily fleet CO2 per depot, kept current as trips land, late or corrected.

    Totals come from the current trips and drivers, so a day that loses its last
    usable trip disappears and a driver who moves takes past trips along.
    """
    trips = stream_trips(spark, data_dir, "stream_emission_trips", max_files)
    return daily_totals(trips, read_table(spark, data_dir, "drivers"))


DAILY_EMISSIONS_STREAM_SQL = """
WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
u AS (SELECT *, upper(trim(driver_id)) AS k FROM t
      WHERE distance_km > 0 AND total_fuel_liters IS NOT NULL AND start_date IS NOT NULL
        AND upper(trim(driver_id)) IS NOT NULL),
d AS (SELECT upper(trim(driver_id)) AS k, depot_id FROM drivers
      QUALIFY row_number() OVER (PARTITION BY upper(trim(driver_id)) ORDER BY updated_at DESC) = 1)
SELECT CAST(start_date AS DATE) AS trip_date, d.depot_id, CAST(count(*) AS BIGINT) AS trips,
       sum(distance_km) AS distance_km, 2.68e0 * sum(total_fuel_liters) AS co2_kg
FROM u LEFT JOIN d USING (k) GROUP BY 1, 2"""

TRIPS_STREAM_UPSERT_SQL = """
SELECT trip_id, driver_id, route_id, vin, start_date, stop_date, distance_km, total_fuel_liters, ingested_at
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1"""
