"""Declared schemas of the six landed fleet tables and a reader that enforces them.

Reading with a declared schema (instead of inferring) keeps jobs stable when a
new file lands with a drifting type, and lets the Parquet scan prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPOTS = _schema(("depot_id", L), ("depot_code", S), ("depot_name", S), ("region", S),
                 ("lat", D), ("lon", D), ("opened_on", DT))

DRIVERS = _schema(("driver_id", S), ("driver_name", S), ("card_id", S), ("depot_id", L),
                  ("dispatch_compliance", D), ("route_deviations", D),
                  ("unauthorized_stops", L), ("driven_km", D), ("eta_difference", D),
                  ("unplanned_absences", L), ("carbon_footprint", D),
                  ("driving_aggressiveness", D), ("energy_efficiency", D),
                  ("hired_on", DT), ("updated_at", TS))

ROUTES = _schema(("route_id", S), ("depot_id", L), ("origin", S), ("destination", S),
                 ("total_distance_km", D), ("avg_speed_kmh", D),
                 ("navigation_steps_count", L), ("avg_compliance_index", D),
                 ("time_variability_min", D), ("normalized_breakdown_rate", D),
                 ("fuel_efficiency_lt_km", D), ("lat", D), ("lon", D), ("updated_at", TS))

TRIPS = _schema(("trip_id", L), ("driver_id", S), ("route_id", S), ("vin", S),
                ("start_date", TS), ("stop_date", TS), ("distance_km", D),
                ("planned_time_minutes", D), ("actual_time_minutes", D),
                ("had_breakdown", B), ("total_fuel_liters", D), ("fuel_idling_liters", D),
                ("harsh_braking_count", L), ("harsh_acceleration_per_100km", D),
                ("speeding_percentage", D), ("idle_time_percentage", D),
                ("cruise_control_km", D), ("average_speed_kmh", D),
                ("driver_support_score", L), ("engine_running_time", S),
                ("ingested_at", TS))

TELEMETRY_REPORTS = _schema(("report_id", L), ("received_at", TS), ("period_start", DT),
                            ("source_file", S), ("payload", S))

_STEPS = T.StructType([T.StructField("steps", T.ArrayType(S), True)])
_ALTERNATIVE = T.StructType([T.StructField("distance", D, True),
                             T.StructField("duration", D, True),
                             T.StructField("legs", T.ArrayType(_STEPS), True)])
ROUTING_RESPONSES = _schema(("request_id", L), ("route_id", S), ("requested_at", TS),
                            ("status", S), ("routes", T.ArrayType(_ALTERNATIVE)))

SCHEMAS = {
    "depots": DEPOTS,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "trips": TRIPS,
    "telemetry_reports": TELEMETRY_REPORTS,
    "routing_responses": ROUTING_RESPONSES,
}

# Key column of each table, the first stored column.
KEYS = {"depots": "depot_id", "drivers": "driver_id", "routes": "route_id",
        "trips": "trip_id", "telemetry_reports": "report_id",
        "routing_responses": "request_id"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed fleet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class FleetTables:
    """Lazy access to the fleet tables under one folder: ``FleetTables(spark, d).trips``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
