"""Landed telematics reports: parse, quarantine, and roll up per driver and month.

Payloads are parsed with a declared schema in which every scalar is read as
text, so numbers sent as strings, with a decimal comma or as ``--`` are
normalised by one JVM-side rule instead of failing the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import driver_key, hms_to_seconds, lenient_double, safe_div
from fleetlens.operators.current import latest_per_key

# Payload fields read from each report; all as text, normalised afterwards.
PAYLOAD_FIELDS = [
    "DriverRef", "DriverName", "DriverId", "StartDate", "StopDate", "Distance", "AverageSpeed",
    "AverageFuelConsumption", "TotalFuelConsumption", "TotalFuelConsumptionIdling",
    "TotalFuelConsumptionPTO", "EngineRunningTime", "EngineRuntimeIdle", "EngineRuntimePTO",
    "HarshBrakeApplications", "HarshBrakeApplicationsTLValue", "HarshAccelerationsValue",
    "SpeedingValue", "IdlingValue", "CoastingValue", "DistanceWithCruiseControl",
    "UseOfBrakesDriverSupport", "AnticipationDriverSupport", "HillDrivingDriverSupport",
    "GearSelectionDriverSupport", "DriverSupportValue", "MaxSpeed", "MaxEngineSpeed",
    "AverageGrossWeight", "TransportWork", "EvaluationVehicles",
]
CORRUPT = "_corrupt_payload"
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS]
                              + [T.StructField(CORRUPT, T.StringType(), True)])


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add ``_p`` (parsed payload struct) and ``_bad`` (payload is not a JSON object)."""
    parsed = F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                                      "columnNameOfCorruptRecord": CORRUPT})
    # from_json ignores what follows the object; inside brackets, that breaks the list or lengthens it.
    alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))).eqNullSafe(1)
    whole = alone & F.rtrim("payload").endswith("}")
    return (reports.withColumn("_p", parsed)
            .withColumn("_bad", F.col("_p").isNull() | F.col(f"_p.{CORRUPT}").isNotNull() | ~whole))


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per report id: the latest delivery (re-sends carry the same payload)."""
    return latest_per_key(reports, "report_id", "received_at")


def _p(field: str):
    return F.col(f"_p.{field}")


def feature_columns():
    p = _p
    vehicles = F.json_array_length(p("EvaluationVehicles"))
    return [
        "report_id",
        F.trim(p("DriverRef")).alias("driver_ref"),
        "period_start",
        lenient_double(p("Distance")).alias("distance_km"),
        lenient_double(p("AverageFuelConsumption")).alias("fuel_per_100km"),
        lenient_double(p("HarshBrakeApplications")).try_cast("long").alias("harsh_braking_count"),
        lenient_double(p("HarshBrakeApplicationsTLValue")).alias("harsh_braking_per_100km"),
        lenient_double(p("SpeedingValue")).alias("speeding_percentage"),
        lenient_double(p("AnticipationDriverSupport")).alias("anticipation_score"),
        lenient_double(p("TotalFuelConsumption")).alias("total_fuel_liters"),
        hms_to_seconds(p("EngineRunningTime")).alias("engine_seconds"),
        F.coalesce(vehicles, F.lit(0)).cast("int").alias("vehicle_count"),
    ]


def telemetry_features(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(features, quarantine)`` from landed reports, latest delivery per report id.

    Features hold one typed row per parseable report; the quarantine holds
    ``report_id, received_at, source_file, reason, payload`` for the rest.
    """
    parsed = parse_reports(latest_reports(reports))
    good = parsed.where(~F.col("_bad")).select(*feature_columns())
    bad = parsed.where(F.col("_bad")).select(
        "report_id", "received_at", "source_file",
        F.lit("payload is not a valid JSON object").alias("reason"), "payload")
    return good, bad


def driver_lookup(drivers: DataFrame) -> DataFrame:
    """``(ref_key, driver_id)``: a report reference resolves to a driver id first,
    else to a card id; one driver per key (the smallest id on a clash)."""
    by_id = drivers.select(driver_key("driver_id").alias("ref_key"), F.lit(1).alias("_pri"), "driver_id")
    by_card = drivers.where(F.col("card_id").isNotNull()).select(
        driver_key("card_id").alias("ref_key"), F.lit(2).alias("_pri"), "driver_id")
    both = by_id.unionByName(by_card).where(F.col("ref_key").isNotNull())
    return (both.groupBy("ref_key").agg(F.min(F.struct("_pri", "driver_id")).alias("_b"))
            .select("ref_key", F.col("_b.driver_id").alias("driver_id")))


def driver_monthly_telemetry(features: DataFrame, drivers: DataFrame) -> DataFrame:
    """Reports matched to fleet drivers, rolled up per driver and report month."""
    matched = features.withColumn("ref_key", driver_key("driver_ref")).join(driver_lookup(drivers), "ref_key")
    both = F.col("total_fuel_liters").isNotNull() & F.col("distance_km").isNotNull()
    agg = matched.groupBy("driver_id", "period_start").agg(
        F.count("*").alias("reports"), F.sum("distance_km").alias("distance_km"),
        F.sum(F.when(both, F.col("total_fuel_liters"))).alias("_fuel"),
        F.sum(F.when(both, F.col("distance_km"))).alias("_fuel_km"),
        F.sum("harsh_braking_count").alias("_brakes"))
    return agg.select("driver_id", "period_start", "reports", "distance_km",
                      safe_div(F.lit(100.0) * F.col("_fuel"), F.col("_fuel_km")).alias("fuel_per_100km"),
                      safe_div(F.lit(100.0) * F.col("_brakes"), F.col("distance_km"))
                      .alias("harsh_braking_per_100km"))
