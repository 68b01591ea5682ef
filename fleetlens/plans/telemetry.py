"""Telematics queries: typed report features with quarantine, and monthly driver rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import sql as Q
from fleetlens.operators import telemetry as TM
from fleetlens.operators.current import current_drivers
from fleetlens.plans.outputs import save
from fleetlens.sources.tables import read_table


def telemetry_frames(spark: SparkSession, data_dir: str):
    return TM.telemetry_features(read_table(spark, data_dir, "telemetry_reports"))


def telemetry_features(spark, data_dir) -> DataFrame:
    """Typed per-report features; unparseable payloads go to the quarantine table."""
    good, bad = telemetry_frames(spark, data_dir)
    save(spark, data_dir, "telemetry_quarantine", bad)
    return save(spark, data_dir, "telemetry_features", good)


def driver_monthly_telemetry(spark, data_dir) -> DataFrame:
    good, _ = telemetry_frames(spark, data_dir)
    drivers = current_drivers(read_table(spark, data_dir, "drivers"))
    return TM.driver_monthly_telemetry(good, drivers)


# ------------------------------------------------------------------ reference SQL

def _num(field: str) -> str:
    return f"TRY_CAST(replace(trim(json_extract_string(payload, '$.{field}')), ',', '.') AS DOUBLE)"


def _hms(field: str) -> str:
    from fleetlens.plans.trips import hms_sql
    return hms_sql(f"json_extract_string(payload, '$.{field}')")


TELEMETRY_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM telemetry_reports
           QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) = 1),
ok AS (SELECT * FROM r WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT report_id, trim(json_extract_string(payload, '$.DriverRef')) AS driver_ref, period_start,
       {_num('Distance')} AS distance_km, {_num('AverageFuelConsumption')} AS fuel_per_100km,
       CAST(trunc({_num('HarshBrakeApplications')}) AS BIGINT) AS harsh_braking_count,
       {_num('HarshBrakeApplicationsTLValue')} AS harsh_braking_per_100km,
       {_num('SpeedingValue')} AS speeding_percentage,
       {_num('AnticipationDriverSupport')} AS anticipation_score,
       {_num('TotalFuelConsumption')} AS total_fuel_liters,
       {_hms('EngineRunningTime')} AS engine_seconds,
       CAST(CASE WHEN json_type(payload, '$.EvaluationVehicles') = 'ARRAY'
                 THEN json_array_length(payload, '$.EvaluationVehicles') ELSE 0 END AS INTEGER) AS vehicle_count
FROM ok"""

DRIVER_MONTHLY_TELEMETRY_SQL = f"""
WITH f AS ({TELEMETRY_FEATURES_SQL}),
cd AS {Q.latest('drivers', 'driver_id', 'updated_at')},
keys AS (SELECT upper(trim(driver_id)) AS k, 1 AS pri, driver_id FROM cd
         UNION ALL SELECT upper(trim(card_id)), 2, driver_id FROM cd WHERE card_id IS NOT NULL),
lk AS (SELECT k, arg_min(driver_id, (pri, driver_id)) AS driver_id FROM keys WHERE k IS NOT NULL GROUP BY k),
m AS (SELECT lk.driver_id, f.* EXCLUDE (driver_ref) FROM f JOIN lk ON upper(trim(f.driver_ref)) = lk.k)
SELECT driver_id, period_start, CAST(count(*) AS BIGINT) AS reports, sum(distance_km) AS distance_km,
       CASE WHEN sum(distance_km) FILTER (WHERE total_fuel_liters IS NOT NULL AND distance_km IS NOT NULL) = 0
            THEN NULL ELSE 100e0 * sum(total_fuel_liters) FILTER (WHERE total_fuel_liters IS NOT NULL
            AND distance_km IS NOT NULL) / sum(distance_km) FILTER (WHERE total_fuel_liters IS NOT NULL
            AND distance_km IS NOT NULL) END AS fuel_per_100km,
       CASE WHEN sum(distance_km) = 0 THEN NULL
            ELSE 100e0 * sum(harsh_braking_count) / sum(distance_km) END AS harsh_braking_per_100km
FROM m GROUP BY driver_id, period_start"""
