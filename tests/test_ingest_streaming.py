"""Batch ingest and streaming jobs: final tables, idempotent re-runs and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetlens.plans import ingest as I
from fleetlens.plans import telemetry as TQ
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.tables import DRIVERS, TRIPS, read_table
from fleetlens.streaming import jobs as SJ
from fleetlens.streaming.batches import add_batch, current_rows
from tests.oracle import assert_same, duck


def _fresh_output(spark):
    spark.conf.set("spark.fleetlens.outputDir", tempfile.mkdtemp(prefix="fleetlens-out-"))


def test_trips_ingest_is_idempotent(spark, data_root):
    data_dir = f"{data_root}/odd"
    _fresh_output(spark)
    first = I.trips_ingest(spark, data_dir)
    assert_same(first, duck(data_dir), I.TRIPS_INGEST_SQL,
                cols=["trip_id", "driver_key", "trip_date", "distance_km", "total_fuel_liters", "ingested_at", "valid"])
    rows, invalid = first.count(), first.where("NOT valid").count()
    again = I.trips_ingest(spark, data_dir)
    assert again.count() == rows
    q = spark.read.parquet(os.path.join(spark.conf.get("spark.fleetlens.outputDir"),
                                        os.listdir(spark.conf.get("spark.fleetlens.outputDir"))[0],
                                        I.TRIP_QUARANTINE))
    assert q.where("valid").count() == 0
    assert q.count() == invalid


def test_stream_upsert_final_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    _fresh_output(spark)
    assert_same(SJ.trips_stream_upsert(spark, data_dir), duck(data_dir), SJ.TRIPS_STREAM_UPSERT_SQL)
    # A restart after the end changes nothing.
    assert_same(SJ.trips_stream_upsert(spark, data_dir), duck(data_dir), SJ.TRIPS_STREAM_UPSERT_SQL)


def test_daily_emissions_stream(spark, data_root):
    data_dir = f"{data_root}/odd"
    _fresh_output(spark)
    assert_same(SJ.daily_emissions_stream(spark, data_dir), duck(data_dir), SJ.DAILY_EMISSIONS_STREAM_SQL)
    assert_same(SJ.daily_emissions_stream(spark, data_dir), duck(data_dir), SJ.DAILY_EMISSIONS_STREAM_SQL)


def test_replayed_and_interrupted_batches_are_harmless(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    path = os.path.join(tempfile.mkdtemp(prefix="fleetlens-replay-"), "t")
    landed = read_table(spark, data_dir, "trips")
    add_batch(landed, path, 0, "trip_id", "ingested_at")
    add_batch(landed, path, 0, "trip_id", "ingested_at")
    # A write that stopped half way leaves files without the marker of a finished batch.
    landed.limit(5).withColumn("trip_id", F.lit(-1).cast("long")).write.parquet(f"{path}/batch=1")
    os.remove(f"{path}/batch=1/_SUCCESS")
    table = current_rows(spark, path, landed.schema, "trip_id", "ingested_at")
    assert_same(table.select(*SJ.STREAM_TRIP_COLUMNS), duck(data_dir), SJ.TRIPS_STREAM_UPSERT_SQL)
    add_batch(landed, path, 1, "trip_id", "ingested_at")
    table = current_rows(spark, path, landed.schema, "trip_id", "ingested_at")
    assert_same(table.select(*SJ.STREAM_TRIP_COLUMNS), duck(data_dir), SJ.TRIPS_STREAM_UPSERT_SQL)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_corrections_that_change_the_day_or_the_depot(spark):
    """Made-up trips: one moves to another day, one loses its fuel figure, and a driver changes depot."""
    landing = tempfile.mkdtemp(prefix="fleetlens-landing-")
    day = lambda d, hour=8: dt.datetime(2024, 5, d, hour)

    def trip(n, start, fuel, arrived):
        return {"trip_id": n, "driver_id": " drv1", "start_date": start, "distance_km": 10.0,
                "total_fuel_liters": fuel, "ingested_at": arrived}

    def land(name, schema, rows):
        _rows(spark, schema, rows).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")

    def totals():
        return sorted((r.trip_date.day, r.depot_id, r.trips) for r in SJ.daily_emissions_stream(spark, landing).collect())

    _fresh_output(spark)
    land("drivers", DRIVERS, [{"driver_id": "DRV1", "depot_id": 1, "updated_at": day(1)},
                              {"driver_id": "drv1 ", "depot_id": 1, "updated_at": day(1)}])
    land("trips", TRIPS, [trip(1, day(1), 5.0, day(3)), trip(2, day(2), 5.0, day(3)), trip(3, day(4), 5.0, day(5))])
    assert totals() == [(1, 1, 1), (2, 1, 1), (4, 1, 1)]
    assert SJ.trips_stream_upsert(spark, landing).count() == 3
    assert I.trips_ingest(spark, landing).count() == 3
    land("trips", TRIPS, [trip(1, day(2), 5.0, day(6)), trip(3, day(4), None, day(6))])
    land("drivers", DRIVERS, [{"driver_id": "DRV1", "depot_id": 2, "updated_at": day(6)}])
    assert totals() == [(2, 2, 2)]
    for table in (SJ.trips_stream_upsert(spark, landing), I.trips_ingest(spark, landing)):
        assert sorted((r.trip_id, r.start_date.day) for r in table.collect()) == [(1, 2), (2, 2), (3, 4)]


def test_telemetry_stream_equals_batch(spark, data_root):
    data_dir = f"{data_root}/odd"
    _fresh_output(spark)
    got = SJ.telemetry_stream_ingest(spark, data_dir)
    assert_same(got, duck(data_dir), TQ.TELEMETRY_FEATURES_SQL, cols=got.columns)


def test_stream_restart_with_new_files_equals_one_run(spark, data_root):
    """Land the trips in three parts, stop after the first, restart: same final tables."""
    src = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="fleetlens-landing-")
    trips = read_table(spark, src, "trips")
    seconds = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    lo, hi = [r for r in trips.select(F.percentile(seconds, [1 / 3, 2 / 3])).first()[0]]
    parts = [trips.where(seconds <= lo), trips.where((seconds > lo) & (seconds <= hi)), trips.where(seconds > hi)]
    read_table(spark, src, "drivers").write.parquet(os.path.join(landing, "drivers.parquet"))
    parts[0].coalesce(1).write.parquet(os.path.join(landing, "trips.parquet"))
    _fresh_output(spark)
    SJ.trips_stream_upsert(spark, landing, max_files=1)
    SJ.daily_emissions_stream(spark, landing, max_files=1)
    for p in parts[1:]:
        p.coalesce(2).write.mode("append").parquet(os.path.join(landing, "trips.parquet"))
    con = duck(src)
    assert_same(SJ.trips_stream_upsert(spark, landing, max_files=1), con, SJ.TRIPS_STREAM_UPSERT_SQL)
    assert_same(SJ.daily_emissions_stream(spark, landing, max_files=1), con, SJ.DAILY_EMISSIONS_STREAM_SQL)


def test_corrected_trip_leaves_the_quarantine(spark):
    landing = tempfile.mkdtemp(prefix="fleetlens-quarantine-")
    _fresh_output(spark)
    start, stop = dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 1, 12)
    trip = lambda n, km, day: {"trip_id": n, "vin": f"V{n}", "start_date": start, "stop_date": stop, "distance_km": km,
                               "ingested_at": dt.datetime(2024, 5, day)}

    def land(rows):
        _rows(spark, TRIPS, rows).coalesce(1).write.mode("append").parquet(f"{landing}/trips.parquet")
        return I.trips_ingest(spark, landing), spark.read.parquet(table_dir(spark, landing, I.TRIP_QUARANTINE))

    # Made-up trips: trip 1 first arrives without a distance, trip 2 is fine.
    _, quarantine = land([trip(1, None, 2), trip(2, 50.0, 2)])
    assert [(r.trip_id, r.reason) for r in quarantine.collect()] == [(1, "missing distance")]
    trips, quarantine = land([trip(1, 80.0, 3)])
    assert trips.where("valid").count() == 2
    assert quarantine.count() == 0
