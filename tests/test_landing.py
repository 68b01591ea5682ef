"""Landed files are loaded once; replaced files, folds and interrupted loads leave the right rows and totals."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import trips as TR
from fleetlens.operators.current import current_trips
from fleetlens.plans import ingest as I
from fleetlens.plans import scoring as S
from fleetlens.plans import trips as T
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.landing import LandedTable
from fleetlens.sources.tables import DEPOTS, DRIVERS, TRIPS, read_table

MORNING = 1_714_550_400_000_000_000


def trip(n, km, arrived, driver="drv1 ", fuel=10.0, brakes=2):
    start = dt.datetime(2024, 5, 1 + n % 3, 8)
    return {"trip_id": n, "driver_id": driver, "start_date": start, "stop_date": start + dt.timedelta(hours=3), "distance_km": km,
            "total_fuel_liters": fuel, "harsh_braking_count": brakes, "driver_support_score": 50 + n,
            "ingested_at": dt.datetime(2024, 5, arrived)}


def land(folder, name, rows, time=MORNING):
    """Write made-up trips as one landed file, with a fixed file time."""
    os.makedirs(f"{folder}/trips.parquet", exist_ok=True)
    columns = {f.name: [r.get(f.name) for r in rows] for f in TRIPS.fields}
    types = {"LongType()": pa.int64(), "DoubleType()": pa.float64(), "StringType()": pa.string(), "BooleanType()": pa.bool_()}
    table = pa.table({f.name: pa.array(columns[f.name], types.get(str(f.dataType), pa.timestamp("us"))) for f in TRIPS.fields})
    path = f"{folder}/trips.parquet/{name}.parquet"
    pq.write_table(table, path)
    os.utime(path, ns=(time, time))


@pytest.fixture()
def landing(spark):
    spark.conf.set("spark.fleetlens.outputDir", tempfile.mkdtemp(prefix="fleetlens-out-"))
    return tempfile.mkdtemp(prefix="fleetlens landing-")


def kilometres(df):
    return {r.trip_id: r.distance_km for r in df.collect()}


def test_few_current_rows_are_found_without_shuffling_all(spark, landing):
    land(landing, "a", [trip(1, None, 2), trip(2, None, 2), trip(3, 50.0, 2), trip(4, 60.0, 2), trip(5, None, 2) | {"trip_id": None}])
    land(landing, "b", [trip(1, 70.0, 3), trip(2, 80.0, 1), trip(3, -1.0, 3)])
    I.trips_ingest(spark, landing)
    table = I.trip_table(spark, landing)
    invalid = table.current_where(~F.col("valid"))
    assert {r.trip_id: r.reason for r in invalid.collect()} == {
        2: "missing distance", 3: "distance not positive", None: "missing distance"}
    assert sorted(map(str, invalid.collect())) == sorted(map(str, table.current().where(~F.col("valid")).collect()))
    # The condition is part of the scan, so it comes before any shuffle.
    assert re.search(r"PushedFilters: \[[^]]*\bvalid\b", invalid._jdf.queryExecution().executedPlan().toString())


def test_a_replaced_file_with_the_same_time_and_row_count_counts(spark, landing):
    land(landing, "a", [trip(1, 100.0, 2), trip(2, 50.0, 2)])
    assert kilometres(I.trips_ingest(spark, landing)) == {1: 100.0, 2: 50.0}
    land(landing, "a", [trip(1, 175.0, 2), trip(2, 50.0, 2)])
    assert kilometres(I.trips_ingest(spark, landing)) == {1: 175.0, 2: 50.0}
    # A trip that the new version of the file lacks is gone, unless another file has it.
    land(landing, "b", [trip(1, 90.0, 1)])
    land(landing, "a", [trip(2, 51.0, 2)])
    assert kilometres(I.trips_ingest(spark, landing)) == {1: 90.0, 2: 51.0}


def test_a_second_landing_stores_only_its_own_rows(spark, landing):
    table = I.trip_table(spark, landing)
    land(landing, "a", [trip(n, 10.0, 2) for n in range(20)])
    I.trips_ingest(spark, landing)
    # Files that have been archived need not be there any more.
    shutil.rmtree(f"{landing}/trips.parquet")
    land(landing, "b", [trip(3, 11.0, 3), trip(30, 12.0, 3)])
    trips = kilometres(I.trips_ingest(spark, landing))
    assert len(trips) == 21 and trips[3] == 11.0
    assert spark.read.parquet(table.folder(1)).count() == 2
    I.trips_ingest(spark, landing)
    assert [b.number for b in table.batches()] == [0, 1]


def test_folding_and_interrupted_loads(spark, landing):
    table = LandedTable(spark, table_dir(spark, landing, "t"), TRIPS, "trip_id", "ingested_at")
    source = f"{landing}/trips.parquet"
    for day in range(1, 4):
        land(landing, f"f{day}", [trip(1, float(day), day), trip(10 + day, 5.0, day)])
        table.load(source, fold_at=3)
    assert [(b.number, b.first) for b in table.batches()] == [(0, 0), (1, 0), (2, 0), (3, 3)]
    assert kilometres(table.current()) == {1: 3.0, 11: 5.0, 12: 5.0, 13: 5.0}
    assert kilometres(table.current(until=1)) == {1: 2.0, 11: 5.0, 12: 5.0}
    land(landing, "f3", [trip(13, 6.0, 3)])
    assert table.load(source, fold_at=3) == 4
    assert kilometres(table.current()) == {1: 2.0, 11: 5.0, 12: 5.0, 13: 6.0}
    # Without the mark of a finished write, the batch is not there, and the next load writes it again.
    os.remove(f"{table.folder(4)}/_SUCCESS")
    assert kilometres(table.current()) == {1: 3.0, 11: 5.0, 12: 5.0, 13: 5.0}
    assert table.load(source, fold_at=3) == 4
    assert kilometres(table.current()) == {1: 2.0, 11: 5.0, 12: 5.0, 13: 6.0}


def rollup(df):
    return {r.driver_key: tuple(None if v is None else round(v, 9) for v in r[1:]) for r in df.collect()}


def test_driver_totals_follow_new_and_corrected_files(spark, landing):
    def nights():
        found = rollup(T.driver_rollup(spark, landing))
        assert found == rollup(TR.driver_rollup(current_trips(read_table(spark, landing, "trips"))))
        return found

    land(landing, "a", [trip(1, 100.0, 2), trip(2, 0.1, 2), trip(3, 70.0, 2, "DRV2", brakes=None), trip(4, 5.0, 2, "DRV3")])
    assert set(nights()) == {"DRV1", "DRV2", "DRV3"}
    # A correction, a trip that another driver drove, one that lost its fuel figure, and a new one.
    land(landing, "b", [trip(2, 0.3, 3), trip(3, 70.0, 3, "DRV1"), trip(4, 5.0, 3, "DRV3", fuel=None), trip(5, 8.0, 3, None)])
    assert set(nights()) == {"DRV1"}
    land(landing, "b", [trip(2, 0.2, 3), trip(6, 9.0, 3, "drv4")])
    assert set(nights()) == {"DRV1", "DRV2", "DRV3", "DRV4"}
    assert nights() == nights()


def test_only_new_files_are_read_for_the_driver_totals(spark, landing):
    rows = [trip(n, 10.0 + n, 2, f"D{n % 4}") for n in range(40)]
    land(landing, "a", rows)
    T.driver_rollup(spark, landing)
    shutil.rmtree(f"{landing}/trips.parquet")
    late = [trip(7, 99.0, 3, "D1"), trip(50, 1.0, 3, "D2")]
    land(landing, "b", late)
    found = rollup(T.driver_rollup(spark, landing))
    land(landing, "a", rows)
    assert found == rollup(TR.driver_rollup(current_trips(read_table(spark, landing, "trips"))))


def test_current_drivers_outlive_their_files(spark, landing):
    """Made-up drivers: the second file corrects one of the first, which has been archived by then."""
    def land_drivers(name, *rows):
        table = spark.createDataFrame([(d, km, dt.datetime(2024, 5, day)) for d, km, day in rows],
                                      "driver_id string, driven_km double, updated_at timestamp_ntz")
        empty = spark.createDataFrame([], DRIVERS)
        empty.unionByName(table, allowMissingColumns=True).coalesce(1).write.parquet(f"{landing}/{name}")
        os.rename(f"{landing}/{name}", f"{landing}/drivers.parquet")

    spark.createDataFrame([], DEPOTS).write.parquet(f"{landing}/depots.parquet")
    land_drivers("a", ("D1", 100.0, 1), ("D2", 200.0, 1))
    assert S.drivers_current(spark, landing).count() == 2
    os.rename(f"{landing}/drivers.parquet", f"{landing}/archived")
    land_drivers("b", ("D2", 250.0, 2), ("D3", 300.0, 2))
    found = {r.driver_id: r.driven_km for r in S.drivers_current(spark, landing).collect()}
    assert found.keys() == {"D1", "D2", "D3"} and found["D2"] == 250.0
