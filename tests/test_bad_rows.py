"""Landed rows that are malformed in ways that must not stop a job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.routing import route_static_features
from fleetlens.operators.telemetry import telemetry_features
from fleetlens.sources.files import read_csv, write_csv

REPORT = "report_id long, received_at timestamp, period_start date, source_file string, payload string"


def test_reports_with_broken_json_or_numbers(spark):
    # Payloads made up for the test.
    payloads = ["{'DriverRef':'X'}", '{"DriverRef":"X"} junk', '{"DriverRef":"X"} {"a":1}', '{"DriverRef":"X","HarshBrakeApplications":"NaN"}',
                '{"DriverRef":"X","HarshBrakeApplications":"1e300"}', '{"DriverRef":"X","HarshBrakeApplications":"7"} ']
    now = dt.datetime(2024, 1, 1)
    rows = [(i, now, now.date(), "f", p) for i, p in enumerate(payloads)]
    good, bad = telemetry_features(spark.createDataFrame(rows, REPORT))
    assert {r.report_id: r.harsh_braking_count for r in good.collect()} == {3: None, 4: None, 5: 7}
    assert {r.report_id for r in bad.collect()} == {0, 1, 2}


def test_routing_answer_without_legs(spark):
    answer = spark.sql("""SELECT 1L AS request_id, 'RTE1' AS route_id, timestamp'2024-01-01' AS requested_at, 'OK' AS status,
        array(named_struct('distance', 1000D, 'duration', 60D, 'legs', cast(array() AS array<struct<steps: array<string>>>))) AS routes""")
    row = route_static_features(answer).first()
    assert (row.total_distance_km, row.navigation_steps_count) == (1.0, None)


def test_csv_keeps_spaces_and_microseconds(spark, tmp_path):
    df = spark.sql("SELECT ' Ana ' AS name, timestamp'2024-05-06 07:08:09.123456' AS at")
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()
