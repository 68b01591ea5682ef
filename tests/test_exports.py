"""CSV files that read back as they were written, and the lineage of scored columns."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.lineage import Lineage
from fleetlens.operators.scoring import DRIVER_METRICS, ROUTE_METRICS, driver_scores
from fleetlens.plans import exports as X
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.files import read_csv, write_csv
from fleetlens.sources.tables import SCHEMAS

TYPES = "id long, text string, number double, at timestamp_ntz, day date"
TEXTS = [None, "", " ", "  spaced\t", 'say "hi"', '"', '""', "a,b", "two\nlines", "\r\n", "cr\rlf", "\\", '\\"', "NaN", "null", "é", "é",
         "﻿mark", "#no comment", "'", "\n", "x" * 5000, "end\\"]
NUMBERS = [None, math.nan, 0.1 + 0.2, 1e-300, -1.7976931348623157e308, math.inf, -0.0, 1 / 3]


@pytest.fixture()
def odd_values(spark):
    rows = [(i, t, NUMBERS[i % len(NUMBERS)], dt.datetime(2024, 2, 29, 23, 59, 59, i), None if i % 3 else dt.date(1999, 1, 1))
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, TYPES)


def test_every_value_comes_back(spark, odd_values, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(odd_values.repartition(3), path)
    back = read_csv(spark, path, odd_values.schema)
    assert list(map(repr, back.orderBy("id").collect())) == list(map(repr, odd_values.orderBy("id").collect()))
    report = {r.column_name: r for r in X.compared("t", odd_values, back, "id").collect()}
    assert all(r.changed == 0 and r.rows == len(TEXTS) for r in report.values())
    assert (report["text"].nulls, report["number"].nulls, report["number"].nans) == (1, 3, 3)


def test_a_changed_value_is_counted(spark, odd_values):
    other = odd_values.where("id <> 4").withColumn("text", F.when(F.col("id") == 1, None).otherwise(F.col("text")))
    report = {r.column_name: r.changed for r in X.compared("t", odd_values, other, "id").collect()}
    assert report == {"id": 1, "text": 2, "number": 1, "at": 1, "day": 1}


def test_exports_equal_their_sources(spark, data_root):
    spark.conf.set("spark.fleetlens.outputDir", tempfile.mkdtemp(prefix="fleetlens-out-"))
    data_dir = f"{data_root}/odd"
    rows = X.scored_tables_export(spark, data_dir).collect()
    assert len(rows) == 23 + 19 + 12 and all(r.changed == 0 for r in rows)
    assert sum(r.nulls for r in rows) > 0
    files = sorted(glob.glob(os.path.join(table_dir(spark, data_dir, "export", "driver_route_assignment"), "part-*")))
    scores = [float(line.split(",")[4]) for f in files for line in open(f).read().splitlines()[1:]]
    assert scores == sorted(scores, reverse=True) and len(scores) == rows[-1].rows


def test_a_table_without_rows_lists_its_columns(spark, odd_values, tmp_path):
    write_csv(odd_values.limit(0), str(tmp_path / "none"))
    back = read_csv(spark, str(tmp_path / "none"), odd_values.schema)
    report = X.compared("t", odd_values.limit(0), back, "id").collect()
    assert [(r.column_name, r.rows, r.changed) for r in report] == [(c, 0, 0) for c in odd_values.columns]


def test_column_lineage(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in X.column_lineage(spark, sf001).collect()}
    assert len(rows) == 15 + 8 + 14 + 5
    assert rows["drivers", "driver_score_adjusted"].inputs == sorted(DRIVER_METRICS)
    assert rows["drivers", "km_balance"].inputs == ["driven_km"]
    assert rows["routes", "difficulty_tier"].inputs == sorted(ROUTE_METRICS)
    assert rows["routes", "efficiency_score"].inputs == ["avg_compliance_index", "avg_speed_kmh", "fuel_efficiency_lt_km"]
    sources = {name: {c for (t, c), r in rows.items() if r.source == name} for name in ("routing", "history", "stored", "computed")}
    assert sources["routing"] == {"total_distance_km", "avg_speed_kmh", "navigation_steps_count"}
    assert sources["history"] == {"avg_compliance_index", "time_variability_min", "normalized_breakdown_rate", "fuel_efficiency_lt_km"}
    assert all((r.formula is None) == (r.source == "stored") for r in rows.values())
    assert all(not r.inputs for r in rows.values() if r.source != "computed")
    assert rows["drivers", "driver_score_final"].formula == \
        "round((((0.4 * safety_score) + (0.35 * efficiency_score)) + (0.25 * compliance_score)), 2)"
    assert spark.read.json(table_dir(spark, sf001, "column_lineage")).count() == len(rows)


def test_lineage_follows_a_changed_formula(spark):
    scored = driver_scores(spark.createDataFrame([], SCHEMAS["drivers"]), complete_only_mean=False)
    changed = scored.withColumn("safety_score", F.col("safety_score") + F.col("driven_km")).withColumn("twice", 2 * F.col("safety_score"))
    assert "driven_km" not in Lineage(scored).inputs("safety_score")
    assert "driven_km" in Lineage(changed).inputs("twice")
    assert Lineage(changed).formula("twice") == "safety_score * 2"
