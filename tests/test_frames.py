"""Frame utilities: group ranking without one-task groups, numbering, top-k."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import frames
from fleetlens.operators.frames import number_rows, rank_within
from fleetlens.operators.profiling import describe_columns


@pytest.mark.parametrize("buckets", [4, 64])
def test_rank_within_equals_window_rank(spark, buckets):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(6000):
        g = int(rng.integers(0, 3))
        r = rng.random()
        if r < 0.35:
            v = 7.0                      # one value held by a third of the rows
        elif r < 0.38:
            v = None
        elif r < 0.40:
            v = float("nan")
        else:
            v = float(np.round(rng.normal(7.0, 2.0), 1))   # many small ties
        rows.append((i, g if g else None, v))    # group 0 becomes a null group
    df = spark.createDataFrame(rows, "id long, g long, v double")
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.asc_nulls_last("v"))))
    got = rank_within(df, ["g"], "v", buckets=buckets)
    assert got.count() == df.count()
    assert want.select("id", "rank").exceptAll(got.select("id", "rank")).count() == 0


def test_number_rows_is_a_dense_sequence(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    got = number_rows(df, [F.desc("k")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == sorted((r.k for r in got), reverse=True)


def test_quartiles_equal_those_of_all_values_at_once(spark):
    rng = np.random.default_rng(2)
    table = pd.DataFrame({"often": np.where(rng.random(5001) < 0.4, 7.0, rng.normal(7, 3, 5001)), "gone": np.nan,
                          "few": [1.0, 4.0] + [np.nan] * 4999, "whole": np.arange(5001)})
    df = spark.createDataFrame(table).repartition(5).withColumn("few", F.when(~F.isnan("few"), F.col("few")))
    rows = {r.column_name: r for r in describe_columns(df, list(table)).collect()}
    assert rows["gone"]["count"] == 0 and rows["gone"].p50 is None
    for c in ("often", "few", "whole"):
        expected = table[c].describe()
        assert [rows[c][k] for k in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")] == pytest.approx(expected.tolist())


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    """A group that fits one task as rows is still split when its pairs do not."""
    monkeypatch.setattr(frames, "TASK_PAIRS", 100)
    many = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(99, None)], "driver int, depot int").coalesce(1)
    few = spark.createDataFrame([(i, 0) for i in range(40)] + [(40, 1), (41, None)], "route int, depot int")
    pairs = frames.pairs_sharing(many, few, "depot", "driver")
    got = pairs.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.driver, r.route) for r in got) == sorted(
        [(d, r) for d in range(0, 60, 2) for r in range(40)] + [(d, 40) for d in range(1, 60, 2)])
    assert len({r.task for r in got}) > 4
