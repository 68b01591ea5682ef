"""Profiling operators: shapes, summaries, quantiles, histograms and correlations.

Every statistic but the quartiles is one aggregate pass (partial aggregation
before the shuffle), and wide tables are reshaped after it. Quartiles sort the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import is_number, safe_div
from fleetlens.operators.frames import attach_one_row, place_within


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``x`` over edges ``lo + i*(hi-lo)/bins`` (the last edge is ``hi``).

    The first guess from the scaled offset is corrected against the edges
    themselves, so a value on an edge always lands in the bin the edge opens.
    """
    step = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(i.cast("double") * step + lo)

    guess = F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when(x < edge(guess), guess - F.lit(1)).otherwise(guess)
    return F.when((down < F.lit(bins - 1)) & (x >= edge(down + F.lit(1))), down + F.lit(1)).otherwise(down)


def equal_width_histogram(df: DataFrame, col: str, bins: int, group: str | None = None,
                          times: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of ``col`` (per ``group``).

    Bin ``i`` (1-based) covers ``[lo, hi)`` and the last also holds the maximum;
    a constant column is widened by 0.5 each way. Every bin gets a row, empty
    bins with count 0. Nulls and NaNs are skipped. A row counts as often as its
    column ``times`` says, once if there is none.
    """
    keys = [group] if group else []
    vals = df.where(is_number(col)).select(*keys, F.col(col).cast("double").alias("_x"),
                                           (F.col(times) if times else F.lit(1)).alias("_n"))
    stats = vals.groupBy(*keys).agg(F.min("_x").alias("_a"), F.max("_x").alias("_b"))
    same = F.col("_a") == F.col("_b")
    stats = stats.select(*keys, F.when(same, F.col("_a") - F.lit(0.5)).otherwise(F.col("_a")).alias("_lo"),
                         F.when(same, F.col("_b") + F.lit(0.5)).otherwise(F.col("_b")).alias("_hi"))
    placed = (vals.join(stats, keys) if keys else attach_one_row(vals, stats))
    placed = placed.select(*keys, "_n", (_bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins)
                                         + F.lit(1)).alias("bin"))
    counts = placed.groupBy(*keys, "bin").agg(F.sum("_n").alias("count"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    frame = stats.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    frame = frame.select(*keys, F.col("bin").cast("int").alias("bin"),
                         ((F.col("bin") - F.lit(1)).cast("double") * step + F.col("_lo")).alias("lo"),
                         F.when(F.col("bin") == F.lit(bins), F.col("_hi"))
                         .otherwise(F.col("bin").cast("double") * step + F.col("_lo")).alias("hi"))
    return (frame.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` (including a = b) over rows where
    both are numbers; null when either is constant there or fewer than 2 rows remain.

    One aggregate computes all pair moments at once, then ``stack`` reshapes it.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = is_number(a) & is_number(b)
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{j}"
            aggs += [F.covar_samp(xa, xb).alias(f"c{tag}"), F.stddev_samp(xa).alias(f"sa{tag}"),
                     F.stddev_samp(xb).alias(f"sb{tag}"), F.count(xa).alias(f"n{tag}")]
            pairs.append((i, j))
    moments = df.agg(*aggs)
    exprs = []
    for i, j in pairs:
        tag = f"{i}_{j}"
        r = F.when((F.col(f"n{tag}") >= 2) & (F.col(f"sa{tag}") > 0) & (F.col(f"sb{tag}") > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), safe_div(
                       F.col(f"c{tag}"), F.col(f"sa{tag}") * F.col(f"sb{tag}")))))
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        exprs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), r.alias("r")))
        if i != j:
            exprs.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), r.alias("r")))
    return moments.select(F.explode(F.array(*exprs)).alias("_p")).select("_p.*")


def column_stats(df: DataFrame, cols: list[str], table: str | None = None) -> DataFrame:
    """n, mean, sample std (null when n < 2), min and max of each column over numbers."""
    aggs = []
    for c in cols:
        x = F.when(is_number(c), F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"std_{c}"), F.min(x).alias(f"min_{c}"),
                 F.max(x).alias(f"max_{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(*([F.lit(table).alias("table_name")] if table else []),
                     F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"),
                     F.col(f"mean_{c}").alias("mean"),
                     F.when(F.col(f"n_{c}") >= 2, F.col(f"std_{c}")).alias("std"),
                     F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, p25, p50, p75``: exact quartiles over numbers, interpolated at ``q * (n - 1)`` as pandas does.

    All values are sorted across the cluster and numbered, so no task holds a
    column; equal values are told apart by row, so a frequent one is split too.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.when(is_number(c), F.col(c).cast("double")).alias("value")) for c in cols]
    long = (df.select(F.explode(F.array(*values)).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
            .withColumn("row", F.monotonically_increasing_id()))
    placed = place_within(long, ["column_name"], ["value", "row"])
    # One row for each column.
    counts = F.broadcast(placed.groupBy("column_name").agg(F.count("*").alias("n")))
    away = {name: F.abs(F.col("place") - F.lit(1.0) - F.lit(q) * (F.col("n") - 1)) for name, q in QUARTILES.items()}
    return placed.join(counts, "column_name").groupBy("column_name").agg(
        *[F.sum(F.when(d < 1, (1 - d) * F.col("value"))).alias(name) for name, d in away.items()])


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column over numbers."""
    stats = column_stats(df, cols).withColumnRenamed("n", "count")
    return stats.join(F.broadcast(quartiles(df, cols)), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *QUARTILES, "max")
