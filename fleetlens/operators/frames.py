"""Small DataFrame utilities shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a global statistic) to every row.

    ``one_row`` must be a global aggregate, so it has exactly one row and is
    broadcast; this is never used to pair two growing tables.
    """
    return df.crossJoin(F.broadcast(one_row))


#: Pairs that one task of ``pairs_sharing`` makes, about.
TASK_PAIRS = 2_000_000


def pairs_sharing(many: DataFrame, few: DataFrame, by: str, key: str) -> DataFrame:
    """Every pair of rows with equal ``by``, made by tasks of about equal size.

    The pairs can be thousands of times the rows, so the rows of ``many`` are dealt
    out by ``key`` according to the number of pairs to come, and not by their own
    bytes or by group. ``few`` goes to every executor whole. Both inputs are read
    twice, so they should be stored or cheap.
    """
    counts = many.groupBy(by).agg(F.count("*").alias("_many")).join(few.groupBy(by).agg(F.count("*").alias("_few")), by)
    pairs = counts.agg(F.sum(F.col("_many") * F.col("_few"))).first()[0] or 0
    tasks = -(-pairs // TASK_PAIRS)
    return (many.repartition(tasks, key) if tasks > 1 else many).join(F.broadcast(few), by)


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Number rows 1.. in a total order without a single-partition window.

    The sort is range-partitioned across the cluster and pinned by a checkpoint
    (in the shared checkpoint folder); per-partition counts (one row per
    partition) give each partition its offset.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_off"))


def place_within(df: DataFrame, groups: list[str], order) -> DataFrame:
    """Add ``place``: 1, 2, ... within each group, without a task that holds a whole group."""
    numbered = number_rows(df, [*groups, *order])
    first = numbered.groupBy(*groups).agg(F.min("position").alias("_first"))
    return numbered.join(first, groups).withColumn("place", F.col("position") - F.col("_first") + 1).drop("position", "_first")


def ranked_top(df: DataFrame, k: int, order, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a top-k report).

    Spark plans ``orderBy().limit()`` as a distributed top-k; the numbering
    window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, group: list[str], value: str, name: str = "rank",
                buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """``rank()`` over ``group`` ordered by ``value`` ascending (NaN, then nulls, last),
    without placing a whole group in one task.

    Approximate percentiles cut each group into value buckets; a value equal to
    a cut point gets a bucket of its own, so equal values always share a bucket
    and buckets are ordered like their values. The rank is the number of rows in
    lower buckets plus the rank inside the bucket. A single-valued bucket (a cut
    point, NaN or null, however many rows it holds) needs no sort: all its rows
    tie. Only the rows strictly between two cut points, about a ``1/buckets``
    share of the group, meet in one window partition. The input is checkpointed
    first, since every step reads it.
    """
    # The input is read by several stages below; pin it once in the shared
    # checkpoint folder so its upstream plan runs only once.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    v = F.col(value)
    finite = v.isNotNull() & ~F.isnan(v)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = (df.where(finite).groupBy(*group)
            .agg(F.percentile_approx(value, probs, accuracy).alias("_cuts")))
    below = F.size(F.filter(F.col("_cuts"), lambda c: c < v))
    on_cut = F.exists(F.col("_cuts"), lambda c: c == v)
    bucket = (F.when(v.isNull(), F.lit(2 * buckets + 4))
              .when(F.isnan(v), F.lit(2 * buckets + 3))
              .otherwise(F.lit(2) * F.coalesce(below, F.lit(0))
                         + F.when(F.coalesce(on_cut, F.lit(False)), F.lit(1)).otherwise(F.lit(0))))
    tagged = join_null_safe(df, cuts, group, "left").withColumn("_bk", bucket).drop("_cuts")
    single = (F.col("_bk") % F.lit(2) == F.lit(1)) | (F.col("_bk") >= F.lit(2 * buckets + 3))
    counts = tagged.groupBy(*group, "_bk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group, "_bk").orderBy(v.asc())
    ties = tagged.where(single).withColumn("_local", F.lit(1))
    mixed = tagged.where(~single).withColumn("_local", F.rank().over(inner))
    ranked = join_null_safe(ties.unionByName(mixed), offsets, [*group, "_bk"], "inner")
    return ranked.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_bk", "_local", "_off")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (still a hash join on the keys)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
