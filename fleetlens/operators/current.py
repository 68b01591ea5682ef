"""Current rows: the newest version of each key in an append-only landed table.

``latest_per_key`` is a grouped ``max`` over a struct that leads with the ordering
columns. Unlike a ``row_number`` window it aggregates partially before the
shuffle, so a key with millions of repeated deliveries collapses map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: list[str] | str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` tuple.

    Rows that tie on the whole tuple are identical copies, as the landed tables
    promise, so the choice between them does not matter; any remaining
    columns still break ties deterministically because they sit in the struct.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.max(F.struct(*order, *rest)).alias("_latest")
    return df.groupBy(key).agg(packed).select(key, "_latest.*").select(*df.columns)


def current_drivers(drivers: DataFrame, depots: DataFrame | None = None) -> DataFrame:
    """Latest evaluation row per ``driver_id`` (newest ``updated_at`` wins).

    With ``depots`` given, adds ``known_depot``: whether ``depot_id`` names a real
    depot (a null id is not known). The depot table is a small fixed dimension,
    which AQE broadcasts when its measured size allows.
    """
    current = latest_per_key(drivers, "driver_id", "updated_at")
    if depots is None:
        return current
    known = depots.select(F.col("depot_id").alias("_depot"), F.lit(True).alias("_known")).distinct()
    return (current.join(known, current["depot_id"] == known["_depot"], "left")
            .withColumn("known_depot", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_depot", "_known"))


def current_routes(routes: DataFrame) -> DataFrame:
    """Latest row per ``route_id`` (newest ``updated_at`` wins); text is kept as stored."""
    return latest_per_key(routes, "route_id", "updated_at")


def current_trips(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``trip_id``: the newest delivery by ``ingested_at``.

    With ``columns``, only those (plus the key and arrival time) are carried:
    deliveries equal in ``trip_id`` and ``ingested_at`` are identical, so the
    projection does not change which values win, and the scan reads no more.
    """
    if columns:
        keep = list(dict.fromkeys(["trip_id", "ingested_at", *columns]))
        trips = trips.select(*keep)
    return latest_per_key(trips, "trip_id", "ingested_at")


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips whose timing and distance can be used: both timestamps set,
    stop not before start, and a known distance."""
    return trips.where(F.col("distance_km").isNotNull() & F.col("start_date").isNotNull()
                       & F.col("stop_date").isNotNull()
                       & (F.col("stop_date") >= F.col("start_date")))
