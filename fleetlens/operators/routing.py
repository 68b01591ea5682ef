"""Route metrics from landed routing-engine responses, and the refreshed route table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import safe_div
from fleetlens.operators.current import latest_per_key

STATIC_METRICS = ["total_distance_km", "avg_speed_kmh", "navigation_steps_count"]
HISTORY_METRICS = ["avg_compliance_index", "time_variability_min", "normalized_breakdown_rate",
                   "fuel_efficiency_lt_km"]


def route_static_features(responses: DataFrame) -> DataFrame:
    """Distance, speed and step count from each route's latest usable response.

    Usable means status OK with at least one alternative; the newest request
    wins, ties going to the larger request id. The first alternative is the
    preferred one; steps are counted in its first leg.
    """
    ok = responses.where((F.col("status") == F.lit("OK")) & (F.size("routes") > 0))
    latest = latest_per_key(ok.select("route_id", "requested_at", "request_id", "routes"),
                            "route_id", ["requested_at", "request_id"])
    first = F.col("routes")[0]
    km = first["distance"] / F.lit(1000.0)
    hours = first["duration"] / F.lit(3600.0)
    steps = F.get(first["legs"], 0)["steps"]
    return latest.select(
        "route_id", "request_id", km.alias("total_distance_km"),
        F.when(first["duration"] != F.lit(0.0), safe_div(km, hours)).alias("avg_speed_kmh"),
        F.when(steps.isNotNull(), F.size(steps)).cast("int").alias("navigation_steps_count"))


def refresh_route_metrics(routes: DataFrame, static: DataFrame, history: DataFrame) -> DataFrame:
    """Current routes with metrics replaced by fresher observations where available."""
    s = static.select("route_id", F.lit(True).alias("_s_present"),
                      *[F.col(c).alias(f"_s_{c}") for c in STATIC_METRICS])
    h = history.select("route_id", *[F.col(c).alias(f"_h_{c}") for c in HISTORY_METRICS])
    j = routes.join(s, "route_id", "left").join(h, "route_id", "left")
    has_static = F.col("_s_present").isNotNull()
    repl = {c: F.when(has_static, F.col(f"_s_{c}")).otherwise(F.col(c)).cast(routes.schema[c].dataType)
            for c in STATIC_METRICS}
    repl.update({c: F.coalesce(F.col(f"_h_{c}"), F.col(c)) for c in HISTORY_METRICS})
    return j.withColumns(repl).select(*routes.columns)
