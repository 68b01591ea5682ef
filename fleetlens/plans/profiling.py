"""Profiling queries: table shapes, summaries, quartiles, histograms, correlations,
data quality and the column catalog."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import is_number
from fleetlens.functions import sql as Q
from fleetlens.operators.frames import attach_one_row
from fleetlens.operators.current import current_drivers, current_routes, current_trips, valid_trips
from fleetlens.operators.profiling import (column_stats, describe_columns, equal_width_histogram,
                                           pearson_matrix)
from fleetlens.operators.scoring import DRIVER_METRICS, ROUTE_METRICS
from fleetlens.operators.trips import VALID_COLUMNS
from fleetlens.plans.scoring import SCORED_DRIVERS_SQL, scored_drivers
from fleetlens.plans.outputs import table_dir
from fleetlens.sources.tables import KEYS, SCHEMAS, read_table

FLEET_TABLES = ["depots", "drivers", "routes", "trips", "telemetry_reports", "routing_responses"]

# Declared value ranges of the landed driver and route metrics.
DECLARED_RANGES = {
    "dispatch_compliance": (0.0, 100.0),
    "driving_aggressiveness": (0.0, 100.0),
    "energy_efficiency": (30.0, 100.0),
    "total_distance_km": (50.0, 2000.0),
    "avg_speed_kmh": (30.0, 110.0),
    "navigation_steps_count": (5.0, 200.0),
    "avg_compliance_index": (0.8, 2.0),
    "normalized_breakdown_rate": (0.0, 0.3),
    "fuel_efficiency_lt_km": (0.15, 0.6),
}
# Ranges the data-quality report checks: the declared ones, the evaluated mileage
# band of a driver year, and non-negative trip distances.
QUALITY_RANGES = {
    "drivers": {**{c: DECLARED_RANGES[c] for c in ("dispatch_compliance", "driving_aggressiveness",
                                                   "energy_efficiency")},
                "driven_km": (5000.0, 35000.0)},
    "routes": {c: DECLARED_RANGES[c] for c in ROUTE_METRICS if c in DECLARED_RANGES},
    "trips": {"distance_km": (0.0, None)},
}

# Short descriptions of the catalogued columns.
DESCRIPTIONS = {
    "driver_id": "Driver identifier", "driver_name": "Driver full name",
    "card_id": "Driver card identifier", "depot_id": "Home depot",
    "dispatch_compliance": "Share of dispatch instructions followed (%)",
    "route_deviations": "Deviations from the planned route",
    "unauthorized_stops": "Stops not in the plan",
    "driven_km": "Kilometres driven this year",
    "eta_difference": "Arrival time error in minutes; positive is late",
    "unplanned_absences": "Absences without notice",
    "carbon_footprint": "CO2 emitted (kg)",
    "driving_aggressiveness": "Aggressive driving index (0-100)",
    "energy_efficiency": "Energy efficiency index (30-100)",
    "hired_on": "Hiring date", "updated_at": "Time of the evaluation row",
    "route_id": "Route identifier", "origin": "Start location", "destination": "End location",
    "total_distance_km": "Route length (km)", "avg_speed_kmh": "Average speed (km/h)",
    "navigation_steps_count": "Turn-by-turn steps of the route",
    "avg_compliance_index": "Actual over planned travel time",
    "time_variability_min": "Spread of travel time (minutes)",
    "normalized_breakdown_rate": "Breakdowns per trip",
    "fuel_efficiency_lt_km": "Litres of fuel per km",
    "lat": "Latitude (degrees)", "lon": "Longitude (degrees)",
}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored columns and distinct non-null keys of each landed table."""
    parts = []
    for name in FLEET_TABLES:
        df = read_table(spark, data_dir, name)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                            F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count"),
                            F.count_distinct(KEYS[name]).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_summary(spark, data_dir) -> DataFrame:
    d = current_drivers(read_table(spark, data_dir, "drivers"))
    r = current_routes(read_table(spark, data_dir, "routes"))
    return column_stats(d, DRIVER_METRICS, "drivers").unionByName(column_stats(r, ROUTE_METRICS, "routes"))


DESCRIBE_COLUMNS = DRIVER_METRICS + ["depot_id"]


def describe_table(spark, data_dir) -> DataFrame:
    d = current_drivers(read_table(spark, data_dir, "drivers"))
    return describe_columns(d, DESCRIBE_COLUMNS)


def correlation_matrix(spark, data_dir) -> DataFrame:
    r = current_routes(read_table(spark, data_dir, "routes"))
    return pearson_matrix(r, ROUTE_METRICS)


SCORE_COLUMNS = ["safety_score", "efficiency_score", "compliance_score", "driver_score_adjusted"]


def score_histogram(spark, data_dir, bins: int = 30) -> DataFrame:
    """30 equal-width bins of each driver score, built in one pass over a melted view."""
    d = scored_drivers(spark, data_dir)
    long = d.select(F.explode(F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(c).alias("v"))
                                        for c in SCORE_COLUMNS])).alias("_s")).select("_s.*")
    return equal_width_histogram(long, "v", bins, group="score_name").withColumnRenamed("count", "drivers")


TRIP_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def trip_quantiles_approx(spark, data_dir, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about n/accuracy) with bounded memory per column."""
    t = valid_trips(current_trips(read_table(spark, data_dir, "trips"), VALID_COLUMNS + ["total_fuel_liters"]))
    t = t.where(F.col("distance_km") > 0)
    t = t.select("distance_km",
                 (F.lit(100.0) * F.col("total_fuel_liters") / F.col("distance_km")).alias("fuel_per_100km"),
                 (F.expr("timestampdiff(MICROSECOND, start_date, stop_date)") / F.lit(60e6))
                 .alias("duration_minutes"))
    cols = ["distance_km", "fuel_per_100km", "duration_minutes"]
    wide = t.agg(*[F.percentile_approx(F.when(is_number(c), F.col(c)), TRIP_QUANTILES, accuracy).alias(c)
                   for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("quantile"),
                     F.col(c)[i].cast("double").alias("value"))
            for c in cols for i, q in enumerate(TRIP_QUANTILES)]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def data_quality_report(spark, data_dir) -> DataFrame:
    """Per stored column of drivers, routes and trips: nulls, NaNs, out-of-range values,
    repeated first-column keys and the fleet-size readiness flag.

    Each table is scanned by one aggregate plus one key count; NaN is counted as
    NaN, never as out of range.
    """
    trips = read_table(spark, data_dir, "trips")
    ready = trips.agg(((F.count("*") > 100) & (F.count_distinct("driver_id") >= 15)).alias("ready"))
    parts = []
    for name in ("drivers", "routes", "trips"):
        df = read_table(spark, data_dir, name)
        schema = SCHEMAS[name]
        aggs = [F.count("*").alias("_rows")]
        for f in schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"null_{f.name}"))
            floating = f.dataType.typeName() in ("double", "float")
            aggs.append((F.count_if(F.isnan(c)) if floating else F.lit(0).cast("long"))
                        .alias(f"nan_{f.name}"))
            lo, hi = QUALITY_RANGES[name].get(f.name, (None, None))
            out = F.lit(False)
            if lo is not None:
                out = out | (c < F.lit(lo))
            if hi is not None:
                out = out | (c > F.lit(hi))
            usable = c.isNotNull() & (~F.isnan(c) if floating else F.lit(True))
            aggs.append(F.count_if(usable & out).alias(f"oor_{f.name}"))
        wide = df.agg(*aggs)
        key = KEYS[name]
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
               .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dup")))
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.col("_rows").alias("rows"), F.col(f"null_{f.name}").alias("nulls"),
                         F.col(f"nan_{f.name}").alias("nans"), F.col(f"oor_{f.name}").alias("out_of_range"))
                for f in schema.fields]
        long = wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
        parts.append(attach_one_row(long, dup))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return attach_one_row(out, ready).select(
        "table_name", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
        F.col("nans").cast("long"), F.col("out_of_range").cast("long"),
        F.col("_dup").cast("long").alias("duplicate_keys"), "ready")


def catalog_of(spark, data_dir) -> DataFrame:
    rows = []
    frames = {"drivers": current_drivers(read_table(spark, data_dir, "drivers")),
              "routes": current_routes(read_table(spark, data_dir, "routes"))}
    counts = None
    for name, df in frames.items():
        c = df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
        for f in SCHEMAS[name].fields:
            lo, hi = DECLARED_RANGES.get(f.name, (None, None))
            rows.append((name, f.name, f.dataType.simpleString(), lo, hi, DESCRIPTIONS.get(f.name, "")))
    meta = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "range_min double, range_max double, description string")
    return meta.join(F.broadcast(counts), "table_name")


def dataset_catalog(spark, data_dir) -> DataFrame:
    """One row per stored driver and route column with type, declared range,
    description and current row count; also written as one nested JSON document."""
    cat = catalog_of(spark, data_dir)
    write_catalog_json(cat, table_dir(spark, data_dir, "catalog"))
    return cat


def write_catalog_json(catalog: DataFrame, path: str) -> None:
    """Write ``{table: {row_count, columns: {name: {type, range, description}}}}`` as JSON."""
    per_table = catalog.groupBy("table_name", "row_count").agg(F.map_from_entries(F.collect_list(
        F.struct("column_name", F.struct("data_type", "range_min", "range_max", "description"))))
        .alias("columns"))
    doc = per_table.agg(F.map_from_entries(F.collect_list(F.struct(
        "table_name", F.struct("row_count", "columns")))).alias("tables"))
    doc.coalesce(1).write.mode("overwrite").json(path)


# ------------------------------------------------------------------ reference SQL

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS column_count, "
    f"CAST(count(DISTINCT {KEYS[t]}) AS BIGINT) AS distinct_keys FROM {t}" for t in FLEET_TABLES)


def _stats_sql(table_sql: str, table: str | None, cols) -> str:
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        tn = f"'{table}' AS table_name, " if table else ""
        parts.append(f"SELECT {tn}'{c}' AS column_name, count({x}) FILTER (WHERE {Q.is_number(c)}) AS n, "
                     f"avg({x}) FILTER (WHERE {Q.is_number(c)}) AS mean, "
                     f"CASE WHEN count({x}) FILTER (WHERE {Q.is_number(c)}) >= 2 THEN "
                     f"stddev_samp({x}) FILTER (WHERE {Q.is_number(c)}) END AS std, "
                     f"min({x}) FILTER (WHERE {Q.is_number(c)}) AS min, "
                     f"max({x}) FILTER (WHERE {Q.is_number(c)}) AS max FROM {table_sql}")
    return " UNION ALL ".join(parts)


COLUMN_SUMMARY_SQL = (_stats_sql(Q.latest("drivers", "driver_id", "updated_at"), "drivers", DRIVER_METRICS)
                      + " UNION ALL "
                      + _stats_sql(Q.latest("routes", "route_id", "updated_at"), "routes", ROUTE_METRICS))

DESCRIBE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
    f"quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM "
    f"{Q.latest('drivers', 'driver_id', 'updated_at')} WHERE {Q.is_number(c)})" for c in DESCRIBE_COLUMNS)


def _corr_sql() -> str:
    parts = []
    src = Q.latest("routes", "route_id", "updated_at")
    for a in ROUTE_METRICS:
        for b in ROUTE_METRICS:
            both = f"{Q.is_number(a)} AND {Q.is_number(b)}"
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({xa}) FILTER (WHERE {both}) > 0 "
                 f"AND stddev_samp({xb}) FILTER (WHERE {both}) > 0 THEN "
                 + ("1e0" if a == b else f"greatest(-1e0, least(1e0, covar_samp({xa}, {xb}) FILTER (WHERE {both}) / "
                    f"(stddev_samp({xa}) FILTER (WHERE {both}) * stddev_samp({xb}) FILTER (WHERE {both}))))")
                 + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM {src}")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

SCORE_HISTOGRAM_SQL = f"""
WITH d AS ({SCORED_DRIVERS_SQL}),
m AS ({' UNION ALL '.join(f"SELECT '{c}' AS score_name, {c} AS v FROM d" for c in SCORE_COLUMNS)}),
{Q.histogram_sql('m', 'v', 30, 'drivers', group='score_name')}"""
