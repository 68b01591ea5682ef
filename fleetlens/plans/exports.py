"""What leaves the fleet tables for people: scored tables as CSV, and where each of their columns comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import auction as AU
from fleetlens.operators.lineage import Lineage
from fleetlens.operators.routing import route_static_features
from fleetlens.operators.scoring import driver_scores, route_scores
from fleetlens.operators.trips import route_history_features
from fleetlens.plans import matching as MQ
from fleetlens.plans.outputs import save, table_dir
from fleetlens.plans.scoring import scored_drivers, scored_routes
from fleetlens.sources.files import read_csv, write_csv
from fleetlens.sources.tables import KEYS, read_table

LINEAGE = "table_name string, column_name string, source string, inputs array<string>, formula string"


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, formula and stored inputs of every column of the scored tables, also written as JSON.

    All of it is read from the plans of the scoring, routing and trip-history
    functions, so it follows them when a formula changes. No row is read.
    """
    table = lambda name: read_table(spark, data_dir, name)
    refreshed = {"routing": Lineage(routing := route_static_features(table("routing_responses"))),
                 "history": Lineage(history := route_history_features(table("trips")))}
    origin = {c: "routing" for c in routing.columns} | {c: "history" for c in history.columns}
    # Scores without the rule that one unusable metric empties all of them, which would name every metric everywhere.
    scored = {"drivers": driver_scores(table("drivers"), complete_only_mean=False), "routes": route_scores(table("routes")).drop("tier_order")}
    rows = []
    for name, df in scored.items():
        lineage, stored = Lineage(df), table(name).columns
        for column in df.columns:
            if column not in stored:
                rows.append((name, column, "computed", lineage.inputs(column), lineage.formula(column)))
            elif name == "routes" and column in origin and column != KEYS[name]:
                rows.append((name, column, origin[column], [], refreshed[origin[column]].formula(column)))
            else:
                rows.append((name, column, "stored", [], None))
    found = spark.createDataFrame(rows, LINEAGE)
    save(spark, data_dir, "column_lineage", found, fmt="json")
    return found


def scored_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored drivers, scored routes and the assignment as headed CSV, and compare what is read back.

    The sources are stored first, so that the comparison is with the very rows that
    were written. One row for each column of each file; ``changed`` counts its
    values that differ from the source's.
    """
    drivers = save(spark, data_dir, "drivers_scored", scored_drivers(spark, data_dir))
    routes = save(spark, data_dir, "routes_scored", scored_routes(spark, data_dir).drop("tier_order"))
    x = MQ.MatchInputs(spark, data_dir, drivers, routes)
    pairs = AU.optimal_assignment(x.drivers, x.routes, "depot_id")
    detail = save(spark, data_dir, "assignments", MQ.assignment_detail_of(x, pairs))
    exports = [("scored_drivers", drivers, "driver_id"), ("scored_routes", routes, "route_id"),
               ("driver_route_assignment", detail.drop("depot_id").orderBy(F.desc("match_score"), "route_id"), "route_id")]
    reports = []
    for name, source, key in exports:
        path = table_dir(spark, data_dir, "export", name)
        write_csv(source, path)
        reports.append(compared(name, source, read_csv(spark, path, source.schema), key))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def compared(name: str, source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Per column of ``copy``: its rows, nulls and NaNs, and how many values differ from the row of ``source`` with the same ``key``.

    A row that only one side has counts as changed in every column.
    """
    floats = {f.name for f in source.schema.fields if f.dataType.typeName() in ("double", "float")}
    pair = lambda df, side: df.select(F.struct(*df.columns).alias(side), F.col(key).alias(f"{side}_key"))
    both = pair(source, "old").join(pair(copy, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    here = F.col("new").isNotNull()
    counts = []
    for c in copy.columns:
        old, new = F.col("old")[c], F.col("new")[c]
        same = F.col("old").isNotNull() & here & old.eqNullSafe(new)
        counts.append(F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count_if(here).alias("rows"),
                               F.count_if(here & new.isNull()).alias("nulls"),
                               (F.count_if(F.isnan(new)) if c in floats else F.lit(0).cast("long")).alias("nans"),
                               F.count_if(~same).alias("changed")))
    return both.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
