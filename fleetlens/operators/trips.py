"""Trip history: per-trip metrics and emissions, route history, driver rollups,
fleet emissions by period and savings projections.

All rollups are grouped aggregates (partial before the shuffle), so a driver or
route holding a large share of the trips is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clip, driver_key, hms_to_seconds, safe_div
from fleetlens.operators.frames import attach_one_row, pairs_sharing, rank_within
from fleetlens.session import checkpoint_dir

CO2_PER_LITRE = 2.68          # kg of CO2 per litre of diesel
CARBON_SLOPE = 35.0           # carbon score points lost per kg CO2/km
TREES_PER_TONNE = 45.0        # trees absorbing one tonne of CO2 a year
CAR_YEARS_PER_750_TONNES = 163.0

# Trip columns each operator reads (besides trip_id and ingested_at). Selecting
# them before the newest-delivery dedup lets the Parquet scan skip the rest.
VALID_COLUMNS = ["start_date", "stop_date", "distance_km"]
METRIC_COLUMNS = VALID_COLUMNS + ["engine_running_time", "harsh_braking_count", "total_fuel_liters",
                                  "fuel_idling_liters", "cruise_control_km"]
EMISSION_COLUMNS = VALID_COLUMNS + ["total_fuel_liters", "fuel_idling_liters"]
ROLLUP_COLUMNS = ["driver_id", "distance_km", "total_fuel_liters", "start_date", "harsh_braking_count",
                  "driver_support_score"]
ROUTE_HISTORY_COLUMNS = ["route_id", "actual_time_minutes", "planned_time_minutes", "had_breakdown",
                         "total_fuel_liters", "distance_km"]
REACH_COLUMNS = ["route_id", "driver_id"]


def duration_seconds(start: str = "start_date", stop: str = "stop_date"):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {stop})") / F.lit(1e6)


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Duration, engine time, speed, per-100 km rates and time shares per trip."""
    engine = hms_to_seconds("engine_running_time")
    return trips.select(
        "trip_id",
        (duration_seconds() / F.lit(3600.0)).alias("duration_hours"),
        engine.alias("engine_seconds"),
        safe_div(F.col("distance_km"), engine / F.lit(3600.0)).alias("speed_kmh"),
        safe_div(F.lit(100.0) * F.col("harsh_braking_count"), F.col("distance_km")).alias("harsh_braking_per_100km"),
        safe_div(F.lit(100.0) * F.col("total_fuel_liters"), F.col("distance_km")).alias("fuel_per_100km"),
        safe_div(F.col("fuel_idling_liters"), F.col("total_fuel_liters")).alias("idle_fuel_share"),
        safe_div(F.col("cruise_control_km"), F.col("distance_km")).alias("cruise_share"))


def trip_emissions(trips: DataFrame, slope: float = CARBON_SLOPE) -> DataFrame:
    """CO2 per trip (2.68 kg per litre), per km, while idling, and a carbon score."""
    co2 = F.lit(CO2_PER_LITRE) * F.col("total_fuel_liters")
    per_km = safe_div(co2, F.col("distance_km"))
    return trips.select("trip_id", co2.alias("co2_kg"), per_km.alias("co2_per_km"),
                        (F.lit(CO2_PER_LITRE) * F.col("fuel_idling_liters")).alias("idle_co2_kg"),
                        clip(F.lit(100.0) - F.lit(float(slope)) * per_km).alias("carbon_score"))


def route_history_features(trips: DataFrame) -> DataFrame:
    """Observed route metrics: overrun, time spread, breakdown rate, litres per km."""
    fuel_km = F.when(F.col("total_fuel_liters").isNotNull() & (F.col("distance_km") > 0),
                     F.col("total_fuel_liters") / F.col("distance_km"))
    return (trips.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count("*").alias("trips"),
        safe_div(F.avg("actual_time_minutes"), F.avg("planned_time_minutes")).alias("avg_compliance_index"),
        F.stddev_samp("actual_time_minutes").alias("time_variability_min"),
        safe_div(F.count_if(F.col("had_breakdown")).cast("double"), F.count("had_breakdown").cast("double"))
        .alias("normalized_breakdown_rate"),
        F.avg(fuel_km).alias("fuel_efficiency_lt_km")))


def emission_trips(trips: DataFrame) -> DataFrame:
    """Trips usable for emissions: distance > 0, fuel and start known, a driver key."""
    return (trips.where((F.col("distance_km") > 0) & F.col("total_fuel_liters").isNotNull()
                        & F.col("start_date").isNotNull())
            .withColumn("driver_key", driver_key("driver_id"))
            .where(F.col("driver_key").isNotNull()))


def driver_rollup(trips: DataFrame, slope: float = CARBON_SLOPE, with_span: bool = False) -> DataFrame:
    """Per driver key: trips, km, fuel, CO2, rates (ratios of sums) and carbon score.

    ``with_span`` adds each driver's first and last trip start (``_first``,
    ``_last``), so fleet figures need no second pass over the trips.
    """
    t = emission_trips(trips)
    counted_km = F.when(F.col("harsh_braking_count").isNotNull(), F.col("distance_km"))
    span = [F.min("start_date").alias("_first"), F.max("start_date").alias("_last")] if with_span else []
    agg = t.groupBy("driver_key").agg(
        F.count("*").alias("trips"), F.sum("distance_km").alias("total_km"),
        F.sum("total_fuel_liters").alias("total_fuel_liters"),
        F.sum("harsh_braking_count").alias("_brakes"), F.sum(counted_km).alias("_brake_km"),
        F.avg("driver_support_score").alias("mean_driver_support"), *span)
    return driver_rates(agg, slope)


def driver_rates(sums: DataFrame, slope: float = CARBON_SLOPE) -> DataFrame:
    """CO2, rates and carbon score from each driver's summed trips; other columns that start with ``_`` stay."""
    co2 = F.lit(CO2_PER_LITRE) * F.col("total_fuel_liters")
    per_km = safe_div(co2, F.col("total_km"))
    return sums.select(
        "driver_key", "trips", "total_km", "total_fuel_liters", co2.alias("co2_kg"), per_km.alias("co2_per_km"),
        safe_div(F.lit(100.0) * F.col("_brakes"), F.col("_brake_km")).alias("harsh_braking_per_100km"),
        "mean_driver_support", clip(F.lit(100.0) - F.lit(float(slope)) * per_km).alias("carbon_score"),
        *[c for c in ("_first", "_last") if c in sums.columns])


#: Kilometres and litres are summed in whole millionths, so that a sum loses exactly what is taken from it again.
MILLIONTHS = 1_000_000
TOTALS = ["trips", "km", "fuel", "brakes", "brake_km", "support", "support_trips"]


def driver_totals(trips: DataFrame) -> DataFrame:
    """``driver_key`` and the columns of ``TOTALS``: whole numbers that can be added up and subtracted."""
    km, fuel = (F.round(F.col(c) * MILLIONTHS).cast("long") for c in ("distance_km", "total_fuel_liters"))
    braked = F.col("harsh_braking_count").isNotNull()
    parts = [F.lit(1), km, fuel, F.col("harsh_braking_count"), F.when(braked, km), F.col("driver_support_score"),
             F.col("driver_support_score").isNotNull().cast("long")]
    return emission_trips(trips).groupBy("driver_key").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in zip(TOTALS, parts, strict=True)])


def changed_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Driver totals once the trips ``before`` are taken out and the trips ``after`` put in; drivers without trips go."""
    gone = driver_totals(before).select("driver_key", *[(-F.col(c)).alias(c) for c in TOTALS])
    summed = totals.unionByName(gone).unionByName(driver_totals(after)).groupBy("driver_key").agg(
        *[F.sum(c).alias(c) for c in TOTALS])
    return summed.where("trips > 0")


def rollup_of_totals(totals: DataFrame, slope: float = CARBON_SLOPE) -> DataFrame:
    """The rollup that ``driver_rollup`` gives for the same trips."""
    whole = lambda c: F.col(c) / F.lit(float(MILLIONTHS))
    return driver_rates(totals.select(
        "driver_key", "trips", whole("km").alias("total_km"), whole("fuel").alias("total_fuel_liters"),
        F.col("brakes").alias("_brakes"), whole("brake_km").alias("_brake_km"),
        safe_div(F.col("support").cast("double"), F.col("support_trips")).alias("mean_driver_support")), slope)


def fleet_emissions(trips: DataFrame) -> DataFrame:
    """Fleet totals and annualised CO2, with each driver's percent gap to the fleet rate.

    One pass over the trips: the per-driver rollup (with first and last trip)
    is pinned in the shared checkpoint folder and every fleet figure comes from it.
    """
    checkpoint_dir(trips.sparkSession)
    return against_fleet(driver_rollup(trips, with_span=True).checkpoint(eager=True))


def against_fleet(rollup: DataFrame) -> DataFrame:
    """Fleet figures and each driver's gap, from a driver rollup that has trip spans."""
    span = rollup.agg((F.datediff(F.to_date(F.max("_last")), F.to_date(F.min("_first"))) + F.lit(1))
                      .alias("_days"))
    fleet = rollup.agg(F.sum("co2_kg").alias("fleet_co2_kg"),
                       safe_div(F.sum("co2_kg"), F.sum("total_km")).alias("fleet_co2_per_km"))
    fleet = attach_one_row(fleet, span).withColumn(
        "annual_co2_kg", safe_div(F.col("fleet_co2_kg") * F.lit(365.0), F.col("_days").cast("double")))
    return attach_one_row(rollup.select("driver_key", "co2_per_km"), fleet).select(
        "driver_key", "co2_per_km",
        safe_div(F.lit(100.0) * (F.col("co2_per_km") - F.col("fleet_co2_per_km")), F.col("fleet_co2_per_km"))
        .alias("gap_percent"), "fleet_co2_kg", "fleet_co2_per_km", "annual_co2_kg")


def emissions_by_period(trips: DataFrame, period: str = "month") -> DataFrame:
    """CO2 per driver and period, the period's fleet rate, eco rank and trend.

    The eco rank is spread over value buckets of each period (``rank_within``),
    so a busy month is not one task; the trend window covers one driver's periods.
    """
    if period not in ("month", "quarter", "year"):
        raise ValueError("period must be month, quarter or year")
    t = emission_trips(trips).withColumn("period_start", F.to_date(F.date_trunc(period, "start_date")))
    per = t.groupBy("driver_key", "period_start").agg(
        F.sum("distance_km").alias("_km"), F.sum("total_fuel_liters").alias("_fuel"))
    per = per.withColumns({"co2_kg": F.lit(CO2_PER_LITRE) * F.col("_fuel")})
    per = per.withColumn("co2_per_km", safe_div(F.col("co2_kg"), F.col("_km")))
    # One row per driver and period, read twice below: pin it so trips are scanned once.
    checkpoint_dir(per.sparkSession)
    per = per.checkpoint(eager=True)
    fleet = per.groupBy("period_start").agg(
        safe_div(F.sum("co2_kg"), F.sum("_km")).alias("fleet_co2_per_km"))
    per = per.join(fleet, "period_start")
    trend_w = Window.partitionBy("driver_key").orderBy("period_start")
    per = per.withColumn("trend", F.col("co2_per_km") - F.lag("co2_per_km").over(trend_w))
    return rank_within(per, ["period_start"], "co2_per_km", "eco_rank").select(
        "driver_key", "period_start", "co2_kg", "co2_per_km", "fleet_co2_per_km", "eco_rank", "trend")


def co2_savings_projection(rollup: DataFrame, reduction: float = 0.2) -> DataFrame:
    """Fuel and CO2 saved by cutting fuel use by ``reduction``; trees and car-years."""
    fuel = rollup.agg(F.sum("total_fuel_liters").alias("fuel_liters"))
    saved = F.lit(float(reduction)) * F.col("fuel_liters")
    tonnes = F.lit(CO2_PER_LITRE) * saved / F.lit(1000.0)
    return fuel.select("fuel_liters", saved.alias("saved_liters"), tonnes.alias("saved_co2_tonnes"),
                       (F.lit(TREES_PER_TONNE) * tonnes).alias("trees"),
                       (F.lit(CAR_YEARS_PER_750_TONNES) * tonnes / F.lit(750.0)).alias("car_years"))


def trip_co2_estimate(rollup: DataFrame, drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """Expected CO2 of each same-depot (driver, route) and its gap to the fleet-average driver."""
    d = (drivers.where(F.col("depot_id").isNotNull())
         .select("driver_id", "depot_id", driver_key("driver_id").alias("driver_key"))
         .join(rollup.select("driver_key", "total_fuel_liters", "total_km"), "driver_key")
         .select("driver_id", "depot_id",
                 safe_div(F.lit(100.0) * F.col("total_fuel_liters"), F.col("total_km")).alias("_f100")))
    # Read for the mean, the number of pairs and the pairs; stored, so the trips are summed once.
    checkpoint_dir(d.sparkSession)
    d = d.checkpoint()
    mean = d.agg(F.avg("_f100").alias("_mean_f100"))
    r = routes.where(F.col("total_distance_km").isNotNull() & F.col("depot_id").isNotNull()).select(
        "route_id", "depot_id", "total_distance_km")
    pairs = attach_one_row(pairs_sharing(d, r, "depot_id", "driver_id"), mean)
    co2 = F.col("total_distance_km") / F.lit(100.0) * F.col("_f100") * F.lit(CO2_PER_LITRE)
    base = F.col("total_distance_km") / F.lit(100.0) * F.col("_mean_f100") * F.lit(CO2_PER_LITRE)
    return pairs.select("driver_id", "route_id", co2.alias("co2_kg"), (co2 - base).alias("gap_kg"))


def route_driver_reach(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers per route (HyperLogLog++, relative error ``rsd``)."""
    t = trips.withColumn("_k", driver_key("driver_id")).where(
        F.col("_k").isNotNull() & F.col("route_id").isNotNull())
    return t.groupBy("route_id").agg(F.approx_count_distinct("_k", rsd).alias("drivers"))
