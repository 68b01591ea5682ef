"""Driver and route scoring.

Component scores are weighted sums of clipped metrics; overall scores combine
them; mileage levelling nudges the final driver score toward equal workload.
All weights are keyword parameters whose defaults are the published formulas.
Everything is a projection except the fleet mileage mean and deviation, a
one-row aggregate that is broadcast back (its size is one row by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import all_numbers, clip, is_number, r2
from fleetlens.operators.frames import attach_one_row

DRIVER_METRICS = ["dispatch_compliance", "route_deviations", "unauthorized_stops",
                  "driven_km", "eta_difference", "unplanned_absences", "carbon_footprint",
                  "driving_aggressiveness", "energy_efficiency"]
ROUTE_METRICS = ["total_distance_km", "avg_speed_kmh", "navigation_steps_count",
                 "avg_compliance_index", "time_variability_min",
                 "normalized_breakdown_rate", "fuel_efficiency_lt_km"]

SAFETY_INPUTS = ("route_deviations", "unauthorized_stops", "driving_aggressiveness")
EFFICIENCY_INPUTS = ("energy_efficiency", "eta_difference", "carbon_footprint")
COMPLIANCE_INPUTS = ("dispatch_compliance", "unplanned_absences", "route_deviations")
DANGER_INPUTS = ("normalized_breakdown_rate", "time_variability_min", "total_distance_km", "avg_speed_kmh")
ROUTE_EFFICIENCY_INPUTS = ("avg_speed_kmh", "avg_compliance_index", "fuel_efficiency_lt_km")
COMPLEXITY_INPUTS = ("navigation_steps_count", "time_variability_min", "avg_compliance_index")

# Overall driver score weights: safety, efficiency, compliance.
DRIVER_WEIGHTS = (0.4, 0.35, 0.25)
# Final route score weights: efficiency, complexity, danger.
ROUTE_WEIGHTS = (0.4, 0.3, 0.3)
# Mileage levelling: weight of the scaled balance, and its bound.
KM_WEIGHT = 0.15
KM_SCALE_BOUND = 10.0
# Difficulty tiers as (name, order, upper bound) over the unrounded final score.
TIERS = (("Easy", 1, 40.0), ("Medium", 2, 60.0), ("Hard", 3, 80.0), ("Expert", 4, 100.0))


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _driver_terms(df: DataFrame) -> DataFrame:
    """Stage the clipped inner terms so each outer clip references a plain column."""
    staged = df.withColumns({
        "_dev5": clip(_lit(5) * F.col("route_deviations"), valid=is_number("route_deviations")),
        "_stops10": clip(_lit(10) * F.col("unauthorized_stops"), valid=is_number("unauthorized_stops")),
        "_carbon50": clip(F.col("carbon_footprint") / _lit(50), valid=is_number("carbon_footprint")),
        "_abs10": clip(_lit(10) * F.col("unplanned_absences"), valid=is_number("unplanned_absences"))})
    staged = staged.withColumns({
        "_safety_raw": _lit(0.4) * (_lit(100) - F.col("_dev5")) + _lit(0.3) * (_lit(100) - F.col("_stops10"))
        + _lit(0.3) * (_lit(100) - F.col("driving_aggressiveness")),
        "_efficiency_raw": _lit(0.4) * F.col("energy_efficiency")
        + _lit(0.3) * (_lit(100) - _lit(2) * F.abs(F.col("eta_difference")))
        + _lit(0.3) * (_lit(100) - F.col("_carbon50")),
        "_compliance_raw": _lit(0.5) * F.col("dispatch_compliance") + _lit(0.3) * (_lit(100) - F.col("_abs10"))
        + _lit(0.2) * (_lit(100) - F.col("_dev5"))})
    return staged.drop("_dev5", "_stops10", "_carbon50", "_abs10")


def _weighted(cols, weights) -> Column:
    total = None
    for c, w in zip(cols, weights):
        term = _lit(w) * c
        total = term if total is None else total + term
    return total


def with_driver_components(df: DataFrame) -> DataFrame:
    """Add unrounded ``_safety``, ``_efficiency``, ``_compliance`` (internal names).

    safety = clip(0.4*(100-clip(5*deviations)) + 0.3*(100-clip(10*stops)) + 0.3*(100-aggressiveness));
    efficiency = clip(0.4*energy + 0.3*(100-2*|eta|) + 0.3*(100-clip(carbon/50)));
    compliance = clip(0.5*dispatch + 0.3*(100-clip(10*absences)) + 0.2*(100-clip(5*deviations))).
    """
    return (_driver_terms(df)
            .withColumns({"_safety": clip("_safety_raw", valid=all_numbers(*SAFETY_INPUTS)),
                          "_efficiency": clip("_efficiency_raw", valid=all_numbers(*EFFICIENCY_INPUTS)),
                          "_compliance": clip("_compliance_raw", valid=all_numbers(*COMPLIANCE_INPUTS))})
            .drop("_safety_raw", "_efficiency_raw", "_compliance_raw"))


def driver_component_scores(drivers: DataFrame) -> DataFrame:
    """Add ``safety_score``, ``efficiency_score``, ``compliance_score`` (each r2)."""
    return (with_driver_components(drivers)
            .withColumns({"safety_score": r2("_safety"), "efficiency_score": r2("_efficiency"),
                          "compliance_score": r2("_compliance")})
            .drop("_safety", "_efficiency", "_compliance"))


def driver_overall_scores(drivers: DataFrame, weights=DRIVER_WEIGHTS) -> DataFrame:
    """Add the three component scores plus ``driver_score_base`` (from unrounded
    components) and ``driver_score_final`` (from components rounded first)."""
    staged = with_driver_components(drivers).withColumns(
        {"safety_score": r2("_safety"), "efficiency_score": r2("_efficiency"),
         "compliance_score": r2("_compliance")})
    return (staged.withColumns({
        "driver_score_base": r2(_weighted([F.col("_safety"), F.col("_efficiency"),
                                           F.col("_compliance")], weights)),
        "_final": _weighted([F.col("safety_score"), F.col("efficiency_score"),
                             F.col("compliance_score")], weights)})
        .withColumn("driver_score_final", r2("_final"))
        .drop("_safety", "_efficiency", "_compliance"))


def mileage_stats(drivers: DataFrame, km_col: str = "driven_km",
                  where: Column | None = None) -> DataFrame:
    """One row: fleet ``_km_mean`` and sample ``_km_std`` over usable mileage."""
    usable = is_number(km_col) if where is None else (is_number(km_col) & where)
    km = F.when(usable, F.col(km_col))
    return drivers.agg(F.avg(km).alias("_km_mean"), F.stddev_samp(km).alias("_km_std"))


def with_km_balance(drivers: DataFrame, stats: DataFrame, km_col: str = "driven_km",
                    prefer_low_km: bool = False) -> DataFrame:
    """Add unrounded ``_km_balance`` and ``_km_balance_scaled``.

    ``balance = mean - km``, scaled by ``5 / std`` and clipped to [-10, 10]; a fleet
    of one driver or equal mileage gets 0. ``stats`` is one row and is broadcast.
    """
    km = F.col(km_col)
    joined = attach_one_row(drivers, stats).withColumn(
        "_km_balance", F.when(is_number(km), F.col("_km_mean") - km))
    ratio = joined.withColumn("_km_ratio", F.col("_km_balance") / F.col("_km_std") * _lit(5))
    scaled = F.when(F.col("_km_std").isNull() | (F.col("_km_std") == 0), F.lit(0.0)).otherwise(
        clip("_km_ratio", -KM_SCALE_BOUND, KM_SCALE_BOUND, valid=is_number(km)))
    return (ratio.withColumn("_km_balance_scaled", F.when(is_number(km), scaled))
            .drop("_km_mean", "_km_std", "_km_ratio"))


def driver_scores(drivers: DataFrame, complete_only_mean: bool = True,
                  km_weight: float = KM_WEIGHT) -> DataFrame:
    """All driver scores: components, base, final, mileage balance and adjusted.

    Rows with any null or NaN metric keep their id but get null scores and stay
    out of the fleet mileage mean (``complete_only_mean``); otherwise the mean
    covers every driver with a usable mileage.
    """
    complete = None
    for m in DRIVER_METRICS:
        cond = is_number(m)
        complete = cond if complete is None else complete & cond
    scored = driver_overall_scores(drivers).withColumn("_complete", complete)
    stats = mileage_stats(scored, where=F.col("_complete") if complete_only_mean else None)
    out = with_km_balance(scored, stats)
    out = out.withColumn("_adj_raw", F.col("_final") + _lit(km_weight) * F.col("_km_balance_scaled"))
    adjusted = clip("_adj_raw", valid=all_numbers(*DRIVER_METRICS))
    out = out.withColumns({
        "km_balance": r2("_km_balance"),
        "km_balance_scaled": r2("_km_balance_scaled"),
        "driver_score_adjusted": r2(adjusted),
        "driver_score_final": r2("_final"),
    })
    if complete_only_mean:
        score_cols = ["safety_score", "efficiency_score", "compliance_score", "driver_score_base",
                      "driver_score_final", "km_balance", "km_balance_scaled",
                      "driver_score_adjusted"]
        out = out.withColumns({c: F.when(F.col("_complete"), F.col(c)) for c in score_cols})
    return out.drop("_final", "_km_balance", "_km_balance_scaled", "_complete", "_adj_raw")


def _route_terms(df: DataFrame) -> DataFrame:
    """Route component scores before their outer clip, inner clips staged as columns.

    danger = clip(0.35*clip(250*breakdowns) + 0.3*clip(variability/1.2) + 0.2*clip(km/20)
                  + 0.15*(100-clip(speed/1.1)));
    efficiency = clip(0.35*clip(speed/1.1) + 0.35*(100-100*|index-1|) + 0.3*clip(200*(0.5-fuel)));
    complexity = clip(0.4*clip(steps/2) + 0.35*clip(variability/1.2) + 0.25*clip(100*(index-1))).
    """
    idx = F.col("avg_compliance_index")
    staged = df.withColumns({
        "_bd": clip(_lit(250) * F.col("normalized_breakdown_rate"), valid=is_number("normalized_breakdown_rate")),
        "_var": clip(F.col("time_variability_min") / _lit(1.2), valid=is_number("time_variability_min")),
        "_km": clip(F.col("total_distance_km") / _lit(20), valid=is_number("total_distance_km")),
        "_spd": clip(F.col("avg_speed_kmh") / _lit(1.1), valid=is_number("avg_speed_kmh")),
        "_fuel": clip(_lit(200) * (_lit(0.5) - F.col("fuel_efficiency_lt_km")),
                      valid=is_number("fuel_efficiency_lt_km")),
        "_steps": clip(F.col("navigation_steps_count") / _lit(2), valid=is_number("navigation_steps_count")),
        "_over": clip(_lit(100) * (idx - _lit(1)), valid=is_number("avg_compliance_index"))})
    staged = staged.withColumns({
        "_danger_raw": _lit(0.35) * F.col("_bd") + _lit(0.3) * F.col("_var") + _lit(0.2) * F.col("_km")
        + _lit(0.15) * (_lit(100) - F.col("_spd")),
        "_efficiency_raw": _lit(0.35) * F.col("_spd") + _lit(0.35) * (_lit(100) - _lit(100) * F.abs(idx - _lit(1)))
        + _lit(0.3) * F.col("_fuel"),
        "_complexity_raw": _lit(0.4) * F.col("_steps") + _lit(0.35) * F.col("_var") + _lit(0.25) * F.col("_over")})
    return staged.drop("_bd", "_var", "_km", "_spd", "_fuel", "_steps", "_over")


def tier_order_from_score(u: Column) -> Column:
    """Tier number 1..4 from the unrounded final score: (0,40] 1 ... (80,100] 4; else null."""
    expr = None
    lower = 0.0
    for _, order, upper in TIERS:
        cond = (u > _lit(lower)) & (u <= _lit(upper))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
        lower = upper
    return expr.cast("int")


def tier_name(order: Column) -> Column:
    """Tier name of a tier number (null stays null).

    A CASE chain rather than an array lookup: a lookup by a null index is not
    reliably null in generated code.
    """
    expr = None
    for name, number, _ in TIERS:
        cond = order == F.lit(number)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tier_of(u: Column) -> Column:
    """Tier name from the unrounded final score."""
    return tier_name(tier_order_from_score(u))


def route_scores(routes: DataFrame, weights=ROUTE_WEIGHTS) -> DataFrame:
    """Add ``peligrosity_score``, ``efficiency_score``, ``operational_complexity_score``
    (each r2), ``route_score_final`` (r2), ``difficulty_tier`` and ``tier_order``.

    The tier comes from the unrounded final score, so 40.004 shows as 40.0 and is Medium.
    """
    staged = _route_terms(routes).withColumns({
        "peligrosity_score": r2(clip("_danger_raw", valid=all_numbers(*DANGER_INPUTS))),
        "efficiency_score": r2(clip("_efficiency_raw", valid=all_numbers(*ROUTE_EFFICIENCY_INPUTS))),
        "operational_complexity_score": r2(clip("_complexity_raw", valid=all_numbers(*COMPLEXITY_INPUTS)))}).drop(
        "_danger_raw", "_efficiency_raw", "_complexity_raw")
    staged = staged.withColumn("_u_raw", _weighted(
        [F.col("efficiency_score"), F.col("operational_complexity_score"),
         F.col("peligrosity_score")], weights))
    staged = staged.withColumn("_u", clip("_u_raw", valid=all_numbers(*ROUTE_METRICS))).drop("_u_raw")
    return (staged.withColumns({"route_score_final": r2("_u"), "tier_order": tier_order_from_score(F.col("_u"))})
            .withColumn("difficulty_tier", tier_name(F.col("tier_order")))
            .drop("_u"))
