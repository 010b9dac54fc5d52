"""Detect persistent changes in a device's CO2 baseline and attribute their cause.

Nearly every room is unoccupied once a day, so the lowest hourly mean (the baseline) reflects the
sensor more than occupancy. A persistent change is environmental if other devices in the area share
it, or if the room's humidity or temperature changed at the same time. Otherwise it is a sensor
fault.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    regr_slope,
    regr_sxy,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from airstrata.functions.clock import is_weekend, utc_date, utc_hour
from airstrata.functions.logic import any_of
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.cleaning import get_plausible_readings
from airstrata.operators.joins import null_safe_join, lookup_join
from airstrata.operators.skew import per_device
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import materialize, materialize_in_short_tasks

# Minimum daily coverage: the number of hours with readings, and their span from first to last.
MIN_HOURS, MIN_REACH_HOURS = 8, 20

# Days required on each side of a change point, so that a weekend is not mistaken for a change.
MIN_DAYS_EACH_SIDE = 3

# Devices required for an area's median deviation on a single day to be reliable.
MIN_PEERS = 5

# Minimum size of a change in ppm, and minimum fraction of baseline variance it must explain.
MIN_CHANGE, MIN_EXPLAINED = 120, 0.6

# Across a long data gap, a linear trend fits a step equally well, so drift must fit clearly better.
DRIFT_DISCOUNT = 0.95

# Shifts, in percentage points and degrees, that indicate a change in room conditions.
ROOM_CHANGE_THRESHOLDS = {"humidity": 10, "temperature": 3}


def baseline_changes(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per device whose CO2 baseline shows a ``step`` or a ``drift``.

    ``cause`` is ``sensor``, ``room`` or ``area``. ``change`` is in ppm, and ``since`` is the first
    day after a step or the first day of a drift.
    """
    daily_baselines = per_device(
        readings, lambda df: compute_daily_baselines(get_plausible_readings(df))
    )
    return detect_baseline_changes(daily_baselines, devices)


def detect_baseline_changes(
    daily_baselines: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute :func:`baseline_changes` from the output of :func:`compute_daily_baselines`."""
    with_area = daily_baselines.join(get_unambiguous_areas(devices), "device", "left")
    device_days = _with_area_deviation(
        materialize_in_short_tasks(with_area, "resting-days")
    )
    residual = col("deviation") - col("movement")
    levels = create_map(lit(True), residual, lit(False), "deviation")
    series_df = device_days.select("*", explode(levels).alias("beyond_area", "level"))
    # Prefer the residual series if a change remains after subtracting the area's deviation.
    finding = struct("beyond_area", "shape", "since", "change", "room_changed")
    cause = (
        when(~col("beyond_area"), "area")
        .when(col("room_changed"), "room")
        .otherwise("sensor")
    )
    return (
        _detect_persistent_changes(series_df)
        .groupBy("device", "area")
        .agg(F.max(finding).alias("finding"))
        .select("device", "area", "finding.*")
        .select("device", "area", "shape", "since", "change", cause.alias("cause"))
    )


def compute_daily_baselines(plausible_readings: DataFrame) -> DataFrame:
    """Compute each device's daily baseline and its deviation from the device's median baseline.

    Days with insufficient coverage are dropped.
    """
    span_hours = F.max("hour") - F.min("hour") + 1
    return (
        plausible_readings.withColumns(
            {"day": utc_date("timestamp"), "hour": utc_hour("timestamp")}
        )
        .groupBy("device", "day", "hour")
        .agg(*(avg(measure).alias(measure) for measure in MEASURES))
        .groupBy("device", "day")
        .agg(
            F.min("CO2_level").alias("resting"),
            *(avg(measure).alias(measure) for measure in ROOM_CHANGE_THRESHOLDS),
            ((count("*") >= MIN_HOURS) & (span_hours >= MIN_REACH_HOURS)).alias(
                "observed"
            ),
        )
        .where("observed")
        .withColumn(
            "usual", percentile("resting", 0.5).over(Window.partitionBy("device"))
        )
        .withColumns(
            {"deviation": col("resting") - col("usual"), "weekend": is_weekend("day")}
        )
    )


def _with_area_deviation(device_days: DataFrame) -> DataFrame:
    """Add the area's daily median deviation, or its workday or weekend median if peers are few."""
    median = percentile_approx("deviation", 0.5, 1000)
    daily_medians = device_days.groupBy("area", "day", "weekend").agg(
        when(count("*") >= MIN_PEERS, median).alias("that_day")
    )
    fallback_medians = device_days.groupBy("area", "weekend").agg(
        median.alias("such_days")
    )
    area_deviations = null_safe_join(
        daily_medians, fallback_medians, ["area", "weekend"]
    ).select("area", "day", coalesce("that_day", "such_days").alias("movement"))
    return lookup_join(
        device_days, materialize(area_deviations, "area-movements"), ["area", "day"]
    )


def _detect_persistent_changes(series_df: DataFrame) -> DataFrame:
    """Fit the best single step and a linear trend to each ``level`` series.

    The better fit is kept if it meets ``MIN_CHANGE`` and ``MIN_EXPLAINED``.
    """
    series_window = Window.partitionBy("device", "beyond_area")
    preceding_window = series_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_number = unix_date("day")

    def remaining_total(aggregate: Column) -> Column:
        return aggregate.over(series_window) - aggregate.over(preceding_window)

    def estimate_step(name: str) -> Column:
        mean_after = try_divide(
            remaining_total(F.sum(name)), remaining_total(count(name))
        )
        return mean_after - avg(name).over(preceding_window)

    def estimate_drift(name: str) -> Column:
        return regr_slope(name, day_number) * datediff(F.max("day"), F.min("day"))

    def summarise_fit(
        shape: str,
        explained: Column,
        since: Column,
        estimate_change: Callable[[str], Column],
    ) -> Column:
        room_changed = any_of(
            F.abs(estimate_change(name)) >= threshold
            for name, threshold in ROOM_CHANGE_THRESHOLDS.items()
        )
        return struct(
            explained.alias("explained"),
            lit(shape).alias("shape"),
            since.alias("since"),
            estimate_change("level").alias("change"),
            room_changed.alias("room_changed"),
        )

    n_before = count("*").over(preceding_window)
    n_after = remaining_total(count("*"))
    explained_by_step = (
        estimate_step("level") ** 2 * n_before * n_after / (n_before + n_after)
    )
    step = summarise_fit("step", explained_by_step, col("day"), estimate_step)
    explained_by_drift = regr_slope("level", day_number) * regr_sxy("level", day_number)
    drift = summarise_fit(
        "drift", DRIFT_DISCOUNT * explained_by_drift, F.min("day"), estimate_drift
    )
    return (
        series_df.withColumn(
            "step", when(least(n_before, n_after) >= MIN_DAYS_EACH_SIDE, step)
        )
        .groupBy("device", "area", "beyond_area")
        .agg(
            when(count("step") > 0, greatest(F.max("step"), drift)).alias("best"),
            (var_pop("level") * count("*")).alias("variation"),
        )
        .select("device", "area", "beyond_area", "variation", "best.*")
        .where(F.abs("change") >= MIN_CHANGE)
        .where(col("explained") >= MIN_EXPLAINED * col("variation"))
    )
