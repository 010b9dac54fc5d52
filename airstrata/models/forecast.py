"""Forecast a device's next-day mean CO2 as its recent level times its area's weekly seasonality."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    floor,
    lag,
    lead,
    lit,
    log,
    struct,
    when,
)

from airstrata.functions.clock import is_weekend, utc_date, utc_hour
from airstrata.functions.measures import plausible_or_null
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.joins import lookup_join
from airstrata.operators.points import co2_points
from airstrata.operators.skew import per_device
from airstrata.storage.workspace import materialize, materialize_in_short_tasks

# The level is an exponentially weighted mean of the last LOOKBACK days with readings.
LOOKBACK = 10
DAILY_DECAY = 0.7

# Prior weights, in fully observed days. The priors assume that a device's level matches its
# area's, and that weekends match workdays.
LEVEL_PRIOR_DAYS = 0.1
SEASONALITY_PRIOR_DAYS = 1.0


def forecast_daily_co2(
    readings: DataFrame, devices: DataFrame, start_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Forecast mean CO2 per device for each day from ``start_date`` whose previous day has a mean.

    A forecast only uses readings taken before its day. Each row also has ``previous_mean``, which
    is the naive forecast, and ``actual_mean``, if the device reported on the forecast day.
    """
    device_days = materialize_in_short_tasks(
        _aggregate_device_days(readings, devices), "device-days"
    )
    with_seasonality = lookup_join(
        device_days,
        materialize(_estimate_area_seasonality(device_days), "rhythms"),
        ["area", "day"],
    )

    # There is one row per device and day, so the date range bounds the window partition size.
    device_window = Window.partitionBy("device").orderBy("day")
    lookback_window = device_window.rowsBetween(1 - LOOKBACK, Window.currentRow)
    next_day = date_add("day", 1)

    def seasonal_factor(day: Column) -> Column:
        return when(is_weekend(day), col("weekend_factor")).otherwise(1.0)

    def decayed_sum(value_fn: Callable[[Column], Column | int]) -> Column:
        def accumulate(acc: Column, row: Column) -> Column:
            return acc + value_fn(row) * row.weight * DAILY_DECAY ** datediff(
                "day", row.day
            )

        return aggregate("recent", lit(0.0), accumulate)

    workday_level = (
        decayed_sum(lambda row: row.level / seasonal_factor(row.day))
        + LEVEL_PRIOR_DAYS * col("area_level")
    ) / (decayed_sum(lambda row: 1) + LEVEL_PRIOR_DAYS)
    observation = when(col("level").isNotNull(), struct("day", "level", "weight"))
    actual = when(
        lead("day").over(device_window) == next_day, lead("mean").over(device_window)
    )
    return (
        with_seasonality.withColumn(
            "recent", collect_list(observation).over(lookback_window)
        )
        .select(
            "device",
            next_day.alias("day"),
            col("mean").alias("previous_mean"),
            actual.alias("actual_mean"),
            coalesce(workday_level * seasonal_factor(next_day), "mean").alias(
                "forecast"
            ),
        )
        .where(col("day") >= start_date)
    )


def _aggregate_device_days(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each device's daily ``mean``, ``level`` (mean without error codes) and ``weight``.

    A partially observed day is not representative, so the weight is the cube of the fraction of
    the day's two-hour blocks that contain a data point.
    """
    observed_blocks = bit_count(
        bit_or(F.pow(2, floor(utc_hour("timestamp") / 2)).cast("int"))
    )
    return (
        per_device(readings, co2_points)
        .groupBy("device", utc_date("timestamp").alias("day"))
        .agg(
            avg("CO2_level").alias("mean"),
            avg(plausible_or_null("CO2_level")).alias("level"),
            ((observed_blocks / 12) ** 3).alias("weight"),
        )
        .join(get_unambiguous_areas(devices), "device", "left")
    )


def _estimate_area_seasonality(device_days: DataFrame) -> DataFrame:
    """Estimate each area's ``weekend_factor`` and workday ``area_level`` as of the end of each day.

    The factor compares Friday with Saturday and Sunday with Monday within each device, so device
    churn does not bias it. Devices without an area are pooled into one group.
    """
    device_window = Window.partitionBy("device").orderBy("day")
    day, weight = col("day"), col("weight")
    previous_day = lag("day").over(device_window)
    transition_sign = is_weekend(day).cast("int") - is_weekend(previous_day).cast("int")
    is_transition = (datediff(day, previous_day) == 1) & (transition_sign != 0)
    log_ratio = log(col("level") / lag("level").over(device_window))
    with_transitions = device_days.withColumns(
        {
            "step": when(is_transition, transition_sign * log_ratio),
            "step_weight": weight * lag("weight").over(device_window),
            "workday": when(~is_weekend(day), col("level")),
        }
    )
    cumulative_window = Window.partitionBy("area").orderBy("day")

    def running_mean(name: str, weight: Column, prior_weight: float = 0) -> Column:
        total_weight = F.sum(F.sum(when(col(name).isNotNull(), weight))).over(
            cumulative_window
        )
        return F.sum(F.sum(col(name) * weight)).over(cumulative_window) / (
            total_weight + prior_weight
        )

    log_weekend_factor = running_mean(
        "step", col("step_weight"), SEASONALITY_PRIOR_DAYS
    )
    return with_transitions.groupBy("area", "day").agg(
        exp(coalesce(log_weekend_factor, lit(0))).alias("weekend_factor"),
        running_mean("workday", weight).alias("area_level"),
    )
