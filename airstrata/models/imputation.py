"""Impute missing CO2 values, holding out known values to evaluate accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    last,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)

from airstrata.functions.clock import SECONDS_PER_HOUR, epoch_hour
from airstrata.functions.measures import is_plausible, is_finite
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.cleaning import distinct_readings, has_device_and_timestamp
from airstrata.operators.joins import lookup_join
from airstrata.operators.skew import per_device
from airstrata.schemas import READING_FIELDS
from airstrata.storage.workspace import materialize, materialize_in_short_tasks

# A known value this many hours away has the same weight as the device's hour-of-day mean.
MEMORY_HOURS = 6


def impute_co2(
    readings: DataFrame, devices: DataFrame, hold_out_every: int | None = 11
) -> DataFrame:
    """Return an ``estimate`` for each reading that lacks a finite CO2 level or is ``held_out``.

    Values in every ``hold_out_every``-th hour since the epoch are held out; ``None`` disables the
    holdout. An estimate combines the device's nearest known hour on each side, weighted by inverse
    time distance, with the device's hour-of-day mean.
    """
    is_known = coalesce(is_finite("CO2_level"), lit(False))
    is_holdout_hour = (
        epoch_hour("timestamp") % hold_out_every == 0 if hold_out_every else lit(False)
    )
    rows = readings.where(has_device_and_timestamp()).withColumns(
        {
            "hour": epoch_hour("timestamp"),
            "held_out": is_known & is_holdout_hour,
            "wanted": ~is_known | is_holdout_hour,
        }
    )
    context_df = materialize_in_short_tasks(
        per_device(rows, _build_imputation_context)
        .join(_compute_fallback_means(rows, devices), "device")
        .select(
            "device",
            "hour",
            "before",
            "after",
            coalesce("habit", "general").alias("usual"),
        ),
        "surroundings",
    )

    event_time = unix_seconds("timestamp")
    weights = {
        side: coalesce(
            SECONDS_PER_HOUR / (F.abs(event_time - col(f"{side}.time")) + 1), lit(0)
        )
        for side in ("before", "after")
    }
    weighted_sum = sum(
        w * coalesce(f"{side}.level", lit(0)) for side, w in weights.items()
    )
    total_weight = sum(weights.values()) + 1 / MEMORY_HOURS
    estimate = (weighted_sum + col("usual") / MEMORY_HOURS) / total_weight
    targets = distinct_readings(rows.where("wanted"))
    return lookup_join(targets, context_df, ["device", "hour"]).select(
        *READING_FIELDS, "held_out", estimate.alias("estimate")
    )


def _build_imputation_context(rows: DataFrame) -> DataFrame:
    """Return one row per device and hour that needs imputation.

    ``before`` and ``after`` are the nearest known hours, and ``habit`` is the hour-of-day mean.
    """
    is_training_row = ~col("wanted") & is_plausible("CO2_level")
    device_hours = rows.groupBy("device", "hour").agg(
        bool_or("wanted").alias("wanted"),
        avg(when(is_training_row, col("CO2_level"))).alias("level"),
        avg(when(is_training_row, unix_seconds("timestamp"))).alias("time"),
    )
    # There is one row per device and hour, so the date range bounds the window partition sizes.
    device_window = Window.partitionBy("device")
    hour_of_day_window = Window.partitionBy("device", pmod("hour", lit(24)))

    def nearest_known(order: Column) -> Column:
        observation = when(col("level").isNotNull(), struct("level", "time"))
        fill_window = device_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(observation, ignorenulls=True).over(fill_window)

    context_df = device_hours.withColumns(
        {
            "before": nearest_known(asc("hour")),
            "after": nearest_known(desc("hour")),
            "habit": avg("level").over(hour_of_day_window),
        }
    )
    return context_df.where("wanted")


def _compute_fallback_means(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's mean known CO2, falling back to the area mean, then the fleet mean."""
    device_mean = avg(when(~col("wanted"), col("CO2_level"))).alias("own")
    device_means = materialize(
        rows.groupBy("device")
        .agg(device_mean)
        .join(get_unambiguous_areas(devices), "device", "left"),
        "device-means",
    )
    area_means = device_means.groupBy("area").agg(avg("own").alias("of_area"))
    fallback_mean = coalesce("own", "of_area", device_means.agg(avg("own")).scalar())
    return lookup_join(device_means, area_means, ["area"]).select(
        "device", fallback_mean.alias("general")
    )
