"""Outage detection and time-weighted means based on the intervals between a device's readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from airstrata.functions.clock import to_micros, micros_between, utc_month
from airstrata.operators.catalog import get_device_areas
from airstrata.operators.cleaning import has_device_and_timestamp
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.operators.points import co2_rows
from airstrata.operators.quantiles import get_values_at_ranks
from airstrata.operators.series import (
    DEVICE_SLICE_KEYS,
    is_sliced_device,
    deduplicate_with_next_time,
)
from airstrata.operators.slices import TimeSlicer, with_slice
from airstrata.storage.workspace import materialize

MICROS_PER_SECOND = to_micros(timedelta(seconds=1))
MICROS_PER_HOUR = to_micros(timedelta(hours=1))


def find_outages(readings: DataFrame, factor: float = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times the device's lower median reporting interval."""
    timestamps_df = readings.where(has_device_and_timestamp()).select(
        "device", "timestamp"
    )
    slicer = TimeSlicer(timestamps_df)
    intervals_df = (
        deduplicate_with_next_time(slicer.assign(timestamps_df))
        .where(col("next_time").isNotNull())
        .select(
            *DEVICE_SLICE_KEYS,
            "timestamp",
            micros_between("timestamp", "next_time").alias("value")
        )
    )
    with_median_df = _with_unsliced_device_median(
        intervals_df.where(~is_sliced_device())
    )
    if slicer.has_cuts:
        with_median_df = with_median_df.unionByName(
            _with_sliced_device_median(intervals_df.where(is_sliced_device()))
        )
    return with_median_df.where(col("value") > col("usual") * factor).select(
        "device",
        col("timestamp").alias("gap_start"),
        timestamp_micros(unix_micros("timestamp") + col("value")).alias("gap_end"),
        (col("value") / MICROS_PER_SECOND).alias("gap_seconds"),
        (col("usual") / MICROS_PER_SECOND).alias("usual_seconds"),
    )


def compute_time_weighted_co2(
    readings: DataFrame,
    devices: DataFrame,
    max_interval: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Compute mean CO2 per area and month, weighted by the time until each device's next reading.

    Weights are capped at ``max_interval``, and each device's last reading is excluded.
    """
    weight_hours = (
        least(micros_between("timestamp", "next_time"), lit(to_micros(max_interval)))
        / MICROS_PER_HOUR
    )
    return (
        deduplicate_with_next_time(with_slice(co2_rows(readings)))
        .where(col("next_time").isNotNull())
        .groupBy("device", utc_month("timestamp").alias("month"))
        .agg(
            F.sum(weight_hours).alias("hours"),
            F.sum(weight_hours * col("CO2_level")).alias("ppm_hours"),
        )
        .join(get_device_areas(devices), "device")
        .groupBy(*AREA_MONTH_COLUMNS)
        .agg(
            F.sum("hours").alias("held_hours"),
            (F.sum("ppm_hours") / F.sum("hours")).alias("mean_CO2_level"),
        )
    )


def _with_unsliced_device_median(intervals_df: DataFrame) -> DataFrame:
    """Add the median interval without a shuffle, as each device is already in one partition."""
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
    return intervals_df.withColumn(
        "usual", lower_median.over(Window.partitionBy(DEVICE_SLICE_KEYS))
    )


def _with_sliced_device_median(intervals_df: DataFrame) -> DataFrame:
    intervals_df = materialize(intervals_df, "intervals")
    medians_df = get_values_at_ranks(
        intervals_df.groupBy("device", "value").agg(count("*").alias("weight")),
        keys=["device"],
        ranks={"usual": lambda n_values: floor((n_values - 1) / 2)},
    )
    # There is one row per sliced device, so MAX_HOT_KEYS bounds the broadcast size.
    return intervals_df.join(broadcast(medians_df.select("device", "usual")), "device")
