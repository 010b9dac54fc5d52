"""Daily and hourly resampling of readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, lit, sequence, when

from airstrata.functions.clock import epoch_hour, start_of_hour, utc_date
from airstrata.operators.cleaning import (
    distinct_by_device,
    has_device_and_timestamp,
    with_finite_measures,
)
from airstrata.operators.points import co2_points
from airstrata.operators.skew import per_device
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import materialize_if_large


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the count, time range, means and max CO2 of readings per device and UTC day.

    Non-finite measure values are ignored.
    """
    return (
        with_finite_measures(
            distinct_by_device(readings.where(has_device_and_timestamp()))
        )
        .groupBy("device", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            *(avg(measure).alias(f"mean_{measure}") for measure in MEASURES),
            F.max("CO2_level").alias("max_CO2_level"),
        )
    )


def hourly_grid(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly mean CO2 per device, linearly interpolating gaps up to ``max_gap_hours``."""
    hourly_df = per_device(
        readings, lambda df: _resample_and_fill_hourly(df, max_gap_hours)
    )
    return materialize_if_large(hourly_df, "hourly-grid")


def _resample_and_fill_hourly(readings: DataFrame, max_gap_hours: int) -> DataFrame:
    # Each device has at most one row per hour here, so the time range bounds the partition size.
    window = Window.partitionBy("device").orderBy("hour")
    step = col("step")
    hours_to_next = col("distance")
    last_step = when(hours_to_next <= max_gap_hours + 1, hours_to_next - 1).otherwise(0)
    interpolated_delta = when(step > 0, col("change") * step / hours_to_next).otherwise(
        0.0
    )
    return (
        co2_points(readings)
        .groupBy("device", epoch_hour("timestamp").alias("hour"))
        .agg(avg("CO2_level").alias("CO2_level"))
        .withColumn("distance", lead("hour").over(window) - col("hour"))
        .withColumn("change", lead("CO2_level").over(window) - col("CO2_level"))
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "device",
            start_of_hour(col("hour") + step).alias("hour_start"),
            (col("CO2_level") + interpolated_delta).alias("CO2_level"),
            (step > 0).alias("filled"),
        )
    )
