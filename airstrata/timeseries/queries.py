"""Entry points that run the time-series analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from airstrata.sources.tables import load_readings_and_devices, load_readings
from airstrata.storage.layers import write_and_read_back
from airstrata.storage.workspace import generate_output_path
from airstrata.timeseries import drift, intervals, patterns, resampling, rolling


def device_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample raw readings to one row per device and day, and write the result to gold."""
    summary_df = resampling.compute_daily_summary(load_readings(spark, data_dir))
    return write_and_read_back(
        summary_df,
        f"{output_dir or generate_output_path(spark, 'layers')}/gold/device_days",
    )


def hourly_resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's CO2 to an hourly grid, interpolating gaps of up to six hours."""
    return resampling.hourly_grid(load_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps longer than three times the device's median reporting interval."""
    return intervals.find_outages(load_readings(spark, data_dir))


def area_month_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean CO2 per area and month."""
    return intervals.compute_time_weighted_co2(
        *load_readings_and_devices(spark, data_dir)
    )


def rolling_co2_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CO2 value with its device's trailing 24-hour mean."""
    return rolling.compute_trailing_mean(load_readings(spark, data_dir))


def device_drift_vs_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's CO2 drift rate against its area peers, for recalibration planning."""
    return drift.compute_drift_against_area(*load_readings_and_devices(spark, data_dir))
