"""Report entry points that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.reports import distributions, estimates, means
from airstrata.sources.tables import load_readings_and_devices


def area_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gold layer: count, mean, spread, min and max per measure, area and month."""
    return distributions.compute_monthly_stats(
        *load_readings_and_devices(spark, data_dir)
    )


def area_month_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 95th and 99th percentile of each measure per area and month."""
    return distributions.compute_monthly_percentiles(
        *load_readings_and_devices(spark, data_dir)
    )


def area_year_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means per area, year and month, with the prior-month and prior-year CO2 means."""
    return means.compute_year_month_trend(*load_readings_and_devices(spark, data_dir))


def area_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means per area and month, with area subtotals, month subtotals and a grand total."""
    return means.compute_subtotals(*load_readings_and_devices(spark, data_dir))


def customer_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active device counts and mean measures per customer, device type, year and month."""
    return means.aggregate_customer_months(*load_readings_and_devices(spark, data_dir))


def area_month_device_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means per area and month, weighting devices equally regardless of reading count."""
    return means.compute_device_weighted_means(
        *load_readings_and_devices(spark, data_dir)
    )


def area_weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means per area, weekday and hour, for ventilation planning."""
    return means.compute_weekday_hour_means(*load_readings_and_devices(spark, data_dir))


def top_co2_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the highest mean CO2 in each area and month."""
    return means.rank_devices_by_co2(*load_readings_and_devices(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 30-day active device count per area and day."""
    return estimates.active_devices(*load_readings_and_devices(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each measure per device type, to compare device models."""
    return estimates.estimate_quantiles_by_type(
        *load_readings_and_devices(spark, data_dir)
    )


def sampled_gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the means per area and month using a deterministic 10% sample of the readings."""
    return estimates.compute_sampled_means(*load_readings_and_devices(spark, data_dir))
