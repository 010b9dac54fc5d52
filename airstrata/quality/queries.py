"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.quality import catalog, deliveries, mirrors, readings
from airstrata.sources.tables import (
    load_devices,
    load_readings_and_devices,
    load_readings,
    load_sensor_lines,
)
from airstrata.storage.workspace import generate_output_path


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and missing value counts, including days with no delivery."""
    return deliveries.profile_daily_deliveries(load_readings(spark, data_dir))


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading and resend delays, for tuning the allowed lateness of incremental jobs."""
    return deliveries.compute_arrival_delays(load_readings(spark, data_dir))


def device_resend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's resend rate and the number of rows resent on a later day."""
    return deliveries.resend_rates(load_readings(spark, data_dir))


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that account for at least 5% of a day's delivery."""
    return deliveries.find_high_volume_devices(load_readings(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between bronze and silver."""
    return deliveries.reconcile_row_counts(*load_readings_and_devices(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (device, timestamp) keys that have conflicting measure values."""
    return readings.conflicts(load_readings(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an impossible value or a timestamp after their received date."""
    return readings.find_rule_violations(load_readings(spark, data_dir))


def gold_error_code_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias that error codes and NaN introduce into each affected gold mean."""
    return readings.compute_error_code_bias(*load_readings_and_devices(spark, data_dir))


def mirrored_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of devices linked by identical readings, directly or transitively."""
    return mirrors.find_mirrored_groups(load_readings(spark, data_dir))


def device_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries that have a null field or would cause join fan-out."""
    return catalog.find_catalog_problems(load_devices(spark, data_dir))


def uncatalogued_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose readings the catalog join drops, with suggested catalog codes."""
    return catalog.find_unregistered_devices(
        *load_readings_and_devices(spark, data_dir)
    )


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered devices that never reported or have been inactive for over a week."""
    return catalog.find_inactive_devices(*load_readings_and_devices(spark, data_dir))
