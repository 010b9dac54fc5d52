"""Loaders for the typed input tables, each a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.schemas import DELIVERY_SCHEMA, DEVICE_SCHEMA, EXPORT_SCHEMA, LINE_SCHEMA


def load_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current device catalog without cleaning it."""
    return spark.read.schema(DEVICE_SCHEMA).parquet(f"{data_dir}/devices.parquet")


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full historical catalog snapshots, each with its ``exported`` date."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(
        f"{data_dir}/device_exports.parquet"
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, including duplicate deliveries, with their ``received`` date."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/sensor_readings.parquet"
    )


def load_readings_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the readings and the catalog, in the argument order that most jobs expect."""
    return load_readings(spark, data_dir), load_devices(spark, data_dir)


def load_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw text of a landing directory: one row per line, with its relative file path."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        f"{data_dir}/sensor_json_lines.parquet"
    )
