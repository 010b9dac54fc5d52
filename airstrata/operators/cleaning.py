"""Deduplicate, validate and normalize raw readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import TimestampType

from airstrata.functions.clock import month_in_zone
from airstrata.functions.logic import all_of
from airstrata.functions.measures import (
    plausible_or_null,
    finite_or_null,
    is_plausible,
    is_finite,
)
from airstrata.operators.skew import SALT_COLUMN, SaltedDevices
from airstrata.schemas import MEASURES, READING_FIELDS
from airstrata.sizing import is_small_input

# Delivery metadata columns, which are not part of the reading itself.
DELIVERY_COLUMNS = ("received", "first_received", "path")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Drop delivery metadata and deduplicate readings. Nulls compare equal, as do NaNs."""
    return readings.drop(*DELIVERY_COLUMNS).distinct()


def first_arrivals(readings: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate readings, keeping each one's earliest received date as ``first_received``."""
    grouped = readings.groupBy(*READING_FIELDS, *carried)
    return grouped.agg(F.min("received").alias("first_received"))


def distinct_by_device(readings: DataFrame) -> DataFrame:
    """Deduplicate like :func:`distinct_readings`, partitioning for per-device aggregation.

    A plain ``distinct`` spreads a device across all partitions, so the aggregation has to reshuffle
    nearly every reading. Here each device lands in one partition, or a few if it is a hot key.
    """
    payloads = readings.drop(*DELIVERY_COLUMNS)
    if is_small_input(readings):
        return payloads.distinct()
    return SaltedDevices(payloads, payloads.columns).rows.distinct().drop(SALT_COLUMN)


def first_arrivals_by_device(readings: DataFrame) -> DataFrame:
    """Apply :func:`first_arrivals` with the partitioning of :func:`distinct_by_device`."""
    if is_small_input(readings):
        return first_arrivals(readings)
    salted = SaltedDevices(readings.select(*READING_FIELDS, "received"), READING_FIELDS)
    return first_arrivals(salted.rows, SALT_COLUMN).drop(SALT_COLUMN)


def with_month(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the ``month`` of the year in ``zone``. Dates and strings get no time zone conversion."""
    is_timestamp = isinstance(readings.schema["timestamp"].dataType, TimestampType)
    month = month_in_zone("timestamp", zone) if is_timestamp else F.month("timestamp")
    return readings.withColumn("month", month)


def with_code(readings: DataFrame) -> DataFrame:
    """Rename ``device`` to ``code``, the catalog's join key."""
    return readings.withColumnRenamed("device", "code")


def clean_readings(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Deduplicate readings, add ``month`` and rename ``device`` to ``code``."""
    return (
        readings.transform(distinct_readings)
        .transform(with_month, zone)
        .transform(with_code)
    )


def clean_by_device(readings: DataFrame) -> DataFrame:
    """Clean like :func:`clean_readings`, with the partitioning of :func:`distinct_by_device`."""
    return (
        readings.transform(distinct_by_device)
        .transform(with_month)
        .transform(with_code)
    )


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null so that they do not propagate into means."""
    return readings.withColumns(
        {measure: finite_or_null(measure) for measure in MEASURES}
    )


def get_plausible_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a device, a timestamp and a plausible CO2 level.

    Error codes in the other measures are replaced with null.
    """
    return filter_plausible_readings(distinct_readings(readings))


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Filter like :func:`get_plausible_readings`, for readings that are already deduplicated."""
    valid_readings = readings.where(
        has_device_and_timestamp() & is_plausible("CO2_level")
    )
    return valid_readings.withColumns(
        {measure: plausible_or_null(measure) for measure in MEASURES}
    )


def has_device_and_timestamp() -> Column:
    """Check that ``device`` and ``timestamp`` are both non-null."""
    return col("device").isNotNull() & col("timestamp").isNotNull()


def is_complete() -> Column:
    """Check that a row has a device, a timestamp and three finite measures. Never null."""
    return coalesce(
        has_device_and_timestamp() & all_of(map(is_finite, MEASURES)), lit(False)
    )


def unpivot_measures(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the three measures into ``measure`` and ``value`` columns, keeping ``id_cols``."""
    return df.unpivot(list(id_cols), list(MEASURES), "measure", "value")
