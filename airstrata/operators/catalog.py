"""Join readings to the device catalog.

The catalog is not cleaned: codes must match exactly, and a code listed twice counts its readings
twice. Aggregations represent these duplicates as a ``copies`` weight rather than as repeated rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, nullif

from airstrata.operators.cleaning import (
    DELIVERY_COLUMNS,
    clean_readings,
    with_finite_measures,
)
from airstrata.operators.joins import lookup_join
from airstrata.operators.skew import SALT_COLUMN, SaltedDevices
from airstrata.sizing import fits_broadcast


def drop_null_codes(devices: DataFrame) -> DataFrame:
    """Drop catalog rows with a null code, since no reading can match them."""
    return devices.where(col("code").isNotNull())


def nullify_empty_area(devices: DataFrame) -> DataFrame:
    """Replace empty areas with null, since partition directories cannot distinguish the two."""
    return devices.withColumn("area", nullif("area", lit("")))


def count_catalog_copies(devices: DataFrame, *attributes: str) -> DataFrame:
    """Count catalog rows per code and combination of ``attributes``, as ``copies``."""
    return (
        drop_null_codes(devices)
        .groupBy("code", *attributes)
        .agg(count("*").alias("copies"))
    )


def compare_catalog_counts(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Count ``old`` and ``new`` catalog rows per code and area, treating empty areas as null."""
    old_rows = old_catalog.select("code", "area", lit(False).alias("is_new"))
    new_rows = new_catalog.select("code", "area", lit(True).alias("is_new"))
    return (
        nullify_empty_area(drop_null_codes(old_rows.unionByName(new_rows)))
        .groupBy("code", "area")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )


def join_catalog(cleaned_readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join cleaned readings to ``catalog`` on code, dropping unmatched devices."""
    return lookup_join(
        cleaned_readings.where(col("code").isNotNull()), catalog, ["code"]
    )


def clean_and_join_catalog(
    readings: DataFrame, catalog: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Clean raw readings and join them to ``catalog``, scanning and shuffling them only once.

    The catalog is broadcast if it is small enough. Otherwise, the deduplication shuffle partitions
    by device so that the join can reuse it. A hot device's readings are salted by row content, and
    its few catalog rows are replicated for each salt value.
    """
    payloads = readings.drop(*DELIVERY_COLUMNS).where(col("device").isNotNull())
    if fits_broadcast(catalog):
        return clean_readings(payloads, zone).join(broadcast(catalog), "code")

    salted = SaltedDevices(payloads, payloads.columns)
    cleaned_readings = clean_readings(salted.rows, zone)
    return cleaned_readings.join(
        salted.with_every_salt(catalog), ["code", SALT_COLUMN]
    ).drop(SALT_COLUMN)


def enrich_finite_readings(
    readings: DataFrame, devices: DataFrame, *attributes: str
) -> DataFrame:
    """Clean readings, add catalog ``attributes`` and ``copies``, and nullify non-finite measures."""
    return with_finite_measures(
        clean_and_join_catalog(readings, count_catalog_copies(devices, *attributes))
    )


def get_device_areas(devices: DataFrame) -> DataFrame:
    """Return the distinct ``device`` and ``area`` pairs, including null areas."""
    return (
        drop_null_codes(devices).select(col("code").alias("device"), "area").distinct()
    )


def get_unambiguous_areas(devices: DataFrame) -> DataFrame:
    """Return one row for each ``device`` with exactly one distinct non-null ``area``."""
    return (
        drop_null_codes(devices)
        .groupBy(col("code").alias("device"))
        .agg(F.min("area").alias("area"), F.max("area").alias("other"))
        .where(col("area") == col("other"))
        .drop("other")
    )


def get_latest_export(exports: DataFrame) -> DataFrame:
    """Return the catalog snapshot from the most recent export."""
    return exports.where(
        col("exported") == exports.agg(F.max("exported")).scalar()
    ).drop("exported")
