"""Device catalog checks: internal integrity and consistency with the readings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    explode,
    translate,
    trim,
    when,
)

from airstrata.functions.logic import any_of, matching_condition_names
from airstrata.operators.catalog import drop_null_codes
from airstrata.operators.cleaning import distinct_by_device
from airstrata.schemas import DEVICE_SCHEMA


def find_catalog_problems(devices: DataFrame) -> DataFrame:
    """Return a row per code and ``problem``: null code or field, duplicate or conflicting rows."""
    has_null_field = any_of(col(name).isNull() for name in ("type", "area", "customer"))
    has_code = col("code").isNotNull()
    problems = {
        "no_code": ~has_code,
        "missing_field": bool_or(has_null_field),
        "repeated_row": has_code & (F.max("count") > 1),
        "conflicting_rows": has_code & (count("*") > 1),
    }
    return (
        devices.groupBy(*DEVICE_SCHEMA.names)
        .count()
        .groupBy("code")
        .agg(
            matching_condition_names(problems).alias("problems"),
            F.sum("count").alias("catalog_rows"),
        )
        .select("code", explode("problems").alias("problem"), "catalog_rows")
    )


def find_unregistered_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return devices not in the catalog, with any code that matches ignoring case and padding."""
    codes = drop_null_codes(devices).select(col("code").alias("device"))
    suggestions = codes.groupBy(_normalize_code("device")).agg(
        F.min("device").alias("suggested_code")
    )
    # If the codes are small enough to broadcast, Spark pushes the anti-join below the shuffle.
    return (
        distinct_by_device(readings.where(col("device").isNotNull()))
        .groupBy("device")
        .agg(
            count("*").alias("readings"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .join(codes.distinct(), "device", "left_anti")
        .select("*", _normalize_code("device"))
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def find_inactive_devices(
    readings: DataFrame, devices: DataFrame, max_inactive_days: int = 7
) -> DataFrame:
    """Return codes that ``never`` reported or have ``stopped`` for over ``max_inactive_days``.

    Inactivity is measured up to the latest received date in ``readings``.
    """
    latest_date = readings.agg(F.max("received")).scalar()
    last_received = readings.groupBy(col("device").alias("code")).agg(
        F.max("received").alias("last_received")
    )
    never_reported = col("last_received").isNull()
    status = when(never_reported, "never").otherwise("stopped")
    return (
        drop_null_codes(devices)
        .select("code")
        .distinct()
        .join(last_received, "code", "left")
        .where(
            never_reported
            | (datediff(latest_date, "last_received") > max_inactive_days)
        )
        .select("code", status.alias("status"), "last_received")
    )


def _normalize_code(column_name: str) -> Column:
    # Avoid lower(), which would also lowercase non-ASCII letters.
    return translate(trim(column_name), ascii_uppercase, ascii_lowercase).alias(
        "folded"
    )
