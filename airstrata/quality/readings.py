"""Checks for conflicting or invalid readings that remain after deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from airstrata.functions.clock import utc_date
from airstrata.functions.logic import any_of, matching_condition_names
from airstrata.functions.measures import plausible_or_null, is_finite, is_possible
from airstrata.operators.catalog import (
    count_catalog_copies,
    clean_and_join_catalog,
    nullify_empty_area,
)
from airstrata.operators.cleaning import distinct_readings, has_device_and_timestamp
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.operators.skew import per_device
from airstrata.schemas import MEASURES, READING_FIELDS
from airstrata.storage.workspace import materialize_if_large


def conflicts(readings: DataFrame) -> DataFrame:
    """Return (device, timestamp) keys with multiple ``versions``, flagging differing measures."""

    def has_conflict(measure: str) -> Column:
        is_partly_null = count(measure).between(1, count("*") - 1)
        return is_partly_null | ~F.min(measure).eqNullSafe(F.max(measure))

    def summarize_versions(df: DataFrame) -> DataFrame:
        grouped = distinct_readings(df).groupBy("device", "timestamp")
        return grouped.agg(
            count("*").alias("versions"),
            *(
                has_conflict(measure).alias(f"{measure}_differs")
                for measure in MEASURES
            ),
        )

    version_summary = per_device(
        readings.where(has_device_and_timestamp()), summarize_versions
    )
    return materialize_if_large(version_summary.where(col("versions") > 1), "conflicts")


def find_rule_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and value or timestamp validation ``rule`` that it violates.

    A reading is dated after its first delivery if and only if it is dated after at least one of its
    deliveries. All rules can therefore be evaluated per row, and only violations are shuffled.
    """

    def is_out_of_range(measure: str) -> Column:
        return is_finite(measure) & ~is_possible(measure)

    rules = {
        "co2_range": is_out_of_range("CO2_level"),
        "humidity_range": is_out_of_range("humidity"),
        "temperature_range": is_out_of_range("temperature"),
        "not_finite": any_of(~is_finite(measure) for measure in MEASURES),
        "future_time": utc_date("timestamp") > col("received"),
    }
    return (
        readings.where(any_of(rules.values()))
        .select(*READING_FIELDS, explode(matching_condition_names(rules)).alias("rule"))
        .distinct()
    )


def compute_error_code_bias(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compare the gold means with and without error codes and NaN.

    Gold averages unvalidated values, so a few -999 sentinels bias a month's temperature. Return one
    row per affected area, month and measure; ``bias`` is ``published_mean - credible_mean``.
    """
    enriched = clean_and_join_catalog(
        readings, count_catalog_copies(nullify_empty_area(devices), "area")
    )

    def weighted_count(value: Column) -> Column:
        return F.sum(when(value.isNotNull(), col("copies")).otherwise(0))

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(value.cast("double") * col("copies")), weighted_count(value)
        )

    def build_measure_stats(measure: str) -> Column:
        raw_value = col(measure)
        valid_value = plausible_or_null(measure)
        return struct(
            lit(measure).alias("measure"),
            weighted_count(raw_value).alias("n_values"),
            (weighted_count(raw_value) - weighted_count(valid_value)).alias("n_errors"),
            weighted_mean(raw_value).alias("published_mean"),
            weighted_mean(valid_value).alias("credible_mean"),
        )

    return (
        enriched.groupBy(*AREA_MONTH_COLUMNS)
        .agg(array(*map(build_measure_stats, MEASURES)).alias("figures"))
        .select(*AREA_MONTH_COLUMNS, inline("figures"))
        .where(col("n_errors") > 0)
        .withColumn("bias", col("published_mean") - col("credible_mean"))
    )
