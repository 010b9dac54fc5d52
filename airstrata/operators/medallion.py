"""Storage-independent transformations for the silver and gold layers.

Each layer can be computed from the previous layer, from cleaned readings, or directly from
bronze. All paths produce the same rows.
"""

from pyspark.sql import DataFrame

from airstrata.operators.catalog import (
    count_catalog_copies,
    clean_and_join_catalog,
    drop_null_codes,
    join_catalog,
    nullify_empty_area,
)
from airstrata.operators.totals import (
    formatted_mean_columns,
    totals_aggs,
    weighted_totals_aggs,
)
from airstrata.schemas import MEASURES

# Gold grouping keys. The month excludes the year, so April 2023 and April 2024 are one group.
AREA_MONTH_COLUMNS = ("area", "month")
SILVER_COLUMNS = ("area", *MEASURES, "month")


def to_silver(cleaned_readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Join cleaned readings to all matching catalog rows and select area, measures and month.

    Silver has no primary key. Identical rows are separate readings, so never deduplicate it.
    """
    return join_catalog(
        cleaned_readings.drop("area"), _get_device_areas(devices)
    ).select(*SILVER_COLUMNS)


def bronze_to_silver(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Build silver from raw readings."""
    return clean_and_join_catalog(readings, _get_device_areas(devices)).select(
        *SILVER_COLUMNS
    )


def silver_to_gold(silver: DataFrame) -> DataFrame:
    """Aggregate silver into formatted means and a ``readings`` count per area and month."""
    return totals_to_gold(aggregate_silver_totals(silver))


def to_gold(cleaned_readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Build gold from cleaned readings, for jobs that do not need silver."""
    return totals_to_gold(aggregate_area_month_totals(cleaned_readings, devices))


def build_gold_from_bronze(
    readings: DataFrame, devices: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Build gold from raw readings, using the month boundaries of time zone ``zone``."""
    enriched = clean_and_join_catalog(
        readings, count_catalog_copies(_get_device_areas(devices), "area"), zone
    )
    return totals_to_gold(
        enriched.groupBy(*AREA_MONTH_COLUMNS).agg(*weighted_totals_aggs())
    )


def aggregate_silver_totals(silver: DataFrame) -> DataFrame:
    """Aggregate silver into sums and counts per area and month."""
    return silver.groupBy(*AREA_MONTH_COLUMNS).agg(*totals_aggs())


def aggregate_area_month_totals(
    cleaned_readings: DataFrame, devices: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate totals by area, month and any ``extra_keys``, without building silver."""
    enriched = join_catalog(
        cleaned_readings, count_catalog_copies(_get_device_areas(devices), "area")
    )
    return enriched.groupBy(*AREA_MONTH_COLUMNS, *extra_keys).agg(
        *weighted_totals_aggs()
    )


def get_distinct_area_months(
    cleaned_readings: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the distinct area and month pairs for rows with ``code`` and ``month`` columns."""
    device_months = cleaned_readings.select("code", "month").distinct()
    return (
        join_catalog(device_months, _get_device_areas(devices))
        .select(*AREA_MONTH_COLUMNS)
        .distinct()
    )


def totals_to_gold(totals: DataFrame) -> DataFrame:
    """Convert totals per area and month to the gold schema."""
    return totals.select(*AREA_MONTH_COLUMNS, *formatted_mean_columns(), "readings")


def _get_device_areas(devices: DataFrame) -> DataFrame:
    return nullify_empty_area(drop_null_codes(devices)).select("code", "area")
