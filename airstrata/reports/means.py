"""Mean measures grouped by different dimensions. NaN and infinite values are treated as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
)

from airstrata.functions.clock import iso_weekday, utc_date, utc_hour, utc_year
from airstrata.functions.measures import is_finite
from airstrata.operators.catalog import count_catalog_copies, enrich_finite_readings
from airstrata.operators.cleaning import clean_by_device, with_finite_measures
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.operators.totals import (
    mean_from_totals,
    mean_columns,
    merge_totals_aggs,
    scale_totals_by_copies,
    totals_aggs,
    weighted_totals_aggs,
)
from airstrata.schemas import MEASURES


def compute_year_month_trend(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute means per area, year and month, with the CO2 mean lagged by 1 and 12 months."""
    monthly_means = _compute_area_means(
        readings, devices, year=utc_year("timestamp"), month=col("month")
    )
    month_window = Window.partitionBy("area").orderBy(col("year") * 12 + col("month"))

    def lag_co2(months: int) -> Column:
        return F.max("mean_CO2_level").over(month_window.rangeBetween(-months, -months))

    return monthly_means.withColumns(
        {"prior_month_CO2_level": lag_co2(1), "prior_year_CO2_level": lag_co2(12)}
    )


def compute_subtotals(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Cube means and active device counts by area and month; ``level`` names the grouping set."""
    level = get(
        lit(["area_month", "area", "month", "total"]), grouping_id().cast("int")
    )
    return (
        _aggregate_device_totals(readings, devices, ["area"], ["month"])
        .cube(*AREA_MONTH_COLUMNS)
        .agg(
            level.alias("level"),
            count_distinct("code").alias("senders"),
            *merge_totals_aggs(),
        )
        .select("level", *AREA_MONTH_COLUMNS, "readings", "senders", *mean_columns())
    )


def aggregate_customer_months(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate active devices, readings and means per customer, device type, year and month."""
    attributes = ("customer", "type")
    time_columns = ("year", "month")
    return (
        _aggregate_device_totals(
            _drop_null_timestamps(readings), devices, attributes, time_columns
        )
        .groupBy(*attributes, *time_columns)
        .agg(count("*").alias("senders"), *merge_totals_aggs())
        .select(*attributes, *time_columns, "senders", "readings", *mean_columns())
    )


def compute_device_weighted_means(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Average the per-device means by area and month, giving each device equal weight."""
    return (
        _aggregate_device_months(readings, devices)
        .groupBy(*AREA_MONTH_COLUMNS)
        .agg(
            count("*").alias("senders"),
            *(
                avg(mean_from_totals(measure)).alias(f"mean_{measure}")
                for measure in MEASURES
            ),
        )
    )


def rank_devices_by_co2(
    readings: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` devices by mean CO2 per area and month, breaking ties by device code."""
    candidates = _aggregate_device_months(
        readings.where(is_finite("CO2_level")), devices
    ).select(
        *AREA_MONTH_COLUMNS, col("code").alias("device"), "readings", *mean_columns()
    )
    # Spark applies the limit before the shuffle too, so no task receives a whole area.
    rank_window = Window.partitionBy(*AREA_MONTH_COLUMNS).orderBy(
        desc("mean_CO2_level"), "device"
    )
    return (
        candidates.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(*AREA_MONTH_COLUMNS, "position", "device", "readings", "mean_CO2_level")
    )


def compute_weekday_hour_means(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute means per area, UTC weekday (1 is Monday) and hour."""
    weekday = iso_weekday(utc_date("timestamp"))
    hour = utc_hour("timestamp")
    return _compute_area_means(readings, devices, weekday=weekday, hour=hour)


def _drop_null_timestamps(readings: DataFrame) -> DataFrame:
    return readings.where(col("timestamp").isNotNull())


def _compute_area_means(
    readings: DataFrame, devices: DataFrame, **time_columns: Column
) -> DataFrame:
    """Compute the count and means of timestamped readings per area and ``time_columns``."""
    return (
        enrich_finite_readings(_drop_null_timestamps(readings), devices, "area")
        .withColumns(time_columns)
        .groupBy("area", *time_columns)
        .agg(*weighted_totals_aggs())
        .select("area", *time_columns, "readings", *mean_columns())
    )


def _aggregate_device_totals(
    readings: DataFrame,
    devices: DataFrame,
    attributes: Sequence[str],
    time_columns: Sequence[str],
) -> DataFrame:
    """Aggregate totals per catalog code, ``attributes`` and ``time_columns`` (month, year or both).

    Readings are pre-aggregated before the catalog join, so the join handles only a few rows per
    device regardless of data skew or catalog size.
    """
    cleaned_readings = clean_by_device(readings).withColumn(
        "year", utc_year("timestamp")
    )
    totals = (
        with_finite_measures(cleaned_readings)
        .groupBy("code", *time_columns)
        .agg(*totals_aggs())
    )
    return scale_totals_by_copies(
        totals.join(count_catalog_copies(devices, *attributes), "code")
    )


def _aggregate_device_months(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate totals per device and month, with one row for each distinct area of the device."""
    return _aggregate_device_totals(
        readings, devices.select("code", "area").distinct(), ["area"], ["month"]
    )
