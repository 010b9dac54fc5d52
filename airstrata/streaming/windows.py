"""Event-time window aggregations that are updated when late readings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, TimestampType

from airstrata.functions.clock import epoch_hour, to_micros, start_of_hour
from airstrata.functions.measures import is_finite
from airstrata.operators.catalog import count_catalog_copies, join_catalog
from airstrata.operators.cleaning import (
    has_device_and_timestamp,
    with_code,
    with_finite_measures,
)
from airstrata.operators.totals import (
    TOTALS_SCHEMA,
    mean_columns,
    merge_totals_aggs,
    weighted_totals_aggs,
)
from airstrata.plans.layouts import build_period_layout, with_period
from airstrata.plans.seen import DeduplicatedTable
from airstrata.schemas import READING_SCHEMA, build_schema
from airstrata.storage.layers import DistributionMode
from airstrata.storage.versioned import MergeOnReadTable
from airstrata.streaming.job import TableJob

HOURLY_TOTALS_LAYOUT = build_period_layout(
    build_schema(TOTALS_SCHEMA, area=StringType(), hour_start=TimestampType())
)
EXPOSURE_LAYOUT = build_period_layout(
    build_schema(
        device=StringType(),
        window_start=TimestampType(),
        readings=LongType(),
        sum_CO2_level=DoubleType(),
        max_CO2_level=FloatType(),
    ),
    DistributionMode.NOT_AT_ALL,
)
DEVICE_WINDOW_KEYS = ("device", "window_start")


class HourlyMeansStream(TableJob):
    """Maintains the means of finite measure values per area and UTC hour for a live dashboard."""

    def __init__(self, spark: SparkSession, root: str, devices: DataFrame):
        super().__init__(root)
        self.devices = devices
        self.seen = DeduplicatedTable(spark, f"{root}/seen", READING_SCHEMA)
        self.table = MergeOnReadTable(
            spark, f"{root}/rows", HOURLY_TOTALS_LAYOUT, _merge_hourly_totals
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        new_readings_df = self.seen.insert_unseen(
            rows.where(has_device_and_timestamp()), batch_id
        )
        cleaned_df = with_code(with_finite_measures(new_readings_df))
        batch_totals_df = (
            join_catalog(cleaned_df, count_catalog_copies(self.devices, "area"))
            .groupBy("area", start_of_hour(epoch_hour("timestamp")).alias("hour_start"))
            .agg(*weighted_totals_aggs())
        )
        self.table.merge(with_period(batch_totals_df, "hour_start"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "area", "hour_start", "readings", *mean_columns()
        )


class ExposureStream(TableJob):
    """Maintains each device's mean and max CO2 over windows of ``length``, sliding by ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = timedelta(hours=8),
        slide: timedelta = timedelta(hours=2),
    ):
        super().__init__(root)
        self.length, self.slide = (
            f"{to_micros(duration)} microseconds" for duration in (length, slide)
        )
        self.seen = DeduplicatedTable(spark, f"{root}/seen", READING_SCHEMA)
        self.table = MergeOnReadTable(
            spark,
            f"{root}/rows",
            EXPOSURE_LAYOUT,
            _merge_window_totals,
            DEVICE_WINDOW_KEYS,
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        valid_df = rows.where(has_device_and_timestamp() & is_finite("CO2_level"))
        updates_df = self.seen.insert_unseen(valid_df, batch_id).select(
            "device",
            window("timestamp", self.length, self.slide).start.alias("window_start"),
            lit(1).alias("readings"),
            col("CO2_level").alias("sum_CO2_level"),
            col("CO2_level").alias("max_CO2_level"),
        )
        self.table.merge(updates_df, batch_id)

    def read(self) -> DataFrame:
        mean_co2 = (col("sum_CO2_level") / col("readings")).alias("mean_CO2_level")
        return self.table.read().select(
            "device", "window_start", "readings", mean_co2, "max_CO2_level"
        )


def _merge_hourly_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("area", "hour_start", "period").agg(*merge_totals_aggs())


def _merge_window_totals(totals_df: DataFrame) -> DataFrame:
    merged_df = totals_df.groupBy(*DEVICE_WINDOW_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum("sum_CO2_level").alias("sum_CO2_level"),
        F.max("max_CO2_level").alias("max_CO2_level"),
    )
    return with_period(merged_df, "window_start")
