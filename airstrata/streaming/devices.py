"""Streaming jobs that track each device's latest reading, activity sessions and CO2 alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import DateType, FloatType, LongType, StringType, TimestampType

from airstrata.functions.clock import (
    to_micros,
    micros_between,
    time_bucket_index,
    utc_date,
)
from airstrata.functions.measures import is_finite
from airstrata.operators.cleaning import has_device_and_timestamp
from airstrata.plans.layouts import build_period_layout, with_period
from airstrata.plans.seen import DeduplicatedTable
from airstrata.schemas import DELIVERY_SCHEMA, MEASURES, build_schema
from airstrata.storage.layers import DistributionMode, TableLayout
from airstrata.storage.versioned import MergeOnReadTable
from airstrata.streaming.job import TableJob

DEVICE_TIMESTAMP_SCHEMA = build_schema(device=StringType(), timestamp=TimestampType())
SPAN_SCHEMA = build_schema(
    device=StringType(), first_time=TimestampType(), last_time=TimestampType()
)

LATEST_READING_LAYOUT = TableLayout(DELIVERY_SCHEMA)
PARTIAL_SESSIONS_LAYOUT = build_period_layout(
    build_schema(SPAN_SCHEMA, instants=LongType()), DistributionMode.NOT_AT_ALL
)
ALERTS_LAYOUT = build_period_layout(
    build_schema(
        SPAN_SCHEMA, day=DateType(), breaches=LongType(), peak_CO2_level=FloatType()
    )
)


class LatestReadingStream(TableJob):
    """Maintains each device's latest reading by event time; late data never replaces newer data.

    Ties are broken by the latest delivery, then by the highest measure values.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.table = MergeOnReadTable(
            spark, f"{root}/rows", LATEST_READING_LAYOUT, _get_latest_readings
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        self.table.merge(rows.where(has_device_and_timestamp()), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SessionsStream(TableJob):
    """Sessionizes each device's readings, splitting on gaps longer than ``longest_pause``.

    Each batch appends partial sessions, which are merged on read. A late reading therefore causes
    no rewrite, even when it connects sessions that span months.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        longest_pause: timedelta = timedelta(hours=6),
    ):
        super().__init__(root)
        self.longest_pause = longest_pause
        self.seen = DeduplicatedTable(spark, f"{root}/seen", DEVICE_TIMESTAMP_SCHEMA)
        self.table = MergeOnReadTable(
            spark,
            f"{root}/rows",
            PARTIAL_SESSIONS_LAYOUT,
            lambda df: self._joined(df, "device", "period"),
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        new_readings_df = self.seen.insert_unseen(
            rows.where(has_device_and_timestamp()), batch_id
        )
        # Timestamps in a bucket of width longest_pause always share a session. Pre-aggregating by
        # bucket leaves a few rows per device and day, regardless of reporting frequency.
        partial_sessions_df = (
            with_period(new_readings_df, "timestamp")
            .groupBy(
                "device",
                "period",
                time_bucket_index("timestamp", self.longest_pause).alias("slot"),
            )
            .agg(
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
                count("*").alias("instants"),
            )
        )
        self.table.merge(partial_sessions_df, batch_id)

    def read(self) -> DataFrame:
        return self._joined(self.table.read(), "device")

    def _joined(self, partial_sessions_df: DataFrame, *keys: str) -> DataFrame:
        """Merge partial sessions per key that overlap or are at most ``longest_pause`` apart."""
        window = Window.partitionBy(*keys).orderBy("first_time")
        max_previous_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = micros_between(max_previous_end, "first_time") > to_micros(
            self.longest_pause
        )
        return (
            partial_sessions_df.withColumn("starts_anew", is_new_session)
            .withColumn("session", count_if("starts_anew").over(window))
            .groupBy(*keys, "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("instants").alias("instants"),
            )
            .drop("session")
        )


class AlertsStream(TableJob):
    """Maintains one alert per device and UTC day on which CO2 exceeded ``limit``."""

    def __init__(self, spark: SparkSession, root: str, limit: float = 1500):
        super().__init__(root)
        self.limit = limit
        self.seen = DeduplicatedTable(spark, f"{root}/seen", DEVICE_TIMESTAMP_SCHEMA)
        self.table = MergeOnReadTable(
            spark, f"{root}/rows", ALERTS_LAYOUT, _aggregate_daily_alerts
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        exceeds_limit = is_finite("CO2_level") & (col("CO2_level") > self.limit)
        breaches_df = rows.where(has_device_and_timestamp() & exceeds_limit)
        # Count each (device, timestamp) once; a duplicate with another value can still raise the peak.
        new_breaches_df = self.seen.insert_unseen(breaches_df, batch_id).withColumn(
            "breaches", lit(1)
        )
        peak_candidates_df = breaches_df.select(
            "device", "timestamp", "CO2_level", lit(0).alias("breaches")
        )
        updates_df = new_breaches_df.unionByName(
            peak_candidates_df, allowMissingColumns=True
        ).withColumns(
            {
                "day": utc_date("timestamp"),
                "first_time": col("timestamp"),
                "last_time": col("timestamp"),
                "peak_CO2_level": col("CO2_level"),
            }
        )
        self.table.merge(with_period(updates_df, "timestamp"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "device", "day", "first_time", "last_time", "breaches", "peak_CO2_level"
        )


def _get_latest_readings(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("timestamp", "received", *MEASURES)).alias("row")
    return rows.groupBy("device").agg(latest_reading).select("device", "row.*")


def _aggregate_daily_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("device", "day", "period").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("breaches").alias("breaches"),
        F.max("peak_CO2_level").alias("peak_CO2_level"),
    )
