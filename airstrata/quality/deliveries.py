"""Delivery metrics: daily volume, arrival delay, duplicate rates and row count reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    min_by,
    sequence,
    when,
)

from airstrata.functions.clock import utc_date
from airstrata.operators.catalog import count_catalog_copies
from airstrata.operators.cleaning import (
    first_arrivals,
    first_arrivals_by_device,
    with_finite_measures,
)
from airstrata.operators.skew import per_device
from airstrata.schemas import READING_FIELDS
from airstrata.storage.workspace import materialize_if_large


def profile_daily_deliveries(readings: DataFrame) -> DataFrame:
    """Count rows, devices and missing values per received date, including dates with no data."""
    missing_counts = [
        count_if(col(name).isNull()).alias(f"missing_{name}") for name in READING_FIELDS
    ]
    daily_stats = (
        with_finite_measures(readings)
        .groupBy("received")
        .agg(
            count("*").alias("delivered_rows"),
            count_distinct("device").alias("senders"),
            *missing_counts,
        )
    )
    return (
        readings.agg(sequence(F.min("received"), F.max("received")).alias("calendar"))
        .select(explode("calendar").alias("received"))
        .join(daily_stats, "received", "left")
        .fillna(0)
    )


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Count rows and first arrivals per delay in days, with the cumulative share of readings."""
    timestamped = readings.where(col("timestamp").isNotNull())

    def count_by_delay(
        df: DataFrame, arrival_column: str, count_column: str
    ) -> DataFrame:
        delay = datediff(arrival_column, utc_date("timestamp")).alias("delay_days")
        return df.groupBy(delay).agg(count("*").alias(count_column))

    delivered_counts = count_by_delay(timestamped, "received", "delivered_rows")
    first_arrival_counts = count_by_delay(
        first_arrivals(timestamped), "first_received", "first_arrivals"
    )
    # The unpartitioned window is safe: there is one row per delay, bounded by the date range.
    cumulative_window = Window.orderBy("delay_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrivals_sum = F.sum("first_arrivals")
    return (
        delivered_counts.join(first_arrival_counts, "delay_days", "left")
        .fillna(0)
        .withColumn(
            "share_arrived",
            arrivals_sum.over(cumulative_window) / arrivals_sum.over(full_window),
        )
    )


def resend_rates(readings: DataFrame) -> DataFrame:
    """Count rows, distinct readings and later-day resends per device, with the duplicate rate."""

    def count_resends(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*READING_FIELDS, "received")
            .agg(count("*").alias("rows"))
            .groupBy(*READING_FIELDS)
            .agg(
                F.sum("rows").alias("rows"),
                min_by("rows", "received").alias("on_first_day"),
            )
            .groupBy("device")
            .agg(
                F.sum("rows").alias("delivered_rows"),
                count("*").alias("readings"),
                F.sum(col("rows") - col("on_first_day")).alias("resent_later"),
            )
        )

    resend_share = (col("delivered_rows") - col("readings")) / col("delivered_rows")
    counts = materialize_if_large(per_device(readings, count_resends), "resends")
    return counts.withColumn("resend_share", resend_share)


def find_high_volume_devices(readings: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return devices that sent at least ``min_percent`` of a day's rows with a non-null device.

    Partial aggregation before the shuffle makes it cheap to compute ``estimated_rows`` exactly.
    """
    device_readings = readings.where(col("device").isNotNull())
    # Safe to broadcast: there is only one row per received date.
    daily_totals = broadcast(
        device_readings.groupBy("received").agg(count("*").alias("day_rows"))
    )
    return (
        device_readings.groupBy("received", "device")
        .agg(count("*").alias("estimated_rows"))
        .join(daily_totals, "received")
        .where(col("estimated_rows") * 100 >= col("day_rows") * min_percent)
        .select("received", "device", "day_rows", "estimated_rows")
    )


def reconcile_row_counts(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Reconcile daily bronze and silver row counts: duplicates, unmatched rows and join fan-out.

    Each reading is attributed to the date it was first received.
    """
    has_device = col("code").isNotNull()
    is_registered = col("copies").isNotNull()
    reading_count = col("count")
    clean_counts = (
        first_arrivals_by_device(readings)
        .groupBy(col("first_received").alias("received"), col("device").alias("code"))
        .count()
        .join(count_catalog_copies(devices), "code", "left")
        .groupBy("received")
        .agg(
            F.sum(reading_count).alias("clean_rows"),
            F.sum(when(~has_device, reading_count)).alias("no_device"),
            F.sum(when(has_device & ~is_registered, reading_count)).alias("unlisted"),
            F.sum(when(is_registered, reading_count)).alias("matched"),
            F.sum(reading_count * col("copies")).alias("silver_rows"),
        )
    )
    return (
        readings.groupBy("received")
        .agg(count("*").alias("bronze_rows"))
        .join(clean_counts, "received", "left")
        .fillna(0)
        .select(
            "received",
            "bronze_rows",
            (col("bronze_rows") - col("clean_rows")).alias("resent_rows"),
            *clean_counts.drop("received").columns,
        )
    )
