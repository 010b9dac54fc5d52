"""Rolling mean whose cost is independent of the number of points in the window.

Spark recomputes a sliding frame's sum for every row, which is quadratic for a high-volume device.
Instead, each window sum is computed as the cumulative sum of entered points minus the cumulative
sum of expired points. Values are summed in separate magnitude buckets so that one extreme outlier
cannot cause floating-point precision loss for later readings.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from airstrata.functions.clock import to_micros
from airstrata.operators.points import co2_rows
from airstrata.operators.series import (
    DEVICE_SLICE_KEYS,
    device_slice_window,
    deduplicate_points,
)
from airstrata.operators.slices import TimeSlicer

# Each magnitude bucket spans 16 powers of two. The first also includes all smaller values, and the
# last ends at the float32 limit.
MAGNITUDE_BOUNDS = {f"_below_{bits}": 2.0**bits for bits in range(16, 129, 16)}


def compute_trailing_mean(
    readings: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the per-device count and mean over the trailing ``span`` for each CO2 point."""
    co2_df = co2_rows(readings)
    entry_ts = col("timestamp")
    expiry_ts = timestamp_micros(unix_micros(entry_ts) + to_micros(span))
    slicer = TimeSlicer(
        co2_df.withColumn("timestamp", explode(array(entry_ts, expiry_ts)))
    )
    sliced_df = slicer.assign(co2_df).withColumn(
        "expiry_slice", slicer.holding(expiry_ts)
    )

    window_sums_df = _sum_within_slices(sliced_df, span)
    point_count = col("points")
    total = col("total")
    if slicer.any_shorter_than(span):
        window_sums_df = window_sums_df.join(
            _aggregate_spanning_points(sliced_df), DEVICE_SLICE_KEYS, "left"
        )
        point_count += zeroifnull("passing_points")
        total += zeroifnull("passing_total")
    return window_sums_df.select(
        "device",
        "timestamp",
        "CO2_level",
        point_count.alias("window_points"),
        (total / point_count).alias("rolling_mean"),
    )


def _sum_within_slices(sliced_df: DataFrame, span: timedelta) -> DataFrame:
    """Compute each window's ``points`` and ``total`` from points entering or expiring in its slice.

    A point that expires in a later slice is replicated there, with the copy flagged by ``visitor``.
    """
    entry_slice = col("slice")
    expiry_slice = col("expiry_slice")
    target_slices = when(
        expiry_slice > entry_slice, array(entry_slice, expiry_slice)
    ).otherwise(array(entry_slice))
    events_df = sliced_df.select(
        "device",
        unix_micros("timestamp").alias("timestamp"),
        "CO2_level",
        posexplode(target_slices).alias("visitor", "slice"),
    )
    entered_window = device_slice_window("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = device_slice_window("timestamp").rangeBetween(
        Window.unboundedPreceding, -to_micros(span)
    )

    def aggregate_over_span(agg_expr: Column) -> Column:
        return agg_expr.over(entered_window) - zeroifnull(agg_expr.over(expired_window))

    total = sum(aggregate_over_span(F.sum(bucket)) for bucket in MAGNITUDE_BOUNDS)
    return (
        _with_magnitude_columns(deduplicate_points(events_df))
        .withColumns({"points": aggregate_over_span(count("*")), "total": total})
        .where(col("visitor") == 0)
        .withColumn("timestamp", timestamp_micros("timestamp"))
    )


def _aggregate_spanning_points(sliced_df: DataFrame) -> DataFrame:
    """For each slice, count and sum the points that enter before it and expire after it."""
    entry_slice = col("slice")
    expiry_slice = col("expiry_slice")
    cohorts_df = (
        sliced_df.where(expiry_slice > entry_slice)
        .groupBy("device", entry_slice, expiry_slice, "timestamp")
        .agg(F.max("CO2_level").alias("CO2_level"))
        .transform(_with_magnitude_columns)
        .groupBy("device", entry_slice, expiry_slice)
        .agg(
            count("*").alias("points"),
            *(F.sum(bucket).alias(bucket) for bucket in MAGNITUDE_BOUNDS),
        )
    )
    # Emit two events per cohort: one at its entry slice and one at its expiry slice.
    # There are at most two cohorts per slice, which bounds the per-device window partition.
    events_df = cohorts_df.withColumn("at", explode(array(entry_slice, expiry_slice)))
    device_window = Window.partitionBy("device").orderBy(
        "at", entry_slice, expiry_slice
    )
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    is_entry = col("at") == entry_slice

    def sum_active(col_name: str) -> Column:
        entered_sum, expired_sum = (
            F.sum(when(condition, col(col_name))) for condition in (is_entry, ~is_entry)
        )
        return zeroifnull(entered_sum.over(preceding_window)) - zeroifnull(
            expired_sum.over(preceding_window)
        )

    # A slice's first entry event sorts after all of its expiry events and before its other entries.
    active_totals = struct(
        sum_active("points").alias("passing_points"),
        sum(map(sum_active, MAGNITUDE_BOUNDS)).alias("passing_total"),
    )
    return (
        events_df.withColumn("balance", active_totals)
        .where(is_entry)
        .groupBy(DEVICE_SLICE_KEYS)
        .agg(min_by("balance", expiry_slice).alias("balance"))
        .select(*DEVICE_SLICE_KEYS, "balance.*")
    )


def _with_magnitude_columns(points: DataFrame) -> DataFrame:
    """Add one column per magnitude bucket, holding the CO2 level if in range and zero otherwise."""
    level = col("CO2_level")
    abs_level = F.abs("CO2_level")
    lower_bounds = [0.0, *MAGNITUDE_BOUNDS.values()]
    return points.withColumns(
        {
            bucket: when((abs_level >= lower) & (abs_level < upper), level).otherwise(
                0.0
            )
            for lower, (bucket, upper) in zip(
                lower_bounds, MAGNITUDE_BOUNDS.items(), strict=False
            )
        }
    )
