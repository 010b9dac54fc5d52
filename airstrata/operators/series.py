"""Per-device time series operators that use a single shuffle and sort.

These operators take sliced rows, process each slice independently, and then reconcile the few rows
at slice boundaries. Results do not depend on where the boundaries fall.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    desc,
    get,
    lag,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    when,
    zeroifnull,
)

from airstrata.functions.clock import to_micros, micros_between

DEVICE_SLICE_KEYS = ["device", "slice"]


def device_slice_window(*order_cols: Column | str) -> WindowSpec:
    """Return a window partitioned by device and slice and ordered by ``order_cols``."""
    return Window.partitionBy(*DEVICE_SLICE_KEYS).orderBy(*order_cols)


def is_sliced_device() -> Column:
    """Check whether a row's device is split into slices."""
    return col("slice").isNotNull()


def deduplicate_points(sliced_rows: DataFrame) -> DataFrame:
    """Deduplicate by device and timestamp, keeping the row with the highest value.

    The output has the partitioning and sort order that the other operators in this module need.
    """
    value_cols = sliced_rows.drop(*DEVICE_SLICE_KEYS, "timestamp").columns
    prev_timestamp = lag("timestamp").over(
        device_slice_window("timestamp", *map(desc, value_cols))
    )
    is_first = ~prev_timestamp.eqNullSafe(col("timestamp"))
    return sliced_rows.withColumn("_first", is_first).where("_first").drop("_first")


def deduplicate_with_next_time(sliced_rows: DataFrame) -> DataFrame:
    """Deduplicate points and add the device's next timestamp as ``next_time``, or null if none."""
    next_start = lead(F.min("timestamp")).over(
        Window.partitionBy("device").orderBy("slice")
    )
    next_starts = (
        sliced_rows.where(is_sliced_device())
        .groupBy(DEVICE_SLICE_KEYS)
        .agg(next_start.alias("_next_start"))
    )
    return (
        deduplicate_points(sliced_rows)
        .withColumn(
            "next_time", lead("timestamp").over(device_slice_window("timestamp"))
        )
        .join(next_starts, DEVICE_SLICE_KEYS, "left")
        .withColumn("next_time", coalesce("next_time", "_next_start"))
        .drop("_next_start")
    )


def find_local_outliers(
    points: DataFrame, value_col: str, radius: int, threshold: float
) -> DataFrame:
    """Return points whose ``value_col`` deviates from ``local_median`` by more than ``threshold``.

    The rolling median covers the point and up to ``radius`` points of its device on each side.
    """
    slice_window = device_slice_window("timestamp")

    def value_at_offset(offset: int) -> Column:
        return lead(value_col, offset).over(slice_window) if offset else col(value_col)

    def is_near_boundary(margin: int) -> Column:
        return is_sliced_device() & (
            value_at_offset(-margin).isNull() | value_at_offset(margin).isNull()
        )

    def outlier_vote(window_value: Column) -> Column:
        exceeds_threshold = (
            F.abs(window_value.cast("double") - col(value_col)) > threshold
        )
        return zeroifnull(exceeds_threshold.cast("int") * 2 - 1)

    window_values = [value_at_offset(offset) for offset in range(-radius, radius + 1)]
    first_pass_cols = {
        # A point can only be far from the median if it is far from at least half of its window.
        "_suspect": sum(map(outlier_vote, window_values)) >= 0,
        "_at_end": is_near_boundary(2 * radius),
        "_members": when(~is_near_boundary(radius), array(*window_values)),
    }
    # All neighbours of a point near a slice boundary lie within twice the radius of some boundary,
    # so a second pass over only those points of the device completes its window.
    sorted_values = sort_array(
        array_compact(coalesce("_members", array(*window_values)))
    )
    middle_values = [get("_ranked", shiftright(size("_ranked") - k, 1)) for k in (0, 1)]
    return (
        points.withColumns(first_pass_cols)
        .where(col("_suspect") | col("_at_end"))
        .withColumn("slice", _slice_unless_at_boundary())
        .withColumn("_ranked", sorted_values)
        .withColumn(
            "local_median", (middle_values[0].cast("double") + middle_values[1]) / 2
        )
        .where(F.abs(col(value_col) - col("local_median")) > threshold)
        .select("device", "timestamp", value_col, "local_median")
    )


def find_runs(
    points: DataFrame,
    label: Column,
    value_col: str,
    run_filter: Column,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Find the maximal runs of a device's consecutive points with the same non-null ``label``.

    A gap longer than ``max_gap`` also ends a run. Each run has ``device``, ``label``,
    ``first_time``, ``last_time``, its number of ``points`` and the ``peak`` of ``value_col``.
    ``run_filter`` is a predicate on these columns that selects the runs to return.
    """
    single_point_runs = points.select(
        *DEVICE_SLICE_KEYS,
        label.alias("label"),
        col("timestamp").alias("first_time"),
        col("timestamp").alias("last_time"),
        lit(1).alias("points"),
        col(value_col).alias("peak"),
    )
    # Only a slice's first and last runs can continue in another slice. The second pass puts them
    # in one partition per device, where consecutive runs may merge only if their slices differ.
    return (
        _merge_adjacent_runs(single_point_runs, run_filter, max_gap)
        .where(col("_at_end") | run_filter)
        .withColumns({"_origin": col("slice"), "slice": _slice_unless_at_boundary()})
        .transform(_merge_adjacent_runs, run_filter, max_gap, must_differ="_origin")
        .where(run_filter)
        .select("device", "label", "first_time", "last_time", "points", "peak")
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    run_filter: Column,
    max_gap: timedelta | None,
    must_differ: str | None = None,
) -> DataFrame:
    """Merge adjacent runs within each slice and flag those at a slice boundary as ``_at_end``."""
    slice_window = device_slice_window("first_time")
    prev_end = lag("last_time").over(slice_window)
    next_start = lead("first_time").over(slice_window)
    matches_prev_label = col("label") == lag("label").over(slice_window)
    matches_next_label = col("label") == lead("label").over(slice_window)
    continues_run = matches_prev_label
    if must_differ is not None:
        continues_run &= col(must_differ) != lag(must_differ).over(slice_window)
    if max_gap is not None:
        continues_run &= micros_between(prev_end, "first_time") <= to_micros(max_gap)
    flag_cols = {
        "_starts": when(continues_run, 0).otherwise(1),
        "_may_merge": matches_prev_label | matches_next_label,
        "_at_end": is_sliced_device() & (prev_end.isNull() | next_start.isNull()),
    }
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.withColumns(flag_cols)
        # Most points are isolated and fail the filter, so drop them before numbering and grouping.
        .where(col("_may_merge") | col("_at_end") | run_filter)
        .withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*DEVICE_SLICE_KEYS, "_run", "label")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("points").alias("points"),
            F.max("peak").alias("peak"),
            bool_or("_at_end").alias("_at_end"),
        )
    )


def _slice_unless_at_boundary() -> Column:
    return when(~col("_at_end"), col("slice"))
