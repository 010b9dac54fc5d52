"""Split the time series of hot devices into slices that each fit in one task.

A window partitioned by device would put the hottest device, which may produce a third of all
rows, into a single task. Its series is therefore split into time buckets, and each oversized
bucket is recursively split into sixteen smaller ones, so bursts are sliced as finely as needed.
Regular devices are not split.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftleft,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)

from airstrata.functions.clock import to_micros
from airstrata.operators.skew import find_hot_keys

# Bucket width at each depth, as a power of two in microseconds. The first is unbounded; the rest
# range from about 200 days down to a single microsecond.
BUCKET_WIDTH_BITS = (None, *range(44, -1, -4))
MAX_SLICE_DEPTH = len(BUCKET_WIDTH_BITS) - 1


class TimeSlicer:
    """Computes slice boundaries for ``rows``. Every row needs a ``device`` and a ``timestamp``."""

    def __init__(self, rows: DataFrame):
        bucket_hashes = [
            _hash_device_time_bucket(col("timestamp"), depth)
            for depth in range(MAX_SLICE_DEPTH + 1)
        ]
        *hot_buckets_by_depth, self._piled_instants = map(
            list, find_hot_keys(rows, bucket_hashes)
        )
        self._crowded = [keys for keys in hot_buckets_by_depth if keys]

    @property
    def has_cuts(self) -> bool:
        """Whether any device has enough rows to be sliced."""
        return bool(self._crowded)

    def any_shorter_than(self, duration: timedelta) -> bool:
        """Return whether any slice is shorter than ``duration``."""
        return self.has_cuts and 2 ** BUCKET_WIDTH_BITS[len(self._crowded)] < to_micros(
            duration
        )

    def holding(self, timestamp: Column) -> Column:
        """Return the start of a timestamp's slice in microseconds, or null for unsliced devices."""
        start = _time_bucket_start(timestamp, len(self._crowded))
        for depth, keys in reversed(list(enumerate(self._crowded))):
            is_hot_bucket = _hash_device_time_bucket(timestamp, depth).isin(keys)
            start = when(is_hot_bucket, start).otherwise(
                _time_bucket_start(timestamp, depth)
            )
        return start

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``slice`` column to rows of ``device``, ``timestamp`` and at most one value column.

        Slicing cannot split rows that share a timestamp, so hot timestamps are pre-aggregated to
        their maximum value before the shuffle.
        """
        if self._piled_instants:
            is_hot_timestamp = _hash_device_time_bucket(
                col("timestamp"), MAX_SLICE_DEPTH
            ).isin(self._piled_instants)
            max_values = (
                rows.where(is_hot_timestamp).groupBy("device", "timestamp").max()
            )
            rows = rows.where(~is_hot_timestamp).union(max_values)
        return rows.withColumn("slice", self.holding(col("timestamp")))


def with_slice(rows: DataFrame) -> DataFrame:
    """Add a time-ordered ``slice`` column that splits each device's rows into task-sized groups."""
    return TimeSlicer(rows).assign(rows)


def _time_bucket_start(timestamp: Column, depth: int) -> Column:
    if (bits := BUCKET_WIDTH_BITS[depth]) is None:
        return lit(None).cast("long")
    return shiftleft(shiftright(unix_micros(timestamp), bits), bits)


def _hash_device_time_bucket(timestamp: Column, depth: int) -> Column:
    return xxhash64("device", _time_bucket_start(timestamp, depth))
