"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
aggregates value counts into a histogram of narrow buckets (the ``band`` column). Cumulative counts
identify the bucket containing each rank, and only those few buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    floor,
    greatest,
    lit,
    log2,
    signum,
    when,
    zeroifnull,
)

from airstrata.functions.logic import any_of
from airstrata.operators.joins import lookup_join
from airstrata.storage.workspace import materialize

# Buckets have equal width on a logarithmic scale. With these values a group of 32-bit floats has
# fewer than 150,000 buckets, and a bucket has fewer than 50,000 distinct values.
BUCKETS_PER_POWER_OF_TWO = 256
MIN_EXPONENT = -150


def get_values_at_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return ``n_values`` and the value at each of the named ``ranks``, grouped by ``keys``.

    ``value_counts`` has one row per group and finite ``value``, with its frequency as ``weight``.
    Each rank is zero-based and given as a function of ``n_values``.
    """
    value_counts = materialize(
        value_counts.select(*keys, "value", "weight"), "value-counts"
    )
    bucketed = value_counts.withColumn("band", _bucketize_value(col("value")))
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Each bucket starts with a sentinel row that has no value and the total weight of lower buckets.
    bucket_offsets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("band_weight"))
        .select(
            *keys,
            "band",
            "band_weight",
            zeroifnull(F.sum("band_weight").over(preceding_window)).alias("weight"),
            F.sum("band_weight").over(group_window).alias("n_values"),
        )
    )
    local_ranks = (
        rank_fn(col("n_values")) - col("weight") for rank_fn in ranks.values()
    )
    contains_rank = any_of(
        local_rank.between(0, col("band_weight") - 1) for local_rank in local_ranks
    )
    bucket_offsets = materialize(
        bucket_offsets.where(contains_rank).drop("band_weight"), "bands"
    )
    bucketed = lookup_join(
        bucketed, bucket_offsets.select(*keys, "band"), [*keys, "band"], "left_semi"
    )
    cumulative_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(asc_nulls_first("value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = bucketed.unionByName(bucket_offsets, allowMissingColumns=True).withColumns(
        {
            "reached": F.sum("weight").over(cumulative_window),
            "n_values": F.max("n_values").over(cumulative_window),
        }
    )
    rank_aggs = (
        F.min(when(col("reached") > rank_fn(col("n_values")), col("value"))).alias(name)
        for name, rank_fn in ranks.items()
    )
    return ranked.groupBy(*keys, "n_values").agg(*rank_aggs)


def compute_exact_percentiles(
    value_counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``n_values`` and linearly interpolated percentiles, such as ``p95``, per group."""

    def fractional_rank(percentile: int, n_values: Column) -> Column:
        return (n_values - 1) * percentile / 100

    def interpolate(percentile: int) -> Column:
        lower, upper = (
            col(f"{side}_{percentile}").cast("double") for side in ("below", "above")
        )
        return lower + (upper - lower) * (
            fractional_rank(percentile, col("n_values")) % 1
        )

    ranks = {}
    for p in percentiles:
        ranks[f"below_{p}"] = lambda n_values, p=p: floor(fractional_rank(p, n_values))
        ranks[f"above_{p}"] = lambda n_values, p=p: ceil(fractional_rank(p, n_values))
    return get_values_at_ranks(value_counts, keys, ranks).select(
        *keys, "n_values", *(interpolate(p).alias(f"p{p}") for p in percentiles)
    )


def _bucketize_value(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = floor((log2(F.abs(value)) - MIN_EXPONENT) * BUCKETS_PER_POWER_OF_TWO)
    return (signum(value) * greatest(magnitude, lit(0))).cast("long")
