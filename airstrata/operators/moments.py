"""Means, minima, maxima and co-moments of values weighted by their catalog ``copies``."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when


def comoment_column(first: str, second: str) -> Column:
    """Return the co-moment (sum of deviation products) from :func:`compute_weighted_moments`."""
    return col(_comoment_column_name(first, second))


def correlation(first: str, second: str) -> Column:
    """Return the Pearson correlation of two variables from :func:`compute_weighted_moments`.

    The result is null if either variable is constant.
    """
    denominator = sqrt(comoment_column(first, first)) * sqrt(
        comoment_column(second, second)
    )
    return try_divide(comoment_column(first, second), denominator)


def compute_weighted_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute ``n``, each variable's ``mean_``, ``min_`` and ``max_``, and co-moments per group.

    Raw sums of squares suffer catastrophic cancellation when the spread is small relative to the
    mean. Spark's covariance is numerically stable but does not support weights, so it is computed
    for each of a group's few distinct weights and the partial results are merged around the pooled
    mean. A row's variables must be either all null or all non-null.
    """
    partial_moments = df.groupBy(*keys, "copies").agg(*partial_moment_aggs(variables))
    return merge_partial_moments(partial_moments, keys, variables)


def partial_moment_aggs(variables: Sequence[str] | Mapping[str, str]) -> list[Column]:
    """Build the partial moment aggregates for rows with the same ``copies`` weight.

    If ``variables`` is a mapping, it maps each variable name to its source column.
    """
    source_cols = (
        variables
        if isinstance(variables, Mapping)
        else {name: name for name in variables}
    )
    pairs = combinations_with_replacement(source_cols, 2)
    return [
        (count(next(iter(source_cols.values()))) * col("copies")).alias("n"),
        *(avg(column).alias(f"part_{name}") for name, column in source_cols.items()),
        *(F.min(column).alias(f"min_{name}") for name, column in source_cols.items()),
        *(F.max(column).alias(f"max_{name}") for name, column in source_cols.items()),
        *(
            covar_pop(source_cols[a], source_cols[b]).alias(_comoment_column_name(a, b))
            for a, b in pairs
        ),
    ]


def merge_partial_moments(
    partial_moments: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Merge :func:`partial_moment_aggs` results into :func:`compute_weighted_moments` output."""
    pairs = list(combinations_with_replacement(variables, 2))
    group_window = Window.partitionBy(*keys)
    n = col("n")

    def pooled_mean(name: str) -> Column:
        return try_divide(
            F.sum(n * col(f"part_{name}")).over(group_window),
            F.sum(n).over(group_window),
        )

    def pooled_comoment(a: str, b: str) -> Column:
        delta_a, delta_b = (
            col(f"part_{name}") - col(f"mean_{name}") for name in (a, b)
        )
        is_constant_a, is_constant_b = (
            F.min(f"min_{name}") == F.max(f"max_{name}") for name in (a, b)
        )
        total = F.sum(n * (comoment_column(a, b) + delta_a * delta_b))
        return when(is_constant_a | is_constant_b, 0.0).otherwise(total)

    return (
        partial_moments.withColumns(
            {f"mean_{name}": pooled_mean(name) for name in variables}
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            *(F.max(f"mean_{name}").alias(f"mean_{name}") for name in variables),
            *(F.min(f"min_{name}").alias(f"min_{name}") for name in variables),
            *(F.max(f"max_{name}").alias(f"max_{name}") for name in variables),
            *(
                pooled_comoment(a, b).alias(_comoment_column_name(a, b))
                for a, b in pairs
            ),
        )
    )


def _comoment_column_name(first: str, second: str) -> str:
    return "scatter_" + "_".join(sorted([first, second]))
