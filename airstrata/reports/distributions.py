"""Distribution statistics for the finite values of each measure, per area and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, struct, when

from airstrata.operators.catalog import enrich_finite_readings
from airstrata.operators.cleaning import unpivot_measures
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.operators.moments import (
    partial_moment_aggs,
    merge_partial_moments,
    comoment_column,
)
from airstrata.operators.quantiles import compute_exact_percentiles
from airstrata.schemas import MEASURES

GROUP_KEYS = (*AREA_MONTH_COLUMNS, "measure")


def compute_monthly_stats(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per area, month and measure."""
    moment_aggs = (
        struct(*partial_moment_aggs({"value": name})).alias(name) for name in MEASURES
    )
    enriched = enrich_finite_readings(readings, devices, "area")
    partial_moments = unpivot_measures(
        enriched.groupBy(*AREA_MONTH_COLUMNS, "copies").agg(*moment_aggs),
        *AREA_MONTH_COLUMNS,
    )
    n = col("n")
    return merge_partial_moments(
        partial_moments.select(*GROUP_KEYS, "value.*"), GROUP_KEYS, ["value"]
    ).select(
        *GROUP_KEYS,
        n.alias("n_values"),
        "mean_value",
        when(n > 1, sqrt(comoment_column("value", "value") / (n - 1))).alias(
            "stddev_value"
        ),
        "min_value",
        "max_value",
    )


def compute_monthly_percentiles(
    readings: DataFrame, devices: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact ``percentiles`` for each area, month and measure with a finite value."""
    value_counts = (
        _unpivot_finite_measures(readings, devices)
        .where(col("value").isNotNull())
        .groupBy(*GROUP_KEYS, "value")
        .agg(F.sum("copies").alias("weight"))
    )
    return compute_exact_percentiles(value_counts, GROUP_KEYS, percentiles)


def _unpivot_finite_measures(readings: DataFrame, devices: DataFrame) -> DataFrame:
    return unpivot_measures(
        enrich_finite_readings(readings, devices, "area"), *AREA_MONTH_COLUMNS, "copies"
    )
