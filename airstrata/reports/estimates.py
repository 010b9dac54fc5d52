"""Approximate metrics from sketches and samples, for when a small, known error is acceptable."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    xxhash64,
)

from airstrata.functions.clock import utc_date
from airstrata.operators.catalog import get_device_areas, enrich_finite_readings
from airstrata.operators.cleaning import unpivot_measures, has_device_and_timestamp
from airstrata.operators.medallion import AREA_MONTH_COLUMNS
from airstrata.operators.totals import mean_columns, weighted_totals_aggs
from airstrata.schemas import READING_FIELDS

# 2**14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The sketch and the quantile grid sampled from it each add at most 0.1% rank error.
QUANTILE_RESOLUTION = 1000

SAMPLE_RESOLUTION = 1_000_000


def active_devices(
    readings: DataFrame, devices: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct devices over the trailing ``window_days``, per area and day with a reading.

    One HyperLogLog sketch is built per area and day, so the window merges sketches, not raw rows.
    """
    day = utc_date("timestamp").alias("day")
    device_days = (
        readings.where(has_device_and_timestamp()).select("device", day).distinct()
    )
    # Hash the code first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device"), HLL_REGISTER_BITS).alias("senders")
    daily_sketches = (
        device_days.join(get_device_areas(devices), "device")
        .groupBy("area", "day")
        .agg(sketch)
    )
    trailing_window = (
        Window.partitionBy("area")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("senders").over(trailing_window))
    return daily_sketches.select("area", "day", estimate.alias("active_devices"))


def estimate_quantiles_by_type(
    readings: DataFrame,
    devices: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate ``percentiles`` of each measure per device type, with at most 0.3% rank error.

    The sketch does not support weights, so one is built per catalog copy count. Evenly spaced
    quantiles from each sketch approximate its rows and are then weighted and ranked together.
    """
    values = unpivot_measures(
        enrich_finite_readings(readings, devices, "type"), "type", "copies"
    )
    midpoints = lit((np.arange(QUANTILE_RESOLUTION) + 0.5) / QUANTILE_RESOLUTION)
    quantile_samples = (
        values.where(col("value").isNotNull())
        .groupBy("type", "measure", "copies")
        .agg(
            (count("*") * col("copies")).alias("weight"),
            percentile_approx("value", midpoints, QUANTILE_RESOLUTION).alias("drawn"),
        )
        .withColumn(
            "n_values", F.sum("weight").over(Window.partitionBy("type", "measure"))
        )
        .withColumn("value", explode("drawn"))
    )
    cumulative_window = Window.partitionBy("type", "measure").orderBy("value")
    cumulative_share = F.sum("weight").over(cumulative_window) / (
        col("n_values") * QUANTILE_RESOLUTION
    )
    reaches_percentile = col("share") * 100 >= col("percentile")
    return (
        quantile_samples.withColumn("share", cumulative_share)
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(reaches_percentile)
        .groupBy("type", "measure", "percentile", "n_values")
        .agg(F.min("value").cast("double").alias("estimate"))
    )


def compute_sampled_means(
    readings: DataFrame, devices: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Compute means per area and month over a sampled ``fraction`` of the readings.

    Sampling is hash-based, so a reading's duplicates are all included or all excluded. This allows
    sampling before deduplication and makes the sample deterministic across runs.
    """
    hash_bucket = pmod(xxhash64(*READING_FIELDS, lit("sample")), lit(SAMPLE_RESOLUTION))
    return (
        enrich_finite_readings(
            readings.where(hash_bucket < fraction * SAMPLE_RESOLUTION), devices, "area"
        )
        .groupBy(*AREA_MONTH_COLUMNS)
        .agg(*weighted_totals_aggs())
        .select(*AREA_MONTH_COLUMNS, col("readings").alias("sampled"), *mean_columns())
    )
