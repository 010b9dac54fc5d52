"""Detection of high-CO2 episodes, stuck values and spikes per device in ``co2_series`` output."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airstrata.operators.series import find_local_outliers, find_runs

RUN_COLUMNS = ("device", "first_time", "last_time", "points")


def find_high_co2_episodes(
    series_df: DataFrame,
    threshold: float = 1000,
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Find runs in which CO2 stays above ``threshold`` with no gap longer than ``max_gap``."""
    high_co2_label = when(col("CO2_level") > threshold, True)
    runs_df = find_runs(
        series_df, high_co2_label, "CO2_level", col("label").isNotNull(), max_gap
    )
    return runs_df.select(*RUN_COLUMNS, col("peak").alias("peak_CO2_level"))


def find_stuck_runs(series_df: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive points with identical CO2 values."""
    runs_df = find_runs(
        series_df, col("CO2_level"), "CO2_level", col("points") >= min_points
    )
    return runs_df.select(*RUN_COLUMNS, col("label").alias("CO2_level"))


def find_spikes(
    series_df: DataFrame, max_deviation: float = 500, reach: int = 3
) -> DataFrame:
    """Find points more than ``max_deviation`` ppm from the centered rolling median.

    The window includes the point itself and ``reach`` points on each side.
    """
    return find_local_outliers(series_df, "CO2_level", reach, max_deviation)
