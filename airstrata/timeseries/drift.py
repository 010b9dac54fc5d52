"""CO2 sensor drift relative to other devices in the same area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, unix_date

from airstrata.operators.joins import lookup_join
from airstrata.operators.points import area_device_days
from airstrata.storage.workspace import materialize, materialize_in_short_tasks


def compute_drift_against_area(
    readings: DataFrame, devices: DataFrame, min_days: int = 5
) -> DataFrame:
    """Compute the mean CO2 offset from peer devices and its daily slope, per area and device.

    Days on which no other device in the area reported are excluded. Devices with fewer than
    ``min_days`` remaining days are dropped.
    """
    device_days_df = materialize_in_short_tasks(
        area_device_days(readings, devices), "device-days"
    )
    area_days_df = (
        device_days_df.groupBy("area", "day")
        .agg(count("*").alias("senders"), F.sum("CO2_level").alias("total"))
        .where(col("senders") > 1)
    )
    peer_mean = (col("total") - col("CO2_level")) / (col("senders") - 1)
    excess = col("CO2_level") - peer_mean
    return (
        lookup_join(
            device_days_df, materialize(area_days_df, "area-days"), ["area", "day"]
        )
        .groupBy("area", "device")
        .agg(
            count("*").alias("n_days"),
            avg(excess).alias("mean_excess"),
            regr_slope(excess, unix_date("day")).alias("drift_per_day"),
        )
        .where(col("n_days") >= min_days)
    )
