"""Predict a device's area from its readings with a leave-one-out naive Bayes classifier.

An area's model is a count, a sum and a sum of squares per feature. Subtracting a device's own
values from these gives exactly the model trained without it, so one pass trains them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    create_map,
    explode,
    floor,
    lit,
    log,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from airstrata.functions.clock import is_weekend, utc_date, utc_hour
from airstrata.functions.measures import plausible_or_null
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.cleaning import distinct_by_device
from airstrata.operators.joins import lookup_join
from airstrata.storage.workspace import materialize

HOURS_PER_BLOCK = 4

# Constant feature that every device has. Its count is the area's size, used as the class prior.
PRESENCE = "presence"

# Prior on an area's variance: a fraction of the fleet variance, and its pseudo-count in devices.
PRIOR_VARIANCE_SHARE = 0.3
PRIOR_DEVICES = 4

# Use Student's t rather than a normal distribution so that one faulty measure cannot dominate.
DEGREES_OF_FREEDOM = 4


def predict_areas(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each reporting device's unambiguous ``listed_area`` and its ``predicted_area``."""
    labelled = _extract_features(readings).join(
        get_unambiguous_areas(devices), "device", "left"
    )
    features = materialize(
        labelled.select(
            "device",
            col("area").alias("listed_area"),
            explode("features").alias("feature", "value"),
        ).where(col("value").isNotNull()),
        "features",
    )
    models = materialize(_fit_area_models(features), "area-models")

    is_listed_area = col("listed_area").eqNullSafe(col("area")).cast("int")
    value, n = col("value"), col("n")
    leave_one_out = lookup_join(features, models, ["feature"], "left").withColumns(
        {
            "n": n - is_listed_area,
            "total": col("total") - is_listed_area * value,
            "squares": col("squares") - is_listed_area * value * value,
        }
    )
    feature_score = when(col("feature") == PRESENCE, log(n)).otherwise(
        _log_likelihood_ratio()
    )
    score = col("score")
    return (
        leave_one_out.groupBy("device", "listed_area", "area")
        .agg(F.sum(when(n > 0, _to_fixed_point(feature_score, 1e6))).alias("score"))
        .groupBy("device", "listed_area")
        .agg(
            F.max(when(score.isNotNull(), struct(score, "area"))).area.alias(
                "predicted_area"
            )
        )
    )


def _to_fixed_point(value: Column, scale: float) -> Column:
    """Scale and round to an integer, so sums are order-independent and ties break reproducibly."""
    return rint(value * scale)


def _extract_features(readings: DataFrame) -> DataFrame:
    """Build a feature map per device: mean measures, plus daily and weekly CO2 seasonality."""
    block = floor(utc_hour("timestamp") / HOURS_PER_BLOCK)
    log_co2 = col("log_co2")
    weekend = col("weekend")

    def relative_co2(condition: Column) -> Column:
        return avg(when(condition, log_co2)) - avg(log_co2)

    features = {
        PRESENCE: lit(0.0),
        "humidity": avg(plausible_or_null("humidity")) * 10,
        "temperature": avg(plausible_or_null("temperature")) * 10,
        "co2": avg(log_co2),
        "co2_on_weekends": relative_co2(weekend),
    } | {
        f"co2_in_workday_block_{index}": relative_co2(
            ~weekend & (col("block") == index)
        )
        for index in range(24 // HOURS_PER_BLOCK)
    }
    entries = (
        expr for name, value in features.items() for expr in (lit(name), rint(value))
    )
    return (
        distinct_by_device(readings.where(col("device").isNotNull()))
        .withColumns(
            {
                "log_co2": _to_fixed_point(log(plausible_or_null("CO2_level")), 1000),
                "weekend": is_weekend(utc_date("timestamp")),
                "block": block,
            }
        )
        .groupBy("device")
        .agg(create_map(*entries).alias("features"))
    )


def _fit_area_models(features: DataFrame) -> DataFrame:
    """Compute sufficient statistics per feature and area, plus the fleet mean and variance.

    The fleet statistics do not depend on the labels.
    """
    value = col("value")
    # Safe to broadcast: one row per feature, and the feature set is fixed.
    fleet_stats = broadcast(
        features.groupBy("feature").agg(
            avg(value).alias("fleet_mean"),
            (avg(value * value) - avg(value) ** 2 + 1).alias("fleet_variance"),
        )
    )
    return (
        features.where(col("listed_area").isNotNull())
        .groupBy("feature", col("listed_area").alias("area"))
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
        .join(fleet_stats, "feature")
    )


def _log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio of the area model to the fleet model; 0 means no evidence."""

    def log_density(mean: Column, variance: Column) -> Column:
        log_term = log1p((col("value") - mean) ** 2 / (DEGREES_OF_FREEDOM * variance))
        return -(log(variance) + (DEGREES_OF_FREEDOM + 1) * log_term) / 2

    mean = try_divide("total", "n")
    prior_sum_squares = PRIOR_DEVICES * PRIOR_VARIANCE_SHARE * col("fleet_variance")
    observed_sum_squares = col("squares") - col("total") * mean
    variance = (observed_sum_squares + prior_sum_squares) / (
        col("n") - 1 + PRIOR_DEVICES
    )
    return log_density(mean, variance) - log_density(
        col("fleet_mean"), col("fleet_variance")
    )
