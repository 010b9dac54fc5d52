"""Infer room occupancy and airing from a CO2 mass balance.

Occupants add CO2, and ventilation removes it in proportion to its excess over the room's baseline:
``change = source - air change rate * excess``. A large source term indicates occupancy. Decay much
faster than the closed-room rate indicates airing. Humidity and temperature resolve borderline
cases, since occupants raise both and an open window changes them.

Each room's closed-room air change rate is estimated from its own CO2 decay. A constant source only
raises the baseline, so it is not classified as occupancy. Without evidence, the state is
``unknown``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    lower,
    median,
    percentile,
    percentile_approx,
    struct,
    trim,
    unix_seconds,
    when,
)

from airstrata.functions.clock import SECONDS_PER_HOUR, epoch_hour, start_of_hour
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.cleaning import get_plausible_readings
from airstrata.operators.joins import lookup_join
from airstrata.operators.skew import per_device
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import materialize, materialize_in_short_tasks

# The baseline is recomputed for each window of this length to track sensor drift.
BASELINE_WINDOW_HOURS = 14 * 24
BASELINE_QUANTILE = 0.05

# An hour's change is measured from its first reading to the first reading of the next hour with
# data. It is valid only if the elapsed hours fall within this range.
STEP_HOURS_RANGE = (0.25, 3)

# Number of consecutive identical CO2 readings at which a sensor is considered stuck.
STUCK_READINGS_THRESHOLD = 4

# Minimum excess CO2 (ppm) at the start and end of a decay sample used to estimate the air change
# rate. A device with too few samples falls back to its area's rate, then to the default.
DECAY_THRESHOLDS = (100, 50)
MIN_DECAY_SAMPLES = 5
DEFAULT_CLOSED_RATE = 0.4

# Thresholds for possible and definite airing, each given as
# (multiple of the closed-room rate, minimum air changes per hour).
POSSIBLY_AIRED = (1.5, 0.6)
SURELY_AIRED = (2.0, 1.0)
MIN_AIRING_DROP = 100
SENSOR_NOISE = 25

# CO2 source thresholds, in ppm per hour, for possible and definite occupancy.
POSSIBLY_OCCUPIED, SURELY_OCCUPIED = 50, 100

# Hourly changes, in degrees and in percentage points, that indicate incoming outside air.
DRAUGHT_COOLING, DRAUGHT_HUMIDITY = 0.5, 2.0

# Areas where CO2 varies without occupants, since plants release it every night.
AREAS_WITH_OTHER_CO2_SOURCES = ("greenhouse",)


def room_states(
    readings: DataFrame,
    devices: DataFrame,
    other_source_areas: Collection[str] = AREAS_WITH_OTHER_CO2_SOURCES,
) -> DataFrame:
    """Classify each device-hour with CO2 as ``occupied``, ``airing``, ``vacant`` or ``unknown``.

    ``unknown_because`` is ``stuck_sensor``, ``no_next_reading``, or ``other_source`` when CO2 is
    added in one of ``other_source_areas`` (case-insensitive). The remaining columns hold the
    metrics behind the classification.
    """

    def build_hourly_features(df: DataFrame) -> DataFrame:
        # The hourly rows are still partitioned by device, so joining even a large catalog does
        # not reshuffle them.
        return _with_changes(_aggregate_device_hours(df)).join(
            get_unambiguous_areas(devices), "device", "left"
        )

    device_hours = materialize_in_short_tasks(
        per_device(readings, build_hourly_features), "device-hours"
    )
    has_other_source = lower(trim("area")).isin(
        [area.lower() for area in other_source_areas]
    )
    unknown_reason = (
        when(col("stuck"), "stuck_sensor")
        .when(col("elapsed").isNull(), "no_next_reading")
        .when(has_other_source & (_classify_occupancy() == "occupied"), "other_source")
    )
    return _with_co2_source(_with_closed_rate(device_hours)).select(
        "device",
        "area",
        start_of_hour(col("hour")).alias("hour_start"),
        when(unknown_reason.isNull(), _classify_occupancy())
        .otherwise("unknown")
        .alias("state"),
        unknown_reason.alias("unknown_because"),
        "CO2_level",
        "resting_level",
        "source_per_hour",
        "air_changes_per_hour",
        "closed_rate",
    )


def _aggregate_device_hours(readings: DataFrame) -> DataFrame:
    """Compute the mean CO2 and reading count per device and hour.

    ``opening`` is the hour's first reading. ``flat`` is its CO2 level if constant, otherwise null.
    """
    first_reading = F.min(struct(unix_seconds("timestamp").alias("second"), *MEASURES))
    hourly_groups = get_plausible_readings(readings).groupBy(
        "device", epoch_hour("timestamp").alias("hour")
    )
    return hourly_groups.agg(
        avg("CO2_level").alias("CO2_level"),
        first_reading.alias("opening"),
        when(F.min("CO2_level") == F.max("CO2_level"), F.min("CO2_level")).alias(
            "flat"
        ),
        count("*").alias("readings"),
    )


def _with_changes(device_hours: DataFrame) -> DataFrame:
    # There is one row per device and hour, so the time range bounds the window partition size.
    device_window = Window.partitionBy("device")
    ordered_window = device_window.orderBy("hour")
    baseline_window = Window.partitionBy(
        "device", floor(col("hour") / BASELINE_WINDOW_HOURS)
    )
    elapsed = (col("closing.second") - col("opening.second")) / SECONDS_PER_HOUR
    run_start_flag = when(col("flat") == lag("flat").over(ordered_window), 0).otherwise(
        1
    )
    run_length = F.sum("readings").over(Window.partitionBy("device", "run"))

    def excess_co2(reading_col: str) -> Column:
        return greatest(
            col(f"{reading_col}.CO2_level") - col("resting_level"), lit(SENSOR_NOISE)
        )

    change_rates = {
        f"{name}_change": (col(f"closing.{name}") - col(f"opening.{name}"))
        / col("elapsed")
        for name in MEASURES
    }
    decay_rate = log(excess_co2("opening") / excess_co2("closing")) / col("elapsed")
    has_sufficient_excess = (excess_co2("opening") >= DECAY_THRESHOLDS[0]) & (
        excess_co2("closing") >= DECAY_THRESHOLDS[1]
    )
    decay_sample = when(
        has_sufficient_excess & ~col("stuck"), col("air_changes_per_hour")
    )
    device_rate = when(
        count(decay_sample).over(device_window) >= MIN_DECAY_SAMPLES,
        median(decay_sample).over(device_window),
    )
    return (
        device_hours.withColumns(
            {"closing": lead("opening").over(ordered_window), "run": run_start_flag}
        )
        .withColumn("run", F.sum("run").over(ordered_window))
        .withColumn(
            "stuck", col("flat").isNotNull() & (run_length >= STUCK_READINGS_THRESHOLD)
        )
        .withColumn("elapsed", when(elapsed.between(*STEP_HOURS_RANGE), elapsed))
        .withColumn(
            "resting_level",
            percentile("CO2_level", BASELINE_QUANTILE).over(baseline_window),
        )
        .withColumns(change_rates | {"excess": excess_co2("opening")})
        .withColumn("air_changes_per_hour", when(decay_rate > 0, decay_rate))
        .withColumn("own_rate", device_rate)
        .drop("opening", "closing", "flat", "readings", "run")
    )


def _with_closed_rate(device_hours: DataFrame) -> DataFrame:
    device_rates = device_hours.select("device", "area", "own_rate").distinct()
    area_rates = device_rates.groupBy("area").agg(
        percentile_approx("own_rate", 0.5).alias("area_rate")
    )
    closed_rate = coalesce("own_rate", "area_rate", lit(DEFAULT_CLOSED_RATE))
    device_hours = lookup_join(
        device_hours, materialize(area_rates, "area-rates"), ["area"]
    )
    return device_hours.withColumn("closed_rate", closed_rate)


def _with_co2_source(device_hours: DataFrame) -> DataFrame:
    """Add the constant CO2 source rate that explains the change from one reading to the next.

    Assumes a closed room and holds for any interval length.
    """
    rate = col("closed_rate")
    elapsed = col("elapsed")
    steady_state_gap = col("CO2_level_change") * elapsed / -expm1(-rate * elapsed)
    source_rate = greatest(rate * (col("excess") + steady_state_gap), lit(0))
    return device_hours.withColumn(
        "source_per_hour", when(elapsed.isNotNull(), source_rate)
    )


def _classify_occupancy() -> Column:
    def meets_airing_threshold(multiplier: float, min_rate: float) -> Column:
        threshold = greatest(multiplier * col("closed_rate"), lit(min_rate))
        return col("air_changes_per_hour") >= threshold

    source_rate = col("source_per_hour")
    humidity_change = col("humidity_change")
    temperature_change = col("temperature_change")
    has_draught = (temperature_change <= -DRAUGHT_COOLING) | (
        F.abs(humidity_change) >= DRAUGHT_HUMIDITY
    )
    is_fast_decay = meets_airing_threshold(*SURELY_AIRED) | (
        meets_airing_threshold(*POSSIBLY_AIRED) & has_draught
    )
    is_warmer_and_more_humid = (humidity_change > 0) & (temperature_change > 0)
    is_occupied = (source_rate >= SURELY_OCCUPIED) | (
        (source_rate >= POSSIBLY_OCCUPIED) & is_warmer_and_more_humid
    )
    return (
        when(is_fast_decay & (col("CO2_level_change") <= -MIN_AIRING_DROP), "airing")
        .when(is_occupied, "occupied")
        .otherwise("vacant")
    )
