"""Diagnose device faults and rank devices by service priority."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from airstrata.functions.clock import utc_date
from airstrata.functions.logic import any_of
from airstrata.functions.measures import is_plausible
from airstrata.models.baselines import detect_baseline_changes, compute_daily_baselines
from airstrata.operators.catalog import get_unambiguous_areas
from airstrata.operators.cleaning import first_arrivals, filter_plausible_readings
from airstrata.operators.points import co2_series
from airstrata.schemas import MEASURES
from airstrata.storage.workspace import cached, materialize
from airstrata.timeseries.patterns import find_spikes, find_stuck_runs

# Maps each fault to its symptom column and the fraction of affected readings that gives severity 1.
FULL_SEVERITY_RATES = {
    "error_codes": ("error", 0.05),
    "dead_channel": ("missing", 1.0),
    "wrong_clock": ("wrong_clock", 0.25),
    "spikes": ("spike", 0.05),
    "stuck": ("stuck", 0.25),
}
# Change in a sensor's baseline, in ppm, that gives a miscalibration severity of 1.
FULL_SEVERITY_CHANGE = 500
FULL_SEVERITY_SCORE = 100
SERVICE_SEVERITY_THRESHOLD = 0.25

# Symptom rates are scored by the lower bound of their 99% confidence interval, so one glitch
# cannot flag a new device, but a dozen bad readings out of a dozen can.
CONFIDENCE_Z_SCORE = 2.58

# Severities are rounded to this many decimals to bound their cardinality.
SEVERITY_DECIMALS = 4

# A longer delay between a reading's timestamp and its arrival means the device clock is behind.
MAX_DELAY_DAYS = 180

# A spike lies this many ppm beyond both adjacent readings. With a wider window, the daily peak of
# a classroom that reports every two hours would be a false positive.
SPIKE_THRESHOLD = 800


def diagnose(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each reporting device's ``diagnosis``, ``score`` (0 to 100) and supporting metrics.

    ``severity`` is that of the device's worst confirmed fault. A severity of 1 gives the maximum
    score, and at 0.25 or above the fault becomes the diagnosis. Below that, the diagnosis is
    ``too_few_readings`` if the readings suggest a fault without confirming it or cannot rule out
    even a severe one. Otherwise it is ``healthy``, or ``air_changed`` if the CO2 baseline changed
    for environmental reasons. ``service_rank`` orders devices by descending severity, which is
    uncapped; ties share a rank.
    """
    device_readings = readings.where(col("device").isNotNull())
    with cached(first_arrivals(device_readings)) as deduplicated:
        scored = materialize(
            _classify_faults(_aggregate_symptoms(deduplicated, devices)), "scores"
        )
    return _with_rank(scored).select(
        "device",
        "area",
        "service_rank",
        "score",
        "severity",
        "diagnosis",
        "readings",
        *(
            (col(x) / col("readings")).alias(f"{x}_share")
            for x, _ in FULL_SEVERITY_RATES.values()
        ),
        "sensor_change",
        "air_change",
    )


def _aggregate_symptoms(deduplicated: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's distinct ``readings`` count, symptom counts and baseline change."""
    delay = datediff("first_received", utc_date("timestamp"))
    symptoms = deduplicated.groupBy("device").agg(
        F.count("*").alias("readings"),
        count_if(any_of(~is_plausible(name) for name in MEASURES)).alias("error"),
        greatest(*(count_if(col(name).isNull()) for name in MEASURES)).alias("missing"),
        count_if(delay.isNull() | ~delay.between(0, MAX_DELAY_DAYS)).alias(
            "wrong_clock"
        ),
    )
    plausible_co2 = co2_series(deduplicated.where(is_plausible("CO2_level")))
    spike_counts = (
        find_spikes(plausible_co2, SPIKE_THRESHOLD, reach=1)
        .groupBy("device")
        .agg(F.count("*").alias("spike"))
    )
    stuck_counts = (
        find_stuck_runs(plausible_co2)
        .groupBy("device")
        .agg(F.sum("points").alias("stuck"))
    )
    is_sensor_fault = col("cause") == "sensor"
    changes = detect_baseline_changes(
        compute_daily_baselines(filter_plausible_readings(deduplicated)), devices
    ).select(
        "device",
        when(is_sensor_fault, col("change")).alias("sensor_change"),
        when(~is_sensor_fault, col("change")).alias("air_change"),
    )
    for df in (spike_counts, stuck_counts, changes, get_unambiguous_areas(devices)):
        symptoms = symptoms.join(df, "device", "left")
    return symptoms.fillna(0)


def _classify_faults(symptoms: DataFrame) -> DataFrame:
    severities = {
        fault: _wilson_lower_bound(col(x)) / full_rate
        for fault, (x, full_rate) in FULL_SEVERITY_RATES.items()
    }
    severities["miscalibrated"] = F.abs("sensor_change") / FULL_SEVERITY_CHANGE
    worst_fault = greatest(
        *(
            struct(x.alias("severity"), lit(fault).alias("fault"))
            for fault, x in severities.items()
        )
    )
    raw_severities = (
        col(x) / col("readings") / full_rate
        for x, full_rate in FULL_SEVERITY_RATES.values()
    )
    suspected_severity = greatest(
        *raw_severities, 1 - _wilson_lower_bound(col("readings"))
    )
    severity = F.round("worst.severity", SEVERITY_DECIMALS)
    diagnosis = (
        when(severity >= SERVICE_SEVERITY_THRESHOLD, col("worst.fault"))
        .when(suspected_severity >= SERVICE_SEVERITY_THRESHOLD, "too_few_readings")
        .when(col("air_change") != 0, "air_changed")
        .otherwise("healthy")
    )
    score = floor(least(severity, lit(1)) * FULL_SEVERITY_SCORE).cast("int")
    output_columns = {"severity": severity, "diagnosis": diagnosis, "score": score}
    return (
        symptoms.withColumn("worst", worst_fault)
        .withColumns(output_columns)
        .drop("worst")
    )


def _wilson_lower_bound(count: Column) -> Column:
    """Return the continuity-corrected Wilson lower bound for the rate ``count / readings``."""
    n = col("readings")
    z = CONFIDENCE_Z_SCORE
    corrected_count = count - 0.5
    margin = z * sqrt(corrected_count * (n - corrected_count) / n + z * z / 4)
    return when(
        count > 0, (corrected_count + z * z / 2 - margin) / (n + z * z)
    ).otherwise(0.0)


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``service_rank`` from device counts per severity; rounding keeps that table small."""
    preceding_window = Window.orderBy(desc("severity")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    ranks = (
        scored.groupBy("severity")
        .count()
        .select("severity", rank.alias("service_rank"))
    )
    return scored.join(broadcast(ranks), "severity")
