"""Entry points that run each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.models import (
    areas,
    baselines,
    clusters,
    faults,
    forecast,
    imputation,
    linear,
    occupancy,
)
from airstrata.sources.tables import load_readings_and_devices, load_readings


def co2_regression_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress CO2 on humidity and temperature for each area."""
    return linear.fit_co2_regression(*load_readings_and_devices(spark, data_dir))


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's multivariate outliers across the three measures, with their scores."""
    return linear.detect_outliers(*load_readings_and_devices(spark, data_dir))


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five groups by their typical readings, independently of the catalog."""
    return clusters.cluster_device_profiles(load_readings(spark, data_dir))


def area_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's area from its readings, to complete or validate the catalog."""
    return areas.predict_areas(*load_readings_and_devices(spark, data_dir))


def impute_missing_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing CO2 values, along with a holdout set of known values for evaluation."""
    return imputation.impute_co2(*load_readings_and_devices(spark, data_dir))


def device_co2_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts of each device's mean CO2 alongside the actual values."""
    return forecast.forecast_daily_co2(*load_readings_and_devices(spark, data_dir))


def occupancy_state_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each device's room was occupied, being aired or vacant in each hour."""
    return occupancy.room_states(*load_readings_and_devices(spark, data_dir))


def co2_baseline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent CO2 baseline shifts and drift, attributed to the sensor, room or area."""
    return baselines.baseline_changes(*load_readings_and_devices(spark, data_dir))


def sensor_fault_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish sensor faults from real air quality changes and rank them for maintenance."""
    return faults.diagnose(*load_readings_and_devices(spark, data_dir))
