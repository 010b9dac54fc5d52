"""Validate the models against brute-force references, holdout data and simulated ground truth."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from airstrata.functions.clock import epoch_hour, utc_date
from airstrata.models.areas import predict_areas
from airstrata.models.clusters import MEAN_COLUMNS, cluster_device_profiles
from airstrata.models.faults import diagnose
from airstrata.models.forecast import forecast_daily_co2
from airstrata.models.imputation import impute_co2
from airstrata.models.occupancy import room_states
from airstrata.sources.tables import load_readings_and_devices, load_readings
from tests.comparison import (
    assert_same_rows,
    run_reference_sql_to_pandas,
    run_reference_sql,
)
from tests.rows import (
    NAN,
    at,
    collect_multiset,
    make_devices_df,
    make_reading,
    make_readings_df,
)


@pytest.fixture(params=["odd_fleet", "medium_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_least_squares_offsets(
    daily_means_pdf: pd.DataFrame,
) -> dict[tuple[str, str], float]:
    offsets = {}
    for area, group in daily_means_pdf.groupby("area"):
        device_dummies, date_dummies = pd.get_dummies(group.device), pd.get_dummies(
            group.day
        )
        design_matrix = np.hstack([device_dummies, date_dummies]).astype(float)
        ridge_penalty = np.sqrt(0.25) * np.eye(
            device_dummies.shape[1], design_matrix.shape[1]
        )
        targets = np.concatenate([group["mean"], np.zeros(len(ridge_penalty))])
        coefficients = np.linalg.lstsq(
            np.vstack([design_matrix, ridge_penalty]), targets
        )[0]
        offsets |= {
            (area, device): coefficients[i]
            for i, device in enumerate(device_dummies.columns)
        }
    return offsets


def collect_offsets(offsets_df) -> dict[tuple[str, str], float]:
    return {(row.area, row.device): row.co2_offset for row in offsets_df.collect()}


def test_devices_are_assigned_to_nearest_centroid(spark, fleet):
    result = cluster_device_profiles(load_readings(spark, fleet)).toArrow()
    means_sql = """SELECT device, avg(COLUMNS('^(CO2_level|humidity|temperature)$')) AS "mean_\\1"
        FROM finite_readings GROUP BY device"""
    assert_same_rows(
        result.drop_columns("cluster"), run_reference_sql(fleet, means_sql).drop_null()
    )

    clusters_pdf = result.to_pandas()
    scaled_profiles = clusters_pdf[list(MEAN_COLUMNS)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = scaled_profiles.groupby(clusters_pdf.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.98


def test_clusters_do_not_depend_on_partitioning(spark, small_fleet):
    readings_df = load_readings(spark, small_fleet)
    assert_same_rows(
        cluster_device_profiles(readings_df),
        cluster_device_profiles(readings_df.repartition(3)),
    )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_assigns_one_cluster_per_profile_with_at_most_k_distinct_profiles(
    spark, profiles
):
    rows = [
        make_reading(f"d{n}", co2=400.0 + min(n, profiles - 1) ** 4) for n in range(30)
    ]
    assignments = collect_multiset(
        cluster_device_profiles(make_readings_df(spark, rows)),
        "mean_CO2_level",
        "cluster",
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == profiles


def test_area_prediction_outperforms_majority_class_baseline(spark, medium_fleet):
    predictions_pdf = to_pandas(
        predict_areas(*load_readings_and_devices(spark, medium_fleet))
    )
    labelled_pdf = predictions_pdf.dropna(subset="listed_area")
    accuracy = (labelled_pdf.listed_area == labelled_pdf.predicted_area).mean()
    assert accuracy >= labelled_pdf.listed_area.value_counts(normalize=True).max() + 0.4
    assert set(predictions_pdf.predicted_area) <= set(labelled_pdf.listed_area)


def test_area_prediction_has_no_label_leakage(spark, odd_fleet):
    readings_df, devices_df = load_readings_and_devices(spark, odd_fleet)
    relabelled_df = devices_df.withColumn(
        "area", expr("if(code = 'a', 'Elsewhere', area)")
    )
    before_pdf, after_pdf = (
        to_pandas(predict_areas(readings_df, catalog_df)).set_index("device")
        for catalog_df in (devices_df, relabelled_df)
    )
    reporting_devices = run_reference_sql_to_pandas(
        odd_fleet, "SELECT DISTINCT device FROM readings"
    ).device.dropna()
    assert sorted(before_pdf.index) == sorted(reporting_devices)
    assert before_pdf.predicted_area.notna().all()
    assert list(before_pdf.listed_area[["a", "c", "d", "stranger"]]) == [
        "Home",
        None,
        "",
        None,
    ]
    assert after_pdf.predicted_area["a"] == before_pdf.predicted_area["a"]


def test_prediction_is_null_for_sole_labelled_device(spark):
    readings_df = make_readings_df(
        spark, [make_reading("a"), make_reading("b", None, None, NAN, None)]
    )
    assert collect_multiset(
        predict_areas(readings_df, make_devices_df(spark, ("a", "Home")))
    ) == Counter([("a", "Home", None), ("b", None, "Home")])


HOLDOUT_CONDITION = (
    "coalesce(isfinite(CO2_level), false) AND floor(epoch(timestamp) / 3600) % 11 = 0"
)
ATTRIBUTED_READINGS_SQL = f"""(SELECT device, timestamp, CO2_level, humidity, temperature, {HOLDOUT_CONDITION} AS held_out
    FROM readings WHERE device IS NOT NULL AND timestamp IS NOT NULL)"""


def test_imputes_finite_estimates_for_all_missing_and_holdout_values(spark, odd_fleet):
    result = impute_co2(*load_readings_and_devices(spark, odd_fleet)).toArrow()
    expected_sql = f"FROM {ATTRIBUTED_READINGS_SQL} WHERE held_out OR CO2_level IS NULL OR NOT isfinite(CO2_level)"
    assert_same_rows(
        result.drop_columns("estimate"), run_reference_sql(odd_fleet, expected_sql)
    )
    assert np.isfinite(result["estimate"].to_numpy()).all()


def test_imputation_outperforms_device_mean_baseline(spark, medium_fleet):
    device_means_pdf = run_reference_sql_to_pandas(
        medium_fleet,
        f"""SELECT device, avg(CO2_level) AS naive FROM {ATTRIBUTED_READINGS_SQL}
        WHERE NOT held_out AND isfinite(CO2_level) GROUP BY device""",
    )
    holdout_pdf = to_pandas(
        impute_co2(*load_readings_and_devices(spark, medium_fleet)).where("held_out")
    ).merge(device_means_pdf)
    mae = (
        holdout_pdf[["estimate", "naive"]]
        .sub(holdout_pdf.CO2_level, axis=0)
        .abs()
        .mean()
    )
    assert mae.estimate <= 0.4 * mae.naive


def test_imputation_has_no_holdout_leakage(spark, odd_fleet):
    readings_df, devices_df = load_readings_and_devices(spark, odd_fleet)
    holdout_offset = when(epoch_hour("timestamp") % 11 == 0, 1000).otherwise(0)
    perturbed_df = readings_df.withColumn(
        "CO2_level", (col("CO2_level") + holdout_offset).cast("float")
    )
    assert_same_rows(
        *(
            impute_co2(df, devices_df).drop("CO2_level")
            for df in (readings_df, perturbed_df)
        )
    )


def test_estimate_is_null_without_observed_values(spark):
    estimates_df = impute_co2(
        make_readings_df(spark, [make_reading(co2=NAN)]), make_devices_df(spark)
    )
    assert collect_multiset(estimates_df, "held_out", "estimate") == {(False, None): 1}


def test_each_observed_day_has_finite_next_day_forecast(spark, odd_fleet):
    result = forecast_daily_co2(*load_readings_and_devices(spark, odd_fleet)).toArrow()
    expected_sql = """SELECT before.device, before.day + 1 AS day, before.mean AS previous_mean,
            after.mean AS actual_mean
        FROM daily_means AS before
        LEFT JOIN daily_means AS after
            ON after.device = before.device AND after.day = before.day + 1
        WHERE before.day + 1 >= DATE '2024-03-01'"""
    assert_same_rows(
        result.drop_columns("forecast"), run_reference_sql(odd_fleet, expected_sql)
    )
    assert np.isfinite(result["forecast"].to_numpy()).all()


def test_forecast_outperforms_persistence_baseline(spark, medium_fleet):
    forecasts_pdf = to_pandas(
        forecast_daily_co2(*load_readings_and_devices(spark, medium_fleet))
    ).dropna()
    mae = (
        forecasts_pdf[["forecast", "previous_mean"]]
        .sub(forecasts_pdf.actual_mean, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.85 * mae.previous_mean


@pytest.mark.parametrize(
    "model",
    [predict_areas, impute_co2, forecast_daily_co2, room_states, diagnose],
)
def test_model_output_is_unchanged_with_hot_keys_and_no_broadcast(
    spark, request, odd_fleet, model
):
    expected = model(*load_readings_and_devices(spark, odd_fleet)).toArrow()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(model(*load_readings_and_devices(spark, odd_fleet)), expected)


def test_forecast_has_no_lookahead_bias(spark, medium_fleet):
    readings_df, devices_df = load_readings_and_devices(spark, medium_fleet)
    cutoff_date = date(2024, 4, 13)
    forecast_dfs = [
        forecast_daily_co2(df, devices_df)
        .where(col("day") <= cutoff_date)
        .drop("actual_mean")
        for df in (readings_df, readings_df.where(utc_date("timestamp") < cutoff_date))
    ]
    assert_same_rows(*forecast_dfs)
