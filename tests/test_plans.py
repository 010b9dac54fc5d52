"""Tests for physical query plans: scan counts, column pruning and shuffle volume."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from airstrata.cli import get_table_queries
from airstrata.operators.medallion import bronze_to_silver
from airstrata.sizing import ROWS_PER_TASK_KEY, SMALL_INPUT_BYTES_KEY
from airstrata.sources.tables import load_readings_and_devices, load_readings
from airstrata.storage import workspace
from airstrata.timeseries.resampling import compute_daily_summary
from tests.metrics import rows_per_scan, shuffled_rows
from tests.rows import list_data_files

QUERIES = get_table_queries()

PER_DEVICE_AGGREGATION_QUERIES = [
    "area_month_device_weighted",
    "customer_monthly_report",
    "gold_as_of_catalog",
    "gold_restatement",
    "uncatalogued_devices",
]


def get_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def large_fleet(setting, no_broadcast, medium_fleet) -> str:
    """Return the medium fleet with settings that simulate a large catalog and a hot device key."""
    setting("spark.sql.adaptive.enabled", False)
    setting(SMALL_INPUT_BYTES_KEY, 0)
    setting(ROWS_PER_TASK_KEY, 4000)
    return medium_fleet


def test_silver_shuffles_readings_once_with_large_catalog(spark, large_fleet):
    readings_df, devices_df = load_readings_and_devices(spark, large_fleet)
    assert (
        0.8
        < shuffled_rows(bronze_to_silver(readings_df, devices_df)) / readings_df.count()
        < 1.3
    )


@pytest.mark.parametrize(
    "name", ["gold_local_time", "area_month_stats", *PER_DEVICE_AGGREGATION_QUERIES]
)
def test_large_input_plan_scans_readings_once(spark, large_fleet, name):
    reading_count = load_readings(spark, large_fleet).count()
    assert rows_per_scan(QUERIES[name](spark, large_fleet)).count(reading_count) == 1


def test_daily_summary_uses_one_scan_and_about_one_shuffle(spark, large_fleet):
    readings_df = load_readings(spark, large_fleet)
    assert rows_per_scan(compute_daily_summary(readings_df)) == [readings_df.count()]
    assert (
        0.8
        < shuffled_rows(compute_daily_summary(readings_df)) / readings_df.count()
        < 1.3
    )


@pytest.mark.parametrize(
    "name", ["multivariate_anomaly_scores", "sensor_fault_diagnosis"]
)
def test_query_does_not_materialize_full_copy_of_readings(
    spark, small_fleet, monkeypatch, tmp_path, name
):
    # Use an isolated directory because other applications may be writing to the shared one.
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    QUERIES[name](spark, small_fleet)
    written_row_count = sum(
        pq.read_metadata(tmp_path / file).num_rows for file in list_data_files(tmp_path)
    )
    assert 0 < written_row_count < load_readings(spark, small_fleet).count() / 10


@pytest.mark.parametrize(
    "name, columns",
    [
        ("heavy_hitter_devices", {"device", "received"}),
        ("approx_active_devices", {"device", "timestamp", "code", "area"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_fleet, capsys, name, columns):
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_explain_output(QUERIES[name](spark, small_fleet), capsys),
    )
    assert set(re.findall(r"(\w+):", " ".join(read_schemas))) == columns
