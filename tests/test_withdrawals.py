"""Tests that rollback and erasure produce the same layers as a load without the withdrawn rows."""

from collections import Counter

import pytest

from airstrata.config import JobPaths
from airstrata.operators.medallion import build_gold_from_bronze, bronze_to_silver
from airstrata.plans.withdrawals import CorrectableLayers
from airstrata.schemas import DEVICE_SCHEMA
from tests.comparison import assert_same_rows
from tests.crashes import stop_before_moving_to
from tests.rows import (
    at,
    collect_multiset,
    list_data_files,
    day,
    make_reading,
    make_readings_df,
    make_arrow_table,
)

DEVICES = [
    ("gone-1", "wall", "Depot/Yard", "Leaving"),
    ("gone-1", "wall", "Depot/Yard", "Leaving"),
    ("both", "wall", "Home", "Leaving"),
    (None, "wall", "Home", "Leaving"),
    ("both", "wall", "Home", None),
    ("other", "wall", "Shop", "leaving"),
]
ROWS = [
    make_reading("gone-1", at(days=-40), received=day(1)),
    make_reading("gone-1", at(days=-40), received=day(1)),
    make_reading("gone-1", None),
    make_reading("both", received=day(1)),
    make_reading("both", co2=900.0, received=day(1)),
    make_reading("both"),
    make_reading("other"),
    make_reading(None),
]


@pytest.fixture
def layers(spark, tmp_path) -> CorrectableLayers:
    devices_df = spark.createDataFrame(make_arrow_table(DEVICES, DEVICE_SCHEMA))
    return CorrectableLayers(spark, JobPaths.under(str(tmp_path))).load(
        make_readings_df(spark, ROWS), devices_df
    )


def assert_layers_match(layers, expected_readings, expected_devices) -> None:
    readings_df = make_readings_df(layers.spark, expected_readings)
    devices_df = layers.spark.createDataFrame(
        make_arrow_table(expected_devices, DEVICE_SCHEMA)
    )
    assert collect_multiset(layers.bronze_sensors.read().drop("period")) == Counter(
        expected_readings
    )
    assert collect_multiset(layers.bronze_devices.read()) == Counter(expected_devices)
    assert_same_rows(layers.silver.read(), bronze_to_silver(readings_df, devices_df))
    assert collect_multiset(layers.gold.read()) == collect_multiset(
        build_gold_from_bronze(readings_df, devices_df)
    )


def test_interrupted_rollback_resumes_and_preserves_rows_received_on_other_days(layers):
    files_before = list_data_files(layers.silver.path)
    with stop_before_moving_to("bronze/devices"):
        layers.roll_back(day(1))
    log_df = layers.roll_back(day(1)).drop("timestamp", "humidity", "temperature")
    assert collect_multiset(log_df) == Counter(
        [("gone-1", 500, 2, 0, 2), ("both", 500, 1, 1, 0), ("both", 900, 1, 0, 2)]
    )
    assert_layers_match(layers, [row for row in ROWS if row[-1] != day(1)], DEVICES)
    replaced_partitions = {
        path.rpartition("/")[0]
        for path in files_before - list_data_files(layers.silver.path)
    }
    assert replaced_partitions == {"area=Depot%2FYard/month=2", "area=Home/month=4"}


def test_interrupted_erasure_resumes_and_retains_only_receipt(layers, tmp_path):
    with stop_before_moving_to("bronze/devices"):
        layers.erase_customer("Leaving")
    receipt_df = layers.erase_customer("Leaving")
    assert collect_multiset(receipt_df) == Counter(
        [("gone-1", False, 2, 3, 4), ("both", True, 1, 0, 2), (None, False, 1, 0, 0)]
    )
    assert_layers_match(layers, ROWS[3:], DEVICES[4:])
    for path in list_data_files(tmp_path):
        content = (tmp_path / path).read_bytes()
        assert b"Leaving" not in content and (
            b"gone-1" not in content or "customer-" in path
        )
