"""Tests for medallion cleaning, joins and aggregation on small, hand-verifiable inputs."""

from collections import Counter

import pytest

from airstrata.operators.cleaning import clean_readings
from airstrata.operators.medallion import silver_to_gold, to_gold, to_silver
from tests.rows import (
    INF,
    NAN,
    at,
    collect_multiset,
    day,
    make_devices_df,
    make_reading,
    make_readings_df,
)


@pytest.fixture(params=["directly", "through silver"])
def co2_means(spark, request):
    """Return a function that computes gold mean CO2 by area and month, directly or via silver."""

    def compute_means(rows, *device_areas):
        clean_df = clean_readings(make_readings_df(spark, rows))
        devices_df = make_devices_df(spark, *(device_areas or [("a", "Home")]))
        is_direct = request.param == "directly"
        gold_df = (
            to_gold(clean_df, devices_df)
            if is_direct
            else silver_to_gold(to_silver(clean_df, devices_df))
        )
        return {(row.area, row.month): row.avg_CO2_level for row in gold_df.collect()}

    return compute_means


def test_transforms_accept_other_column_types_and_extra_columns(spark):
    row = (7, "2022-12-01", "north", 650, 45, 19)
    columns = ["row_id", "timestamp", "device", "CO2_level", "humidity", "temperature"]
    clean_df = clean_readings(spark.createDataFrame([row, row], columns))
    assert clean_df.columns == ["row_id", "timestamp", "code", *columns[3:], "month"]
    assert collect_multiset(clean_df) == Counter([(*row, 12)])

    catalog_df = spark.createDataFrame(
        [(3, "north", "Lab")], ["row_id", "code", "area"]
    )
    silver_df = to_silver(clean_df, catalog_df)
    assert collect_multiset(silver_df) == Counter([("Lab", 650, 45, 19, 12)])
    assert collect_multiset(silver_to_gold(silver_df)) == Counter(
        [("Lab", 12, "650.000", "45.000", "19.000", 1)]
    )


def test_deduplicates_resends_but_keeps_conflicting_values_at_same_timestamp(co2_means):
    rows = [
        make_reading(co2=100.0),
        make_reading(co2=100.0, received=day(9)),
        make_reading(co2=400.0),
    ]
    assert co2_means(rows) == {("Home", 4): "250.000"}


def test_does_not_deduplicate_across_devices(co2_means):
    rows = [
        make_reading("a", co2=100.0),
        make_reading("b", co2=100.0),
        make_reading("a", at(hours=1), 400.0),
    ]
    assert co2_means(rows, ("a", "Home"), ("b", "Home")) == {("Home", 4): "200.000"}


def test_duplicate_catalog_entry_doubles_device_weight(co2_means):
    rows = [make_reading("a", co2=100.0), make_reading("b", co2=400.0)]
    assert co2_means(rows, ("a", "Home"), ("a", "Home"), ("b", "Home")) == {
        ("Home", 4): "200.000"
    }


def test_join_requires_exact_device_code_match(co2_means):
    rows = [make_reading(code, co2=1.0) for code in (None, "A", "a ", "z")] + [
        make_reading("a")
    ]
    assert co2_means(rows, ("a", "Home"), (None, "Home"), ("idle", "Shop")) == {
        ("Home", 4): "500.000"
    }


def test_missing_area_and_month_are_grouped_under_null_keys(co2_means):
    rows = [
        make_reading("a", None),
        make_reading("b", co2=100.0),
        make_reading("c", co2=200.0),
    ]
    assert co2_means(rows, ("a", "Home"), ("b", None), ("c", "")) == {
        ("Home", None): "500.000",
        (None, 4): "150.000",
    }


def test_groups_by_utc_month_across_years(co2_means):
    rows = [
        make_reading(co2=100.0),
        make_reading(time=at(days=-366)),
        make_reading(time=at(microseconds=-1)),
    ]
    assert co2_means(rows) == {("Home", 4): "300.000", ("Home", 3): "500.000"}


def test_month_uses_reporting_time_zone(spark):
    readings_df = make_readings_df(
        spark, [make_reading(time=at(hours=1)), make_reading(time=at(hours=3))]
    )
    assert collect_multiset(
        clean_readings(readings_df, "America/Sao_Paulo"), "month"
    ) == Counter([(3,), (4,)])


def test_means_are_formatted_for_display(co2_means):
    cases = {
        "1,204.062": [1204.0625],
        "0.188": [0.1875],
        "-0.000": [-0.0004],
        "7.000": [7.0, None],
        "NaN": [7.0, NAN],
        "∞": [7.0, INF],
        "-∞": [-INF],
        None: [None],
    }
    rows = [
        make_reading(str(expected), co2=value)
        for expected, values in cases.items()
        for value in values
    ]
    device_areas = [(str(expected), str(expected)) for expected in cases]
    assert co2_means(rows, *device_areas) == {
        (str(expected), 4): expected for expected in cases
    }


def test_large_mean_is_formatted_with_double_precision(co2_means):
    (formatted_mean,) = co2_means([make_reading(co2=2.0**100)]).values()
    assert formatted_mean.startswith("1,267,650,600,228,229,")
    assert float(formatted_mean.replace(",", "")) == 2.0**100
