"""Tests for idempotency and crash recovery in incremental batch jobs."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, timestamp_seconds

from airstrata.config import JobPaths
from airstrata.definitions import load_sql_definition
from airstrata.plans.backfill import BackfilledSilver
from airstrata.plans.batches import split_into_date_batches
from airstrata.plans.catalog_changes import KnownDevices
from airstrata.plans.cells import MAX_RANGES, build_cell_pushdown_filter
from airstrata.plans.gold_variants import build_gold_from_complete_readings
from airstrata.plans.ingest import IncrementalBronze
from airstrata.plans.refresh import PartitionRefresh
from airstrata.plans.running_gold import IncrementalGold
from airstrata.plans.seen import CleanReadings
from airstrata.schemas import MEASURES
from airstrata.sizing import ADVISORY_PARTITION_BYTES_KEY
from airstrata.sources.tables import load_exports
from tests.comparison import assert_matches_sql
from tests.crashes import stop_after_moving_to, stop_before_moving_to
from tests.metrics import rows_per_scan
from tests.rows import (
    INF,
    at,
    collect_multiset,
    list_data_files,
    day,
    make_devices_df,
    make_json_line,
    make_reading,
    make_readings_df,
    write_files,
)

FILES = {
    "received=2024-04-01/a [1]+%.json": [make_json_line(co2=1), make_json_line(co2=1)],
    "received=2024-04-02/b.json": [make_json_line(co2=2)],
    "received=2024-04-02/blank.json": [" "],
    "received=2024-04-02/b.json.tmp": [make_json_line(co2=9)],
}


def count_file_names(directory) -> Counter:
    return Counter(path.name for path in Path(directory).rglob("*") if path.is_file())


def test_each_landing_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", FILES)
    bronze = IncrementalBronze(spark, f"{tmp_path}/bronze", files_per_batch=2)
    assert [bronze.load_new_files(landing_dir) for _ in range(2)] == [3, 0]
    write_files(landing_dir, {"received=soon/c.json": [make_json_line(co2=3)]})
    assert bronze.load_new_files(landing_dir) == 1
    assert collect_multiset(bronze.table.read(), "CO2_level", "received", "path") == {
        (1, day(0), "received=2024-04-01/a [1]+%.json"): 2,
        (2, day(1), "received=2024-04-02/b.json"): 1,
        (3, None, "received=soon/c.json"): 1,
    }


@pytest.mark.parametrize("stop", ["files/versions", "rows/versions", "/attic/"])
def test_ingest_recovers_from_crash_without_data_loss_or_duplication(
    spark, tmp_path, stop
):
    landing_dir = write_files(tmp_path / "landing", FILES)
    archive_dir = f"{tmp_path}/attic"
    bronze = IncrementalBronze(spark, f"{tmp_path}/bronze")
    with stop_before_moving_to(stop):
        bronze.ingest(landing_dir, archive_dir)
    assert count_file_names(landing_dir).total() == 4

    bronze.ingest(landing_dir, archive_dir)
    assert collect_multiset(bronze.table.read(), "CO2_level") == {(1,): 2, (2,): 1}
    assert count_file_names(landing_dir) == {"b.json.tmp": 1}
    assert count_file_names(archive_dir).total() == 3


def test_new_file_can_reuse_archived_file_name(spark, tmp_path):
    bronze = IncrementalBronze(spark, f"{tmp_path}/bronze")
    for co2 in (1, 20):
        landing_dir = write_files(
            tmp_path / "landing", {"received=1/a.json": [make_json_line(co2=co2)]}
        )
        bronze.ingest(landing_dir, f"{tmp_path}/attic")
    assert collect_multiset(bronze.table.read(), "CO2_level") == {(1,): 1, (20,): 1}
    assert count_file_names(tmp_path / "attic") == {"a.json": 2}


def test_merge_returns_same_new_readings_on_batch_replay(spark, tmp_path):
    clean_table = CleanReadings(spark, str(tmp_path))
    null_row = make_reading(None, None, None, None, None)
    clean_table.merge(
        make_readings_df(spark, [make_reading(temperature=0.0), null_row]), "first"
    )
    late_rows = [
        make_reading(temperature=-0.0, received=day(400)),
        null_row,
        make_reading("b", received=day(400)),
    ]
    for _ in range(2):
        assert collect_multiset(
            clean_table.merge(make_readings_df(spark, late_rows), "late"), "code"
        ) == {("b",): 1}
    assert clean_table.merge(
        make_readings_df(spark, late_rows), "late under another name"
    ).isEmpty()
    assert collect_multiset(clean_table.read(), "code", "first_received") == Counter(
        [("a", day(0)), (None, day(0)), ("b", day(400))]
    )


def test_merge_reads_only_affected_months(spark, tmp_path):
    clean_table = CleanReadings(spark, str(tmp_path))
    clean_table.merge(make_readings_df(spark, [make_reading(time=at(days=-30))]), "old")
    write_files(
        tmp_path,
        dict.fromkeys(list_data_files(tmp_path), ["damaged on purpose by the test"]),
    )
    assert (
        clean_table.merge(make_readings_df(spark, [make_reading()]), "new").count() == 1
    )


def test_daily_batch_with_late_rows_skips_most_stored_data(spark, tmp_path, setting):
    readings_df = spark.range(366 * 24 * 40).select(
        format_string("device-%d", col("id") % 40).alias("device"),
        timestamp_seconds(
            at(days=-365).timestamp() + floor(col("id") / 40) * 3600
        ).alias("timestamp"),
        *(lit(40).cast("float").alias(name) for name in MEASURES),
        lit(day(0)).alias("received"),
    )
    setting(ADVISORY_PARTITION_BYTES_KEY, "64m")
    clean_table = CleanReadings(spark, str(tmp_path))
    clean_table.merge(readings_df.where(col("timestamp") < at()), "year")
    files_before = list_data_files(tmp_path)
    duplicate_rows = [
        make_reading(f"device-{n}", at(days=-9 * n), 40.0, 40.0, 40.0)
        for n in range(1, 10)
    ]
    late_df = make_readings_df(
        spark, [*duplicate_rows, make_reading("device-3", at(days=-200, seconds=1))]
    )
    batch_df = readings_df.where(col("timestamp") >= at()).unionByName(late_df)

    setting("spark.sql.adaptive.enabled", False)
    assert (
        0
        < sum(rows_per_scan(clean_table.seen.stored_near(batch_df)))
        < 8 * batch_df.count()
    )
    assert clean_table.merge(batch_df, "day").count() == 24 * 40 + 1
    assert files_before < list_data_files(tmp_path)


def test_pushdown_filter_retains_all_requested_cells_beyond_max_ranges(spark):
    requested_cells = {n * n for n in range(3 * MAX_RANGES)}
    matched_cells = {
        row.cell
        for row in spark.range(150_000)
        .toDF("cell")
        .where(build_cell_pushdown_filter(requested_cells))
        .collect()
    }
    assert requested_cells < matched_cells and len(matched_cells) < 75_000


@pytest.mark.parametrize("stop", ["changes/versions", "gold/versions"])
def test_incremental_gold_applies_interrupted_batch_exactly_once(spark, tmp_path, stop):
    gold = IncrementalGold(spark, str(tmp_path))
    devices_df = make_devices_df(spark, ("a", None))
    gold.apply(
        make_readings_df(spark, [make_reading(time=None, co2=100.0)]),
        devices_df,
        "first",
    )
    rows = [make_reading(time=None, co2=co2, received=day(1)) for co2 in (100.0, 300.0)]
    second_batch_df = make_readings_df(spark, rows)
    with stop_before_moving_to(stop):
        gold.apply(second_batch_df, devices_df, "second")
    for _ in range(2):
        gold.apply(second_batch_df, devices_df, "second")
    assert collect_multiset(gold.read()) == Counter([(None, None, 2, 200, 40, 20)])
    assert collect_multiset(
        gold.read_changes(), "received", "new_readings", "mean_CO2_level"
    ) == Counter([(day(0), 1, 100), (day(1), 1, 200)])


def test_refresh_overwrites_only_partitions_with_new_readings(spark, tmp_path):
    refresh = PartitionRefresh(spark, JobPaths.under(str(tmp_path)))
    devices_df = make_devices_df(spark, ("a", "Home"), ("b", "Shop"), ("c", None))
    history_rows = [
        make_reading("a"),
        make_reading("b"),
        make_reading("a", at(days=-1)),
        make_reading("c", None),
    ]
    refresh.apply(make_readings_df(spark, history_rows), devices_df, "history")
    layer_paths = (refresh.layers.silver.path, refresh.layers.gold.path)
    files_before = [list_data_files(path) for path in layer_paths]

    batch_df = make_readings_df(
        spark,
        [make_reading("a", co2=700.0), make_reading("b"), make_reading("c", None, 9.0)],
    )
    for _ in range(2):
        assert collect_multiset(refresh.apply(batch_df, devices_df, "new")) == Counter(
            [("Home", 4), (None, None)]
        )
    for path, files in zip(layer_paths, files_before, strict=True):
        unchanged_partitions = {
            name.rpartition("/")[0] for name in list_data_files(path) & files
        }
        assert unchanged_partitions == {"area=Shop/month=4", "area=Home/month=3"}
    assert collect_multiset(
        refresh.layers.gold.read(), "area", "month", "avg_CO2_level"
    ) == Counter(
        [
            ("Home", 4, "600.000"),
            ("Home", 3, "500.000"),
            ("Shop", 4, "500.000"),
            (None, None, "254.500"),
        ]
    )


@pytest.fixture
def refresh(spark, tmp_path) -> PartitionRefresh:
    """Return a refresh job preloaded with two devices in Home and one each in Shop and Lab."""
    job = PartitionRefresh(spark, JobPaths.under(str(tmp_path)))
    devices_df = make_devices_df(
        spark, ("a", "Home"), ("b", "Home"), ("c", "Shop"), ("d", "Lab")
    )
    rows = [make_reading(code, co2=100.0 * n) for n, code in enumerate("abcd", start=1)]
    job.adopt_catalog(devices_df)
    job.apply(make_readings_df(spark, rows), devices_df, "history")
    return job


def get_co2_by_area(refresh: PartitionRefresh) -> dict[str, str]:
    return dict(
        collect_multiset(refresh.layers.gold.read(), "area", "avg_CO2_level").keys()
    )


def test_catalog_update_overwrites_old_and_new_partitions_of_moved_device(
    spark, refresh
):
    files_before = list_data_files(refresh.layers.silver.path)
    updated_catalog_df = make_devices_df(
        spark, ("a", "Home"), ("b", "Shop"), ("c", "Shop"), ("d", "Lab")
    )
    assert collect_multiset(refresh.adopt_catalog(updated_catalog_df)) == Counter(
        [("Home", 4), ("Shop", 4)]
    )
    assert refresh.adopt_catalog(updated_catalog_df).isEmpty()
    assert get_co2_by_area(refresh) == {
        "Home": "100.000",
        "Shop": "250.000",
        "Lab": "400.000",
    }
    (unchanged_file,) = files_before & list_data_files(refresh.layers.silver.path)
    assert unchanged_file.startswith("area=Lab/")


def test_removing_last_device_in_area_drops_its_partitions(spark, refresh):
    layer_paths = (refresh.layers.silver.path, refresh.layers.gold.path)
    files_before = [list_data_files(path) for path in layer_paths]
    reduced_catalog_df = make_devices_df(
        spark, ("a", "Home"), ("b", "Home"), ("c", "Shop")
    )
    assert collect_multiset(refresh.adopt_catalog(reduced_catalog_df)) == {
        ("Lab", 4): 1
    }
    assert get_co2_by_area(refresh) == {"Home": "150.000", "Shop": "300.000"}
    assert refresh.layers.silver.read().count() == 3
    for path, files in zip(layer_paths, files_before, strict=True):
        assert {name.partition("/")[0] for name in files - list_data_files(path)} == {
            "area=Lab"
        }


def test_interrupted_catalog_update_completes_on_retry(spark, refresh):
    updated_catalog_df = make_devices_df(
        spark, ("a", "Home"), ("b", "Shop"), ("c", "Shop"), ("d", "Lab")
    )
    with stop_after_moving_to("bronze/devices"):
        refresh.adopt_catalog(updated_catalog_df)
    refresh.adopt_catalog(updated_catalog_df)
    assert get_co2_by_area(refresh) == {
        "Home": "100.000",
        "Shop": "250.000",
        "Lab": "400.000",
    }


def test_backfill_processes_each_new_device_code_once(spark, tmp_path):
    silver = BackfilledSilver(spark, str(tmp_path))
    readings_df = make_readings_df(
        spark,
        [make_reading("a"), make_reading("b"), make_reading("b"), make_reading("c")],
    )
    silver.extend_to(readings_df, make_devices_df(spark, ("a", "Home")))
    files_before = set(silver.table.read().inputFiles())

    expanded_catalog_df = make_devices_df(
        spark, ("a", "Moved"), ("b", "Shop"), ("b", "Shop")
    )
    assert collect_multiset(
        silver.extend_to(readings_df, expanded_catalog_df), "area"
    ) == {("Shop",): 2}
    assert silver.extend_to(readings_df, expanded_catalog_df).isEmpty()
    assert collect_multiset(silver.table.read(), "area") == {("Home",): 1, ("Shop",): 2}
    assert files_before < set(silver.table.read().inputFiles())


def test_catalog_upsert_handles_replayed_and_out_of_order_exports(
    spark, odd_fleet, tmp_path
):
    known_devices = KnownDevices(spark, str(tmp_path))
    exports_df = load_exports(spark, odd_fleet)
    for batch_id, batch_df in reversed(
        split_into_date_batches(exports_df, "exported", 4).items()
    ):
        known_devices.apply(batch_df, batch_id)
    known_devices.apply(exports_df, "again")
    expected_sql = load_sql_definition("airstrata.plans", "device_catalog_upsert")
    assert_matches_sql(known_devices.read(), odd_fleet, expected_sql)


def test_export_without_device_codes_deactivates_all_devices(
    spark, odd_fleet, tmp_path
):
    known_devices = KnownDevices(spark, str(tmp_path))
    known_devices.apply(
        load_exports(spark, odd_fleet).where(f"exported <= '{day(0)}'"),
        "until the empty",
    )
    assert collect_multiset(known_devices.read(), "code", "active") == Counter(
        [("a", False), ("b", False)]
    )


def test_incomplete_readings_are_quarantined(spark, tmp_path):
    incomplete_rows = [
        make_reading(None),
        make_reading(time=None),
        make_reading(co2=INF),
        make_reading(humidity=None),
    ]
    readings_df = make_readings_df(
        spark, [make_reading(), *incomplete_rows, *incomplete_rows]
    )
    gold_df = build_gold_from_complete_readings(
        readings_df, make_devices_df(spark, ("a", "Home")), f"{tmp_path}/incomplete"
    )
    assert collect_multiset(gold_df, "readings") == {(1,): 1}
    quarantined_df = spark.read.parquet(f"{tmp_path}/incomplete")
    assert collect_multiset(quarantined_df) == Counter(
        row[:5] for row in incomplete_rows
    )
