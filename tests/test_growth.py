"""Scalability tests: task count grows with the input while task size and shuffles stay bounded."""

from collections import Counter
from itertools import groupby
from os.path import getsize
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    lit,
    nullif,
    spark_partition_id,
    timestamp_seconds,
)

from airstrata import session, sizing
from airstrata.config import JobPaths
from airstrata.models import imputation
from airstrata.models.baselines import baseline_changes
from airstrata.models.occupancy import room_states
from airstrata.operators.skew import per_device
from airstrata.plans.seen import CleanReadings
from airstrata.plans.withdrawals import CorrectableLayers
from airstrata.quality.deliveries import resend_rates
from airstrata.quality.readings import conflicts
from airstrata.sources.landing import stream_deliveries
from airstrata.storage.layers import Layer
from airstrata.storage.workspace import materialize
from airstrata.streaming.devices import SessionsStream
from airstrata.streaming.layers import SilverStream
from airstrata.streaming.timely import TimelyReadingsStream
from airstrata.streaming.windows import ExposureStream
from airstrata.timeseries.resampling import hourly_grid
from tests.metrics import (
    measured_writes,
    rows_per_scan,
    shuffled_rows,
    sort_keys,
    tasks_per_scan,
)
from tests.rows import (
    NAN,
    at,
    collect_multiset,
    day,
    make_devices_df,
    make_reading,
    make_readings_df,
)

DEVICE_CODES = [f"device-{n}" for n in range(200)]
READINGS_PER_DEVICE = 60
TOTAL_READINGS = len(DEVICE_CODES) * READINGS_PER_DEVICE


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory) -> DataFrame:
    """Return one hour of readings per device, with devices distributed across 90 days."""
    rows = [
        make_reading(code, at(days=n % 90, minutes=minute), 500.0 + minute)
        for n, code in enumerate(DEVICE_CODES)
        for minute in range(READINGS_PER_DEVICE)
    ]
    path = f"{tmp_path_factory.mktemp('growth')}/readings"
    make_readings_df(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def fixed_plans(setting) -> None:
    setting("spark.sql.adaptive.enabled", False)


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the per-task memory budget so the small test dataset requires many tasks."""
    monkeypatch.setattr(sizing, "HELD_BYTES_PER_TASK", 512, raising=False)


@pytest.fixture
def short_scans(spark, monkeypatch, readings) -> int:
    """Lower the scan split size to require four tasks per core and return the total task count."""
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    input_bytes = sum(getsize(urlparse(file).path) for file in readings.inputFiles())
    monkeypatch.setattr(
        sizing, "SHORT_TASK_BYTES", input_bytes // num_tasks, raising=False
    )
    return num_tasks


def largest_share(rows: DataFrame) -> float:
    rows_per_partition = collect_multiset(rows.select(spark_partition_id()))
    return max(rows_per_partition.values()) / rows_per_partition.total()


def measure_shuffles_per_reading(job, readings_df: DataFrame) -> float:
    """Apply the readings in two batches and return the number of shuffled rows per reading."""
    is_early = col("received") < day(45)
    with measured_writes(shuffled_rows) as shuffled_row_counts:
        job.apply(readings_df.where(is_early), "early")
        job.apply(readings_df.where(~is_early), "late")
    return sum(shuffled_row_counts) / TOTAL_READINGS


@pytest.mark.usefixtures("small_tasks")
def test_exposure_stream_shuffles_once_and_reads_in_small_partitions(
    spark, tmp_path, setting, readings
):
    setting("spark.sql.shuffle.partitions", 2)
    job = ExposureStream(spark, str(tmp_path))
    assert 1 <= measure_shuffles_per_reading(job, readings) < 1.1
    assert collect_multiset(job.read(), "readings", "mean_CO2_level") == {
        (READINGS_PER_DEVICE, 529.5): 4 * len(DEVICE_CODES)
    }
    assert largest_share(job.read()) < 0.2


def test_merge_balances_and_deduplicates_skewed_device_day(spark, tmp_path, setting):
    setting(sizing.ROWS_PER_TASK_KEY, 20)
    burst_rows = [
        make_reading(time=at(seconds=n), received=day(1)) for n in range(1, 900)
    ]
    duplicate_rows = [
        make_reading(co2=NAN, humidity=zero, received=day(n))
        for n in (2, 1)
        for zero in (0.0, -0.0)
    ]
    clean_table = CleanReadings(spark, str(tmp_path))
    with measured_writes(largest_share) as max_partition_shares:
        clean_table.merge(
            make_readings_df(spark, burst_rows[:500] + duplicate_rows * 100), "first"
        )
        clean_table.merge(
            make_readings_df(spark, burst_rows + duplicate_rows), "second"
        )
    assert max(max_partition_shares) < 0.3
    stored_rows = collect_multiset(clean_table.read(), "timestamp", "first_received")
    assert stored_rows == Counter((at(seconds=n), day(1)) for n in range(900))


def test_silver_stream_shuffles_once_to_deduplicate_and_once_to_partition(
    spark, tmp_path, readings
):
    job = SilverStream(
        spark,
        str(tmp_path),
        make_devices_df(spark, *((code, code[-1]) for code in DEVICE_CODES)),
    )
    assert 2 <= measure_shuffles_per_reading(job, readings) < 2.1
    assert collect_multiset(job.read(), "area") == {
        (str(area),): TOTAL_READINGS // 10 for area in range(10)
    }


@pytest.mark.usefixtures("fixed_plans", "small_tasks")
def test_imputation_scales_hourly_partitions_with_input_size(
    spark, setting, monkeypatch, readings
):
    setting("spark.sql.shuffle.partitions", 2)
    max_partition_shares = []

    def per_device_spy(rows, analyse):
        hourly_df = per_device(rows, analyse)
        max_partition_shares.append(largest_share(hourly_df))
        return hourly_df

    monkeypatch.setattr(imputation, "per_device", per_device_spy)
    with_nulls_df = readings.withColumn("CO2_level", nullif("CO2_level", lit(500)))
    estimates_df = imputation.impute_co2(
        with_nulls_df, make_devices_df(spark), hold_out_every=None
    )
    assert collect_multiset(estimates_df.select(F.round("estimate", 6))) == {
        (530,): len(DEVICE_CODES)
    }
    assert max(max_partition_shares) < 0.2


@pytest.mark.usefixtures("fixed_plans", "small_tasks")
def test_room_states_scales_hourly_partitions_with_input_size(spark, setting, readings):
    setting("spark.sql.shuffle.partitions", 2)
    with measured_writes(largest_share, "device-hours") as max_partition_shares:
        states_df = room_states(
            readings, make_devices_df(spark, (DEVICE_CODES[0], "Home"))
        )
    assert collect_multiset(states_df, "device", "CO2_level") == Counter(
        (code, 529.5) for code in DEVICE_CODES
    )
    assert max(max_partition_shares) < 0.2


@pytest.mark.usefixtures("fixed_plans")
@pytest.mark.parametrize(
    ("model", "table"),
    [
        (room_states, "device-hours"),
        (imputation.impute_co2, "surroundings"),
        (baseline_changes, "resting-days"),
    ],
)
def test_per_device_models_scan_large_input_in_small_splits(
    readings, short_scans, model, table
):
    devices_df = readings.select(col("device").alias("code"), lit("Home").alias("area"))
    with measured_writes(tasks_per_scan, table) as scan_task_counts:
        model(readings, devices_df)
    assert max(scan_task_counts[0]) >= short_scans


@pytest.mark.usefixtures("fixed_plans")
@pytest.mark.parametrize("report", [resend_rates, conflicts, hourly_grid])
def test_per_device_reports_return_same_rows_with_small_splits(
    request, readings, report
):
    hourly_df = readings.withColumn("timestamp", date_trunc("hour", "timestamp"))
    with measured_writes(tasks_per_scan) as scan_task_counts:
        expected = collect_multiset(report(hourly_df))
        assert expected and not scan_task_counts
        min_tasks = request.getfixturevalue("short_scans")
        assert collect_multiset(report(hourly_df)) == expected
    assert scan_task_counts and min(scan_task_counts[0]) >= min_tasks


@pytest.mark.usefixtures("fixed_plans", "small_tasks", "no_broadcast")
def test_room_states_joins_large_catalog_without_shuffling_hourly_rows(
    spark, setting, readings
):
    setting(sizing.ROWS_PER_TASK_KEY, 100)
    hourly_df = readings.withColumn(
        "timestamp", timestamp_seconds(col("CO2_level") * 3600)
    )
    hot_device_df = make_readings_df(
        spark, [make_reading("busy", at(seconds=n)) for n in range(200)]
    )
    fleet_df = materialize(hourly_df.unionByName(hot_device_df), "fleet")
    with measured_writes(shuffled_rows, "device-hours") as shuffled_row_counts:
        states_df = room_states(
            fleet_df,
            make_devices_df(spark, (DEVICE_CODES[0], "Home"), ("busy", "Shop")),
        )
    assert 1 <= sum(shuffled_row_counts) / TOTAL_READINGS < 1.1
    expected_area_counts = {
        ("Home",): READINGS_PER_DEVICE,
        ("Shop",): 1,
        (None,): TOTAL_READINGS - READINGS_PER_DEVICE,
    }
    assert collect_multiset(states_df, "area") == expected_area_counts


def test_sessions_stream_shuffles_readings_once(spark, tmp_path, readings):
    job = SessionsStream(spark, str(tmp_path))
    assert 1 <= measure_shuffles_per_reading(job, readings) < 1.1
    assert collect_multiset(job.read(), "device", "instants") == Counter(
        (code, READINGS_PER_DEVICE) for code in DEVICE_CODES
    )


def build_loaded_layers(readings_df: DataFrame, base_dir) -> CorrectableLayers:
    """Load the readings into new layers, using each device's code as its customer name."""
    spark = readings_df.sparkSession
    devices_df = make_devices_df(spark, *((code, "Home") for code in DEVICE_CODES))
    layers = CorrectableLayers(spark, JobPaths.under(str(base_dir)))
    return layers.load(readings_df, devices_df.withColumn("customer", col("code")))


def test_bronze_load_and_erasure_rewrite_do_not_shuffle(tmp_path, readings):
    with measured_writes(shuffled_rows, "bronze/sensors") as shuffled_row_counts:
        layers = build_loaded_layers(readings, tmp_path)
        erasure_report_df = layers.erase_customer(DEVICE_CODES[0])
    assert shuffled_row_counts == [0, 0]
    assert collect_multiset(erasure_report_df) == {
        (DEVICE_CODES[0], False, 1, READINGS_PER_DEVICE, READINGS_PER_DEVICE): 1
    }
    assert collect_multiset(layers.bronze_sensors.read(), "device") == {
        (code,): READINGS_PER_DEVICE for code in DEVICE_CODES[1:]
    }


@pytest.mark.usefixtures("fixed_plans", "no_broadcast")
def test_rollback_finds_emptied_partitions_without_shuffling_retained_rows(
    tmp_path, monkeypatch, readings
):
    original_empty_partitions = Layer.empty_partitions
    shuffled_row_counts = []

    def empty_partitions_spy(layer, partitions_df):
        shuffled_row_counts.append(shuffled_rows(partitions_df))
        original_empty_partitions(layer, partitions_df)

    monkeypatch.setattr(Layer, "empty_partitions", empty_partitions_spy)
    rollback_log_df = build_loaded_layers(readings, tmp_path).roll_back(day(0))
    assert collect_multiset(rollback_log_df, "device") == {
        (code,): READINGS_PER_DEVICE for code in DEVICE_CODES[::90]
    }
    assert max(shuffled_row_counts) < 20


@pytest.mark.usefixtures("small_tasks")
def test_large_write_uses_more_shuffle_partitions_than_session_default(
    setting, readings
):
    setting("spark.sql.shuffle.partitions", 2)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    setting(sizing.ADVISORY_PARTITION_BYTES_KEY, 1)
    partition_ids_df = materialize(
        readings.distinct().select(spark_partition_id().alias("task")), "tasks"
    )
    assert max(collect_multiset(partition_ids_df).values()) < 0.2 * TOTAL_READINGS


def test_timely_readings_stream_shuffles_readings_once(spark, tmp_path, readings):
    job = TimelyReadingsStream(spark, str(tmp_path))
    assert 1 <= measure_shuffles_per_reading(job, readings) < 1.1
    assert collect_multiset(job.read()) == collect_multiset(readings.drop("received"))


def test_stream_splits_micro_batches_into_small_partitions(
    spark, tmp_path, monkeypatch, readings
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    readings.repartition(4 * num_cores).write.parquet(source_path := f"{tmp_path}/feed")
    max_file_bytes = max(map(getsize, tmp_path.glob("feed/*.parquet")))
    monkeypatch.setitem(
        session.SMALL_SCAN_SETTINGS, sizing.MAX_PARTITION_BYTES_KEY, str(max_file_bytes)
    )
    job = TimelyReadingsStream(spark, f"{tmp_path}/job")
    monkeypatch.setattr(
        job,
        "apply",
        lambda rows, batch_id: partition_counts.append(rows.rdd.getNumPartitions()),
    )
    job.run(stream_deliveries(spark, source_path))
    assert partition_counts == [4 * num_cores]


@pytest.mark.usefixtures("fixed_plans")
def test_write_scans_batch_once_when_few_stored_rows_overlap(spark, tmp_path, readings):
    job = TimelyReadingsStream(spark, str(tmp_path))
    job.apply(readings.where(col("device") == DEVICE_CODES[0]), "few")
    with measured_writes(rows_per_scan, "/rows/") as scan_row_counts:
        job.apply(readings, "all")
    assert sorted(scan_row_counts[0]) == [READINGS_PER_DEVICE, TOTAL_READINGS]
    assert collect_multiset(job.read()) == collect_multiset(readings.drop("received"))


def test_single_sort_key_orders_readings_by_cell_and_clusters_by_device(
    spark, tmp_path, readings
):
    single_day_df = readings.withColumns(
        {"timestamp": lit(at()), "received": lit(day(0))}
    )
    with measured_writes(sort_keys, "/rows/") as sort_key_counts:
        TimelyReadingsStream(spark, str(tmp_path)).apply(
            single_day_df.repartition(4), "mixed"
        )
    assert sort_key_counts == [[1]]
    (stored_columns,) = (
        pq.read_table(file).to_pydict() for file in tmp_path.glob("rows/**/*.parquet")
    )
    assert stored_columns["cell"] == sorted(stored_columns["cell"])
    assert sorted(code for code, _ in groupby(stored_columns["device"])) == sorted(
        DEVICE_CODES
    )
