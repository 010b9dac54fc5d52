"""Tests for streaming jobs, which are stopped and restarted between deliveries."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airstrata.config import JobPaths
from airstrata.schemas import DELIVERY_SCHEMA
from airstrata.sources.landing import (
    read_sensor_files,
    stream_deliveries,
    stream_sensor_files,
)
from airstrata.streaming.devices import (
    AlertsStream,
    LatestReadingStream,
    SessionsStream,
)
from airstrata.streaming.layers import (
    BronzeStream,
    GoldStream,
    MedallionStream,
    SilverStream,
)
from airstrata.streaming.timely import TimelyReadingsStream
from airstrata.streaming.windows import ExposureStream, HourlyMeansStream
from tests.comparison import assert_same_rows
from tests.crashes import stop_after_moving_to, stop_before_moving_to
from tests.odd_fleet import SENSOR_FILES
from tests.rows import (
    INF,
    NAN,
    START,
    at,
    collect_multiset,
    list_data_files,
    day,
    make_devices_df,
    make_json_line,
    make_reading,
    make_readings_df,
    make_arrow_table,
    write_files,
)


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source and runs a job on all available input."""

    def append_and_run(job, *rows):
        make_readings_df(spark, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        job.start(stream_deliveries(spark, f"{tmp_path}/feed")).awaitTermination()

    return append_and_run


def test_streaming_bronze_matches_batch_load(spark, tmp_path, root):
    job = BronzeStream(spark, root)
    files = list(SENSOR_FILES.items())
    assert job.read().isEmpty()
    for new_files in (files[1:], files[:1], []):
        landing = write_files(tmp_path / "landing", dict(new_files))
        job.start(stream_sensor_files(spark, landing)).awaitTermination()
    assert_same_rows(job.read(), read_sensor_files(spark, landing))


@pytest.mark.parametrize(
    "stop", ["silver/live/rows/versions", "gold/live/rows/versions"]
)
def test_layers_recover_from_mid_batch_failure(spark, root, stop):
    paths = JobPaths.under(root)
    job = MedallionStream(spark, paths, make_devices_df(spark, ("a", "Home")))

    def ingest_files(files):
        write_files(paths.landing, files)
        job.start(stream_sensor_files(spark, paths.landing)).awaitTermination()

    ingest_files({"received=1/a.json": [make_json_line(co2=100)]})
    with stop_before_moving_to(stop):
        ingest_files(
            {"received=2/a.json": [make_json_line(co2=100), make_json_line(co2=400)]}
        )
    ingest_files({})
    assert collect_multiset(job.bronze.read(), "CO2_level") == {(100,): 2, (400,): 1}
    assert collect_multiset(job.silver.read(), "CO2_level") == {(100,): 1, (400,): 1}
    assert collect_multiset(job.read()) == Counter(
        [("Home", 4, "250.000", "40.000", "20.000")]
    )


def test_silver_deduplicates_regardless_of_lateness(spark, deliver, root):
    job = SilverStream(spark, root, make_devices_df(spark, ("a", "01"), ("a", "")))
    deliver(job, make_reading(), make_reading(time=at(days=900)))
    deliver(
        job,
        make_reading(received=day(901)),
        make_reading(time=None),
        make_reading("stranger"),
    )
    expected = [(area, month) for area in ("01", None) for month in (4, 9, None)]
    assert collect_multiset(job.read(), "area", "month") == Counter(expected)


def test_gold_is_updated_after_each_batch(spark, deliver, root):
    job = GoldStream(spark, root, make_devices_df(spark, ("a", None)))
    deliver(job, make_reading(humidity=None))
    assert collect_multiset(job.read()) == Counter(
        [(None, 4, "500.000", None, "20.000")]
    )
    deliver(job, make_reading(humidity=None), make_reading(co2=2500.0, temperature=NAN))
    assert collect_multiset(job.read()) == Counter(
        [(None, 4, "1,500.000", "40.000", "NaN")]
    )


def test_timely_readings_are_deduplicated_without_scanning_old_partitions(
    spark, deliver, root
):
    job = TimelyReadingsStream(spark, root)
    deliver(
        job,
        make_reading("first"),
        make_reading("fast clock", at(days=99), received=day(0)),
    )
    deliver(
        job,
        make_reading("end of day 7", at(days=8, microseconds=-1)),
        make_reading("undated", None),
    )
    deliver(
        job,
        make_reading("first", received=day(7)),
        make_reading("just in time", received=day(7)),
    )
    deliver(
        job,
        make_reading("first", received=day(8)),
        make_reading("much later", at(days=40)),
    )

    timely_devices = ("first", "end of day 7", "just in time", "much later")
    assert collect_multiset(job.read(), "device") == Counter(
        (device,) for device in timely_devices
    )
    assert collect_multiset(job.read_set_aside(), "device", "status") == Counter(
        [("fast clock", "future"), ("undated", "undated"), ("first", "late")]
    )

    old_files = [
        path for path in list_data_files(f"{root}/rows") if "period=2024-04-01" in path
    ]
    write_files(
        f"{root}/rows", dict.fromkeys(old_files, ["damaged on purpose by the test"])
    )
    deliver(
        job,
        make_reading("first", received=day(41)),
        make_reading("much later", at(days=40)),
    )
    assert (
        old_files and job.timely.table.read_partitions([("2024-05-01",)]).count() == 1
    )


@pytest.mark.parametrize("files_per_batch", [1, 4, 100])
def test_backlog_with_out_of_order_files_loses_no_readings(
    spark, tmp_path, root, files_per_batch
):
    files = [
        [
            make_reading(gateway, at(days=n)),
            make_reading("both", at(days=n), received=day(n + 1)),
        ]
        for n in (60, 0, 30)
        for gateway in "ab"
    ]
    for index, rows in enumerate(files[::2] + files[1::2]):
        pq.write_table(
            make_arrow_table(rows, DELIVERY_SCHEMA),
            path := tmp_path / f"{index}.parquet",
        )
        os.utime(path, (1_700_000_000 + index,) * 2)
    job = TimelyReadingsStream(spark, root)
    job.start(
        stream_deliveries(spark, f"{tmp_path}/*.parquet", files_per_batch)
    ).awaitTermination()
    assert collect_multiset(job.read()) == Counter(
        {row[:5] for rows in files for row in rows}
    )


@pytest.mark.parametrize("stop", [stop_before_moving_to, stop_after_moving_to])
def test_timely_stream_recovers_from_mid_batch_failure(spark, deliver, root, stop):
    job = TimelyReadingsStream(spark, root)
    deliver(job, make_reading("a", temperature=0.0))
    with stop("rows/versions"):
        deliver(
            job,
            make_reading("a", temperature=-0.0),
            make_reading("b"),
            make_reading("b"),
        )
    deliver(job, make_reading("b", received=day(1)), make_reading("c", received=day(1)))
    assert collect_multiset(job.read(), "device") == Counter([("a",), ("b",), ("c",)])


def test_checkpoint_loss_does_not_skip_or_duplicate_readings(spark, deliver, root):
    job = GoldStream(spark, root, make_devices_df(spark, ("a", "Home")))
    deliver(job, make_reading(co2=100.0))
    job.checkpoint = f"{root}/another-checkpoint"
    deliver(job, make_reading(co2=400.0))
    assert collect_multiset(job.read(), "avg_CO2_level") == {("250.000",): 1}


def test_late_reading_updates_hourly_mean(spark, deliver, root):
    job = HourlyMeansStream(spark, root, make_devices_df(spark, ("a", "")))
    deliver(job, make_reading(), make_reading(time=at(days=90)))
    deliver(
        job, make_reading(), make_reading(time=at(minutes=59), co2=700.0, humidity=INF)
    )
    assert collect_multiset(job.read()) == Counter(
        [("", START, 2, 600, 40, 20), ("", at(days=90), 1, 500, 40, 20)]
    )


def test_each_reading_counts_in_four_exposure_windows(spark, deliver, root):
    job = ExposureStream(spark, root)
    deliver(job, make_reading(time=at(hours=2), co2=900.0))
    deliver(
        job,
        make_reading(),
        make_reading(time=at(hours=2), co2=900.0),
        make_reading(co2=NAN),
    )
    two_reading_windows = [("a", at(hours=hours), 2, 700, 900) for hours in (-4, -2, 0)]
    one_reading_windows = [
        ("a", at(hours=-6), 1, 500, 500),
        ("a", at(hours=2), 1, 900, 900),
    ]
    assert collect_multiset(job.read()) == Counter(
        two_reading_windows + one_reading_windows
    )


def test_late_reading_merges_sessions_across_partitions(spark, deliver, root):
    job = SessionsStream(spark, root)
    readings = [make_reading(time=at(hours=6 * step)) for step in range(241)]
    isolated_time = at(days=60, hours=6, microseconds=1)
    deliver(job, *readings[:100], *readings[101:], make_reading(time=isolated_time))
    assert job.read().count() == 3
    deliver(job, *readings[99:101], make_reading(time=at(hours=1)))
    assert collect_multiset(job.read()) == Counter(
        [("a", START, at(days=60), 242), ("a", isolated_time, isolated_time, 1)]
    )


@pytest.mark.parametrize("stream", [ExposureStream, SessionsStream, AlertsStream])
def test_existing_files_are_not_rewritten_until_compaction(spark, root, stream):
    job = stream(spark, root)
    job.apply(
        make_readings_df(
            spark, [make_reading(time=at(hours=n), co2=1600.0) for n in range(99)]
        ),
        "old",
    )
    existing_files = set(job.read().inputFiles())
    job.apply(
        make_readings_df(
            spark, [make_reading(time=at(hours=30, minutes=1), co2=1700.0)]
        ),
        "late",
    )
    assert existing_files < set(job.read().inputFiles())
    assert job.table.read_batch("late").count() <= 4

    rows_before = collect_multiset(job.read())
    job.table.compact()
    assert collect_multiset(job.read()) == rows_before


def test_late_row_does_not_overwrite_newer_reading(spark, deliver, root):
    job = LatestReadingStream(spark, root)
    latest = [
        make_reading("a", at(hours=5), None),
        make_reading("b", co2=1.0, received=day(3)),
    ]
    deliver(job, latest[0], make_reading("b", co2=900.0))
    deliver(job, latest[1], make_reading("a", received=day(9)), make_reading("a", None))
    assert collect_multiset(job.read()) == Counter(latest)


def test_existing_alert_is_updated_not_duplicated(spark, deliver, root):
    job = AlertsStream(spark, root)
    deliver(
        job,
        make_reading(time=at(hours=9), co2=1600.0),
        make_reading("calm", co2=1500.0),
    )
    deliver(
        job,
        make_reading(time=at(hours=9), co2=1900.0),
        make_reading(co2=1501.0),
        make_reading(co2=INF),
    )
    assert collect_multiset(job.read()) == Counter(
        [("a", day(0), START, at(hours=9), 2, 1900)]
    )
