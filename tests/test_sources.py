"""Tests for reading the device catalog and the landing directory."""

from collections import Counter

import pytest
from airstrata.schemas import READING_SCHEMA
from airstrata.sources.landing import (
    list_sensor_files,
    read_catalog_csv,
    read_sensor_files,
    read_sensor_lines,
)
from tests.odd_fleet import CSV_LINES
from tests.rows import START, at, collect_multiset, make_json_line, write_files


def test_catalog_columns_are_read_by_position_as_strings(spark, tmp_path):
    write_files(tmp_path, {"devices.csv": CSV_LINES})
    assert collect_multiset(
        read_catalog_csv(spark, f"{tmp_path}/devices.csv")
    ) == Counter(
        [
            ("a", "wall", "Home", "Acme"),
            ("b", "wall", "01", "Acme, Ltd"),
            ("b", "wall", "01", "Acme, Ltd"),
            ("c", None, None, None),
            ("d", None, "Büro ", " Склады "),
            ("e", "wall", None, None),
            ("#f", "back\\slash", "NULL", "null"),
            (None, "wall", "Home", "Acme"),
            ("id", "kind", "zone", "owner"),
        ]
    )


def test_reads_each_sensor_file_once_and_ignores_other_files(spark, tmp_path):
    sensor_files = {
        f"received=2024-04-0{n}/{n}.json": [make_json_line(co2=100 + n)]
        for n in range(1, 6)
    }
    ignored_paths = [
        "top.json",
        "other/a.json",
        "received=1/a.txt",
        "received=1/b.json/a.json",
    ]
    landing = write_files(
        tmp_path / "landing [x]",
        sensor_files | dict.fromkeys(ignored_paths, [make_json_line()]),
    )
    readings_df = read_sensor_files(spark, landing)
    assert readings_df.schema == READING_SCHEMA
    assert collect_multiset(readings_df, "CO2_level") == Counter(
        (100.0 + n,) for n in range(1, 6)
    )


def test_malformed_field_becomes_null_and_malformed_line_becomes_null_row(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        make_json_line("quoted", co2="7.5", temperature=False),
        make_json_line("clock", "unsynced"),
        make_json_line("zoneless", "2024-04-01 01:00:00.5"),
        make_json_line("offset", "2024-04-01T02:00:00+02:00"),
        '{"device": "case", "co2_level": 1}',
        make_json_line("cut")[:-5],
        "  ",
    ]
    landing = write_files(tmp_path, {"received=2024-04-01/a.json": lines})
    assert collect_multiset(read_sensor_files(spark, landing)) == Counter(
        [
            ("quoted", START, None, 40, None),
            ("clock", None, 500, 40, 20),
            ("zoneless", at(hours=1, seconds=0.5), 500, 40, 20),
            ("offset", START, 500, 40, 20),
            ("case", None, None, None, None),
            (None, None, None, None, None),
        ]
    )


@pytest.mark.parametrize(
    "read", [read_catalog_csv, read_sensor_files, read_sensor_lines]
)
def test_missing_input_logs_path_and_raises(spark, tmp_path, caplog, read):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{tmp_path}/nothing")
    assert f"{tmp_path}/nothing" in caplog.text


def test_landing_directory_without_sensor_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sensor_files(
            spark, write_files(tmp_path, {"received=1/a.json.tmp": [make_json_line()]})
        )


def test_ignores_directory_matching_sensor_file_glob(spark, tmp_path):
    files = {
        "received=1/a.json": [make_json_line("A")],
        "received=1/b.json/c.json": [make_json_line("C")],
    }
    landing = write_files(tmp_path, files)
    assert collect_multiset(read_sensor_files(spark, landing), "device") == {("A",): 1}
    assert collect_multiset(list_sensor_files(spark, landing), "path") == {
        ("received=1/a.json",): 1
    }


def test_sensor_files_are_read_lazily(spark, tmp_path):
    landing = write_files(tmp_path, {"received=1/a.json": [make_json_line()]})
    # Write a deliberately invalid checksum so that any read of the file fails.
    (tmp_path / "received=1/.a.json.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    readings_df = read_sensor_files(spark, landing)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        readings_df.collect()
