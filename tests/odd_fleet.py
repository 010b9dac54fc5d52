"""A small synthetic dataset with edge cases for every input table."""

import random
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType

from airstrata.schemas import (
    DELIVERY_SCHEMA,
    DEVICE_SCHEMA,
    EXPORT_SCHEMA,
    LINE_SCHEMA,
    build_schema,
)
from tests.rows import INF, NAN, at, day, make_json_line, make_reading, make_arrow_table

SCHEMAS = {
    "devices": DEVICE_SCHEMA,
    "device_exports": EXPORT_SCHEMA,
    "sensor_readings": DELIVERY_SCHEMA,
    "device_csv_lines": build_schema(line_no=LongType(), line=StringType()),
    "sensor_json_lines": LINE_SCHEMA,
}

DEVICES = [
    ("a", "wall", "Home", "Acme"),
    ("b", "wall", "Home", "acme "),
    ("b", "wall", "Home", "acme "),
    ("b", "wall", "Home", "acme "),
    ("c", "duct", "Home", "Acme"),
    ("c", "duct", "01", None),
    ("d", None, None, "Склады, " * 200),
    ("d", None, "", "Acme"),
    ("", "wall", "Depot/Yard {1}", ""),
    ("😀", "duct", "Büro ", "Acme"),
    ("￮", "duct", "Büro ", "Acme"),
    ("nan", "duct", "Bench", "Acme"),
    ("inf", "duct", "Hot", "Acme"),
    ("flat", "duct", "Flat", "Acme"),
    ("line", "duct", "Line", "Acme"),
    ("edges", "duct", "01", "Acme"),
    ("Pad ", "wall", "Home", "Acme"),
    (" pAD", "wall", "Home", "Acme"),
    ("É", "wall", "Home", "Acme"),
    (None, "wall", "Home", "Acme"),
    (None, None, None, None),
]

EXPORTS = [
    ("a", "wall", "Home", "Acme", day(-20)),
    ("a", "wall", "Home", "Acme", day(2)),
    ("a", "wall", "Shop", None, day(4)),
    ("b", "wall", "Home", "Acme", day(-20)),
    ("b", "wall", "Home", "Acme", day(4)),
    ("b", "wall", "Home", "Acme", day(4)),
    ("c", "duct", None, "Acme", day(2)),
    ("c", None, "￮", "Acme", day(2)),
    ("c", "duct", "😀", "Acme", day(2)),
    ("d", None, "", None, day(2)),
    ("d", None, "", None, day(4)),
    ("d", None, None, None, day(4)),
    ("nan", "duct", "Home", "Acme", day(4)),
    (None, "wall", "Home", "Acme", day(0)),
]

CSV_LINES = [
    "",
    "  ",
    "id,kind,zone,owner",
    "a,wall,Home,Acme",
    '"b","wall","01","Acme, Ltd"',
    '"b","wall","01","Acme, Ltd"',
    "c,,,",
    'd,"",Büro , Склады ,surplus',
    "\t",
    "e,wall",
    "#f,back\\slash,NULL,null",
    ",wall,Home,Acme",
    "id,kind,zone,owner",
]

SENSOR_FILES = {
    "received=2024-04-01/one.json": [
        make_json_line(),
        make_json_line(co2=500.0, time="2024-04-01 02:00:00+02:00"),
        make_json_line("b", "2024-03-31T23:30:00.123-01:00", 1204.0625),
        make_json_line("b", "2024-03-31 23:30:00", "NaN"),
        make_json_line("c", "unsynced", 700),
        make_json_line("d", humidity="7.5", temperature=False),
        make_json_line(
            "d", humidity={"humidity": 3, "device": "z"}, tags=["x", 1], battery=None
        ),
        make_json_line(None),
        make_json_line("", None),
        '{"device": "a", "co2_level": 9, "timestamp": "2024-05-01T00:00:00Z"}',
        "{}",
        "",
        " \t",
    ],
    "received=2024-04-02/two [b]+c%20.json": [
        make_json_line(),
        make_json_line("e", co2=1e12, log="x" * 20_000),
        make_json_line("stranger", co2=1e30),
        make_json_line()[:-9],
        make_json_line()[:30],
        "{'device': 'a'}",
        "link lost",
        "link lost",
    ],
    "received=someday/blank.json": ["", " "],
    "received=2024-04-01/one.json.tmp": [make_json_line(co2=1)],
    "received=2024-04-01/ONE.JSON": [make_json_line(co2=2)],
    "received=2024-04-01/retry/one.json": [make_json_line(co2=3)],
    "received=2024-04-01/folder.json/one.json": [make_json_line(co2=4)],
    "Received=2024-04-01/one.json": [make_json_line(co2=5)],
    "manual/received=2024-04-01/one.json": [make_json_line(co2=6)],
    "top.json": [make_json_line(co2=7)],
}


def write_edge_case_tables(output_dir: Path) -> str:
    tables = {
        "devices": DEVICES,
        "device_exports": EXPORTS,
        "sensor_readings": [
            *_generate_noisy_series(),
            *_generate_boundary_cases(),
            *_generate_mirrored_readings(),
        ],
        "device_csv_lines": [
            (line_no * 3, line) for line_no, line in enumerate(CSV_LINES)
        ][::-1],
        "sensor_json_lines": [
            (path, line_no, line)
            for path, lines in SENSOR_FILES.items()
            for line_no, line in enumerate(lines)
        ],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_noisy_series() -> Iterator[tuple]:
    """Yield about ten days per device with gaps, stuck values, spikes, nulls, duplicates and conflicts."""
    rng = random.Random(7)
    for device in ("a", "b", "c", "d", "", "😀", "￮", "stranger", None):
        minutes, co2 = -3 * 24 * 60, 900.0
        for _ in range(140):
            minutes += rng.choice([30, 60, 60, 60, 60, 120, 180, 181, 360, 420, 480])
            if rng.random() < 0.3:
                co2 = rng.choice([450.5, 900.0, 1000.0, 1100.0, 1500.0, 1600.0, 2400.0])
            measures = [co2, rng.randint(300, 600) / 10, rng.randint(150, 250) / 10]
            if rng.random() < 0.1:
                measures[rng.randrange(3)] = rng.choice(
                    [None, None, -1.0, 255.0, -999.0]
                )
            time = None if rng.random() < 0.02 else at(minutes=minutes)
            for delay in rng.choice(
                [[0], [0], [0], [0], [0, 0], [1, 7], [8], [0, 30], [-1, 2]]
            ):
                yield make_reading(
                    device, time, *measures, at(minutes=minutes, days=delay).date()
                )
            if rng.random() < 0.05:
                yield make_reading(device, time, co2 + 700, None)


def _generate_boundary_cases() -> Iterator[tuple]:
    yield from [make_reading(None, None, None, None, None)] * 3
    yield from (
        make_reading("nan", co2=co2, humidity=NAN) for co2 in (NAN, NAN, None, 400.0)
    )
    yield make_reading("inf", co2=INF, humidity=None, temperature=-INF)
    yield from (make_reading("edges", temperature=zero) for zero in (0.0, -0.0))
    yield make_reading("edges", temperature=-0.0, received=day(50))
    for hours in (6, 24, 48):
        for offset in (0, 1, -1):
            yield make_reading(
                "edges", at(hours=hours, microseconds=offset), 1000.0 + hours
            )
    yield make_reading("edges", at(days=-366), 1234.5)
    yield make_reading("edges", at(microseconds=-1), temperature=-0.0004)
    yield make_reading(
        "edges", datetime(1969, 12, 31, 23, 59, 59, 500, UTC), received=day(0)
    )
    yield make_reading("a", at(days=60), received=day(60))
    yield make_reading("b", None, 77.0, received=day(60))
    yield make_reading("edges", at(days=-366), 1234.5, received=day(60))
    for i in range(8):
        yield make_reading("flat", at(hours=i), 600.0, 40.0 + i, 20.0 + i * i)
        yield make_reading("line", at(hours=i), 600.0 + i * i, 40.0 + i, 20.0 + 2 * i)
        yield make_reading("huge", at(hours=13 * i), 1e30 if i == 2 else 400.0 + i)
    yield from (make_reading(device) for device in ("PAD", "pad\t", "é", "x" * 400))


def _generate_mirrored_readings() -> Iterator[tuple]:
    """Yield readings duplicated across devices.

    Covers a chain of linked devices, a pair with too few matches to be linked, and a larger
    group with only two readings in common.
    """
    shared_counts = {
        ("m4", "m2"): 3,
        ("m2", "m5"): 4,
        ("m5", "m1"): 3,
        ("m1", "m3"): 3,
        ("m3", "m6"): 2,
    }
    shared_counts[("m6", "m7", "m8", "m9")] = 2
    shared_counts[("m8", "m9")] = 1
    for hour, (devices, n_shared) in enumerate(shared_counts.items()):
        for minute in range(n_shared):
            yield from (
                make_reading(code, at(hours=hour, minutes=minute), 333.0)
                for code in devices
            )
