"""Helpers for building small test inputs."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.schemas import DELIVERY_SCHEMA, DEVICE_SCHEMA

NAN, INF = float("nan"), float("inf")

# The base timestamp falls on a Monday.
START = datetime(2024, 4, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def day(offset: int) -> date:
    return at(days=offset).date()


def make_reading(
    device="a", time=START, co2=500.0, humidity=40.0, temperature=20.0, received=None
):
    """Build a sensor reading row. ``received`` defaults to the event date."""
    return device, time, co2, humidity, temperature, received or (time or START).date()


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, DELIVERY_SCHEMA))


def make_devices_df(
    spark: SparkSession, *device_areas: tuple[str | None, str | None]
) -> DataFrame:
    """Build a device catalog DataFrame from (code, area) pairs."""
    rows = [(code, "wall", area, "customer") for code, area in device_areas]
    return spark.createDataFrame(make_arrow_table(rows, DEVICE_SCHEMA))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(tuple(record.values()) for record in table.to_pylist())


def make_json_line(device="a", time="2024-04-01T00:00:00Z", co2=500, **fields) -> str:
    defaults = {"device": device, "timestamp": time, "CO2_level": co2}
    return json.dumps(defaults | {"humidity": 40, "temperature": 20} | fields)


def write_files(base_dir: Path | str, files: Mapping[str, Iterable[str]]) -> str:
    """Write each file's lines under ``base_dir`` and return the directory path."""
    for name, lines in files.items():
        path = Path(base_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(base_dir)


def list_data_files(base_dir: Path | str) -> set[str]:
    return {
        str(path.relative_to(base_dir))
        for path in Path(base_dir).rglob("part-*.parquet")
    }
