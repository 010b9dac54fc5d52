"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airstrata.definitions import prepend_shared_ctes

TABLES = (
    "devices",
    "device_exports",
    "sensor_readings",
    "device_csv_lines",
    "sensor_json_lines",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return conn


def run_sql(data_dir: str, query: str) -> pa.Table:
    return pa.table(connect(data_dir).sql(query))


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query that may reference the shared CTEs."""
    return run_sql(data_dir, prepend_shared_ctes(query))


def run_reference_sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, query).to_pandas()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(data_dir, query))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal schemas and rows, ignoring row order. Only doubles use a tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n  is not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            tolerance = 1e-8 if pa.types.is_float64(actual_col.type) else 0
            is_equal &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
        else:
            is_equal &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not is_equal.all():
            mismatch_index = int(np.argmin(is_equal))
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~is_equal).sum()} rows:\n{actual_row}\n{expected_row}"
            )


def _sort_rows(rows: pa.Table | DataFrame) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    conn.register("unordered", table)
    return pa.table(conn.sql(f"SELECT * FROM unordered ORDER BY {order_by}"))
