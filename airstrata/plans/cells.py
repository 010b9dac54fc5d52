"""Data skipping by cell, a (day, device bucket) pair used to find the stored rows a batch needs.

Partitioning by cell would create thousands of small files. Instead, each month's files are sorted
by cell and written with small pages, so a pushed-down cell filter lets Parquet skip all other row
groups and pages.
"""

import math
from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructType

from airstrata.functions.clock import utc_date
from airstrata.plans.layouts import with_period
from airstrata.schemas import build_schema
from airstrata.sizing import get_rows_per_task, get_write_parallelism
from airstrata.storage.layers import DistributionMode, TableLayout

DEVICE_BUCKETS = 256

# Day number for rows with a null timestamp. It is outside the range of valid timestamps.
NULL_DAY_SENTINEL = -(2**31)

# Maximum number of cell ranges in a filter. Above this, ranges are merged across the smallest gaps.
MAX_RANGES = 128

# Maximum rows in one task's cell range, as a multiple of the rows-per-task limit for a single key.
MAX_RUN_LENGTH = 8

# Sorts rows by cell and clusters them by device. Spark sorts on a single numeric key without
# comparing rows, which is several times faster than sorting on the individual columns.
CELL_DEVICE_SORT_EXPR = "shiftleft(cell, 16) + shiftrightunsigned(xxhash64(device), 48)"


def build_cell_layout(schema: StructType) -> TableLayout:
    """Build a layout partitioned by ``period``, sorted by ``cell`` and clustered by device.

    The write does not shuffle, so repartition with :class:`CellRangePartitioner` first.
    """
    cell_schema = build_schema(schema, cell=LongType(), period=DateType())
    return TableLayout(
        cell_schema,
        ("period",),
        DistributionMode.NOT_AT_ALL,
        sort_by=(CELL_DEVICE_SORT_EXPR,),
    )


def with_cell(rows: DataFrame) -> DataFrame:
    """Add ``period`` and ``cell`` columns derived from ``device`` and ``timestamp``."""
    day = coalesce(unix_date(utc_date("timestamp")), lit(NULL_DAY_SENTINEL)).cast(
        "long"
    )
    bucket = pmod(xxhash64("device"), lit(DEVICE_BUCKETS))
    return with_period(rows, "timestamp").withColumn(
        "cell", day * DEVICE_BUCKETS + bucket
    )


class CellRangePartitioner:
    """Assigns cells to tasks in contiguous ranges with roughly equal row counts.

    The number of tasks scales with ``cell_counts``, and each task writes to only a few partition
    directories. A hot cell, which is too large for one task, is split across several.
    """

    def __init__(self, rows: DataFrame, cell_counts: Mapping[int, int]):
        cells = sorted(cell_counts)
        counts = np.array([cell_counts[cell] for cell in cells])
        total_rows = int(counts.sum())
        min_rows = get_rows_per_task(rows)
        cores = get_write_parallelism(rows)
        task_waves = math.ceil(total_rows / (cores * min_rows * MAX_RUN_LENGTH))
        target_rows = max(math.ceil(total_rows / (cores * task_waves)), min_rows)
        first_task = (counts.cumsum() - counts) // target_rows
        splits = -(-counts // target_rows)
        self._tasks = int((first_task + splits).max())
        self.any_crowded = bool(splits.max() > 1)
        assignments = pa.table(
            {
                "cell": pa.array(cells, pa.int64()),
                "_first": first_task,
                "_splits": splits,
            }
        )
        self.rows = rows.join(
            broadcast(rows.sparkSession.createDataFrame(assignments)), "cell"
        )

    @staticmethod
    def is_crowded() -> Column:
        """Return a predicate on ``self.rows`` that is true for rows in a hot cell."""
        return col("_splits") > 1

    def gathered(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by ``task``, co-locating a cell's rows with equal ``key_columns``."""
        offset = when(
            self.is_crowded(), pmod(xxhash64(*key_columns), "_splits")
        ).otherwise(0)
        assigned_df = rows.withColumn("task", (col("_first") + offset).cast("int"))
        return assigned_df.drop("_first", "_splits").repartitionById(
            self._tasks, "task"
        )


def build_cell_pushdown_filter(cells: Collection[int]) -> Column:
    """Build a Parquet pushdown filter that matches all of ``cells``, and possibly others."""
    sorted_cells = sorted(cells)
    gaps = [
        (sorted_cells[i] - sorted_cells[i - 1], i) for i in range(1, len(sorted_cells))
    ]
    split_indices = sorted(
        i for width, i in sorted(gaps, reverse=True)[: MAX_RANGES - 1] if width > 1
    )
    bounds = zip([0, *split_indices], [*split_indices, len(sorted_cells)], strict=True)
    return expr(
        _build_binary_search_predicate(
            [(sorted_cells[start], sorted_cells[end - 1]) for start, end in bounds]
        )
    )


def _build_binary_search_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches sorted ranges to limit comparisons per row."""

    def exclude_gaps(subranges: Sequence[tuple[int, int]]) -> str:
        if len(subranges) == 1:
            return "true"
        left = subranges[: len(subranges) // 2]
        right = subranges[len(subranges) // 2 :]
        below_gap = f"cell <= {left[-1][1]}"
        above_gap = f"cell >= {right[0][0]}"
        return f"({below_gap} AND {exclude_gaps(left)} OR {above_gap} AND {exclude_gaps(right)})"

    return f"cell BETWEEN {ranges[0][0]} AND {ranges[-1][1]} AND {exclude_gaps(ranges)}"
