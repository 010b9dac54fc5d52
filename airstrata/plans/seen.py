"""Cross-batch deduplication, with no limit on how late a duplicate can arrive."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month
from pyspark.sql.types import DataType, DateType, StructType

from airstrata.functions.clock import is_in_months, utc_date
from airstrata.operators.cleaning import with_code, with_month
from airstrata.operators.joins import prefilter_by_bitmap
from airstrata.plans.cells import (
    CellRangePartitioner,
    build_cell_layout,
    build_cell_pushdown_filter,
    with_cell,
)
from airstrata.plans.layouts import with_period
from airstrata.schemas import READING_FIELDS, READING_SCHEMA, build_schema
from airstrata.storage.versioned import VersionedTable

# Filtering a row by cell costs several times more than reading it. Apply the filter only when the
# ratio of stored rows in the batch's periods to batch rows exceeds this threshold.
MIN_FILTER_RATIO = 4

# Pruning other devices' stored rows requires an extra scan of the batch. Prune only when the
# ratio of stored rows in the batch's cells to batch rows exceeds this threshold.
MIN_PRUNING_RATIO = 0.5


class DeduplicatedTable:
    """An insert-only table with one row per ``key``, which includes device and timestamp.

    Duplicates share a device and day, so a batch reads only the stored cells that it touches
    (see :mod:`airstrata.plans.cells`). Keys are stored in a table, so no executor state is needed.
    Columns named in ``earliest`` keep their minimum value from the first batch containing the key.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: StructType, **earliest: DataType
    ):
        self.key = key.names
        self.earliest = list(earliest)
        self.table = VersionedTable(
            spark, root, build_cell_layout(build_schema(key, **earliest))
        )

    def insert_unseen(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Insert and return one row for each key in ``df`` that is not already stored.

        Replaying a batch writes nothing and returns the originally inserted rows, so that a
        restarted job can complete its downstream steps.
        """
        if not self.table.holds(batch_id):
            self.table.append(
                self._unseen(df.select(*self.key, *self.earliest)), batch_id
            )
        return self.table.read_batch(batch_id).drop("period", "cell")

    def stored_near(self, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Return the stored rows in the cells of ``df``, pruning most rows from other devices.

        Pass ``stored`` to reuse an earlier lookup of those cells.
        """
        if stored is None:
            _, stored = self._look_up(df)
        return prefilter_by_bitmap(stored, df, "device", utc_date("timestamp"))

    def _look_up(self, df: DataFrame) -> tuple[dict[int, int], DataFrame]:
        """Return the row count of ``df`` per cell and a superset of those cells' stored rows."""
        by_cell = with_cell(df).groupBy("cell")
        cell_stats = by_cell.agg(
            F.count("*").alias("count"), F.min("timestamp").alias("timestamp")
        )
        # Safe to collect: the size is bounded by the date range, not the row or device count.
        collected_stats = (
            with_period(cell_stats, "timestamp")
            .select("cell", "count", col("period").cast("string"))
            .toArrow()
        )
        periods = collected_stats["period"].unique().to_pylist()
        cell_counts = _to_cell_counts(collected_stats)
        stored = self.table.read_partitions([(period,) for period in periods])
        if stored.count() > MIN_FILTER_RATIO * sum(cell_counts.values()):
            stored = stored.where(build_cell_pushdown_filter(cell_counts))
        return cell_counts, stored

    def _unseen(self, incoming: DataFrame) -> DataFrame:
        cell_counts, stored = self._look_up(incoming)
        if not cell_counts:
            return self.table.layout.empty(incoming.sparkSession)
        df = with_cell(incoming).drop("period").withColumn("is_new", lit(True))
        if self.table.version().folders:
            stored_counts = _to_cell_counts(stored.groupBy("cell").count().toArrow())
            if sum(
                stored_counts.get(cell, 0) for cell in cell_counts
            ) > MIN_PRUNING_RATIO * sum(cell_counts.values()):
                stored = self.stored_near(incoming, stored)
            cell_counts = {
                cell: count + stored_counts.get(cell, 0)
                for cell, count in cell_counts.items()
            }
            existing_keys = stored.select(*self.key, "cell", lit(False).alias("is_new"))
            df = df.unionByName(existing_keys, allowMissingColumns=True)

        # A single shuffle deduplicates within the batch and against stored keys, and also
        # partitions the rows for the write.
        partitioner = CellRangePartitioner(df, cell_counts)
        df = partitioner.rows
        is_skewed = partitioner.is_crowded()
        if partitioner.any_crowded:
            # Duplicates of a key cannot be split across partitions, so pre-aggregate skewed cells.
            df = df.where(~is_skewed).unionByName(self._combined(df.where(is_skewed)))
        new_rows = self._combined(partitioner.gathered(df, self.key)).where("is_new")
        return with_period(new_rows, "timestamp")

    def _combined(self, df: DataFrame) -> DataFrame:
        min_columns = ["is_new", *self.earliest]
        grouped = df.groupBy(*df.drop(*min_columns).columns)
        return grouped.agg(*(F.min(name).alias(name) for name in min_columns))


class CleanReadings:
    """Deduplicated readings with their first received date. Deliveries must be merged in order."""

    def __init__(self, spark: SparkSession, root: str):
        self.seen = DeduplicatedTable(
            spark, root, READING_SCHEMA, first_received=DateType()
        )

    def merge(self, delivery: DataFrame, batch_id: str) -> DataFrame:
        """Insert the delivery's new readings and return them, cleaned."""
        incoming = delivery.withColumnRenamed("received", "first_received")
        return _to_clean_readings(self.seen.insert_unseen(incoming, batch_id))

    def read(self) -> DataFrame:
        """Return all stored readings, cleaned."""
        return _to_clean_readings(self.seen.table.read())

    def read_months(self, months: Collection[int | None]) -> DataFrame:
        """Return the readings for the given months of the year, pruning all other partitions.

        ``None`` selects readings with a null timestamp.
        """
        return _to_clean_readings(
            self.seen.table.read().where(is_in_months(month("period"), months))
        )


def _to_cell_counts(counts: pa.Table) -> dict[int, int]:
    return dict(
        zip(counts["cell"].to_pylist(), counts["count"].to_pylist(), strict=True)
    )


def _to_clean_readings(stored: DataFrame) -> DataFrame:
    return with_code(
        with_month(stored).select(*READING_FIELDS, "month", "first_received")
    )
