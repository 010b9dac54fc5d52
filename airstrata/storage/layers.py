"""Plain Parquet tables that support full and per-partition overwrites."""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from enum import Enum, auto
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from airstrata.errors import IncompleteLayerError, reported
from airstrata.session import (
    MAX_FILE_WRITERS_KEY,
    SMALL_SCAN_SETTINGS,
    default_settings,
    limit_listing_parallelism,
    apply_write_settings,
)
from airstrata.storage.filesystem import HadoopFileSystem, escape_glob

# Use small pages in sorted files, since a page is the smallest unit that a reader can skip.
SORTED_PAGE_ROWS = 512

# Maximum open files per task, with and without a shuffle by partition columns.
OPEN_GATHERED, OPEN_UNGATHERED = 8, 32

# Each open file buffers a row group in memory, and a scan cannot split a row group across tasks.
UNSHUFFLED_ROW_GROUP_BYTES = 16 * 2**20

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DistributionMode(Enum):
    """How rows are shuffled before a write, so that not every task writes to every partition."""

    # Rebalance: small partitions share a task, and large ones are split across tasks as needed.
    BY_SIZE = auto()
    # One task per partition, for partitions whose size does not grow with the number of readings.
    BY_FOLDER = auto()
    # No shuffle, for tables with so few partitions that every task can write to all of them.
    NOT_AT_ALL = auto()


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns, distribution mode and per-file SQL sort expressions."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    gather: DistributionMode = DistributionMode.BY_SIZE
    sort_by: tuple[str, ...] = ()

    def write(
        self, rows: DataFrame, path: str, *, keep_other_partitions: bool = False
    ) -> None:
        """Write ``rows`` to ``path``, overwriting the existing data."""
        distributed_df = self._gathered(rows.select(*self.schema.names))
        writer = distributed_df.write
        if self.sort_by:
            writer = distributed_df.sortWithinPartitions(
                *map(expr, self._order())
            ).write
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        if self.gather is DistributionMode.NOT_AT_ALL:
            writer.option("parquet.block.size", UNSHUFFLED_ROW_GROUP_BYTES)
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        settings = default_settings(rows.sparkSession, self._settings())
        with reported(f"write {path}"), apply_write_settings(rows), settings:
            writer.parquet(path, mode="overwrite", partitionBy=list(self.partition_by))

    def read(
        self, spark: SparkSession, base_path: str, directories: list[str]
    ) -> DataFrame:
        """Read directories at or under ``base_path``. The schema keeps an area like '01' a string."""
        if not directories:
            return self.empty(spark)
        reader = spark.read.schema(self.schema).option("basePath", base_path)
        with reported(f"read {base_path}"), limit_listing_parallelism(spark):
            return reader.parquet(*map(escape_glob, directories)).select(
                *self.schema.names
            )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer prunes from query plans."""
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return spark.range(1).select(*null_columns).where(lit(False))

    def partitions_of(self, rows: DataFrame) -> list[tuple[str | None, ...]]:
        """Return the distinct partition values of ``rows`` as strings."""
        columns = [col(name).cast("string") for name in self.partition_by]
        return rows.select(*columns).distinct().collect()

    def holding(
        self, directories: Iterable[str], partitions: Collection[tuple]
    ) -> list[str]:
        """Return the ``directories`` whose partition values match one of ``partitions``."""
        target_partitions = {
            tuple(value or NULL_PARTITION for value in values) for values in partitions
        }

        def parse_partition_values(directory: str) -> tuple[str, ...]:
            segments = directory.split("/")[-len(self.partition_by) :]
            return tuple(unquote(segment.partition("=")[2]) for segment in segments)

        return [
            directory
            for directory in directories
            if parse_partition_values(directory) in target_partitions
        ]

    def _order(self) -> tuple[str, ...]:
        # Spark sorts fastest on a high-cardinality leading column, which a partition column is not.
        if self.gather is DistributionMode.NOT_AT_ALL:
            return self.sort_by
        return (*self.partition_by, *self.sort_by)

    def _settings(self) -> dict[str, str]:
        if self.gather is DistributionMode.NOT_AT_ALL:
            return {MAX_FILE_WRITERS_KEY: str(OPEN_UNGATHERED)}
        if self.partition_by and self.gather is DistributionMode.BY_SIZE:
            # The shuffle determines output file size, so small scan partitions do not reduce it.
            return SMALL_SCAN_SETTINGS | (
                {} if self.sort_by else {MAX_FILE_WRITERS_KEY: str(OPEN_GATHERED)}
            )
        return {}

    def _gathered(self, rows: DataFrame) -> DataFrame:
        if not self.partition_by or self.gather is DistributionMode.NOT_AT_ALL:
            return rows
        if self.gather is DistributionMode.BY_FOLDER:
            # Without the hash, Spark would reuse the shuffle of an aggregation on the same columns
            # and coalesce its small output into one task that writes all partitions sequentially.
            num_tasks = rows.sparkSession.sparkContext.defaultParallelism
            return rows.repartition(num_tasks, xxhash64(*self.partition_by))
        return rows.hint("rebalance", *self.partition_by)


class Layer:
    """A Parquet table that is valid only once its completion marker has been written.

    The marker records a build ID and the build's inputs, so that a restarted job can distinguish
    a reusable layer from a partially written or stale one.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._files = HadoopFileSystem(spark, path)
        self._marker = f"{path}/_FINISHED"

    def write(self, rows: DataFrame, built_from: str = "") -> "Layer":
        """Overwrite the layer and its completion marker, and return the layer.

        Raises ``FileExistsError`` if the directory is not empty and contains no table files, so
        that a mistyped path cannot overwrite unrelated data.
        """
        if self._files.any_match(self.path, "[^._]*") and not self._has_table_files():
            raise FileExistsError(f"{self.path} is not empty and does not hold a layer")
        self.layout.write(rows, self.path)
        marker = {"build": uuid4().hex, "built_from": built_from}
        self._files.create_text(self._marker, json.dumps(marker))
        return self

    def ensure(self, rows: Callable[[], DataFrame], built_from: str) -> str:
        """Build the layer unless a completed build has the same inputs; return the build ID."""
        if self.built_from() != built_from:
            self.write(rows(), built_from)
        return self._last_build()["build"]

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other files untouched."""
        self._require_finished()
        self.layout.write(rows, self.path, keep_other_partitions=True)

    def empty_partitions(self, partitions_df: DataFrame) -> None:
        """Overwrite each existing partition listed in ``partitions_df`` with a zero-row file."""
        self._require_finished()
        partition_columns = self.layout.partition_by
        directories = self._files.find(
            self.path, "/".join(f"{name}=*" for name in partition_columns)
        )
        empty_df = self.layout.empty(self.spark).drop(*partition_columns)
        for directory in self.layout.holding(
            directories, self.layout.partitions_of(partitions_df)
        ):
            TableLayout(empty_df.schema).write(empty_df, f"{self.path}/{directory}")

    def read(self) -> DataFrame:
        """Read the layer. Filters on partition columns benefit from partition pruning."""
        self._require_finished()
        return self.layout.read(self.spark, self.path, [self.path])

    def is_finished(self) -> bool:
        """Return whether the last write created its completion marker."""
        return self._files.exists(self._marker)

    def built_from(self) -> str | None:
        """Return the inputs recorded in the marker, or ``None`` if the layer is incomplete."""
        return self._last_build().get("built_from")

    def _has_table_files(self) -> bool:
        partition_columns = self.layout.partition_by
        data_glob = (
            f"{partition_columns[0]}=*" if partition_columns else "part-*.parquet"
        )
        return self.is_finished() or self._files.any_match(self.path, data_glob)

    def _last_build(self) -> dict[str, str]:
        return (
            json.loads(self._files.read_text(self._marker))
            if self.is_finished()
            else {}
        )

    def _require_finished(self) -> None:
        if not self.is_finished():
            raise IncompleteLayerError(f"No finished layer at {self.path}")


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as an unpartitioned layer and read them back."""
    return Layer(rows.sparkSession, path, TableLayout(rows.schema)).write(rows).read()
