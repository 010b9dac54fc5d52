"""Incremental ingestion into the bronze sensor table, reading each landing file once."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StringType, TimestampType

from airstrata.schemas import DELIVERY_SCHEMA, build_schema
from airstrata.sources.landing import (
    FILES_PER_BATCH,
    list_sensor_files,
    read_named_sensor_files,
    with_source_metadata,
)
from airstrata.storage.filesystem import HadoopFileSystem
from airstrata.storage.layers import TableLayout
from airstrata.storage.ledger import IngestionLedger
from airstrata.storage.versioned import VersionedTable
from airstrata.storage.workspace import materialize

# A file with a known path but a different size or modification time is treated as new. Loading a
# reading twice is harmless because silver deduplicates, whereas skipping one loses data.
FILE_SCHEMA = build_schema(path=StringType(), size=LongType(), modified=TimestampType())
INCREMENTAL_BRONZE_LAYOUT = TableLayout(
    build_schema(DELIVERY_SCHEMA, path=StringType())
)

PARALLEL_MOVES = 16


class IncrementalBronze:
    """A bronze table of raw sensor rows with their delivery date and source file."""

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.table = VersionedTable(spark, f"{root}/rows", INCREMENTAL_BRONZE_LAYOUT)
        self.ledger = IngestionLedger(self.table, f"{root}/files", FILE_SCHEMA)

    def append_rows(self, readings: DataFrame, batch_id: str) -> None:
        """Append readings that have no source file, such as rows from an older table."""
        self.table.append(
            readings.withColumn("path", lit(None).cast("string")), batch_id
        )

    def load_new_files(self, landing_dir: str) -> int:
        """Append the rows of sensor files not yet loaded and return the number of files."""
        loaded_count = 0
        for files in self._steps(landing_dir, self.ledger.pending):
            paths = [file.path for file in files.select("path").collect()]
            if paths:
                readings = read_named_sensor_files(self.spark, landing_dir, paths)
                self.ledger.load(with_source_metadata(readings), files)
            loaded_count += len(paths)
        return loaded_count

    def archive_loaded_files(self, landing_dir: str, archive_dir: str) -> int:
        """Move loaded files to ``archive_dir`` and return the number of files moved.

        Only files recorded in the ledger are moved, so a failure between loading and archiving
        neither loses nor reloads a file. Both directories must be on the same file system.
        """
        fs = HadoopFileSystem(self.spark, landing_dir)

        def archive_file(file: Row) -> None:
            fs.move(
                f"{landing_dir}/{file.path}", f"{archive_dir}/{file.batch}/{file.path}"
            )

        def select_loaded_files(landing_files: DataFrame) -> DataFrame:
            return landing_files.join(self.ledger.loaded(), FILE_SCHEMA.names)

        moved_count = 0
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            for files in self._steps(landing_dir, select_loaded_files):
                moved_count += len(
                    list(
                        pool.map(archive_file, files.select("path", "batch").collect())
                    )
                )
        return moved_count

    def ingest(self, landing_dir: str, archive_dir: str) -> int:
        """Load new files, archive all loaded files, and return the number newly loaded."""
        loaded_count = self.load_new_files(landing_dir)
        self.archive_loaded_files(landing_dir, archive_dir)
        return loaded_count

    def rows_per_file(self) -> DataFrame:
        """Return the row count (``bronze_rows``) for each loaded ``path``."""
        file_readings = self.table.read().where(col("path").isNotNull())
        return file_readings.groupBy("path").agg(count("*").alias("bronze_rows"))

    def _steps(
        self, landing_dir: str, select_files: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Materialize the selected file list and split it into batches that fit in driver memory."""
        try:
            landing_files = list_sensor_files(self.spark, landing_dir)
        except FileNotFoundError:
            return []
        files = materialize(select_files(landing_files), "landed-files")
        num_batches = math.ceil(files.count() / self.files_per_batch)
        batch_index = pmod(xxhash64("path"), lit(num_batches))
        return [files.where(batch_index == i) for i in range(num_batches)]
