"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airstrata.session import (
    FILE_PACKING_SETTINGS,
    MICROS_TIMESTAMP_SETTINGS,
    SMALL_SCAN_SETTINGS,
    ROCKSDB_STATE_SETTINGS,
    default_settings,
    limit_listing_parallelism,
)
from airstrata.storage.filesystem import HadoopFileSystem
from airstrata.storage.layers import TableLayout

QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A restartable streaming job that stores its output and checkpoint under ``root``."""

    def __init__(self, root: str):
        self.checkpoint = f"{root}/checkpoint"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``stream_df``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all completed micro-batches."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        Runs a micro-batch every ``trigger_interval``, such as '10 minutes'. Without an interval,
        the query processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream_df).option("checkpointLocation", self.checkpoint)
        spark = stream_df.sparkSession
        with default_settings(
            spark, ROCKSDB_STATE_SETTINGS | MICROS_TIMESTAMP_SETTINGS
        ), limit_listing_parallelism(spark):
            return writer.trigger(**trigger).start()

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Call :meth:`start` on a Parquet file stream and block until the query terminates.

        Each micro-batch is scanned several times, and long tasks would leave most cores waiting on
        a straggler in every scan. The source sizes its tasks using the caller's session rather
        than the query's clone, so the settings must stay in effect until the query ends.
        """
        with default_settings(
            stream_df.sparkSession, SMALL_SCAN_SETTINGS | FILE_PACKING_SETTINGS
        ):
            self.start(stream_df, trigger_interval).awaitTermination()


class FileSinkJob(StreamJob):
    """An append-only job that writes to one Parquet folder using Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        super().__init__(root)
        self.spark = spark
        self.path = f"{root}/rows"
        self.layout = layout

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to append."""
        return stream_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.transform(stream_df).select(*self.layout.schema.names)
        writer = output_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.layout.partition_by)

    def read(self) -> DataFrame:
        output_exists = HadoopFileSystem(self.spark, self.path).exists(self.path)
        return self.layout.read(
            self.spark, self.path, [self.path] if output_exists else []
        )


class TableJob(StreamJob):
    """A job that applies each micro-batch to one or more versioned tables.

    On restart, Spark replays the unfinished batch with the same rows and ID. Tables that already
    committed it skip it and the others apply it, so no row is lost or counted twice.
    """

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: str) -> None:
        """Update the tables with one micro-batch of input rows."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply_numbered)

    def _apply_numbered(self, rows: DataFrame, epoch_id: int) -> None:
        # The query ID is stored in the checkpoint. If the checkpoint is lost, epoch IDs restart under
        # a new query ID, so no table mistakes a new batch for one it has already committed.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        self.apply(rows, f"{query_id}#{epoch_id}")
