"""Spark settings. The library works in any session; it neither creates nor stops one by itself."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airstrata.sizing import (
    MAX_PARTITION_BYTES_KEY,
    SHORT_TASK_BYTES,
    SMALLEST_TASK_BYTES,
    get_task_size_settings,
)

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Unlike Spark's default, this Parquet type has statistics that let readers skip row groups.
MICROS_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SMALL_SCAN_SETTINGS = {MAX_PARTITION_BYTES_KEY: str(SHORT_TASK_BYTES)}

# With the default open cost of 4 MB, a small scan partition would fit only four small files.
FILE_PACKING_SETTINGS = {"spark.sql.files.openCostInBytes": str(SMALLEST_TASK_BYTES)}

# Maximum open output files per task. If unset, a task first sorts its rows by partition columns.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Keep streaming state on the executors' disks rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This metric adds a lookup to every write, accounting for over a third of deduplication time.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving the master to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            # Use a shuffled hash join for small catalog partitions to avoid sorting the readings.
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
            # Capturing the Python call site of every column slows down plan construction.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing for new readers to one task per core, not per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {LISTING_PARALLELISM_KEY: parallelism})


def apply_write_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily apply the settings for writing ``df``."""
    return default_settings(
        df.sparkSession, MICROS_TIMESTAMP_SETTINGS | get_task_size_settings(df)
    )
