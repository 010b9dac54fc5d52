"""Raw input readers for the catalog CSV and the date-partitioned JSON Lines landing directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from airstrata.errors import reported
from airstrata.schemas import DELIVERY_SCHEMA, DEVICE_SCHEMA, READING_FIELDS
from airstrata.session import default_settings, limit_listing_parallelism
from airstrata.sources.parsing import has_text, parse_lines
from airstrata.storage.filesystem import escape_glob

# Matches the sensor files, relative to the landing directory.
SENSOR_FILE_GLOB = "received=*/*.json"

# The landing directory is not a streaming sink. Checking a glob for metadata only logs an error.
IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

# Maximum number of files that an incremental job processes per batch.
FILES_PER_BATCH = 20_000


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog, skipping the header and mapping columns by position. Empty fields are null.

    Raises ``FileNotFoundError`` if the file does not exist.
    """
    with reported(f"read the catalog at {path}"), _raise_on_missing_path(path):
        return spark.read.csv(escape_glob(path), DEVICE_SCHEMA, header=True)


def read_sensor_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read all sensor files in a single scan. An unparsable line produces an all-null row.

    The partition date is omitted because it would prevent deduplication of readings that arrive
    on different days. Raises ``FileNotFoundError`` if no file matches.
    """
    with reported(f"read the sensor files in {landing}"):
        return _parse_readings(
            _scan_sensor_files(spark, spark.read.format("text"), landing)
        )


def stream_sensor_files(
    spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream incoming sensor files, using the same parsing as :func:`read_sensor_files`."""
    lines = _create_stream_reader(spark, files_per_batch).text(
        _build_sensor_glob(landing)
    )
    return _parse_readings(lines.where(~_is_nested()))


def stream_deliveries(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream readings with their ``received`` date from all Parquet files under ``source_dir``."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(DELIVERY_SCHEMA).parquet(source_dir)


def read_named_sensor_files(
    spark: SparkSession, landing: str, paths: Sequence[str]
) -> DataFrame:
    """Read only the sensor files at ``paths``, relative to ``landing``."""
    with reported(
        f"read {len(paths)} sensor files in {landing}"
    ), limit_listing_parallelism(spark):
        return _parse_readings(
            spark.read.text([escape_glob(f"{landing}/{path}") for path in paths])
        )


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add the source ``path`` and ``received`` date to rows read directly from sensor files."""
    partition_date = regexp_extract("path", "^received=([^/]*)", 1).try_cast("date")
    return df.withColumn("path", _relative_landing_path()).withColumn(
        "received", partition_date
    )


def read_sensor_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read the sensor files unparsed, as ``path`` and ``line``, for the line-level checks."""
    with reported(f"read the sensor files in {landing}"):
        lines = _scan_sensor_files(spark, spark.read.format("text"), landing)
    return lines.select(
        _relative_landing_path().alias("path"), col("value").alias("line")
    )


def list_sensor_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the sensor files as ``path``, ``size`` and ``modified``, without opening them.

    Raises ``FileNotFoundError`` if no file matches.
    """
    return _scan_sensor_files(spark, spark.read.format("binaryFile"), landing).select(
        _relative_landing_path().alias("path"),
        col("length").alias("size"),
        col("modificationTime").alias("modified"),
    )


def is_sensor_file(path: Column) -> Column:
    """Return whether a path relative to the landing directory matches ``SENSOR_FILE_GLOB``."""
    is_one_level_deep = path.contains("/") & (substring_index(path, "/", 2) == path)
    return path.startswith("received=") & path.endswith(".json") & is_one_level_deep


def filter_sensor_file_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines that a load ingests: non-blank lines from sensor files."""
    return lines.where(is_sensor_file(col("path")) & has_text("line"))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files modified over a week before the newest one. A gateway that
    # uploads its backlog may preserve modification times, so effectively disable the age limit.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _parse_readings(lines: DataFrame) -> DataFrame:
    return parse_lines(lines.withColumnRenamed("value", "line")).select(*READING_FIELDS)


def _build_sensor_glob(landing: str) -> str:
    return f"{escape_glob(landing)}/{SENSOR_FILE_GLOB}"


def _scan_sensor_files(
    spark: SparkSession, reader: DataFrameReader, landing: str
) -> DataFrame:
    with _raise_on_missing_path(f"{landing}/{SENSOR_FILE_GLOB}"):
        with limit_listing_parallelism(spark), default_settings(
            spark, IGNORE_SINK_METADATA_SETTINGS
        ):
            df = reader.load(_build_sensor_glob(landing))
    # Spark evaluates the path filter per row, slowing the scan by a third, so apply it only if
    # nested files exist. The check uses the cached file listing and opens no sensor files.
    return df if df.where(_is_nested()).isEmpty() else df.where(~_is_nested())


def _is_nested() -> Column:
    """Return whether a file is nested in a directory that itself matches the sensor file glob."""
    return ~substring_index("_metadata.file_path", "/", -2).startswith("received=")


def _relative_landing_path() -> Column:
    # The metadata column holds a URI, in which a plus sign is not an encoded space.
    encoded_path = substring_index("_metadata.file_path", "/", -2)
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


@contextmanager
def _raise_on_missing_path(pattern: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Nothing matches {pattern}") from error
        raise
