"""Streaming jobs for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.config import JobPaths
from airstrata.operators.cleaning import with_code, with_month
from airstrata.operators.medallion import (
    AREA_MONTH_COLUMNS,
    aggregate_area_month_totals,
    aggregate_silver_totals,
    to_silver,
)
from airstrata.operators.totals import (
    TOTALS_SCHEMA,
    formatted_mean_columns,
    merge_totals_aggs,
)
from airstrata.plans.layouts import BRONZE_SENSORS_LAYOUT, REPORT_SCHEMA, SILVER_LAYOUT
from airstrata.plans.seen import DeduplicatedTable
from airstrata.schemas import DELIVERY_SCHEMA, READING_SCHEMA, build_schema
from airstrata.sources.landing import stream_deliveries, with_source_metadata
from airstrata.storage.layers import TableLayout
from airstrata.storage.versioned import VersionedTable
from airstrata.streaming.job import FileSinkJob, TableJob

# The gold report columns, followed by the running totals used for incremental updates.
STREAMING_GOLD_LAYOUT = TableLayout(build_schema(REPORT_SCHEMA, TOTALS_SCHEMA))


class BronzeStream(FileSinkJob):
    """Appends raw rows to Parquet as they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, BRONZE_SENSORS_LAYOUT)


class FeedStream(FileSinkJob):
    """Stages rows from landing files, with their ``received`` date, for downstream streams.

    This parses the JSON only once, regardless of how many jobs scan a batch or how often.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TableLayout(DELIVERY_SCHEMA))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_source_metadata(stream_df)

    def follow(self) -> DataFrame:
        """Return the staged rows as a streaming DataFrame."""
        return stream_deliveries(self.spark, self.path)


class SilverStream(TableJob):
    """Appends readings to silver, dropping duplicates no matter how late they arrive."""

    def __init__(self, spark: SparkSession, root: str, devices: DataFrame):
        super().__init__(root)
        self.devices = devices
        self.seen = DeduplicatedTable(spark, f"{root}/seen", READING_SCHEMA)
        self.table = VersionedTable(spark, f"{root}/rows", SILVER_LAYOUT)

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        self.table.append(
            to_silver(
                _insert_and_clean_new_readings(self.seen, rows, batch_id), self.devices
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class GoldStream(TableJob):
    """Incrementally updates the means per area and month from deduplicated readings."""

    def __init__(self, spark: SparkSession, root: str, devices: DataFrame):
        super().__init__(root)
        self.devices = devices
        self.seen = DeduplicatedTable(spark, f"{root}/seen", READING_SCHEMA)
        self.table = VersionedTable(spark, f"{root}/rows", STREAMING_GOLD_LAYOUT)

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        batch_totals_df = aggregate_area_month_totals(
            _insert_and_clean_new_readings(self.seen, rows, batch_id), self.devices
        )
        self.table.upsert(batch_totals_df, _merge_gold_totals, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*REPORT_SCHEMA.names)


class MedallionStream(TableJob):
    """Processes each micro-batch of raw rows end to end, through bronze, silver and gold."""

    def __init__(self, spark: SparkSession, paths: JobPaths, devices: DataFrame):
        super().__init__(f"{paths.bronze}/live")
        self.bronze = VersionedTable(
            spark, f"{paths.bronze}/live/rows", BRONZE_SENSORS_LAYOUT
        )
        self.silver = SilverStream(spark, f"{paths.silver}/live", devices)
        self.gold = VersionedTable(
            spark, f"{paths.gold}/live/rows", STREAMING_GOLD_LAYOUT
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        self.bronze.append(rows, batch_id)
        self.silver.apply(self.bronze.read_batch(batch_id), batch_id)
        self.gold.upsert(
            aggregate_silver_totals(self.silver.table.read_batch(batch_id)),
            _merge_gold_totals,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.gold.read().select(*REPORT_SCHEMA.names)


def _insert_and_clean_new_readings(
    dedup_table: DeduplicatedTable, df: DataFrame, batch_id: str
) -> DataFrame:
    return with_code(with_month(dedup_table.insert_unseen(df, batch_id)))


def _merge_gold_totals(totals_df: DataFrame) -> DataFrame:
    return (
        totals_df.groupBy(*AREA_MONTH_COLUMNS)
        .agg(*merge_totals_aggs())
        .select("*", *formatted_mean_columns())
    )
