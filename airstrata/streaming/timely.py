"""Deduplication within an allowed lateness of a few days, with a quarantine for late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when
from pyspark.sql.types import StringType

from airstrata.functions.clock import utc_date
from airstrata.plans.seen import DeduplicatedTable
from airstrata.schemas import (
    DELIVERY_SCHEMA,
    READING_FIELDS,
    READING_SCHEMA,
    build_schema,
)
from airstrata.storage.layers import DistributionMode, TableLayout
from airstrata.storage.versioned import VersionedTable
from airstrata.streaming.job import TableJob

QUARANTINE_LAYOUT = TableLayout(
    build_schema(DELIVERY_SCHEMA, status=StringType()),
    ("status",),
    DistributionMode.NOT_AT_ALL,
)


class TimelyReadingsStream(TableJob):
    """Deduplicates timely readings and quarantines ``late``, ``future`` and ``undated`` rows.

    A row is timely if it was received 0 to ``allowed_days`` days after its UTC event date. The job
    keeps no state other than its output. Each batch is deduplicated only against the stored days
    that could contain duplicates of its timely rows, so older readings are never scanned again.

    No watermark is used, so rows may arrive in any order and in batches of any size, as happens
    with a backlog whose file timestamps are out of order.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_days: int = 7):
        super().__init__(root)
        self.allowed_days = allowed_days
        self.timely = DeduplicatedTable(spark, f"{root}/rows", READING_SCHEMA)
        self.set_aside = VersionedTable(spark, f"{root}/set_aside", QUARANTINE_LAYOUT)

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        classified_df = rows.withColumn("status", self._status())
        is_timely = col("status") == "timely"
        self.set_aside.append(classified_df.where(~is_timely), batch_id)
        self.timely.insert_unseen(classified_df.where(is_timely), batch_id)

    def read(self) -> DataFrame:
        """Return the timely readings."""
        return self.timely.table.read().select(*READING_FIELDS)

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined rows as delivered, each with its ``status``."""
        return self.set_aside.read()

    def _status(self) -> Column:
        delay_days = datediff("received", utc_date("timestamp"))
        return (
            when(delay_days.isNull(), "undated")
            .when(delay_days < 0, "future")
            .when(delay_days > self.allowed_days, "late")
            .otherwise("timely")
        )
