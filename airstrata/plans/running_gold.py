"""Incrementally upserted numeric gold table and its change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, max_by
from pyspark.sql.types import DateType, LongType

from airstrata.operators.medallion import (
    AREA_MONTH_COLUMNS,
    aggregate_area_month_totals,
)
from airstrata.operators.totals import TOTALS_COLUMNS, TOTALS_SCHEMA, mean_columns
from airstrata.plans.layouts import GROUP_SCHEMA
from airstrata.plans.seen import CleanReadings
from airstrata.schemas import build_schema
from airstrata.storage.layers import TableLayout
from airstrata.storage.versioned import VersionedTable

RUNNING_TOTALS_LAYOUT = TableLayout(build_schema(GROUP_SCHEMA, TOTALS_SCHEMA))
CHANGE_LOG_LAYOUT = TableLayout(
    build_schema(
        RUNNING_TOTALS_LAYOUT.schema, received=DateType(), new_readings=LongType()
    )
)


class IncrementalGold:
    """Running totals per area and month, updated per delivery without reaggregating history."""

    def __init__(self, spark: SparkSession, root: str):
        self.clean = CleanReadings(spark, f"{root}/clean")
        self.standings = VersionedTable(spark, f"{root}/gold", RUNNING_TOTALS_LAYOUT)
        self.log = VersionedTable(spark, f"{root}/changes", CHANGE_LOG_LAYOUT)

    def apply(self, delivery: DataFrame, devices: DataFrame, batch_id: str) -> None:
        """Idempotently apply a batch of complete days that follow those already applied."""
        new_readings = self.clean.merge(delivery, batch_id).withColumnRenamed(
            "first_received", "received"
        )
        # Write the change log first, because it depends on the totals from before this batch.
        self.log.append(
            self._day_by_day(
                aggregate_area_month_totals(new_readings, devices, "received")
            ),
            batch_id,
        )
        self.standings.upsert(
            self.log.read_batch(batch_id), _get_latest_totals, batch_id
        )

    def read(self) -> DataFrame:
        """Return the current reading count and means per area and month."""
        return self.standings.read().select(
            *AREA_MONTH_COLUMNS, "readings", *mean_columns()
        )

    def read_changes(self) -> DataFrame:
        """Return each group's cumulative count and means for each day it received new readings."""
        return self.log.read().select(
            "received", *AREA_MONTH_COLUMNS, "new_readings", "readings", *mean_columns()
        )

    def _day_by_day(self, daily_totals: DataFrame) -> DataFrame:
        cumulative_window = (
            Window.partitionBy(*AREA_MONTH_COLUMNS)
            .orderBy(asc_nulls_first("received"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            daily_totals.withColumn("new_readings", col("readings"))
            .unionByName(self.standings.read(), allowMissingColumns=True)
            .withColumns(
                {name: F.sum(name).over(cumulative_window) for name in TOTALS_COLUMNS}
            )
            .where(col("received").isNotNull())
        )


def _get_latest_totals(running_totals: DataFrame) -> DataFrame:
    # A group's count increases monotonically, so the row with the most readings is the latest.
    latest_aggs = [max_by(name, "readings").alias(name) for name in TOTALS_COLUMNS]
    return running_totals.groupBy(*AREA_MONTH_COLUMNS).agg(*latest_aggs)
