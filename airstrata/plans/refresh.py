"""Refresh only the silver and gold partitions affected by a delivery or a catalog change."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StringType

from airstrata.config import JobPaths
from airstrata.operators.catalog import compare_catalog_counts
from airstrata.operators.joins import null_safe_join
from airstrata.operators.medallion import (
    AREA_MONTH_COLUMNS,
    get_distinct_area_months,
    silver_to_gold,
    to_silver,
)
from airstrata.plans.full_load import Lakehouse
from airstrata.plans.layouts import validate_areas
from airstrata.plans.seen import CleanReadings
from airstrata.schemas import build_schema
from airstrata.storage.filesystem import HadoopFileSystem
from airstrata.storage.layers import TableLayout
from airstrata.storage.versioned import MergeOnReadTable, VersionedTable
from airstrata.storage.workspace import materialize

# The bronze devices table has this marker only while silver and gold are known to be in sync with it.
ADOPTION_BATCH = "adopted by the refresh"

# Index of the months in which each device has readings, so a catalog change avoids a full scan.
DEVICE_MONTHS_LAYOUT = TableLayout(build_schema(code=StringType(), month=IntegerType()))


class PartitionRefresh:
    """Refreshes the standard silver and gold layers. Requires every delivery, starting with history.

    Partitions are rebuilt from the clean readings, never from their own contents. Each step is
    therefore idempotent, and rerunning it repairs an interrupted refresh. Each step returns the
    ``area`` and ``month`` of the partitions it replaced.
    """

    def __init__(self, spark: SparkSession, paths: JobPaths):
        self.layers = Lakehouse(spark, paths)
        self.clean = CleanReadings(spark, f"{paths.silver}/clean")
        self._senders = MergeOnReadTable(
            spark,
            f"{paths.silver}/senders",
            DEVICE_MONTHS_LAYOUT,
            lambda df: df.distinct(),
        )
        self._receipts = f"{paths.silver}/clean/refreshed"
        self._files = HadoopFileSystem(spark, self._receipts)

    def catch_up(self, bronze: VersionedTable, devices: DataFrame) -> int:
        """Apply the catalog and all pending ``bronze`` batches, and return the batch count.

        Afterwards, the layers match a full load of the same inputs.
        """
        completed = set(self._files.find(self._receipts, "*"))
        pending = [
            batch_id for batch_id in bronze.batches() if batch_id not in completed
        ]
        # Merge readings first, because applying a catalog may rebuild the layers from all of them.
        new_readings = [
            self._merge(bronze.read_batch(batch_id), batch_id) for batch_id in pending
        ]
        self.adopt_catalog(devices)
        if new_readings:
            self._take_in(
                reduce(DataFrame.unionByName, new_readings),
                self.layers.bronze_devices.read(),
            )
        for batch_id in pending:
            self._files.create_text(f"{self._receipts}/{batch_id}", "")
        return len(pending)

    def apply(
        self, delivery: DataFrame, devices: DataFrame, batch_id: str
    ) -> DataFrame:
        """Rebuild partitions with new readings. ``devices`` must be the layers' current catalog."""
        return self._take_in(self._merge(delivery, batch_id), devices)

    def adopt_catalog(self, devices: DataFrame) -> DataFrame:
        """Switch to the ``devices`` catalog and rebuild the partitions that gain or lose devices."""
        catalog_table = self.layers.bronze_devices
        device_months = self._senders.read()
        validate_areas(device_months, devices)
        if not self.layers.gold.is_finished():
            catalog_table.write(devices, ADOPTION_BATCH)
            return self.layers.gold.layout.empty(devices.sparkSession).select(
                *AREA_MONTH_COLUMNS
            )
        if catalog_table.built_from() == ADOPTION_BATCH:
            changes = compare_catalog_counts(catalog_table.read(), devices).where(
                col("old") != col("new")
            )
            partitions = get_distinct_area_months(
                device_months, materialize(changes, "catalog-changes")
            )
            replaced = self._rebuild(partitions, catalog_table.write(devices).read())
            self.layers.empty_groups(
                replaced.subtract(
                    get_distinct_area_months(device_months, catalog_table.read())
                )
            )
        else:
            replaced = self._build_in_full(catalog_table.write(devices).read())
        catalog_table.write(devices, ADOPTION_BATCH)
        return replaced

    def gold_marking(self, partitions: DataFrame) -> DataFrame:
        """Return all gold rows, with ``refreshed`` set to true for those in ``partitions``."""
        flags = partitions.withColumn("refreshed", lit(True))
        flagged_gold = null_safe_join(
            self.layers.gold.read(), flags, AREA_MONTH_COLUMNS, "left"
        )
        return flagged_gold.fillna({"refreshed": False})

    def _merge(self, delivery: DataFrame, batch_id: str) -> DataFrame:
        new_readings = self.clean.merge(delivery, batch_id)
        self._senders.merge(
            new_readings.select(*DEVICE_MONTHS_LAYOUT.schema.names), batch_id
        )
        return new_readings

    def _take_in(self, new_readings: DataFrame, devices: DataFrame) -> DataFrame:
        validate_areas(new_readings, devices)
        if not self.layers.gold.is_finished():
            return self._build_in_full(devices)
        return self._rebuild(get_distinct_area_months(new_readings, devices), devices)

    def _rebuild(self, partitions: DataFrame, devices: DataFrame) -> DataFrame:
        partitions = materialize(partitions, "touched")
        self.layers.replace_groups(
            partitions,
            lambda months: to_silver(self.clean.read_months(months), devices),
        )
        return partitions

    def _build_in_full(self, devices: DataFrame) -> DataFrame:
        silver = self.layers.silver.write(to_silver(self.clean.read(), devices))
        return (
            self.layers.gold.write(silver_to_gold(silver.read()))
            .read()
            .select(*AREA_MONTH_COLUMNS)
        )
