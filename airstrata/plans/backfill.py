"""Backfill readings for devices that were added to the catalog after silver was built."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from airstrata.operators.catalog import drop_null_codes
from airstrata.operators.joins import prefilter_by_bitmap
from airstrata.operators.medallion import bronze_to_silver
from airstrata.plans.layouts import SILVER_LAYOUT
from airstrata.schemas import build_schema
from airstrata.storage.ledger import IngestionLedger
from airstrata.storage.versioned import VersionedTable
from airstrata.storage.workspace import materialize


class BackfilledSilver:
    """A silver table over a fixed set of readings, backfilled as devices are added to the catalog.

    Silver rows have no device code, so a ledger tracks which codes have been loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root}/rows", SILVER_LAYOUT)
        self.ledger = IngestionLedger(
            self.table, f"{root}/codes", build_schema(code=StringType())
        )

    def extend_to(self, readings: DataFrame, devices: DataFrame) -> DataFrame:
        """Append and return silver rows for the codes in ``devices`` that are not yet loaded.

        The first call builds silver. Loaded codes are skipped, even if their area has changed.
        """
        new_devices = materialize(
            self.ledger.pending(drop_null_codes(devices).select("code", "area")),
            "new-devices",
        )
        codes = new_devices.select("code").distinct()
        candidate_readings = prefilter_by_bitmap(
            readings, new_devices.withColumnRenamed("code", "device"), "device"
        )
        batch_id = self.ledger.load(
            bronze_to_silver(candidate_readings, new_devices), codes
        )
        return self.table.read_batch(batch_id)
