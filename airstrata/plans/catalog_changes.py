"""Track device catalog changes across successive full exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    row_number,
    struct,
    try_element_at,
)
from pyspark.sql.types import DateType

from airstrata.operators.catalog import drop_null_codes
from airstrata.plans.batches import collect_distinct_dates
from airstrata.schemas import DEVICE_SCHEMA, build_schema
from airstrata.storage.layers import TableLayout
from airstrata.storage.versioned import VersionedTable

# If an export contains duplicate codes, keep the row that sorts highest by these columns.
TIEBREAK_COLUMNS = ("area", "type", "customer")

KNOWN_DEVICES_LAYOUT = TableLayout(
    build_schema(DEVICE_SCHEMA, first_exported=DateType(), last_exported=DateType())
)


class KnownDevices:
    """A table with the latest record for every device code seen in any export."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, KNOWN_DEVICES_LAYOUT)

    def apply(self, exports: DataFrame, batch_id: str) -> None:
        """Upsert one or more exports. The operation is idempotent and order-independent."""
        export_date = col("exported")
        entries = exports.withColumns(
            {"first_exported": export_date, "last_exported": export_date}
        )
        self.table.upsert(entries, _get_latest_entries, batch_id)

    def read(self) -> DataFrame:
        """Return all known devices, flagging those in the latest export as ``active``."""
        devices = self.table.read()
        # Null codes are stored as a single row, since they may belong to the latest export.
        latest_date = devices.agg(F.max("last_exported")).scalar()
        return drop_null_codes(devices).withColumn(
            "active", col("last_exported") == latest_date
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("code")
        .agg(
            F.min("first_exported").alias("first_exported"),
            F.max(struct("last_exported", *TIEBREAK_COLUMNS)).alias("latest"),
        )
        .select("code", "first_exported", "latest.*")
    )


def build_catalog_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per code and run of consecutive unchanged exports.

    ``valid_from`` is the run's first export; ``valid_to`` (exclusive) is the first export after it.
    """
    export_dates = lit(collect_distinct_dates(exports, "exported")).cast("array<date>")
    entries = (
        drop_null_codes(exports)
        .groupBy("code", "exported")
        .agg(F.max(struct(*TIEBREAK_COLUMNS)).alias("entry"))
        .select("code", "exported", "entry.*")
        .withColumn(
            "position", array_position(export_dates, col("exported")).cast("int")
        )
    )
    # Gaps and islands: the export position minus the row number is constant within a run.
    window = Window.partitionBy("code", *TIEBREAK_COLUMNS).orderBy("position")
    return (
        entries.withColumn("run", col("position") - row_number().over(window))
        .groupBy("code", *TIEBREAK_COLUMNS, "run")
        .agg(
            F.min("exported").alias("valid_from"),
            try_element_at(export_dates, F.max("position") + 1).alias("valid_to"),
        )
        .select("code", "valid_from", "valid_to", "type", "area", "customer")
    )
