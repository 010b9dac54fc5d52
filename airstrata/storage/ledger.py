"""Tracking of a table's ingested sources when they cannot be derived from its rows."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from airstrata.schemas import build_schema
from airstrata.storage.layers import TableLayout
from airstrata.storage.versioned import VersionedTable


class IngestionLedger:
    """A record of the sources, such as files or device codes, ingested into ``table``.

    An entry is written before its rows but takes effect only once the table commits the same
    batch. Rows and entries therefore become visible atomically, even if a job is interrupted.
    """

    def __init__(
        self, table: VersionedTable, ledger_path: str, source_schema: StructType
    ):
        self._table = table
        self._identity = source_schema.names
        layout = TableLayout(build_schema(source_schema, batch=StringType()))
        self._entries = VersionedTable(table.spark, ledger_path, layout)

    def loaded(self) -> DataFrame:
        """Return the loaded sources, each with the ``batch`` that loaded it."""
        uncommitted_batches = set(self._entries.version().batches) - set(
            self._table.version().batches
        )
        return self._entries.read().where(
            ~col("batch").isin(sorted(uncommitted_batches))
        )

    def pending(self, sources: DataFrame) -> DataFrame:
        """Return the ``sources`` that have not been loaded yet."""
        return sources.join(self.loaded(), self._identity, "left_anti")

    def load(self, df: DataFrame, sources: DataFrame) -> str:
        """Record ``sources`` in the ledger, append ``df`` to the table and return the batch ID."""
        batch_id = f"load-{uuid4().hex}"
        self._entries.append(sources.withColumn("batch", lit(batch_id)), batch_id)
        self._table.append(df, batch_id)
        return batch_id
