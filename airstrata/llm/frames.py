"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from airstrata.llm.arrays import Ragged
from airstrata.session import default_settings
from airstrata.storage.workspace import materialize

# Session config for the number of text bytes a task processes at a time.
BLOCK_BYTES_KEY = "spark.airstrata.blockBytes"
DEFAULT_BLOCK_BYTES = 4 * 2**20

MAX_DOC_ID = 2**63 - 1

# Shuffle files only waste disk space once a result is written to the shared workspace.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_block_bytes(df: DataFrame) -> int:
    """Return ``spark.airstrata.blockBytes``, which limits memory use without affecting results."""
    return int(df.sparkSession.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES)))


def checkpoint_to_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared workspace and clean up its shuffle files."""
    with default_settings(df.sparkSession, CHECKPOINT_SETTINGS):
        return materialize(df, label)


def document_key() -> Column:
    """Return a key that identifies and sorts documents by ``doc_id`` (nulls last) and text hash."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(sort_id.alias("id"), F.hash(text_bytes()).alias("version"))


def text_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (
        (col(column) if isinstance(column, str) else column)
        .cast("string")
        .cast("binary")
    )


def map_texts(
    kernel: Callable[[Ragged], pa.Array],
    return_type: str,
    block_bytes: int,
    column: str | Column = "text",
) -> Column:
    """Compute one value of SQL type ``return_type`` per text, in blocks of about ``block_bytes``.

    ``kernel`` receives whole texts as bytes, with nulls as empty. No other column leaves the JVM.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(block) for block in Ragged.of_binary(texts).pieces(block_bytes)]
        )

    return arrow_udf(apply, return_type)(text_bytes(column))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name."""
    names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in names})
