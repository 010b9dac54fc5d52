"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airstrata.session import default_settings, apply_write_settings
from airstrata.sizing import get_short_task_settings
from airstrata.storage.filesystem import HadoopFileSystem, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    It may be left unset only in local mode, where all tasks run on one machine.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstrata-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path for callers that do not specify one."""
    return f"{shared_folder(spark)}/airstrata/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    scratch_dir = generate_output_path(spark, prefix)
    HadoopFileSystem(spark, scratch_dir).create_temporary_folder(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    with apply_write_settings(rows):
        rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


def materialize_in_short_tasks(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but keep the input per task bounded as the data grows."""
    with default_settings(rows.sparkSession, get_short_task_settings(rows)):
        return materialize(rows, prefix)


def materialize_if_large(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` only if Spark's default partition sizing would cause long tasks."""
    return (
        materialize_in_short_tasks(rows, prefix)
        if get_short_task_settings(rows)
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Partitions lost with an executor are recomputed.

    Unlike :func:`materialize`, this leaves no files behind, which suits long-running jobs.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
