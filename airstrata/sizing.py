"""Size estimates that jobs use to choose between equivalent execution strategies."""

import math

from pyspark.sql import DataFrame

# Session settings: the row count above which a skewed key is split across tasks, and the input
# size up to which avoiding a shuffle is not worth an extra scan.
ROWS_PER_TASK_KEY = "spark.airstrata.rowsPerTask"
SMALL_INPUT_BYTES_KEY = "spark.airstrata.smallInputBytes"
DEFAULTS = {ROWS_PER_TASK_KEY: 100_000, SMALL_INPUT_BYTES_KEY: 2**30}

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark's default advisory partition size, and the minimum size that justifies a separate task.
FULL_TASK_BYTES = 64 * 2**20
SMALLEST_TASK_BYTES = 256 * 2**10

# Cap the write tasks for a moderately sized table, since each task produces a file.
MAX_WRITE_PARALLELISM = 32

# On-disk bytes a task can sort or aggregate in a few hundred MB of memory, and the task count cap.
HELD_BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 2**15

# At Spark's default of 128 MB, a scan task gets over ten million readings to aggregate or shuffle.
SHORT_TASK_BYTES = 16 * 2**20

# Spark's default size estimate for an input without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_rows_per_task(rows: DataFrame) -> int:
    """Return the maximum number of rows a task should process for a single key."""
    return _get_int_setting(rows, ROWS_PER_TASK_KEY)


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the estimated plan size is within ``spark.airstrata.smallInputBytes``."""
    return _estimate_plan_bytes(rows) <= _get_int_setting(rows, SMALL_INPUT_BYTES_KEY)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planned size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_plan_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def get_write_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks that should write ``rows``, even if the input is small."""
    return min(rows.sparkSession.sparkContext.defaultParallelism, MAX_WRITE_PARALLELISM)


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count that keeps partitions small, or ``None`` if one per core is enough.

    The count is capped at the larger of ``MAX_TASKS`` and the session's shuffle partition count.
    An input of unknown size also returns ``None``, deferring to the session setting.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    num_tasks = math.ceil(input_bytes / HELD_BYTES_PER_TASK)
    if (
        input_bytes >= UNKNOWN_BYTES
        or num_tasks <= spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_tasks, max(MAX_TASKS, _get_shuffle_partitions(rows)))


def get_short_task_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings that cap task input size; empty if the size per core is small or unknown.

    A task buffers its entire scan when shuffling into many partitions, and an aggregation holds
    all the partitions that Spark coalesces for it.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not num_cores * SHORT_TASK_BYTES < _estimate_input_bytes(rows) < UNKNOWN_BYTES:
        return {}
    return dict.fromkeys(
        (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_BYTES_KEY), str(SHORT_TASK_BYTES)
    )


def get_task_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return settings that balance the write of ``rows`` across tasks.

    With Spark's default sizes, one task writes the largest partition of a moderately sized table
    while the other cores sit idle. A large input needs enough initial shuffle partitions, since
    AQE coalesces an aggregation's small partitions but never splits a large one.
    """
    num_tasks = estimate_task_count(rows) or 0
    partition_settings = (
        {INITIAL_PARTITIONS_KEY: str(num_tasks)}
        if num_tasks > _get_shuffle_partitions(rows)
        else {}
    )
    bytes_per_task = _estimate_input_bytes(rows) // get_write_parallelism(rows)
    if bytes_per_task >= FULL_TASK_BYTES:
        return partition_settings
    return partition_settings | {
        ADVISORY_PARTITION_BYTES_KEY: str(max(bytes_per_task, SMALLEST_TASK_BYTES)),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            SMALLEST_TASK_BYTES
        ),
        "spark.sql.files.openCostInBytes": str(SMALLEST_TASK_BYTES),
    }


def _estimate_input_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(DEFAULTS[name])))
