"""What a plan really read and shuffled."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def shuffled_rows(result: DataFrame) -> int:
    """Compute ``result`` and count the rows that pass through its shuffles."""
    return sum(_collect_metric_values(result, "Exchange", "shuffleRecordsWritten"))


def rows_per_scan(result: DataFrame) -> list[int]:
    """Compute ``result`` and count the rows that each of its Parquet scans decodes."""
    return _collect_metric_values(result, "Scan parquet", "numOutputRows")


def tasks_per_scan(result: DataFrame) -> list[int]:
    """Compute ``result`` anew, under the current settings, and count each Parquet scan's tasks."""
    return [
        scan.inputRDD().getNumPartitions()
        for scan in _execute_and_find_nodes(result.select("*"), "Scan parquet")
    ]


def sort_keys(result: DataFrame) -> list[int]:
    """Compute ``result`` and count the keys of each of its sorts."""
    return [sort.sortOrder().size() for sort in _execute_and_find_nodes(result, "Sort")]


@contextmanager
def measured_writes(
    measure: Callable[[DataFrame], object], below: str = ""
) -> Iterator[list]:
    """List the ``measure`` of all that the block writes to paths that contain ``below``."""
    write, found = DataFrameWriter.parquet, []

    def measuring(writer: DataFrameWriter, path: str, **options) -> None:
        if below in path:
            found.append(measure(writer._df))
        write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measuring)
        yield found


def _collect_metric_values(result: DataFrame, node: str, metric: str) -> list[int]:
    return [
        step.metrics().apply(metric).value()
        for step in _execute_and_find_nodes(result, node)
    ]


def _execute_and_find_nodes(result: DataFrame, node: str) -> list:
    execution = result._jdf.queryExecution()
    execution.toRdd().count()
    return [
        s for s in _walk_plan(execution.executedPlan()) if s.nodeName().strip() == node
    ]


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    children = plan.children()
    for position in range(children.size()):
        yield from _walk_plan(children.apply(position))
