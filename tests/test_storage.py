"""Tests for layer storage, versioned tables and the shared workspace."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from airstrata.schemas import build_schema
from airstrata.sizing import get_task_size_settings
from airstrata.storage.layers import TableLayout, write_and_read_back
from airstrata.storage.versioned import VersionedTable
from airstrata.storage.workspace import materialize, shared_folder
from tests.crashes import stop_before_moving_to
from tests.rows import collect_multiset, make_arrow_table, write_files

SCHEMA = build_schema(area=StringType(), n=LongType())


@pytest.fixture(params=[(), ("area",)], ids=["flat", "partitioned"])
def table(spark, tmp_path, request) -> VersionedTable:
    return VersionedTable(
        spark, f"{tmp_path}/table", TableLayout(SCHEMA, request.param)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(make_arrow_table(values, SCHEMA))


def added_up(counts):
    return counts.groupBy("area").agg(F.sum("n").alias("n"))


def test_new_table_is_empty(table):
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_append_is_idempotent_and_batch_is_readable_by_id(table, rows):
    first_batch = [("01", 1), (None, 2), ("a/b *{c} ", 3)]
    table.append(rows(*first_batch), "first")
    table.append(rows(("01", 4)), "second")
    table.append(rows(*first_batch), "first")
    assert collect_multiset(table.read()) == Counter([*first_batch, ("01", 4)])
    assert collect_multiset(table.read_batch("first")) == Counter(first_batch)


def test_tracks_only_latest_batch_id_per_series(table, rows):
    for batch_id in ("stream#0", "by hand", "stream#1", "stream#1"):
        table.append(rows(("a", 1)), batch_id)
    table.compact()
    assert table.batches() == ["by hand", "stream#1"]
    assert (table.read().count(), table.read_batch("stream#1").count()) == (3, 1)


def test_interrupted_publish_leaves_previous_version_current(table, rows):
    table.publish(rows(("a", 1)), "first")
    with stop_before_moving_to("versions"):
        table.publish(rows(("b", 2)), "second")
    assert collect_multiset(table.read()) == Counter([("a", 1)])

    table.publish(rows(("b", 3)), "second")
    assert collect_multiset(table.read()) == Counter([("b", 3)])
    assert collect_multiset(table.read(version=1)) == Counter([("a", 1)])
    assert len(table.unused_folders(keep_versions=2)) == 1
    assert len(table.unused_folders(keep_versions=1)) == 2
    with pytest.raises(LookupError):
        table.read(version=3)


def test_upsert_merges_null_keys_and_preserves_unaffected_partitions(table, rows):
    table.upsert(rows(("a", 1), ("a", 1), (None, 1), ("quiet", 1)), added_up, "first")
    unaffected_files = {
        path for path in table.read().inputFiles() if "area=quiet" in path
    }
    for _ in range(2):
        table.upsert(rows(("a", 5), (None, 5), ("new", 5)), added_up, "second")
    assert collect_multiset(table.read()) == Counter(
        [("a", 7), (None, 6), ("quiet", 1), ("new", 5)]
    )
    assert unaffected_files <= set(table.read().inputFiles())


def test_compaction_preserves_rows_even_if_interrupted(table, rows):
    for batch_id in "abcde":
        table.append(rows(("a", 1), ("a", 1), (None, 2)), batch_id)
    rows_before = collect_multiset(table.read())
    with stop_before_moving_to("versions"):
        table.compact()
    assert collect_multiset(table.read()) == rows_before

    table.compact()
    table.compact()
    assert collect_multiset(table.read()) == rows_before
    assert len(table.read().inputFiles()) <= 2
    assert table.version().number == 6


def test_compaction_merges_small_files_in_single_directory(table, rows, setting):
    setting("spark.sql.files.maxRecordsPerFile", 1)
    table.append(rows(*(("a", n) for n in range(12))), "only")
    assert len(table.read().inputFiles()) == 12
    setting("spark.sql.files.maxRecordsPerFile", 0)
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 12)


def test_layer_write_refuses_to_overwrite_unrelated_files(rows, tmp_path):
    output_dir = write_files(tmp_path, {"minutes.txt": ["keep me"]})
    with pytest.raises(FileExistsError):
        write_and_read_back(rows(("a", 1)), output_dir)
    assert (tmp_path / "minutes.txt").exists()


def test_high_parallelism_does_not_create_tiny_partitions(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4000)
    one_gib_df = spark.range(2**27)
    ten_gib_df = spark.range(10 * 2**27)
    task_bytes = get_task_size_settings(one_gib_df)[
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    ]
    assert int(task_bytes) >= 32 * 2**20
    assert get_task_size_settings(ten_gib_df) == {}


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(configured_spark) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
