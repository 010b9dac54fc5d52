"""Versioned Parquet tables with atomic, idempotent batch commits for incremental jobs."""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airstrata.session import SMALL_SCAN_SETTINGS, default_settings
from airstrata.sizing import (
    ADVISORY_PARTITION_BYTES_KEY,
    get_write_parallelism,
    estimate_task_count,
)
from airstrata.storage.filesystem import HadoopFileSystem
from airstrata.storage.layers import DistributionMode, TableLayout

TARGET_FILE_BYTES = 128 * 2**20
MIN_COMPACTED_FILE_BYTES = 2 * 2**20

# Number of versions between the small-file compactions triggered by appends.
COMPACTION_INTERVAL = 50
COMPACTION = "compaction"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the version committed by each tracked batch.

    Version numbers start at 1; the empty table is version 0.
    """

    number: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)

    def followed_by(self, batch_id: str, folders: list[str]) -> "Version":
        """Build the metadata for the next version.

        A batch ID of the form ``prefix#suffix`` replaces the earlier ID with the same prefix. A
        stream replays only its last batch, so the metadata stays small however long it runs.
        """
        retained_batches = {
            name: n
            for name, n in self.batches.items()
            if _parse_batch_prefix(name) != _parse_batch_prefix(batch_id)
        }
        return Version(
            self.number + 1, retained_batches | {batch_id: self.number + 1}, folders
        )


class VersionedTable:
    """A table of immutable Parquet folders, with a manifest per version listing the active ones.

    Each change is written to new folders, which become visible only when the next manifest is
    committed. A job that fails before then leaves the table unchanged, and batch IDs that are
    already committed are skipped. Nothing is deleted, so earlier versions stay readable.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark, self.layout = spark, layout
        self._files = HadoopFileSystem(spark, root)
        self._data = f"{root}/data"
        self._versions = f"{root}/versions"

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for a version, defaulting to the current one."""
        if number is None:
            number = self._current_number()
        if number == 0:
            return Version()
        if not self._files.exists(self._version_file(number)):
            raise LookupError(f"{self._versions} has no version {number}")
        return Version(**json.loads(self._files.read_text(self._version_file(number))))

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self.version().batches

    def batches(self) -> list[str]:
        """Return the tracked batch IDs in commit order, excluding compactions."""
        batch_versions = self.version().batches
        return [
            name
            for name in sorted(batch_versions, key=batch_versions.get)
            if _parse_batch_prefix(name) != COMPACTION
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current one."""
        return self._read(self.version(version).folders)

    def read_partitions(
        self, partitions: Collection[tuple[str | None, ...]]
    ) -> DataFrame:
        """Read the given partitions of the current version without listing other partitions."""
        return self._read(self.layout.holding(self.version().folders, partitions))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by ``batch_id``, even if they have since been compacted."""
        number = self.version().batches[batch_id]
        previous_folders = set(self.version(number - 1).folders)
        return self._read(
            [f for f in self.version(number).folders if f not in previous_folders]
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df``, leaving existing files in place."""
        self._apply(batch_id, lambda current_folders: current_folders + self._write(df))
        if self._current_number() % COMPACTION_INTERVAL == 0:
            self.compact()

    def publish(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the table with ``df`` as a new version."""
        self._apply(batch_id, lambda current_folders: self._write(df))

    def upsert(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: str,
    ) -> None:
        """Upsert ``updates_df`` into the table, rewriting only the affected partitions.

        ``combine`` reduces the updates and those partitions' existing rows to one row per key, so
        a key must always map to the same partition.
        """

        def rewrite_partitions(current_folders: list[str]) -> list[str]:
            affected_folders = self._touched(current_folders, updates_df)
            union_df = updates_df.unionByName(
                self._read(affected_folders), allowMissingColumns=True
            )
            return sorted(set(current_folders) - set(affected_folders)) + self._write(
                combine(union_df)
            )

        self._apply(batch_id, rewrite_partitions)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition's small files into one folder of fewer, larger files."""
        folder_sizes = self._small_folders(target_file_bytes // 4)
        if not folder_sizes:
            return
        df = self._merged(self._read(list(folder_sizes)))
        if not self.layout.partition_by:
            df = df.coalesce(
                _get_target_file_count(
                    df, sum(folder_sizes.values()), target_file_bytes
                )
            )
        with default_settings(
            self.spark, {ADVISORY_PARTITION_BYTES_KEY: str(target_file_bytes)}
        ):
            compacted_folders = self._write(
                df, replace(self.layout, gather=DistributionMode.BY_SIZE)
            )
        self._apply(
            f"{COMPACTION}#{uuid4().hex}",
            lambda current_folders: [
                f for f in current_folders if f not in folder_sizes
            ]
            + compacted_folders,
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the folders not referenced by the latest versions, for a retention job to expire.

        Call only when no writer is active: folders of an uncommitted write also appear unused.
        """
        latest_version = self._current_number()
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced_folders = {
            folder
            for number in {latest_version, *retained_versions}
            for folder in self.version(number).folders
        }
        return [
            f"{self._data}/{f}"
            for f in self._folders_of("write=*")
            if f not in referenced_folders
        ]

    def _touched(self, folders: list[str], df: DataFrame) -> list[str]:
        """Filter ``folders`` to the partitions present in ``df``."""
        if not folders or not self.layout.partition_by:
            return folders
        return self.layout.holding(folders, self.layout.partitions_of(df))

    def _small_folders(self, threshold_bytes: int) -> dict[str, int]:
        """Return the size of each folder whose mean file size is below ``threshold_bytes``.

        Partitions with only one file across such folders are skipped.
        """
        usage = {
            f: self._files.usage(f"{self._data}/{f}") for f in self.version().folders
        }
        candidate_sizes = {
            f: size
            for f, (file_count, size) in usage.items()
            if size < file_count * threshold_bytes
        }
        files_per_partition = Counter()
        for folder in candidate_sizes:
            files_per_partition[_parse_partition(folder)] += usage[folder][0]
        return {
            f: size
            for f, size in candidate_sizes.items()
            if files_per_partition[_parse_partition(f)] > 1
        }

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _apply(
        self, batch_id: str, update_folders: Callable[[list[str]], list[str]]
    ) -> None:
        current_version = self.version()
        if batch_id not in current_version.batches:
            next_version = current_version.followed_by(
                batch_id, update_folders(current_version.folders)
            )
            self._files.create_text(
                self._version_file(next_version.number),
                json.dumps(asdict(next_version)),
            )

    def _write(self, df: DataFrame, layout: TableLayout | None = None) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        (layout or self.layout).write(df, f"{self._data}/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_glob: str) -> list[str]:
        glob_parts = [
            write_glob,
            *(f"{column}=*" for column in self.layout.partition_by),
        ]
        return self._files.find(self._data, "/".join(glob_parts))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.layout.read(
            self.spark, self._data, [f"{self._data}/{f}" for f in folders]
        )

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:010d}.json"

    def _current_number(self) -> int:
        """Find the latest version by binary search, as streams write too many manifests to list."""
        low, high = 0, 1
        while self._files.exists(self._version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._version_file(mid)):
                low = mid
            else:
                high = mid
        return low


class MergeOnReadTable(VersionedTable):
    """A merge-on-read table of aggregates by key, whose write cost depends only on batch size.

    Updates are appended as partial aggregates without reading or rewriting existing files.
    ``combine`` reduces rows to one per key whenever the table is read or compacted. If ``key`` is
    given, a large table is first repartitioned by it, with a partition count based on its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: TableLayout,
        combine: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ):
        super().__init__(spark, root, layout)
        self._combine, self._key = combine, key

    def merge(self, updates_df: DataFrame, batch_id: str) -> None:
        """Upsert ``updates_df`` by appending partial aggregates for new and existing keys."""
        with default_settings(self.spark, SMALL_SCAN_SETTINGS):
            self.append(self._combine(updates_df), batch_id)

    def read(self, version: int | None = None) -> DataFrame:
        return self._merged(super().read(version)).select(*self.layout.schema.names)

    def _merged(self, df: DataFrame) -> DataFrame:
        if self._key and (num_partitions := estimate_task_count(df)):
            df = df.repartition(num_partitions, *self._key)
        return self._combine(df)


def _get_target_file_count(
    df: DataFrame, total_bytes: int, target_file_bytes: int
) -> int:
    """Return the output file count for the target file size, or a higher one to use idle cores."""
    half_input_count = len(df.inputFiles()) // 2
    parallel_file_count = min(
        get_write_parallelism(df),
        half_input_count,
        total_bytes // MIN_COMPACTED_FILE_BYTES,
    )
    return max(parallel_file_count, math.ceil(total_bytes / target_file_bytes))


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_batch_prefix(batch_id: str) -> str:
    return batch_id.partition("#")[0]
