"""Finding the keys that hold too many rows for one task, and giving them a route of their own.

Which keys count as hot decides only how work is spread. It never changes a result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from airstrata.errors import logger
from airstrata.sizing import (
    ROWS_PER_TASK_KEY,
    is_small_input,
    get_rows_per_task,
    estimate_task_count,
)

DataFrameTransform = Callable[[DataFrame], DataFrame]

# Hot keys are found in a sample that holds about so many rows of a key that just fills a task.
SAMPLED_ROWS_PER_TASK = 100

# Only the hottest keys are split, which bounds their list. Any other key has fewer rows than each
# of these, and so a tiny share of all.
MAX_HOT_KEYS = 20_000

# The most tasks that one hot key of a join is spread over.
MAX_SPLITS = 16_384

SALT_COLUMN = "_salt"


def find_hot_keys(rows: DataFrame, hashes: Sequence[Column]) -> list[dict[int, int]]:
    """For each of the ``hashes``, map its values that are too big for a task to the tasks needed.

    This runs at once. It reads only the hashed columns and shuffles only a sample's counts.
    """
    limit = get_rows_per_task(rows)
    fraction = min(SAMPLED_ROWS_PER_TASK / limit, 1.0)
    hot = (
        rows.sample(fraction, seed=0)
        .select(posexplode(array(*hashes)).alias("position", "key"))
        .groupBy("position", "key")
        .agg((count("*") / (limit * fraction)).alias("tasks"))
        .where(col("tasks") > 1)
        .orderBy(desc("tasks"), "position")
        .take(MAX_HOT_KEYS)
    )
    if len(hot) == MAX_HOT_KEYS:
        logger.warning(
            "Only the %d hottest keys are split; raise %s", len(hot), ROWS_PER_TASK_KEY
        )
    return [
        {row.key: math.ceil(row.tasks) for row in hot if row.position == position}
        for position in range(len(hashes))
    ]


def get_split_count(key_hash: Column, hot: Mapping[int, int]) -> Column:
    """The tasks to spread a key over: 1, or a power of four that is enough for a ``hot`` one."""
    tiers = defaultdict(list)
    for key, tasks in hot.items():
        tiers[4 ** math.ceil(math.log2(tasks) / 2)].append(key)
    splits = lit(1)
    for tasks, keys in sorted(tiers.items()):
        splits = when(key_hash.isin(keys), min(tasks, MAX_SPLITS)).otherwise(splits)
    return splits


class SaltedDevices:
    """One scan and one shuffle that bring each device's ``rows`` together, ready for ``distinct``.

    An ordinary device has the ``SALT`` 0. A busy one is spread over as many salts as it needs, by
    the ``content`` columns, so the copies of a reading still meet.
    """

    def __init__(self, rows: DataFrame, content: Sequence[str]):
        device = xxhash64("device")
        reading = xxhash64(*content)
        self._busy, piled = find_hot_keys(rows, [device, reading])
        if piled:
            # No salt can part the copies of one reading, so a pile of them is combined beforehand.
            is_piled = reading.isin(*piled)
            rows = rows.where(~is_piled).union(rows.where(is_piled).distinct())
        salt = pmod(reading, get_split_count(device, self._busy)).cast("int")
        self.rows = rows.withColumn(SALT_COLUMN, salt).repartition(
            "device", SALT_COLUMN
        )

    def with_every_salt(self, catalog: DataFrame) -> DataFrame:
        """Copy each row with a ``code`` to all salts of that device."""
        salts = sequence(lit(0), get_split_count(xxhash64("code"), self._busy) - 1)
        return catalog.withColumn(SALT_COLUMN, explode(salts))


class HotDevices:
    """The devices in ``rows`` that send too much for one task."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        (self._hashes,) = find_hot_keys(rows, [xxhash64("device")])

    def route(
        self, ordinary: DataFrameTransform, busy: DataFrameTransform
    ) -> DataFrame:
        """Unite two analyses: of ``ordinary`` rows, partitioned by device, and of ``busy`` ones.

        The rows of the busy devices are left spread out, as they were read.
        """
        is_busy = xxhash64("device").isin(*self._hashes)
        rest = self._rows.where(~is_busy)
        tasks = estimate_task_count(self._rows)
        by_device = (
            rest.repartition(tasks, "device") if tasks else rest.repartition("device")
        )
        result = ordinary(by_device)
        return (
            result.unionByName(busy(self._rows.where(is_busy)))
            if self._hashes
            else result
        )


def per_device(rows: DataFrame, analyse: DataFrameTransform) -> DataFrame:
    """Run an analysis that treats each ``device`` on its own, shuffling most rows only once.

    One shuffle by device serves every aggregation and window whose keys include the device. Busy
    devices and small inputs go without it, so ``analyse`` must aggregate before it opens a window
    over a whole device. A larger input gets more tasks, not larger ones, since a task holds its
    rows once for each sort in the analysis. The scans are sized only when the result is computed,
    so do that with ``materialize_in_short_tasks`` or ``in_short_tasks``.

    The busy devices cost a second scan. That pays where the results are nearly as many as the
    rows; coarser ones are cheaper to get from :class:`SaltedDevices`.
    """
    if is_small_input(rows) and not estimate_task_count(rows):
        return analyse(rows)
    return HotDevices(rows).route(analyse, analyse)
