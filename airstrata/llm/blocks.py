"""Block-level document processing with access to corpus-wide aggregates.

One row per word or n-gram would shuffle many times the corpus size. Instead, each block sends
every distinct key once, packed into one row per hash bucket. Each bucket aggregates its keys
across all blocks and replies in request order, so replies need no keys and requests need no
positions. Even a hot key reaches its bucket at most once per block.
"""

import math
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, pmod, xxhash64

from airstrata.llm.arrays import Ragged, run_start_mask, lengths_to_offsets, runs
from airstrata.llm.frames import get_block_bytes, text_bytes

BLOCKS_PER_TASK = 4

REPLY_SCHEMA = "block int, bucket int, step int, reply binary"

# Sorted, distinct 64-bit hashes, plus one value per hash for each aggregation field.
Request = tuple[np.ndarray, Mapping[str, np.ndarray]]

# Per-block generator that yields a request per aggregation, receives each reply and returns rows.
BlockProgram = Callable[[pa.Table], Generator[Request, np.ndarray, pa.Table]]


@dataclass(frozen=True)
class KeyedAggregation:
    """The fields that blocks emit per key, and the function that reduces them to one reply.

    ``combine`` receives the start index of each key group, followed by the ``fields`` sorted by
    key. A 32-bit ``key`` type halves shuffle traffic at the cost of occasional hash collisions.
    """

    key: type
    fields: Mapping[str, type]
    reply: type
    combine: Callable[..., np.ndarray]


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``spark.airstrata.blockBytes``.

    A block is a table of ``block``, ``doc_id``, ``text`` as bytes, its CRC-32 as ``version``, and
    the pass-through columns in ``carried``. The partition key is id plus version, so texts with
    duplicate or null ids are distributed like any others. Each block is sorted by id (nulls last),
    version and text, so a retried task sees identical input.
    """

    def __init__(self, docs: DataFrame, carried: Sequence[str] = ()):
        text = coalesce(text_bytes(), lit(b"")).alias("text")
        df = docs.select(col("doc_id").cast("long"), text, *carried)
        df = df.withColumn("version", crc32("text"))
        total_bytes = df.agg(F.sum(length("text") + 16)).first()[0] or 0
        num_blocks = max(math.ceil(total_bytes / get_block_bytes(docs)), 1)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            math.ceil(num_blocks / BLOCKS_PER_TASK), min(num_blocks, 2 * parallelism)
        )
        block = (
            pmod(xxhash64("doc_id", "version"), lit(num_blocks))
            .cast("int")
            .alias("block")
        )
        self._rows = df.select(block, "*").repartition(self.tasks, "block")

    def meet(
        self,
        other_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on ``block`` and apply ``kernel`` to each group."""
        return self._apply(kernel, schema, other_df.repartition(self.tasks, "block"))

    def run(
        self,
        program: BlockProgram,
        aggregations: Sequence[KeyedAggregation],
        schema: str,
    ) -> DataFrame:
        """Run ``program`` on each block and return its output rows.

        Tasks are stateless between aggregations: each stage replays the program with the earlier
        replies. The texts are shuffled once, and all stages reuse that shuffle.
        """
        reply_dfs = []
        for step, agg in enumerate(aggregations):
            payload_schema = ", ".join(
                f"{name} binary" for name in ["keys", *agg.fields]
            )
            build_requests = partial(
                _partition_requests, program, aggregations[: step + 1], self.tasks
            )
            requests_df = self._apply(
                build_requests, f"block int, bucket int, {payload_schema}", *reply_dfs
            )
            buckets = requests_df.repartition(self.tasks, "bucket").groupBy("bucket")
            reply_df = buckets.applyInArrow(_make_reducer(agg, step), REPLY_SCHEMA)
            reply_dfs.append(reply_df.repartition(self.tasks, "block"))
        return self._apply(
            partial(_replay_program, program, aggregations), schema, *reply_dfs
        )

    def _apply(
        self, kernel: Callable[..., pa.Table], schema: str, *other_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``kernel`` to each block and its rows from the co-partitioned ``other_dfs``."""
        blocks = self._rows.groupBy("block")
        if not other_dfs:
            return blocks.applyInArrow(
                lambda block: kernel(_sort_block(block), None), schema
            )
        cogrouped = blocks.cogroup(reduce(DataFrame.union, other_dfs).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: kernel(_sort_block(block), rows), schema
        )


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``keys``, each group's start in it, and each key's group id."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order, np.flatnonzero(is_group_start), group_ids


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "text")]
    )


def _replay_program(
    program: BlockProgram,
    completed_aggs: Sequence[KeyedAggregation],
    block: pa.Table,
    replies: pa.Table,
) -> Request | pa.Table:
    """Replay the program through ``completed_aggs`` and return its next request or its result."""
    generator = program(block)
    try:
        request = next(generator)
        for step, agg in enumerate(completed_aggs):
            reply = replies.filter(pc.field("step") == step).sort_by("bucket")["reply"]
            request = generator.send(Ragged.of_binary(reply, agg.reply).values)
    except StopIteration as stop:
        return stop.value
    return request


def _partition_requests(
    program: BlockProgram,
    aggregations: Sequence[KeyedAggregation],
    buckets: int,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Partition a block's next request into one row per bucket, using each key's high bits."""
    *completed_aggs, agg = aggregations
    keys, fields = _replay_program(program, completed_aggs, block, replies)
    bucket_ids = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )
    starts, sizes = runs(bucket_ids)
    payload = {"keys": keys.astype(agg.key)}
    payload |= {name: fields[name].astype(dtype) for name, dtype in agg.fields.items()}
    id_columns = {
        "block": pa.repeat(block["block"][0], len(starts)),
        "bucket": bucket_ids[starts],
    }
    return pa.table(
        id_columns
        | {
            name: Ragged(x, lengths_to_offsets(sizes)).to_binary()
            for name, x in payload.items()
        }
    )


def _make_reducer(agg: KeyedAggregation, step: int) -> Callable[[pa.Table], pa.Table]:
    def reduce_bucket(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        keys = Ragged.of_binary(requests["keys"], agg.key)
        order, starts, group_ids = group_keys(keys.values)
        fields = {
            name: Ragged.of_binary(requests[name], dtype).values[order]
            for name, dtype in agg.fields.items()
        }
        aggregates = agg.combine(starts, **fields).astype(agg.reply)[group_ids]
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "step": np.full(len(requests), step, np.int32),
                "reply": Ragged(aggregates, keys.offsets).to_binary(),
            }
        )

    return reduce_bucket
