"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from airstrata.functions.logic import all_of
from airstrata.operators.skew import MAX_HOT_KEYS, MAX_SPLITS, SAMPLED_ROWS_PER_TASK
from airstrata.sizing import fits_broadcast, get_rows_per_task

# Size of the prefilter bitmap in 64-bit words. Each word is one broadcast row.
BITMAP_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_key_names = {key: f"_right_{key}" for key in on}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def prefilter_by_bitmap(
    probe_side: DataFrame, build_side: DataFrame, *keys: Column | str
) -> DataFrame:
    """Drop most ``probe_side`` rows whose ``keys`` are not in ``build_side``, without shuffling them.

    This is a single-hash Bloom filter, so matching rows are always kept. The fixed bitmap size
    bounds the broadcast regardless of key cardinality; more keys only mean more false positives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (col("_word") == word_index) & (bit_get("_bits", bit_index) == 1)
    return probe_side.join(broadcast(bitmap), is_bit_set, "left_semi")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct ``facts`` to a ``lookup`` table with few rows per key. Null keys match.

    The lookup is broadcast if it is small enough. Otherwise, each hot key's facts are salted across
    tasks and its lookup rows are replicated for each salt value; other keys are not replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), on, how)

    # The salt must be deterministic across task retries. This rules out rand() and double
    # columns, whose low-order bits depend on summation order.
    row_hash = xxhash64(*(name for name, dtype in facts.dtypes if dtype != "double"))
    key_hash = xxhash64(*on).alias("_key")
    hot_keys = broadcast(_estimate_hot_key_splits(facts, key_hash, row_hash))

    def with_splits(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_splits": 1})
        )

    row_salt = pmod(row_hash, col("_splits"))
    exploded_salts = explode(sequence(lit(0), col("_splits") - 1))
    return null_safe_join(
        with_splits(facts).select(*facts.columns, row_salt.alias("_salt")),
        with_splits(lookup).select(*lookup.columns, exploded_salts.alias("_salt")),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def _estimate_hot_key_splits(
    facts: DataFrame, key_hash: Column, row_hash: Column
) -> DataFrame:
    """Estimate the number of ``_splits`` per hot ``_key``, for at most ``MAX_HOT_KEYS`` keys.

    Sampling uses a filter on the row hash, which Spark can push down below earlier shuffles.
    """
    rows_per_task = get_rows_per_task(facts)
    sample_interval = max(rows_per_task // SAMPLED_ROWS_PER_TASK, 1)
    return (
        facts.where(pmod(xxhash64(row_hash), lit(sample_interval)) == 0)
        .groupBy(key_hash)
        .agg(
            least(
                ceil(count("*") * sample_interval / rows_per_task), lit(MAX_SPLITS)
            ).alias("_splits")
        )
        .where(col("_splits") > 1)
        .orderBy(desc("_splits"), "_key")
        .limit(MAX_HOT_KEYS)
    )
