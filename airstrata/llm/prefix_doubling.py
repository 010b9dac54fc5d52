"""Build a suffix array and its LCP array by prefix doubling, using DataFrame operations.

See Manber and Myers, "Suffix Arrays" (SODA 1990). The input has one row per symbol: the ``doc``,
the position ``at`` within it, and the symbol's ``rank``. A suffix ends at the next gap in positions.

Each doubling ranks the suffixes by a prefix twice as long, pairing a suffix's rank with that of the
suffix starting halfway through the prefix. Each suffix stores its list of ranks in ``names``. These
lists sort in suffix order, and two suffixes share their first ``SPANS[n]`` symbols if and only if
their n-th names are equal.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from airstrata.llm.frames import checkpoint_to_table

# Prefix length covered by the ranks after each iteration. Few segments remain after the first
# iterations, and each Spark job has a fixed overhead, so later iterations do several doublings.
SPANS = (1, 2, 4, 16, *(2**n for n in range(7, 32, 4)))

END_SENTINEL = -1
SUFFIX_COLUMNS = ("doc", "at", "length", "names")


def with_ranks(
    df: DataFrame, distinct_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace ``keys`` with an order-preserving ``rank``; drop rows not in ``distinct_keys_df``.

    Only the distinct keys are sorted, and Spark splits skewed join partitions. Ranks are stable
    across task retries because a retry sorts the same distinct keys. Any other columns of
    ``distinct_keys_df`` are added to the result.
    """
    ranks = distinct_keys_df.orderBy(*keys).withColumn(
        "new_rank", monotonically_increasing_id()
    )
    return df.join(ranks, list(keys)).drop(*keys).withColumnRenamed("new_rank", "rank")


def name_suffixes(symbols: DataFrame) -> DataFrame:
    """Compute the ``length`` and ``names`` of the suffix at each (``doc``, ``at``).

    A contiguous segment (``stretch``) drops out of the loop once the ranks cover its full length,
    so the first iterations do most of the work.
    """
    doc_window = Window.partitionBy("doc").orderBy("at")
    segment_window = Window.partitionBy("doc", "stretch")
    ranked_df = symbols.withColumn(
        "stretch", col("at") - row_number().over(doc_window)
    ).select(
        "doc",
        "at",
        "rank",
        array("rank").alias("names"),
        (F.max("at").over(segment_window) - col("at") + 1).alias("length"),
        count("*").over(segment_window).alias("stretch_length"),
    )
    completed_dfs, max_length = [], None
    for span, next_span in pairwise(SPANS):
        lead_ranks = {
            f"rank_{n}": when(
                col("length") > n, lead("rank", n).over(doc_window)
            ).otherwise(END_SENTINEL)
            for n in range(span, min(next_span, max_length or next_span), span)
        }
        checkpoint_df = checkpoint_to_table(
            ranked_df.withColumns(lead_ranks), "suffix-ranks"
        )
        completed_dfs.append(
            checkpoint_df.where(col("stretch_length") <= span).select(*SUFFIX_COLUMNS)
        )
        max_length = max_length or checkpoint_df.agg(F.max("length")).first()[0] or 1
        if max_length <= span:
            break
        pending_df = checkpoint_df.where(col("stretch_length") > span)
        keys = ["rank", *lead_ranks]
        ranked_df = with_ranks(pending_df, pending_df.select(*keys).distinct(), keys)
        names = when(col("length") > span, array_append("names", col("rank")))
        ranked_df = ranked_df.withColumn("names", names.otherwise(col("names")))
    return reduce(DataFrame.union, completed_dfs)


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Sort the output of :func:`name_suffixes` into one entry per distinct suffix.

    Each entry has a zero-based ``index``, its ``first`` occurrence as (``doc``, ``at``), its
    leading ``symbol``, and ``lcp``, the length of its common prefix with the previous entry.
    """
    entries = (
        suffixes.groupBy("names", "length")
        .agg(F.min(struct("doc", "at")).alias("first"))
        .orderBy("names", "length")
        .withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    entries = checkpoint_to_table(entries, "suffix-array")

    # One row per partition, so the global window and broadcast do not grow with partition size.
    partition_stats = entries.groupBy("part").agg(
        count("*").alias("size"), F.max("id").alias("last_id")
    )
    offset = F.sum("size").over(Window.orderBy("part")) - 1 - col("last_id")
    entries = entries.join(
        broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    index = col("id") + col("shift")
    suffix = struct("first.doc", "first.at", "length", "names")
    current_df = entries.select(
        index.alias("index"),
        "first",
        col("names")[0].alias("symbol"),
        suffix.alias("a"),
    )
    previous_df = entries.select((index + 1).alias("index"), suffix.alias("b"))
    return _with_common_prefixes(
        current_df.join(previous_df, "index", "left"), suffixes
    )


def _with_common_prefixes(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Replace the suffix columns ``a`` and ``b`` with their ``lcp``.

    Their ``names`` bound the LCP between two spans. Pairs within the same match share its end
    position, so only the last pair compares symbols between its bounds, as in Kasai's algorithm.
    """
    n_equal_names = size(
        F.filter(zip_with("a.names", "b.names", lambda x, y: x == y), lambda x: x)
    )
    spans = lit([0, *SPANS])
    min_length = least("a.length", "b.length")
    lower_bound, upper_bound = (
        least(spans[greatest(n_equal_names, lit(0)) + n] - n, min_length)
        for n in (0, 1)
    )
    pairs = pairs.select(
        "index",
        "first",
        "symbol",
        col("b.doc").alias("other_doc"),
        (col("b.at") - col("a.at")).alias("shift"),
        (col("a.at") + lower_bound).cast("int").alias("sure_end"),
        (col("a.at") + upper_bound).cast("int").alias("possible_end"),
    )
    descending_window = Window.partitionBy("first.doc", "other_doc", "shift").orderBy(
        desc("first.at")
    )
    match_continues = lag("first.at").over(descending_window) <= col("sure_end")
    pairs = checkpoint_to_table(
        pairs.withColumn("is_last", ~match_continues.eqNullSafe(True)), "neighbours"
    )

    unresolved_df = pairs.where(
        col("is_last") & (col("sure_end") < col("possible_end"))
    )
    unresolved_df = unresolved_df.withColumn(
        "at", explode(sequence("sure_end", col("possible_end") - 1))
    )
    other_position = struct(
        col("other_doc").alias("doc"), (col("at") + col("shift")).alias("at")
    )
    pair_positions = inline(array(struct("first.doc", "at"), other_position))
    mismatches = (
        unresolved_df.select("index", col("at").alias("end"), pair_positions)
        .join(
            suffixes.select("doc", "at", col("names")[0].alias("symbol")), ["doc", "at"]
        )
        .repartition("index")
        .groupBy("index", "end")
        .agg((F.min("symbol") < F.max("symbol")).alias("differ"))
        .groupBy("index")
        .agg(F.min(when(col("differ"), col("end"))).alias("end"))
    )
    match_end = when(col("is_last"), coalesce("end", "possible_end"))
    lcp = last(match_end, ignorenulls=True).over(descending_window) - col("first.at")
    return pairs.join(mismatches, "index", "left").select(
        "index", "first", "symbol", lcp.alias("lcp")
    )
