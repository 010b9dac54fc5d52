"""A full-vocabulary word unigram model, used as a baseline for stronger language models."""

from collections.abc import Generator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from airstrata.llm.arrays import Ragged, row_sums
from airstrata.llm.blocks import DocumentBlocks, Request, KeyedAggregation, group_keys
from airstrata.llm.frames import checkpoint_to_table
from airstrata.llm.words import ascii_lower, split_words

PSEUDO_COUNT = 0.5

WORD_COUNT_AGGREGATION = KeyedAggregation(
    key=np.uint64,
    fields={"counts": np.uint32},
    reply=np.int64,
    combine=lambda starts, counts: np.add.reduceat(counts, starts, dtype=np.int64),
)


def score_unigrams(
    docs: DataFrame, train_filter: Column, carried: Sequence[str] = ()
) -> DataFrame:
    """Score each ``text`` with a unigram model trained on the rows matching ``train_filter``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    A null text has only the end-of-text token.

    Each output row has ``doc_id``, the ``carried`` passthrough columns, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (total training tokens) and ``base_score`` (log10
    probability). Additive smoothing adds 0.5 to every token count, including one extra token that
    represents all out-of-vocabulary words.

    The vocabulary stays distributed: each document block looks up counts only for its own words.
    """
    is_training = coalesce(train_filter, lit(False)).alias("is_training")
    df = docs.select("doc_id", "text", is_training, *carried)
    passthrough_ddl = df.select(
        col("doc_id").cast("long"), "is_training", *carried
    ).schema.toDDL()
    schema = f"{passthrough_ddl}, n_words long, n_known long, log_counts double, vocabulary_share double"
    doc_stats = DocumentBlocks(df, ["is_training", *carried]).run(
        _sum_word_stats, [WORD_COUNT_AGGREGATION], schema
    )
    doc_stats = checkpoint_to_table(doc_stats, "unigrams")

    totals = doc_stats.where("is_training").agg(
        count("*"), F.sum("n_words"), F.sum("vocabulary_share")
    )
    eos_count, word_count, distinct_words = (total or 0 for total in totals.first())
    train_tokens = word_count + eos_count
    vocab_size = round(distinct_words) + (eos_count > 0)
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + log10(lit(eos_count + PSEUDO_COUNT))
    log_total = log10(lit(train_tokens + PSEUDO_COUNT * (vocab_size + 1)))
    return doc_stats.select(
        "doc_id",
        *carried,
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(eos_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
    )


def _sum_word_stats(block: pa.Table) -> Generator[Request, np.ndarray, pa.Table]:
    """Aggregate word statistics for each text.

    A word with c training occurrences adds 1 / c to ``vocabulary_share`` per occurrence, so summing
    that column over the training rows gives the distinct word count.
    """
    words = split_words(ascii_lower(Ragged.of_binary(block["text"]))).hashes()
    order, starts, group_ids = group_keys(words.values)
    is_training = np.repeat(block["is_training"].to_numpy(), words.lengths)
    local_counts = np.bincount(group_ids[is_training], minlength=len(starts))
    global_counts = yield words.values[order[starts]], {"counts": local_counts}

    word_stats = {
        "n_known": global_counts > 0,
        "log_counts": np.log10(global_counts + PSEUDO_COUNT),
        "vocabulary_share": 1 / global_counts.clip(min=1),
    }
    result = block.drop_columns(["block", "text", "version"])
    result = result.append_column("n_words", pa.array(words.lengths))
    for name, values in word_stats.items():
        result = result.append_column(
            name, pa.array(row_sums(values[group_ids], words.offsets))
        )
    return result
