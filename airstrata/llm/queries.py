"""Report queries that run the corpus operators over the full tables in a data directory."""

import math
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
)

from airstrata.llm import bpe
from airstrata.llm.arrays import Ragged, to_struct_array
from airstrata.llm.byte_dedup import remove_repeated_bytes
from airstrata.llm.chosen_path import cluster_near_duplicates
from airstrata.llm.context_mixing import score_bits, train_mixing_model
from airstrata.llm.decontamination import (
    detect_contamination,
    split_questions_and_answers,
)
from airstrata.llm.line_dedup import remove_repeated_lines
from airstrata.llm.tables import (
    BYTE_VOCABULARY_FILE,
    PIECE_VOCABULARY_FILE,
    load_benchmark,
    load_documents,
    load_embeddings,
    load_labels,
    get_tokenizer_path,
)
from airstrata.llm.token_counts import UnigramTokenizer, count_tokens
from airstrata.llm.top_k import quantize_embeddings, top_k
from airstrata.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from airstrata.llm.unigrams import score_unigrams
from airstrata.llm.word_dedup import remove_repeated_words


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = quantize_embeddings(load_embeddings(spark, data_dir))
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_tiktoken(get_tokenizer_path(BYTE_VOCABULARY_FILE))
    encoded = bpe.encode(load_documents(spark, data_dir), vocabulary)
    digests = encoded.withColumn("digests", _token_digests("token_ids", vocabulary))
    return digests.select("doc_id", "digests.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = load_documents(spark, data_dir)
    held_out = _is_held_out(one_in=3)
    model = train_toxicity_model(docs, load_labels(spark, data_dir).where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and top-scoring match."""
    items = split_questions_and_answers(load_benchmark(spark, data_dir))
    scores = col("matches.score")
    best_match = get(
        "matches", (array_position(scores, array_max(scores)) - 1).cast("int")
    )
    return (
        detect_contamination(load_documents(spark, data_dir), items)
        .withColumn("best", best_match)
        .select("doc_id", "contaminated", size("matches").alias("n_items"), "best.*")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_bytes(load_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences found earlier in the corpus."""
    return remove_repeated_words(load_documents(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count."""
    tokenizer = UnigramTokenizer.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY_FILE)
    )
    return count_tokens(load_documents(spark, data_dir), tokenizer).select(
        "doc_id", "n_tokens"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text and removal counts after deduplicating runs of lines."""
    cleaned = remove_repeated_lines(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_removed", "n_runs", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links, at five-word shingle similarity of 0.8 or more."""
    return cluster_near_duplicates(load_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline.

    Both models are ASCII case-insensitive, and a fifth of the documents is held out from training.
    """
    docs = load_documents(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    scored = score_bits(docs, train_mixing_model(docs.where(~held_out)))
    return score_unigrams(scored, ~held_out, carried=["bits", "bits_per_byte"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def _total_length(spans_col: str) -> Column:
    return aggregate(f"{spans_col}.length", lit(0).cast("long"), lambda acc, x: acc + x)


def _is_held_out(one_in: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(1)


def _token_digests(token_ids: str, vocabulary: bpe.Vocabulary) -> Column:
    """Return the token count and SHA-256 of the ids (little-endian uint32) and decoded bytes."""

    def compute_digests(column: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(column)
        decoded_batches = (
            bpe.decode_ids(chunk, vocabulary).to_pylist() for chunk in ids.pieces(2**20)
        )
        return to_struct_array(
            n_tokens=ids.lengths,
            ids_sha256=[sha256(row.astype("<u4")).hexdigest() for row in ids],
            decoded_sha256=[
                sha256(text).hexdigest() for batch in decoded_batches for text in batch
            ],
        )

    return arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(token_ids)
