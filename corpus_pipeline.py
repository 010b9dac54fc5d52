"""Five-stage pipeline that turns a raw corpus into training tokens.

Each stage takes the previous stage's output and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last return their input columns,
regardless of column names. Null and empty texts pass every filter and produce no tokens. See each
operator for how it handles null ids, duplicate rows and long texts. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from airstrata.llm import bpe
from airstrata.llm.chosen_path import drop_near_duplicates
from airstrata.llm.decontamination import decontaminate, split_questions_and_answers
from airstrata.llm.frames import checkpoint_to_table
from airstrata.llm.line_dedup import drop_repeated_lines
from airstrata.llm.tables import (
    BYTE_VOCABULARY_FILE,
    load_benchmark,
    load_documents,
    load_labels,
    get_tokenizer_path,
)
from airstrata.llm.toxicity import drop_toxic, train_toxicity_model


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, load_labels(spark, sf_dir)))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this empties."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(
        docs, split_questions_and_answers(load_benchmark(spark, sf_dir))
    )


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and whether the ids decode to the original bytes."""
    vocabulary = bpe.Vocabulary.from_tiktoken(get_tokenizer_path(BYTE_VOCABULARY_FILE))
    encoded_df = bpe.encode_and_verify(docs, vocabulary)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("bpe", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to the shared directory as Parquet."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir), name)
    return docs
