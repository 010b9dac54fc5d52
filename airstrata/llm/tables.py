"""Load corpus tables from a data directory and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A multilingual byte-level BPE vocabulary and a SentencePiece vocabulary.
BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load toxicity labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
