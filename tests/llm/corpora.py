"""Small test corpora. All texts, ids and labels are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airstrata.llm.arrays import Ragged

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc row block at rank root part score matches contaminated n_removed n_tokens token_ids bits "
    "toxic passages runs cleaned is_training sketch"
).split() + ["odd.name"]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> Rows:
    """Return nulls, blanks, non-ASCII text, duplicate ids and rows, a long word and a long text."""
    shared_text = f"{generate_text(901, 40)}\n{generate_text(902, 30)}"
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "x"),
        (-7, f"Grüße, 世界! 😀 naïve café {generate_text(903, 25)}"),
        (9005, shared_text),
        (9005, shared_text),
        (9006, generate_text(904, 30)),
        (9006, generate_text(905, 30)),
        (None, shared_text),
        (None, None),
        (9007, "a" * 3000),
        (2**62, f"{generate_text(906, 20_000)}\n{shared_text}"),
    ]


def documents(
    spark: SparkSession, rows: Rows, add_conflicting_columns: bool = True
) -> DataFrame:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS if add_conflicting_columns else [],
        pa.array(["kept"] * len(rows), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def read_document_rows(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_in_corpus_order(rows: Rows) -> Rows:
    def sort_key(row: tuple[int | None, str | None]) -> tuple:
        doc_id, text = row[0], (row[1] or "").encode()
        return doc_id is None, doc_id or 0, crc32(text), text

    return sorted(rows, key=sort_key)


def to_ragged(texts: Iterable[str | bytes | None]) -> Ragged:
    return Ragged.of_binary(pa.array(list(texts), pa.binary()))


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    return Counter(zip(*result.select(*columns).toArrow().to_pydict().values()))


def assert_columns_preserved(result: DataFrame, *, but: Iterable[str] = ()) -> None:
    """Assert that each conflicting column not in ``but`` appears once with its original type."""
    dtype_counts = Counter(result.dtypes)
    assert all(
        dtype_counts[name, "string"] == 1
        for name in CONFLICTING_COLUMNS
        if name not in but
    )
