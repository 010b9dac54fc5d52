"""Tests that each pipeline stage removes only the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import generate_toxic_text


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    for name, mapping, schema in (
        ("labels", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        ("benchmark", benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    ):
        table = pa.table(
            [list(mapping), list(mapping.values())], schema=pa.schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_chained_stages_drop_expected_documents(spark, tmp_path):
    texts = {
        n: generate_toxic_text(n, 80) if n % 6 == 0 else generate_text(n, 80, 300)
        for n in range(180)
    }
    labels = {n: int(n % 6 == 0) for n in texts}
    benchmark_item = f"{generate_text(500, 20)}? {generate_text(501, 9)}."
    texts |= {
        200: texts[1],
        201: f"own line\n{texts[2]}",
        202: f"{texts[3]} more",
        203: f"So: {benchmark_item}",
    }
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [*texts.items(), *make_edge_case_rows()],
        labels,
        {1: benchmark_item, 2: None},
    )

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert name == "bpe" or docs.dtypes == input_docs.dtypes
        dropped_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }

    assert dropped_ids == {
        "toxicity": set(range(0, 180, 6)),
        "line_dedup": {200},
        "jaccard_join": {202},
        "decontamination": {203},
        "bpe": set(),
    }
    output_by_id = {row.doc_id: row for row in docs.collect()}
    assert (
        output_by_id[201].text,
        output_by_id[201].n_chars,
        output_by_id[9001].token_ids,
    ) == ("own line", 8, [])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in output_by_id.values()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], {}, {})
        ).collect()
        == []
    )
