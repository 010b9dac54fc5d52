"""Tests that corpus queries expressible in SQL match their reference SQL definitions."""

import pytest

from airstrata.definitions import load_sql_definition
from airstrata.llm import queries
from tests.comparison import assert_same_rows, connect


@pytest.mark.parametrize("name", ["nearest_vectors", "repeated_words"])
def test_query_matches_sql_definition(spark, small_fleet, name):
    conn = connect(small_fleet)
    for table in ("documents", "embeddings"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{small_fleet}/{table}.parquet'"
        )
    expected = conn.sql(load_sql_definition("airstrata.llm", name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, small_fleet), expected)
