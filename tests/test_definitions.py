"""Every query with a SQL definition returns the same result as that definition."""

from importlib.resources import files

import pytest

from airstrata.cli import get_table_queries
from airstrata.definitions import load_sql_definition
from tests.comparison import assert_matches_sql

QUERIES = get_table_queries()
PACKAGES = {
    name: query.__module__.rpartition(".")[0] for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files(PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    statement = load_sql_definition(PACKAGES[name], name)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("fleet", ["odd_fleet", "small_fleet"])
def test_query_matches_sql_definition(spark, request, fleet, name):
    assert_query_matches_sql(spark, name, request.getfixturevalue(fleet))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_with_hot_keys_and_broadcast_disabled(spark, odd_fleet, name):
    assert_query_matches_sql(spark, name, odd_fleet)
