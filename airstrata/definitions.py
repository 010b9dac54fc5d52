"""Reference SQL definitions of the queries, in DuckDB's dialect.

They specify the expected results without regard to scale, and the tests compare the Spark jobs
against them. Each is stored in the ``sql`` directory of its query's package and may use the
shared CTEs in ``terms.sql``.
"""

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Return the complete reference SQL for query ``name`` in an importable ``package``."""
    return prepend_shared_ctes(
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``readings`` and ``pairs``, to a SQL statement."""
    ctes = (files("airstrata") / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"
