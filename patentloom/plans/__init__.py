"""Named queries. Each takes a Spark session and a crawl folder, and returns a DataFrame.

Queries only wire the crawl's tables to jobs and operators, and never modify the crawl folder. Intermediate
output goes to the shared scratch space. Where a query can be expressed in SQL, ``sql/<name>.sql``
provides a DuckDB reference implementation as an independent check of the Spark code.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def has_reference_sql(query: str) -> bool:
    return (_SQL_DIR / f"{query}.sql").is_file()


def reference_sql(query: str) -> str:
    """Load the SQL that must return the same rows as the named query. It reads views named after the crawl's tables."""
    return prepend_shared_ctes((_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (links, edges, current records, etc.) to a SQL statement."""
    shared_ctes = (_SQL_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
