import duckdb
import pytest

from patentloom.llm import queries


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_substrings",
        "filter_interactions",
        "near_copy_groups",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, corpus, name):
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.read_parquet(f"{corpus.folder}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.reference_sql(name))
    actual = getattr(queries, name)(spark, corpus.folder)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
