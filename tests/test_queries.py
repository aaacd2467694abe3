"""Validate every query with an exact result against its reference SQL or Python reference model."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from patentloom.plans import has_reference_sql, reference_sql
from patentloom.plans.catalog import QUERIES
from tests.support import crawl_model, graph_model
from tests.support.tables import assert_same_rows, write_crawl

REFERENCE_MODELS = {
    name: getattr(module, name)
    for module in (crawl_model, graph_model)
    for name in QUERIES
    if hasattr(module, name)
}
QUERIES_WITH_REFERENCE_SQL = list(filter(has_reference_sql, QUERIES))
_CATALOGUE = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
#: Column names and types for each query, as documented in docs/queries.md.
DOCUMENTED_COLUMNS = {
    name: re.findall(r"`(\w+) (\S+)`", columns)
    for name, columns in re.findall(
        r"^### `(\w+)`$.*?^- Columns: ([^\n]*)", _CATALOGUE, re.MULTILINE | re.DOTALL
    )
}


@pytest.fixture(scope="module")
def results(request, spark, crawl):
    """Return a (columns, rows) future per selected query. Queries run concurrently, as each leaves most cores idle."""

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, crawl.folder)
        assert result_df.dtypes == DOCUMENTED_COLUMNS[name]
        return result_df.columns, result_df.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(reversed(query_names))
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(crawl, results, name):
    (columns, rows), (expected_columns, expected_rows) = results[
        name
    ].result(), crawl.sql(reference_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_query_matches_reference_model(crawl, results, name):
    _, rows = results[name].result()
    assert_same_rows(rows, REFERENCE_MODELS[name](crawl))


def test_only_exempt_queries_lack_reference_implementation():
    assert QUERIES.keys() - REFERENCE_MODELS.keys() - set(
        QUERIES_WITH_REFERENCE_SQL
    ) == {
        "amended_claim_trees",
        "approx_distinct_citers",
        "approx_heavy_assignees",
        "approx_indirect_citers",
        "approx_stored_key_filter",
        "approx_text_length_quantiles",
        "claim_dependency_trees",
        "classify_patent_industry",
        "cluster_patent_topics",
        "nearest_patents_by_text",
        "predict_citation_impact",
        "predict_examiner_citations",
        "recommend_prior_art",
        "technology_communities",
    }


def test_all_queries_return_documented_schema_and_no_rows_for_empty_crawl(
    spark, tmp_path
):
    crawl_dir = write_crawl(tmp_path, {}).folder

    def try_run_query(query) -> tuple[list, int] | str:
        try:
            result_df = query(spark, crawl_dir)
            return result_df.dtypes, len(result_df.collect())
        except Exception as error:
            return repr(error)

    with ThreadPoolExecutor(4) as pool:
        outcomes = dict(zip(QUERIES, pool.map(try_run_query, QUERIES.values())))
    assert {
        name: actual
        for name, actual in outcomes.items()
        if actual != (DOCUMENTED_COLUMNS.get(name), 0)
    } == {}
    assert list(DOCUMENTED_COLUMNS) == list(QUERIES)
