"""Contract tests for all operators: nulls, duplicate rows, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, concat, expr, lit, when

from patentloom.llm.bpe import decode_ids, encode_texts
from patentloom.llm.corpus import load_default_vocabulary
from patentloom.llm.decontamination import find_contamination
from patentloom.llm.language_id import identify_languages, fit_language_model
from patentloom.llm.licenses import scan_licenses
from patentloom.llm.near_dedup import group_near_copies
from patentloom.llm.pii import pseudonymise
from patentloom.llm.quality_classifier import fit_and_select
from patentloom.llm.quality_rules import (
    apply_cascade,
    plan_cascade,
    build_standard_rules,
    compute_text_metrics,
)
from patentloom.llm.substring_dedup import remove_repeated_spans
from patentloom.llm.url_filter import RULES_SCHEMA, apply_url_rules
from patentloom.session import create_small_df
from tests.llm.samples import collect_sorted, generate_text

# The URL and email address are synthetic.
MARKED = f"http://a.example/ {generate_text(0, 60)} MIT License jo@a.example"
PLAIN = generate_text(1, 60)
ROWS = [
    (1, MARKED),
    (2, MARKED),
    (2, MARKED),
    (None, MARKED),
    (None, PLAIN),
    (1, PLAIN),
]
ROWS += [(3, None), (None, None), (4, ""), (5, "broken")]
#: Column names that the operators use internally or that need quoting.
EXTRA_COLUMNS = "doc words tokens start width hash key point node group digest count rank _range _ __ x_1 a.b".split()


def table(docs, rows, schema):
    return create_small_df(docs.sparkSession, rows, schema)


def check_rules(docs):
    return apply_cascade(
        docs,
        plan_cascade(docs, build_standard_rules(compute_text_metrics(col("text")))),
    )


def guess_languages(docs):
    return identify_languages(
        docs, fit_language_model(docs.withColumn("lang", when(col("doc_id") > 0, "en")))
    )


def decontaminate(docs):
    return find_contamination(
        docs, table(docs, [(1, MARKED), (None, None)], "item_id long, text string")
    )


def round_trip(docs):
    vocabulary = load_default_vocabulary()
    return decode_ids(encode_texts(docs, vocabulary), vocabulary)


def select(docs):
    return fit_and_select(
        docs,
        table(
            docs, [(1, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int"
        ),
    )


def filter_urls(docs):
    return apply_url_rules(
        docs, table(docs, [("example", "/", "block")], RULES_SCHEMA), url_col="text"
    )


#: Maps each name to (operator, one output column, SQL predicate on that output, expected matching row indices).
OPERATORS = {
    "quality_rules": (check_rules, "kept", "kept", [0, 1, 2, 3, 4, 5]),
    "language_id": (guess_languages, "lang_pred", "lang_pred = 'und'", [6, 7, 8]),
    "decontamination": (decontaminate, "contaminated", "contaminated", [0, 1, 2, 3]),
    "bpe": (
        round_trip,
        "ids",
        "decoded = coalesce(make_valid_utf8(text), '')",
        list(range(10)),
    ),
    "pii": (
        lambda docs: pseudonymise(docs, b"made up"),
        "entities",
        "size(entities) = 1",
        [0, 1, 2, 3],
    ),
    "substring_dedup": (remove_repeated_spans, "n_removed", "n_removed > 0", [1, 2]),
    "quality_classifier": (select, "kept", "kept", [0, 1, 2, 3, 4, 5, 9]),
    "near_dedup": (group_near_copies, "kept", "NOT kept", [1, 2]),
    "licenses": (scan_licenses, "licenses", "size(licenses) = 1", [0, 1, 2, 3]),
    "url_filter": (filter_urls, "verdict", "verdict = 'block'", [0, 1, 2, 3]),
}


def create_edge_case_df(spark, rows):
    docs = create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "row int, doc_id long, text string",
    )
    # Inject a synthetic invalid UTF-8 byte sequence.
    return docs.withColumn("text", expr("if(text = 'broken', string(X'61FF62'), text)"))


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return futures of (input columns, output columns, rows). Operators run concurrently as each leaves cores idle."""

    def run_operator(name: str, n_rows: int) -> tuple[list[str], list[str], list]:
        operator, output_col, predicate, _ = OPERATORS[name]
        sentinel_columns = {
            column: concat(lit("own"), "row") for column in [*EXTRA_COLUMNS, output_col]
        }
        docs = create_edge_case_df(spark, ROWS[:n_rows]).withColumns(sentinel_columns)
        result = operator(docs)
        return (
            docs.columns,
            result.columns,
            collect_sorted(result.withColumn("holds", expr(predicate))),
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, n_rows): pool.submit(run_operator, name, n_rows)
            for name in OPERATORS
            for n_rows in (len(ROWS), 0)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(outcomes, name):
    (input_columns, columns, rows), expected_matches = (
        outcomes[name, len(ROWS)].result(),
        OPERATORS[name][-1],
    )
    assert columns[: len(input_columns)] == input_columns and len(set(columns)) == len(
        columns
    )
    assert [(row.row, row.holds) for row in rows] == [
        (i, i in expected_matches) for i in range(len(ROWS))
    ]
    assert all(
        row[column] == f"own{row.row}" for row in rows for column in EXTRA_COLUMNS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_same_columns_and_no_rows(outcomes, name):
    _, columns, rows = outcomes[name, 0].result()
    assert (columns, rows) == (outcomes[name, len(ROWS)].result()[1], [])
