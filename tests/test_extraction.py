"""Tests for page extraction on handwritten pages and generated malformed HTML. All pages are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from patentloom.extraction import markup
from patentloom.extraction.pages import RECORD_FIELDS, parse_pages
from patentloom.plans.stages import page_placeholders
from patentloom.session import create_small_df
from tests.support.page_model import TreeBuilder, parse_page, select
from tests.support.samples import (
    NOT_FOUND_HTML,
    STATUS_LABEL,
    captures,
    citation_row,
    make_page,
    status_block,
    table,
    translation,
)
from tests.support.tables import assert_same_rows, write_crawl

PLACEHOLDERS = [("0", "0", "0", "0", "")]


def parse(spark, pages, publication_number="US1", error=None) -> list:
    rows = [(n, publication_number, html, error) for n, html in enumerate(pages)]
    captures_df = create_small_df(
        spark,
        rows,
        "capture_id bigint, publication_number string, html string, error string",
    )
    return sorted(
        parse_pages(captures_df, RECORD_FIELDS)
        .drop("publication_number", "error")
        .collect()
    )


def test_parses_us_page(spark):
    backward = [
        ("US900A*", "1999-02-03", "Acme", "Seal", "examiner"),
        ("NL800C", "1999-02-03", "", "Seal", ""),
    ]
    fields = (
        "Pump & valve; compact",
        "Moves water ",
        "First.Second",
        "1. A pump 2. A valve.",
        2,
        0,
        7,
        "Active",
    )
    assert_same_rows(
        parse(spark, [make_page()]),
        [(0, "good", None, *fields, backward, ['Doe, "Pumps"'], PLACEHOLDERS)],
    )


def test_extracts_only_translation_from_dutch_page(spark):
    claims = [
        translation("Een pomp;", "A pump; "),
        translation("Een klep.", "A valve."),
        "Niet vertaald.",
    ]
    html = make_page(
        description=f"<description><p>{translation('Het pompt.', 'It <b>zeer</b>pumps.<!--sic-->')}</p></description>",
        claims='<section id="claims">'
        + "".join(f"<claim>{claim}</claim>" for claim in claims)
        + "</section>",
    )
    [parsed] = parse(spark, [html], "NL5")
    assert (parsed.description, parsed.claims, parsed.total_number_of_claims) == (
        "It pumps.sic",
        "A pumpA valve.",
        3,
    )


def test_rejects_invalid_page_with_first_failure_reason(spark):
    overrides_by_reason = {
        "missing_title": {"title": "<h1>No id</h1>"},
        "bad_count": {"links": '<a href="#citedBy">Cited By (1,234)</a>'},
        "missing_status_value": {"status": STATUS_LABEL},
        "missing_text": {"description": ""},
        "missing_claims_section": {
            "claims": '<patent-text name="claims">1. A pump</patent-text>'
        },
        "bad_table": {"literature": '<h3 id="nplCitations">Nothing follows</h3>'},
    }
    overrides = list(overrides_by_reason.values())
    single_fault_pages = [make_page(**override) for override in overrides]
    multi_fault_pages = [
        make_page(
            **{
                name: html
                for override in overrides[n:]
                for name, html in override.items()
            }
        )
        for n in range(len(overrides))
    ]
    parsed_rows = parse(spark, single_fault_pages + multi_fault_pages)
    assert [(row.outcome, row.reason) for row in parsed_rows] == [
        ("rejected", reason) for reason in overrides_by_reason
    ] * 2
    assert all(row[name] is None for row in parsed_rows for name in RECORD_FIELDS)


def test_classifies_page_load_failures(spark):
    false_footers = '<!-- <p class="footer"> --><script>"<p class=footer>"</script><p class="footer-hint">'
    pages = [
        NOT_FOUND_HTML,
        make_page(head="<title>US404 - Error handling</title>"),
        make_page(footer=false_footers),
        "",
        None,
    ]
    assert [row.outcome for row in parse(spark, pages)] == [
        "not_found",
        "good",
        "incomplete",
        "incomplete",
        "incomplete",
    ]
    assert {row.outcome for row in parse(spark, pages, error="")} == {"fetch_error"}


def test_distinguishes_missing_heading_empty_table_and_shared_table(spark):
    divider = '<div class="tr"> Family To Family Citations</div>'
    missing_heading, empty_table, shared_table, short_row = parse(
        spark,
        [
            make_page(backward="", literature=""),
            make_page(
                backward=table("patentCitations", divider),
                literature=table("nplCitations"),
            ),
            make_page(
                backward='<h3 id="patentCitations"></h3>',
                forward=table("citedBy", citation_row("US7"), citation_row("US7")),
            ),
            make_page(
                backward=table(
                    "patentCitations",
                    '<div class="tr"><span class="td">US7</span></div>',
                )
            ),
        ],
    )
    assert (missing_heading.backward, missing_heading.literature) == (
        PLACEHOLDERS,
        ["0"],
    )
    assert (empty_table.backward, empty_table.literature) == ([], [])
    assert (
        shared_table.backward == shared_table.forward
        and len(shared_table.backward) == 2
    )
    assert short_row.reason == "bad_table"


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<span>",
    "</span>",
    "<p>",
    "</P>",
    "<b>",
    "</b >",
    "<br>",
    "<i/>",
    "</section>",
    "</h1>",
    "<claim>",
    "</claim>",
    "<description>",
    "<img alt='a > b' src=x>",
    '<div class="tr">',
    "<SPAN CLASS='x td'>",
    "<h1 id=title>",
    '<span class=" notranslate  style-scope patent-text">',
    "<!-- <div> -->",
    "<!-- -->",
    "<script>a<b;'</div>'</script>",
    "<style>p>b{}</style>",
    "text",
    " ",
    "\n ",
    ";",
    "&amp;",
    "&nbsp;",
    "&#32;",
    "&#x3b2;",
    "1 < 2",
    "Family",
    status_block("Odd"),
]


def test_fuzzed_pages_match_tree_model(spark):
    rng, pages = random.Random(3), []
    for _ in range(1500):
        fragments = make_page().replace("<", "\0<").split("\0")
        for _ in range(rng.randint(1, 10)):
            fragments.insert(
                rng.randint(4, len(fragments)),
                "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(1, 4))),
            )
        pages.append("".join(fragments))
    for publication_number in ("US1", "NL1"):
        model_results = [parse_page(html, publication_number) for html in pages]
        expected = [
            (n, *map(result.get, ("outcome", "reason", *RECORD_FIELDS)))
            for n, result in enumerate(model_results)
        ]
        assert sum(result["outcome"] == "good" for result in model_results) > 500
        assert_same_rows(parse(spark, pages, publication_number), expected)


def test_page_truncated_at_any_offset_matches_tree_model(spark):
    pages = [
        full_html[:end]
        for full_html in (make_page(), NOT_FOUND_HTML)
        for end in range(len(full_html) + 1)
    ]
    expected = [(n, parse_page(html, "US1")["outcome"]) for n, html in enumerate(pages)]
    assert [row[:2] for row in parse(spark, pages)] == expected


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_index_row_lookup_matches_full_parse_tree(html):
    index = markup.Page(html, False)
    tree = TreeBuilder(html).root
    assert index.text(index.first(markup.ROW)) == next(
        (row.text for row in select(tree.descendants(), "div", "tr")), None
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, *"<>/!=\"'&#-?", "&#xD800;", "<a ", "<script"]
        )
        | st.text(max_size=3)
    ).map("".join),
    st.booleans(),
)
def test_index_does_not_raise_on_arbitrary_input(fuzzed_html, is_dutch):
    index = markup.Page(
        make_page(footer="", claims=f'<section id="claims"><claim>{fuzzed_html}'),
        is_dutch,
    )
    for _, extract in markup.FRAGMENTS.values():
        extract(index)


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        "<script ",
        '<a b="',
        "<div>",
        "<div></b>",
        "<p><b><i></b>",
        "<",
        "&#1111111111",
    ],
)
def test_parses_pathological_pages_in_linear_time(piece):
    start_time = time.perf_counter()
    markup.Page(f"<p>&#{'1' * 5000}" + piece * 200_000, False)
    assert time.perf_counter() - start_time < 10


def test_non_patent_pages_produce_no_records(spark, data_dir):
    web_pages_df = spark.read.parquet(str(data_dir / "sf0.001" / "pages.parquet"))
    captures_df = web_pages_df.select(
        "html",
        col("url").alias("publication_number"),
        lit(None).cast("string").alias("error"),
    )
    assert {
        tuple(row)
        for row in parse_pages(captures_df).select("outcome", "reason").collect()
    } <= {
        ("incomplete", None),
        ("not_found", None),
        ("rejected", "missing_title"),
    }


def test_decodes_numeric_entities_by_value_regardless_of_length():
    zeros = "0" * 5_000
    parsed = markup.Page(f"<p>&#{zeros}65;&#{zeros};&#1{zeros};&#000001114109;", False)
    assert parsed.text(parsed.first("p")) == "A\ufffd\ufffd\U0010fffd"


def test_citation_resembling_placeholder_is_not_flagged(spark, tmp_path):
    html = make_page(backward=table("patentCitations", citation_row("0")))
    crawl = write_crawl(tmp_path, {"captures": captures(("US1", 1, html))})
    assert page_placeholders(spark, crawl.folder).collect() == [(1, "forward")]
