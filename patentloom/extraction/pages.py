"""Classify captured pages and extract their fields in a single pass.

The HTML is parsed and dropped in the task that reads it, so it is never shuffled. One Arrow-batched step
extracts the raw fragments needed for the requested fields. All later steps are Spark expressions.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    get,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patentloom.extraction.markup import CITATION_CELLS, FRAGMENTS, Page
from patentloom.functions.patents import (
    citation_origin,
    claims_heading_count,
    compact_citation_number,
    is_dutch,
    literature_title,
    parenthesised_count,
)
from patentloom.functions.text import ANY_WHITESPACE, fold_fragments, scrub, strip
from patentloom.schemas import (
    CITATION_LISTS,
    LITERATURE_FIELDS,
    PAGE_FIELDS,
    PLACEHOLDER,
)

#: All fields of a nested record: the patent fields and the three citation lists.
RECORD_FIELDS = (*PAGE_FIELDS, *CITATION_LISTS.values())

NOT_FOUND_TITLE = "Error 404"
#: Matches the start of a citation table's header row or family divider row.
_NON_ENTRY_ROW_PATTERN = rf"\A{ANY_WHITESPACE}*+(?:Publication|Family)"
#: Results are returned in small slices so that the JVM can clean one while Python parses the next.
_PAGES_PER_SLICE = 256


def classify_captures(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with ``is_not_found``, ``has_footer`` and ``state``.

    ``state`` is the first match among ``fetch_error``, ``not_found``, ``incomplete`` and ``ready``.
    """
    fragments = _extract_fragments(captures, ["head_title", "has_footer"])
    return fragments.select(
        *_passthrough_columns(captures),
        _is_not_found().alias("is_not_found"),
        "has_footer",
        coalesce(_load_failure_reason(), lit("ready")).alias("state"),
    )


def parse_pages(captures: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace ``html`` with ``outcome``, ``reason`` and ``fields`` (any of ``RECORD_FIELDS`` or ``absent_lists``).

    ``outcome`` is the first match among ``fetch_error``, ``not_found``, ``incomplete``, ``rejected``
    and ``good``. ``reason`` is the first validation error of a rejected page. The fields are null unless the
    outcome is ``good``, so a malformed page can never fail the job or produce a partial record.
    """
    required_fragments = [
        *_VALIDATION_FRAGMENTS,
        *(fragment for name in fields for fragment in _FIELD_SPECS[name].fragments),
    ]
    classified = (
        _extract_fragments(captures, list(dict.fromkeys(required_fragments)))
        .withColumn("_failure", _load_failure_reason())
        .withColumn("reason", when(col("_failure").isNull(), _first_validation_error()))
        .withColumn(
            "outcome",
            coalesce(
                "_failure", when(col("reason").isNull(), "good").otherwise("rejected")
            ),
        )
    )
    return classified.select(
        *_passthrough_columns(captures),
        "outcome",
        "reason",
        *map(_build_field_column, fields),
    )


def parse_valid_pages(captures: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Run ``parse_pages`` and keep only the pages with outcome ``good``."""
    fetched = captures.where(col("error").isNull())
    return (
        parse_pages(fetched, fields)
        .where(col("outcome") == "good")
        .drop("outcome", "reason")
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return a quarantine row for each parsed page that failed validation."""
    return pages.where(col("reason").isNotNull()).select(
        "capture_id", "publication_number", "reason"
    )


def _passthrough_columns(captures: DataFrame) -> list[str]:
    return [name for name in captures.columns if name not in ("html", "url")]


def _extract_fragments(captures: DataFrame, fragment_names: Sequence[str]) -> DataFrame:
    passthrough_schema = captures.select(*_passthrough_columns(captures)).schema
    fragment_schema = StructType.fromDDL(
        ", ".join(f"{name} {FRAGMENTS[name][0]}" for name in fragment_names)
    )
    arrow_types = [to_arrow_type(field.dataType) for field in fragment_schema]
    extractors = [FRAGMENTS[name][1] for name in fragment_names]

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [[] for _ in extractors]
        for html, is_dutch_page in zip(batch["html"], batch["is_dutch"].to_pylist()):
            page = Page(html.as_py() or "", is_dutch_page)
            for column, extractor in zip(columns, extractors):
                column.append(extractor(page))
        arrays = [
            *batch.select(passthrough_schema.names).columns,
            *map(pa.array, columns, arrow_types),
        ]
        return pa.record_batch(arrays, [*passthrough_schema.names, *fragment_names])

    def extract_in_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_SLICE):
                yield extract_batch(batch.slice(start, _PAGES_PER_SLICE))

    pages = captures.select(
        *passthrough_schema.names,
        make_valid_utf8("html").alias("html"),
        is_dutch(col("publication_number")).alias("is_dutch"),
    )
    return pages.mapInArrow(
        extract_in_slices, StructType([*passthrough_schema, *fragment_schema])
    )


_VALIDATION_FRAGMENTS = (
    "head_title",
    "has_footer",
    "title",
    "cited_by_label",
    "citations_label",
    "status_text",
    "has_us_text",
    "has_claims_section",
    "lacks_table",
    "short_rows",
)


def _is_not_found() -> Column:
    return coalesce(col("head_title").contains(NOT_FOUND_TITLE), lit(False))


def _load_failure_reason() -> Column:
    return (
        when(col("error").isNotNull(), "fetch_error")
        .when(_is_not_found(), "not_found")
        .when(~col("has_footer"), "incomplete")
    )


@cache
def _first_validation_error() -> Column:
    has_invalid_count = (
        _declared_total(col("cited_by_label")).isNull()
        | _declared_total(col("citations_label")).isNull()
    )
    return (
        when(col("title").isNull(), "missing_title")
        .when(has_invalid_count, "bad_count")
        .when(col("status_text").isNull(), "missing_status_value")
        .when(
            ~is_dutch(col("publication_number")) & ~col("has_us_text"), "missing_text"
        )
        .when(~col("has_claims_section"), "missing_claims_section")
        .when(col("lacks_table") | exists("short_rows", _is_entry), "bad_table")
    )


def _is_entry(row_text: Column) -> Column:
    return ~row_text.rlike(_NON_ENTRY_ROW_PATTERN)


def _declared_total(label: Column) -> Column:
    return when(label.isNull(), 0).otherwise(parenthesised_count(label))


def _claim_count(heading: Column, n_elements: Column) -> Column:
    return when(is_dutch(col("publication_number")), n_elements).otherwise(
        claims_heading_count(heading)
    )


def _parse_citations(rows: Column) -> Column:
    """Parse citation table entries. A missing heading yields one placeholder; an empty table yields no entries."""

    def parse_entry(row: Column) -> Column:
        number, _, publication_date, assignee, title = (
            get(row["cells"], index) for index in range(CITATION_CELLS)
        )
        return struct(
            compact_citation_number(number).alias("patent_citation"),
            strip(publication_date).alias("publication_date"),
            strip(assignee).alias("assignee"),
            strip(title).alias("title"),
            citation_origin(number).alias("cited_by"),
        )

    placeholder = struct(
        *[lit(PLACEHOLDER).alias(name) for name in LITERATURE_FIELDS],
        lit("").alias("cited_by"),
    )
    return coalesce(
        transform(F.filter(rows, lambda row: _is_entry(row["text"])), parse_entry),
        array(placeholder),
    )


def _parse_literature(rows: Column) -> Column:
    """Parse the titles of a literature table. The first row is always skipped as the header."""
    entries = F.filter(rows, lambda _, index: index > 0)
    return coalesce(transform(entries, literature_title), array(lit(PLACEHOLDER)))


class _FieldSpec(NamedTuple):
    fragments: tuple[str, ...]
    clean: Callable[..., Column]


_FIELD_SPECS = {
    "patent_title": _FieldSpec(("title",), strip),
    "abstract": _FieldSpec(("abstract_text",), lambda text: scrub(strip(text))),
    "description": _FieldSpec(("description_fragments",), fold_fragments),
    "claims": _FieldSpec(("claim_fragments",), fold_fragments),
    "total_number_of_claims": _FieldSpec(
        ("claims_heading", "n_claim_elements"), _claim_count
    ),
    "total_cited_by": _FieldSpec(("cited_by_label",), _declared_total),
    "total_patent_citations": _FieldSpec(("citations_label",), _declared_total),
    "status": _FieldSpec(("status_text",), strip),
    "backward": _FieldSpec(("backward_rows",), _parse_citations),
    "literature": _FieldSpec(("literature_rows",), _parse_literature),
    "forward": _FieldSpec(("forward_rows",), _parse_citations),
    "absent_lists": _FieldSpec(("absent_headings",), lambda names: names),
}


@cache
def _build_field_column(name: str) -> Column:
    """Build a field's column expression. Cached because this takes longer than parsing a small micro-batch."""
    fragments, clean = _FIELD_SPECS[name]
    return when(col("outcome") == "good", clean(*map(col, fragments))).alias(name)
