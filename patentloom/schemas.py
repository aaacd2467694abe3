"""Explicit schemas for the crawl inputs and the four stored tables. Schema inference is never used."""

from typing import NamedTuple

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PATENTS_TABLE = "patent_datas"
BACKWARD_CITATIONS_TABLE = "patent_citations"
LITERATURE_CITATIONS_TABLE = "non_patent_citations"
FORWARD_CITATIONS_TABLE = "data_cited_by"

#: The status of a tombstone row, which records that a page was not found.
TOMBSTONE_STATUS = "404"
#: The fill value of the single citation row stored when a page lacks that citation heading.
PLACEHOLDER = "0"
#: The default shard, for patents that are not sharded by worklist position.
MAIN_SHARD = "main"
#: The last attempt a fetch worker makes before it stops retrying a patent.
FINAL_ATTEMPT = 3

TEXT_FIELDS = ("patent_title", "abstract", "description", "claims")
#: The fields that describe an invention's subject matter. Descriptions are mostly background and boilerplate.
SUBJECT_FIELDS = ("patent_title", "abstract", "claims")
TOTAL_FIELDS = ("total_number_of_claims", "total_cited_by", "total_patent_citations")
PAGE_FIELDS = (*TEXT_FIELDS, *TOTAL_FIELDS, "status")
LITERATURE_FIELDS = ("patent_citation", "publication_date", "assignee", "title")
CITATION_FIELDS = (*LITERATURE_FIELDS, "cited_by")

#: The string columns of each stored table. In the schema they come between ``id`` and ``shard``.
STORED_COLUMNS = {
    PATENTS_TABLE: ("publication_number", "original_number", *PAGE_FIELDS),
    BACKWARD_CITATIONS_TABLE: ("publication_number", *CITATION_FIELDS),
    LITERATURE_CITATIONS_TABLE: ("publication_number", *LITERATURE_FIELDS),
    FORWARD_CITATIONS_TABLE: ("publication_number", *CITATION_FIELDS),
}
STORED_TABLES = tuple(STORED_COLUMNS)
#: Maps each citation table to the array field of a nested record that populates it.
CITATION_LISTS = {
    BACKWARD_CITATIONS_TABLE: "backward",
    LITERATURE_CITATIONS_TABLE: "literature",
    FORWARD_CITATIONS_TABLE: "forward",
}

#: Sort keys that put stored rows in insertion order.
INSERT_ORDER = ("shard", "id")
#: Sort keys that put a patent's captures in fetch order.
FETCH_ORDER = ("run_no", "attempt", "capture_id")


def string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def export_schema(table: str) -> StructType:
    """Return the schema of a single shard of a stored table, as used in database files and CSV exports."""
    return StructType(
        [StructField("id", LongType()), *string_fields(*STORED_COLUMNS[table])]
    )


def stored_schema(table: str) -> StructType:
    """Return the schema of a stored table across all shards, including the ``shard`` column."""
    return export_schema(table).add("shard", StringType())


def _worklist_schema(*names: str) -> StructType:
    return StructType([StructField("src_order", LongType()), *string_fields(*names)])


CAPTURES_SCHEMA = StructType(
    [
        StructField("capture_id", LongType()),
        StructField("publication_number", StringType()),
        StructField("run_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        *string_fields("url", "html", "error"),
    ]
)

#: The tables of later filings, which replace or edit a patent's claims.
FILING_TABLES = ("amended_claims", "revised_claims")
_FILINGS_SCHEMA = StructType(
    [
        StructField("amendment_id", LongType()),
        *string_fields("publication_number", "claims"),
    ]
)

#: The schema of every table in a crawl folder, keyed by table name.
CRAWL_TABLE_SCHEMAS = {
    "worklist_nl": _worklist_schema("appln_nr_original", "firm"),
    "worklist_us": _worklist_schema("patent_num", "year", "firm"),
    "worklist_prepared": _worklist_schema("publication_number", "patent_num", "sic"),
    "worklist_files": StructType(string_fields("file_name", "country", "content")),
    "captures": CAPTURES_SCHEMA,
    "recaptures": CAPTURES_SCHEMA,
    "export_files": StructType(
        string_fields("file_name", "shard", "table_name", "content")
    ),
    **dict.fromkeys(FILING_TABLES, _FILINGS_SCHEMA),
    **{table: stored_schema(table) for table in STORED_TABLES},
}


class WorklistLayout(NamedTuple):
    """A worklist format: its table name in a crawl folder, its CSV separator and its key column."""

    table: str
    separator: str
    key: str


COUNTRY_WORKLIST_LAYOUTS = {
    "NL": WorklistLayout("worklist_nl", ";", "appln_nr_original"),
    "US": WorklistLayout("worklist_us", ",", "patent_num"),
}
PREPARED_WORKLIST_LAYOUT = WorklistLayout(
    "worklist_prepared", ",", "publication_number"
)


def get_worklist_layout(country: str) -> WorklistLayout:
    if country not in COUNTRY_WORKLIST_LAYOUTS:
        raise ValueError(
            f"unknown country {country!r}; expected one of {', '.join(COUNTRY_WORKLIST_LAYOUTS)}"
        )
    return COUNTRY_WORKLIST_LAYOUTS[country]
