"""Queries that run individual ingest stages on a crawl, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from patentloom.extraction import pages, records
from patentloom.functions import patents
from patentloom.functions.cells import integer_value, present
from patentloom.jobs import ingest, lists
from patentloom.operators import progress, reconcile, stored, worklist
from patentloom.operators.attempts import resolve_attempts, add_decisions
from patentloom.operators.joins import union_with_label
from patentloom.plans.pages import extract_page_fields
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    CITATION_LISTS,
    COUNTRY_WORKLIST_LAYOUTS,
    LITERATURE_CITATIONS_TABLE,
    PAGE_FIELDS,
    PATENTS_TABLE,
)
from patentloom.sources.crawl import Crawl
from patentloom.sources.store import PatentStore


def listed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the US worklist rows that have a key."""
    return Crawl(spark, folder)["worklist_us"].where(
        present(col("patent_num")).isNotNull()
    )


def numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric keys of the Dutch worklist, as both raw values and parsed integers."""
    worklist_df = Crawl(spark, folder)["worklist_nl"]
    return worklist_df.select(
        "src_order",
        "appln_nr_original",
        integer_value(col("appln_nr_original")).alias("number"),
    ).dropna()


def first_list_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the US worklist, keeping the first row per key."""
    return worklist.deduplicate_worklist(
        Crawl(spark, folder)["worklist_us"], "patent_num", "year", "firm"
    )


def listed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publication number and page URL for each cleaned key in both raw worklists."""
    crawl = Crawl(spark, folder)
    cleaned_worklists = {
        country: worklist.clean_worklist(crawl[layout.table], country).drop(layout.key)
        for country, layout in COUNTRY_WORKLIST_LAYOUTS.items()
    }
    return union_with_label(cleaned_worklists, "country").withColumn(
        "url", patents.page_url(col("publication_number"))
    )


def list_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position and crawl batch of each row in the prepared worklist."""
    return worklist.assign_chunks(
        Crawl(spark, folder)["worklist_prepared"].select("src_order"),
        lists.ROWS_PER_FILE,
    )


def unstored_list_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned Dutch worklist rows that have no matching row in the store."""
    crawl = Crawl(spark, folder)
    return progress.not_stored(
        worklist.clean_worklist(crawl["worklist_nl"], "NL"), crawl[PATENTS_TABLE]
    ).select("src_order", "publication_number")


def unfinished_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated patents in the prepared worklist that are pending ingest (new or tombstone-only)."""
    crawl = Crawl(spark, folder)
    worklist_df = ingest.with_ingest_status(
        ingest.deduplicate_prepared_patents(crawl["worklist_prepared"]),
        crawl[PATENTS_TABLE],
        ingest.IngestPolicy(),
    )
    return worklist_df.where("is_pending").select(
        "publication_number", "original_number", "row_idx", "has_tombstone"
    )


def listed_page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patent in the prepared worklist with the capture that determines its outcome, or ``no_page``."""
    crawl = Crawl(spark, folder)
    decisions_df = add_decisions(
        ingest.deduplicate_prepared_patents(crawl["worklist_prepared"]),
        pages.parse_pages(crawl.pages()),
    )
    return decisions_df.select("publication_number", "outcome", "capture_id")


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of patents with at least one stored row."""
    return stored.get_stored_keys(Crawl(spark, folder)[PATENTS_TABLE])


def retryable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of stored patents that were previously marked as not found."""
    return stored.get_retryable_keys(Crawl(spark, folder)[PATENTS_TABLE])


def settled_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of stored patents that do not need to be fetched again."""
    return stored.get_settled_keys(Crawl(spark, folder)[PATENTS_TABLE])


def stored_backward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a new store with the backward citations table and read the full table back."""
    return (
        Crawl(spark, folder)
        .new_store(BACKWARD_CITATIONS_TABLE)
        .table(BACKWARD_CITATIONS_TABLE)
    )


def new_store_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in a new store seeded with only the patents table. The other three tables are created empty."""
    return reconcile.count_shard_rows(
        Crawl(spark, folder).new_store(PATENTS_TABLE).create().stored_tables()
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows per table and shard."""
    return reconcile.count_shard_rows(Crawl(spark, folder).stored_tables())


def csv_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the CSV records per table and shard in previous exports."""
    return reconcile.count_csv_records(
        reconcile.split_export_files(Crawl(spark, folder)["export_files"])
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each capture's outcome and, for valid captures, the full nested record."""
    parsed_df = pages.parse_pages(Crawl(spark, folder).pages(), pages.RECORD_FIELDS)
    return parsed_df.select(
        "capture_id", "publication_number", "outcome", "reason", *pages.RECORD_FIELDS
    )


def page_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid page's claim count, which is declared on US pages and computed for Dutch pages."""
    return extract_page_fields(Crawl(spark, folder).pages(), "total_number_of_claims")


def page_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the citation lists of each valid page that get only a placeholder because their heading is missing."""
    valid_pages_df = extract_page_fields(Crawl(spark, folder).pages(), "absent_lists")
    return valid_pages_df.select(
        "capture_id", explode("absent_lists").alias("citation_list")
    )


def tombstone_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build a tombstone row for each captured patent whose page is still not found on the final attempt."""
    decisions_df = resolve_attempts(pages.parse_pages(Crawl(spark, folder).pages()))
    return records.add_tombstone_fields(
        decisions_df.where(col("result") == "tombstone")
    ).select("publication_number", *PAGE_FIELDS)


def _rebuild_store(crawl: Crawl) -> PatentStore:
    store_path = crawl.output("store")
    ingest.ingest_all_captured(crawl.spark, crawl.path("captures"), store_path)
    return PatentStore(crawl.spark, store_path)


def appended_patent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all captures into an empty store and return the patents table, including ids."""
    return _rebuild_store(Crawl(spark, folder)).table(PATENTS_TABLE).drop("shard")


def appended_citation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all captures into an empty store and return the union of the three citation tables, including ids."""
    store = _rebuild_store(Crawl(spark, folder))
    tables = {table: store.table(table).drop("shard") for table in CITATION_LISTS}
    return union_with_label(
        tables
        | {
            LITERATURE_CITATIONS_TABLE: tables[LITERATURE_CITATIONS_TABLE].withColumn(
                "cited_by", lit(None).cast("string")
            )
        }
    )
