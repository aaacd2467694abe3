"""Queries over the captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patentloom.extraction import pages
from patentloom.extraction.records import explode_citations
from patentloom.functions.patents import is_dutch
from patentloom.operators import attempts
from patentloom.persistence.scratch import save
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
)
from patentloom.sources.crawl import Crawl

_BODY_FIELDS = ("claims", "description", "total_number_of_claims")


def extract_page_fields(captures: DataFrame, *fields: str) -> DataFrame:
    """Extract the given fields from each valid capture, along with its capture id and publication number."""
    return pages.parse_valid_pages(captures, fields).select(
        "capture_id", "publication_number", *fields
    )


def _extract_citation_rows(captures: DataFrame, table: str) -> DataFrame:
    return explode_citations(
        extract_page_fields(captures, CITATION_LISTS[table]), table, "capture_id"
    )


def classify_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each capture as failed, not found, partially loaded or ready for extraction."""
    classified_df = pages.classify_captures(Crawl(spark, folder).pages())
    return classified_df.select(
        "capture_id", "publication_number", "is_not_found", "has_footer", "state"
    )


def reject_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of the loaded pages that fail extraction, each with its first rejection reason."""
    crawl = Crawl(spark, folder)
    return save(
        pages.rejected_pages(pages.parse_pages(crawl.pages())), crawl.output("rejects")
    )


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether to store a record, a tombstone or nothing for each captured patent.

    The record comes from the first valid capture. Only a 404 on a final attempt produces a tombstone.
    """
    return attempts.resolve_attempts(pages.parse_pages(Crawl(spark, folder).pages()))


def extract_front_matter(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, abstract, legal status and declared citation totals from each valid page.

    The declared totals may exceed the number of entries listed on the page.
    """
    fields = (
        "patent_title",
        "abstract",
        "status",
        "total_cited_by",
        "total_patent_citations",
    )
    return extract_page_fields(Crawl(spark, folder).pages(), *fields)


def extract_us_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the full claims, description and claim count from each valid US page."""
    return extract_page_fields(
        Crawl(spark, folder).pages().where(~is_dutch(col("publication_number"))),
        *_BODY_FIELDS
    )


def extract_nl_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the English translation of the claims and description from each valid Dutch page, excluding the source text."""
    return extract_page_fields(
        Crawl(spark, folder).pages().where(is_dutch(col("publication_number"))),
        *_BODY_FIELDS
    )


def extract_backward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cited patents from each valid page, in page order, including who added each citation.

    A missing section produces one placeholder row; an empty section produces no rows.
    """
    return _extract_citation_rows(
        Crawl(spark, folder).pages(), BACKWARD_CITATIONS_TABLE
    )


def extract_forward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the citing patents from each valid page, in page order, including who added each citation."""
    return _extract_citation_rows(Crawl(spark, folder).pages(), FORWARD_CITATIONS_TABLE)


def extract_literature_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the non-patent literature citations from each valid page, in page order."""
    return _extract_citation_rows(
        Crawl(spark, folder).pages(), LITERATURE_CITATIONS_TABLE
    )


def extract_patent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested record per patent with the fields and three citation lists from its first valid page."""
    crawl = Crawl(spark, folder)
    return save(
        attempts.get_first_good_pages(crawl.pages(), pages.RECORD_FIELDS),
        crawl.output("records"),
    )


def failed_patents_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of failed patents per crawl run, with the failure reason and whether a later run succeeded."""
    crawl = Crawl(spark, folder)
    return save(
        attempts.build_failure_history(pages.parse_pages(crawl.pages())),
        crawl.output("failures"),
    )


def retry_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of visits that succeeded on retry, by initial failure type, to inform the retry policy."""
    return attempts.compute_retry_yield(pages.parse_pages(Crawl(spark, folder).pages()))


def legal_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patent's legal status history across crawl runs, which the store lacks as it keeps only the first page."""
    return attempts.build_status_history(Crawl(spark, folder).pages())
