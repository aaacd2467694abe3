"""Queries that run the streaming jobs until all of the crawl's files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from patentloom.functions.patents import is_tombstone
from patentloom.jobs.ingest import read_ingested_patents
from patentloom.operators.ordering import last_per_key
from patentloom.persistence.table_set import Version
from patentloom.schemas import FORWARD_CITATIONS_TABLE, PATENTS_TABLE
from patentloom.sources.crawl import Crawl
from patentloom.sources.store import PatentStore
from patentloom.streaming.citations import count_arriving_citations
from patentloom.streaming.ingest import ingest_arriving_captures, queue_arriving_keys
from patentloom.streaming.monitors import count_hourly_outcomes, track_retry_sessions


def get_last_appended_rows(
    store: PatentStore, since: Version | None = None
) -> DataFrame:
    """Return the latest appended row per patent. This is its record if it has one, as nothing is appended after a record."""
    appended_df = read_ingested_patents(store, since).select(
        "publication_number",
        when(~is_tombstone(col("status")), col("capture_id")).alias("capture_id"),
        *(
            "patent_title",
            "status",
            "total_number_of_claims",
            "n_backward",
            "n_literature",
            "n_forward",
            "id",
        ),
    )
    return last_per_key(appended_df, ["publication_number"], ["id"]).drop("id")


def stream_ingest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the captures into the store and return the final state of each patent with a newly appended row."""
    crawl = Crawl(spark, folder)
    initial_store = crawl.new_store(PATENTS_TABLE)
    ingest_arriving_captures(
        spark,
        crawl.path("worklist_prepared"),
        crawl.path("captures"),
        initial_store.path,
    )
    return get_last_appended_rows(
        PatentStore(spark, initial_store.path), since=initial_store.version
    )


def stream_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetch outcomes per hour and flag outages.

    Redelivered captures are deduplicated, and late captures are counted in their event-time hour. An hour is
    flagged as an outage if more than 25% of its fetches failed.
    """
    crawl = Crawl(spark, folder)
    return count_hourly_outcomes(spark, crawl.path("captures"), crawl.output("hours"))


def stream_retry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each patent's fetches to identify keys with excessive retries.

    A gap of more than ten minutes ends a session. A late capture can still merge two sessions.
    """
    crawl = Crawl(spark, folder)
    return track_retry_sessions(spark, crawl.path("captures"), crawl.output("sessions"))


def stream_new_worklist_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fetch queue, enqueuing each pending patent in the prepared worklist exactly once."""
    crawl = Crawl(spark, folder)
    return queue_arriving_keys(
        spark,
        crawl.path("worklist_prepared"),
        crawl.new_store(PATENTS_TABLE).path,
        crawl.output("queue"),
    )


def stream_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patent's distinct citer count, examiner citer count and latest citation date."""
    crawl = Crawl(spark, folder)
    return count_arriving_citations(
        spark, crawl.new_store(FORWARD_CITATIONS_TABLE).path, crawl.output("counts")
    )
