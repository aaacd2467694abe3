"""Queries that run the ingest jobs on a new store seeded with the crawl's patents and read back the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from patentloom.jobs import delivery, ingest
from patentloom.operators.joins import union_with_label
from patentloom.schemas import PATENTS_TABLE, STORED_COLUMNS, STORED_TABLES
from patentloom.session import create_small_df
from patentloom.sources.crawl import Crawl
from patentloom.sources.exports import ExportFolder
from patentloom.sources.store import PatentStore

_APPENDED_COLUMNS = (
    *STORED_COLUMNS[PATENTS_TABLE],
    "n_backward",
    "n_literature",
    "n_forward",
)


def _run_ingest_job(
    job: Callable[..., ingest.IngestReport], crawl: Crawl, worklist: str, *job_args: str
) -> DataFrame:
    initial_store = crawl.new_store(PATENTS_TABLE)
    job(
        crawl.spark,
        crawl.path(worklist),
        crawl.path("captures"),
        initial_store.path,
        *job_args,
    )
    return ingest.read_ingested_patents(
        PatentStore(crawl.spark, initial_store.path), since=initial_store.version
    )


def ingest_prepared_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the captures for the prepared worklist and return the appended records and tombstones.

    Patents with an existing record are skipped, and those with only a tombstone are retried. ``n_backward``,
    ``n_literature`` and ``n_forward`` count the citation rows appended with each new row.
    """
    return _run_ingest_job(
        ingest.ingest_prepared, Crawl(spark, folder), "worklist_prepared"
    ).select(*_APPENDED_COLUMNS)


def ingest_nl_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all ranges of the raw Dutch worklist in a single pass and return the appended records.

    Patents with any stored row, including a tombstone, are skipped. Nothing is written for failed pages.
    """
    return _run_ingest_job(
        ingest.ingest_range, Crawl(spark, folder), "worklist_nl", "NL"
    ).select("row_idx", *_APPENDED_COLUMNS)


def ingest_us_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all ranges of the raw US worklist, including design and reissue patents, and return the appended records."""
    return _run_ingest_job(
        ingest.ingest_range, Crawl(spark, folder), "worklist_us", "US"
    ).select("row_idx", *_APPENDED_COLUMNS)


def ingest_us_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest US patents with numeric keys, newest first, sharded by worklist position, and return the appended records.

    A patent is skipped only if it exists in its assigned shard, so each shard can resume independently.
    """
    return _run_ingest_job(
        ingest.ingest_shards, Crawl(spark, folder), "worklist_us", "US"
    ).select("shard", "row_idx", *_APPENDED_COLUMNS)


def ingest_successive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the prepared worklist into an empty store one crawl run at a time and return outcome counts per run.

    Each pending patent in a run is counted as stored, tombstoned, missing a page, or failed. ``n_recovered``
    counts the stored patents that previously had a tombstone.
    """
    crawl = Crawl(spark, folder)
    reports = ingest.ingest_runs(
        spark,
        crawl.path("worklist_prepared"),
        crawl.path("captures"),
        crawl.output("store"),
    )
    rows = [
        (
            run_no,
            report.n_pending,
            report.outcomes["ok"],
            report.n_recovered,
            report.n_tombstoned,
            report.outcomes["no_page"],
            report.n_failed,
        )
        for run_no, report in reports.items()
    ]
    count_columns = (
        "n_pending",
        "n_stored",
        "n_recovered",
        "n_tombstoned",
        "n_no_page",
        "n_failed",
    )
    return create_small_df(
        spark,
        rows,
        ", ".join(["run_no int", *(f"{name} bigint" for name in count_columns)]),
    )


def rebuild_and_deliver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a verified delivery from the captures alone and return the row count and first id per table and patent."""
    crawl = Crawl(spark, folder)
    output_path = crawl.output("delivery")
    delivery.rebuild_and_deliver(
        spark, crawl.path("captures"), crawl.output("store"), output_path
    )
    exports = ExportFolder(spark, output_path)
    exported_df = union_with_label(
        {
            table: exports.read(table).select("publication_number", "id")
            for table in STORED_TABLES
        }
    )
    # Stored keys are never null here, so an empty CSV field represents an empty publication number.
    return (
        exported_df.fillna("")
        .groupBy("table_name", "publication_number")
        .agg(count("*").alias("n_rows"), F.min("id").alias("first_id"))
    )
