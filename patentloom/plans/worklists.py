"""Queries over the worklists of patent numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patentloom.functions.patents import page_url
from patentloom.jobs import lists
from patentloom.operators import progress
from patentloom.operators.joins import union_all
from patentloom.operators.stored import get_stored_keys
from patentloom.operators.worklist import (
    validate_range,
    clean_worklist,
    filter_index_range,
    assign_list_positions,
    range_shard_name,
)
from patentloom.plans.network import load_links
from patentloom.schemas import PATENTS_TABLE
from patentloom.sources.crawl import Crawl


def clean_nl_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw Dutch worklist and return its publication numbers with their row index and page URL.

    Deduplication uses the raw string, before numeric parsing, so ``007`` and ``7`` each get a row index.
    """
    indexed = assign_list_positions(Crawl(spark, folder)["worklist_nl"], "NL")
    url = page_url(col("publication_number")).alias("url")
    return indexed.select(
        "row_idx", "src_order", "original_number", "publication_number", url
    )


def rank_us_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the numeric patents of the US worklist newest first, and assign each a shard by row index.

    Recent patents matter most, so they are crawled first. Unknown years sort last, and ties preserve file
    order.
    """
    indexed = assign_list_positions(
        Crawl(spark, folder)["worklist_us"], "US", newest_first=True
    )
    shard = range_shard_name("US", col("row_idx")).alias("shard")
    return indexed.select("row_idx", "src_order", "publication_number", "year", shard)


def slice_newest_range(
    spark: SparkSession, folder: str, from_index: int = 130, to_index: int = 140
) -> DataFrame:
    """Return a slice of the US patents, ranked newest first, flagging those already stored.

    The slice runs from ``from_index`` (inclusive) to ``to_index`` (exclusive). A tombstone counts as
    stored.
    """
    validate_range(from_index, to_index)
    crawl = Crawl(spark, folder)
    in_range = filter_index_range(
        assign_list_positions(
            crawl["worklist_us"], "US", newest_first=True, to_index=to_index
        ),
        from_index,
    )
    stored_keys = get_stored_keys(
        crawl[PATENTS_TABLE].join(in_range, "publication_number", "left_semi")
    ).withColumn("is_stored", lit(True))
    flagged = in_range.join(stored_keys, "publication_number", "left").fillna(False)
    return flagged.select("row_idx", "src_order", "publication_number", "is_stored")


def pending_us_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patents of the raw US worklist that are not stored yet, with their page URL and pending captures.

    Row indexes are assigned before stored patents are filtered out, so they are stable across runs.
    """
    crawl = Crawl(spark, folder)
    return progress.get_pending_patents(
        crawl["worklist_us"], "US", crawl[PATENTS_TABLE], crawl["captures"]
    )


def plan_worker_shares(
    spark: SparkSession, folder: str, n_workers: int = lists.N_WORKERS
) -> DataFrame:
    """Assign the new and previously not-found rows of the prepared worklist to the fetch workers.

    Assignment is round-robin, so the shares differ in size by at most one row. Each share is also written out.
    """
    crawl = Crawl(spark, folder)
    store = crawl.new_store(PATENTS_TABLE)
    return lists.plan_worker_shares(
        spark,
        crawl.path("worklist_prepared"),
        store.path,
        crawl.output("shares"),
        n_workers,
    )


def split_worklist(
    spark: SparkSession, folder: str, rows_per_file: int = lists.ROWS_PER_FILE
) -> DataFrame:
    """Split the prepared worklist into consecutive CSV files and read their records back."""
    crawl = Crawl(spark, folder)
    output_path = crawl.output("parts")
    lists.split_worklist(
        spark, crawl.path("worklist_prepared"), output_path, rows_per_file
    )
    return lists.read_split_worklist(
        spark, output_path, ["publication_number", "patent_num", "sic"]
    )


def read_worklist_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records of the delivered Dutch and US worklist files in file order, with keys as strings.

    Files with an unknown country or a missing key column are rejected, and records with more fields than their
    header are quarantined. Records with fewer fields are padded with nulls.
    """
    crawl = Crawl(spark, folder)
    return lists.load_list_files(
        spark, crawl.path("worklist_files"), crawl.output("lists")
    )


def worklist_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows of each raw worklist pass numeric cleaning, and why the others are dropped."""
    crawl = Crawl(spark, folder)
    return lists.report_dropped_rows(
        spark,
        crawl.path("worklist_nl"),
        crawl.path("worklist_us"),
        crawl.output("dropped"),
    )


def run_summary(
    spark: SparkSession, folder: str, n_workers: int = lists.N_WORKERS
) -> DataFrame:
    """Count the rows of the prepared worklist by worker and outcome.

    Rows that were never queued have worker -1. The counts sum to the worklist's row count, so no row can go
    missing unnoticed.
    """
    crawl = Crawl(spark, folder)
    return progress.summarize_run(
        crawl["worklist_prepared"], crawl[PATENTS_TABLE], crawl.pages(), n_workers
    )


def crawl_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored, pending, not-found, failing and unattempted patents of the US worklist by year.

    Each patent falls into the first matching category: a non-tombstone record, a successful capture, a 404, any
    capture, or none of these. Patents with an unknown year are grouped under year 0.
    """
    crawl = Crawl(spark, folder)
    return progress.compute_coverage_by_year(
        crawl["worklist_us"], crawl[PATENTS_TABLE], crawl.pages()
    )


def citation_origin_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize backward citation origins by country for patents not stored yet, directly from worklists and pages.

    This previews the next ingest. It uses each patent's first successful capture and excludes placeholders.
    """
    crawl = Crawl(spark, folder)
    worklists = {"NL": crawl["worklist_nl"], "US": crawl["worklist_us"]}
    return progress.summarize_citation_origins(
        worklists, crawl[PATENTS_TABLE], crawl.pages()
    )


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next worklist: Dutch and US documents linked from stored pages but not yet listed or stored."""
    crawl = Crawl(spark, folder)
    known_dfs = [
        crawl[PATENTS_TABLE],
        crawl["worklist_prepared"],
        clean_worklist(crawl["worklist_nl"], "NL"),
        clean_worklist(crawl["worklist_us"], "US"),
    ]
    return progress.build_crawl_frontier(
        load_links(crawl),
        union_all(df.select("publication_number") for df in known_dfs),
    )
