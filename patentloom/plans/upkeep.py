"""Queries that inspect the store's state and run its maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2

from patentloom.jobs import maintenance
from patentloom.operators import audits
from patentloom.operators.joins import skew_safe_join, union_with_label
from patentloom.operators.links import count_citers
from patentloom.operators.merges import TRACKED_FIELDS
from patentloom.operators.stored import get_key_states, get_typed_patents
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    CITATION_FIELDS,
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
    PATENTS_TABLE,
    STORED_TABLES,
)
from patentloom.sources.crawl import Crawl
from patentloom.sources.store import MOVES_TABLE, PatentStore


def stored_key_states(spark: SparkSession, folder: str) -> DataFrame:
    """Classify stored patents as settled, awaiting retry or recovered after a 404."""
    return get_key_states(Crawl(spark, folder)[PATENTS_TABLE])


def current_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per stored patent, preferring records over tombstones."""
    return get_typed_patents(Crawl(spark, folder)[PATENTS_TABLE])


def audit_partial_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned citation rows and patents that may be missing citation rows after an interrupted write."""
    return audits.find_partial_writes(Crawl(spark, folder).stored_tables())


def declared_count_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find patents whose stored citation counts differ from the totals declared on their pages."""
    crawl = Crawl(spark, folder)
    return audits.find_declared_count_mismatches(
        {
            table: crawl[table]
            for table in (
                PATENTS_TABLE,
                BACKWARD_CITATIONS_TABLE,
                FORWARD_CITATIONS_TABLE,
            )
        }
    )


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the four tables across all shards and return the remaining rows."""
    store_path = Crawl(spark, folder).new_store(*STORED_TABLES).path
    maintenance.compact_store(spark, store_path)
    tables = PatentStore(spark, store_path).stored_tables()
    return union_with_label(
        {
            table: df.select("shard", "id", "publication_number")
            for table, df in tables.items()
        }
    )


def reshard_store(
    spark: SparkSession, folder: str, shard_size: int = 5_000
) -> DataFrame:
    """Reshard the store by US worklist range and return each row's old and new location."""
    crawl = Crawl(spark, folder)
    store_path = crawl.new_store(*STORED_TABLES).path
    maintenance.reshard_store(spark, crawl.path("worklist_us"), store_path, shard_size)
    store = PatentStore(spark, store_path)
    resharded_df = union_with_label(
        {
            table: store.table(table).select("shard", "id", "publication_number")
            for table in STORED_TABLES
        }
    )
    return resharded_df.join(store.table(MOVES_TABLE), ["table_name", "shard", "id"])


def repair_partial_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill truncated citation lists from recaptures, falling back to captures, and return the appended rows.

    ``pos`` is the zero-based position among a list's new rows, in page order.
    """
    crawl = Crawl(spark, folder)
    initial_store = crawl.new_store(*STORED_TABLES)
    maintenance.repair_partial_writes(
        spark, initial_store.path, [crawl.path("captures"), crawl.path("recaptures")]
    )
    appended_by_table = PatentStore(spark, initial_store.path).stored_tables(
        since=initial_store.version
    )
    appended_by_table[LITERATURE_CITATIONS_TABLE] = appended_by_table[
        LITERATURE_CITATIONS_TABLE
    ].withColumn("cited_by", lit(None).cast("string"))
    appended_df = union_with_label(
        {table: appended_by_table[table] for table in CITATION_LISTS}
    )
    key_columns = ["table_name", "publication_number"]
    with_first_id_df = skew_safe_join(
        appended_df,
        appended_df.groupBy(*key_columns).agg(F.min("id").alias("first_id")),
        key_columns,
    )
    return with_first_id_df.select(
        *key_columns,
        (col("id") - col("first_id")).cast("int").alias("pos"),
        "shard",
        *CITATION_FIELDS,
    )


def upsert_recaptured_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid pages and return one row per patent with the action applied.

    The action is ``inserted``, ``kept`` (no valid page), ``recovered`` (from a tombstone), ``updated`` or
    ``unchanged``. A failed capture never changes a row.
    """
    crawl = Crawl(spark, folder)
    output_path = crawl.output("latest")
    changes_df = maintenance.upsert_patents(
        spark, crawl.new_store(PATENTS_TABLE).path, crawl.path("captures"), output_path
    )
    merged_df = (
        maintenance.latest_patents_table(spark, output_path)
        .read()
        .join(changes_df, "publication_number", "left")
    )
    return merged_df.select(
        "publication_number",
        coalesce("action", lit("kept")).alias("action"),
        *TRACKED_FIELDS,
        nvl2("action", "previous_status", "status").alias("previous_status"),
    )


def merge_forward_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new forward citations and return each recaptured patent's citer counts before and after the merge.

    Patents continue to receive citations after they are stored. Citers are matched ignoring kind codes and
    markers, and existing citers are never removed.
    """
    crawl = Crawl(spark, folder)
    store_path = crawl.new_store(PATENTS_TABLE, FORWARD_CITATIONS_TABLE).path
    merge_stats_df = maintenance.merge_forward_citations(
        spark, store_path, crawl.path("captures")
    )
    updated_counts_df = count_citers(
        PatentStore(spark, store_path).table(FORWARD_CITATIONS_TABLE)
    ).withColumnRenamed("n_citers", "n_after")
    return merge_stats_df.join(updated_counts_df, "publication_number", "left").fillna(
        0
    )
