"""Store maintenance jobs: import, compaction, resharding, repair and upserts."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from patentloom.extraction.records import cast_to_table_schema
from patentloom.functions.patents import is_tombstone
from patentloom.operators.attempts import (
    filter_captures_by_patents,
    get_last_good_pages,
)
from patentloom.operators.joins import union_with_label, union_all
from patentloom.operators.merges import (
    collect_citer_observations,
    detect_patent_changes,
)
from patentloom.operators.ordering import last_per_key, add_running_totals
from patentloom.operators.repairs import find_missing_rows, find_incomplete_lists
from patentloom.operators.stored import (
    compact_tables,
    get_current_records,
    get_typed_patents,
)
from patentloom.operators.worklist import (
    SHARD_SIZE,
    assign_list_positions,
    range_shard_name,
)
from patentloom.persistence.keyed_table import KeyedTable
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import (
    materialize,
    materialize_scoped,
    save,
    scratch_scope,
)
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import (
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    MAIN_SHARD,
    PAGE_FIELDS,
    PATENTS_TABLE,
    STORED_TABLES,
    TOTAL_FIELDS,
    get_worklist_layout,
)
from patentloom.session import defaulting
from patentloom.sources.crawl import Crawl, read_captures
from patentloom.sources.page_folder import (
    SMALL_UDF_BATCH_CONFIG,
    pages_to_captures,
    read_page_folder,
)
from patentloom.sources.store import (
    FAILURES_TABLE,
    MOVES_TABLE,
    ORIGINS_TABLE,
    REJECTS_TABLE,
    PatentStore,
)
from patentloom.sources.worklists import read_worklist

log = logging.getLogger(__name__)


def load_page_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    name_pattern: str = r"(.*)\.html?",
    run_no: int = 1,
) -> DataFrame:
    """Load a folder of saved HTML pages into a new captures table."""
    captures = pages_to_captures(read_page_folder(spark, folder, name_pattern), run_no)
    with defaulting(spark, SMALL_UDF_BATCH_CONFIG):
        return save(captures, output)


def adopt_tables(spark: SparkSession, folder: str, store: str) -> None:
    """Register the stored tables of a crawl folder with a store in place, without copying data."""
    crawl = Crawl(spark, folder)
    paths = {
        table: crawl.path(table)
        for table in STORED_TABLES
        if Location(spark, crawl.path(table)).exists()
    }
    if not paths:
        raise FileNotFoundError(f"there is no stored table in {folder}")
    PatentStore(spark, store).create().adopt(paths)


def compact_store(spark: SparkSession, store: str) -> dict[str, int]:
    """Rewrite the store without duplicate inserts, superseded tombstones and orphaned citation rows.

    Readers see the old tables until all four new ones are complete.
    """
    target = PatentStore.existing(spark, store)
    fragmented = [
        name
        for name in (REJECTS_TABLE, FAILURES_TABLE, ORIGINS_TABLE)
        if len(target.tables.folders(name)) > 1
    ]
    audit_tables = {name: target.table(name) for name in fragmented}
    return target.tables.write(
        replace=compact_tables(target.stored_tables()) | audit_tables
    )


def reshard_store(
    spark: SparkSession, worklist: str, store: str, shard_size: int = SHARD_SIZE
) -> dict[str, int]:
    """Move all stored rows to range shards based on each patent's position in a US worklist, ordered newest first.

    Range runs over that worklist then resume without refetching those patents. Rows of unlisted patents go to the
    main shard, as do tombstones, which would otherwise stop a range run from retrying the patent. Ids restart from 1
    in their original order, and the ``moves`` table maps each row to its previous shard and id. Readers see the old
    tables until all new ones are complete.
    """
    target_shard = range_shard_name("US", F.min("row_idx"), shard_size).alias("home")
    target = PatentStore.existing(spark, store)
    key_renames = {"shard": "old_shard", "id": "old_id"}
    stored = {
        table: df.withColumnsRenamed(key_renames)
        for table, df in target.stored_tables().items()
    }

    def select_join_keys(table: str) -> DataFrame:
        is_retryable = (
            is_tombstone(col("status")) if table == PATENTS_TABLE else lit(False)
        )
        join_key = when(~is_retryable, col("publication_number")).alias(
            "publication_number"
        )
        return stored[table].select(*key_renames.values(), join_key)

    def apply_moves(df: DataFrame, table: str) -> DataFrame:
        return df.join(
            moves.where(col("table_name") == table), list(key_renames.values())
        )

    with scratch_scope(spark):
        positions = assign_list_positions(
            read_worklist(spark, worklist, get_worklist_layout("US"), store),
            "US",
            newest_first=True,
        )
        shard_lookup = materialize(
            positions.groupBy("publication_number").agg(target_shard)
        )
        keys = union_with_label(
            {table: select_join_keys(table) for table in stored}
        ).join(shard_lookup, "publication_number", "left")
        assignments = keys.select(
            "table_name",
            coalesce("home", lit(MAIN_SHARD)).alias("shard"),
            *key_renames.values(),
        )
        numbered = add_running_totals(
            materialize(assignments),
            ["table_name", "shard"],
            [*key_renames.values()],
            {"id": lit(1)},
        )
        moves = materialize(numbered)
        origins = target.table(ORIGINS_TABLE)
        tables = {
            table: cast_to_table_schema(apply_moves(df, table), table)
            for table, df in stored.items()
        }
        tables[ORIGINS_TABLE] = apply_moves(
            origins.withColumnsRenamed(key_renames), PATENTS_TABLE
        ).select(*origins.columns)
        return target.tables.write(replace=tables | {MOVES_TABLE: moves})


def repair_partial_writes(
    spark: SparkSession, store: str, captures: Sequence[str]
) -> DataFrame:
    """Backfill citation lists truncated by an interrupted write, and return those with no valid page to repair from.

    A patent's latest valid page is taken from the last ``captures`` table that has one. Missing entries are appended
    with new ids in page order, in one atomic commit. Existing rows are not modified, and the repair is idempotent.
    """
    target = PatentStore.existing(spark, store)
    stored = target.stored_tables()
    list_fields = list(CITATION_LISTS.values())

    def repair() -> DataFrame:
        incomplete = materialize(find_incomplete_lists(stored))
        candidates = union_all(
            get_last_good_pages(
                filter_captures_by_patents(read_captures(spark, path), incomplete),
                list_fields,
            ).withColumn("recency", lit(i))
            for i, path in enumerate(captures)
        )
        pages = materialize(
            last_per_key(candidates, ["publication_number"], ["recency"])
        )
        missing_rows = {
            table: materialize(
                find_missing_rows(incomplete, pages, stored[table], table)
            )
            for table in CITATION_LISTS
        }
        _append_in_order(target, missing_rows, ["publication_number", "pos"])
        return incomplete.join(pages, "publication_number", "left_anti")

    return materialize_scoped(spark, repair)


def _append_in_order(
    store: PatentStore, new_rows: Mapping[str, DataFrame], order_by: Sequence[str]
) -> None:
    """Append rows to their tables, assigning ids that continue from the last id of each row's ``shard``."""
    last_ids = store.last_ids()

    def assign_ids(table: str) -> DataFrame:
        df = add_running_totals(
            new_rows[table], ["shard"], order_by, {"id": lit(1)}
        ).join(last_ids, "shard", "left")
        return cast_to_table_schema(
            df.withColumn("id", col("id") + zeroifnull(f"last_{table}")), table
        )

    if tables := [table for table, df in new_rows.items() if not df.isEmpty()]:
        log.info(
            "appended to %s: %s",
            store.path,
            store.append({table: assign_ids(table) for table in tables}, last_ids),
        )


def unused_batches(spark: SparkSession, location: str) -> list[str]:
    """List the batch folders of a store or job output that were superseded or orphaned by an interrupted run.

    The library never deletes them. They are safe to delete once no job or reader is using that location.
    """
    return TableSet(spark, location).unused_batches()


def latest_patents_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``upsert_patents``, which has one typed row per patent."""
    fields = [
        f"{name} {'int' if name in TOTAL_FIELDS else 'string'}"
        for name in ("publication_number", *PAGE_FIELDS)
    ]
    return KeyedTable(
        TableSet(spark, path),
        "latest_patents",
        ", ".join(fields),
        ["publication_number"],
    )


def upsert_patents(
    spark: SparkSession, store: str, captures: str, output: str
) -> DataFrame:
    """Upsert the latest valid pages into a table with one row per patent, initialized from the store.

    Only inserted, recovered and updated patents are written. Returns ``action`` and ``previous_status``
    for every patent that has a valid page.
    """
    target = latest_patents_table(spark, output)
    if not target.exists():
        stored = get_typed_patents(
            PatentStore.existing(spark, store).table(PATENTS_TABLE)
        )
        target.upsert(stored.select("publication_number", *PAGE_FIELDS))
    changes = materialize(
        detect_patent_changes(
            get_last_good_pages(read_captures(spark, captures), PAGE_FIELDS),
            target.read(),
        )
    )
    target.upsert(
        changes.where(col("action") != "unchanged").select(
            "publication_number", *PAGE_FIELDS
        )
    )
    return changes.select("publication_number", "action", "previous_status")


def merge_forward_citations(
    spark: SparkSession, store: str, captures: str
) -> DataFrame:
    """Append new forward citations found on recaptured pages to the shard of the cited patent.

    For each stored patent with a valid page, returns the number of citing patents already stored (``n_stored``),
    newly added (``n_added``), and stored but absent from all of its pages (``n_unseen``). Nothing is deleted.
    """
    target = PatentStore.existing(spark, store)
    patents = materialize(
        get_current_records(target.table(PATENTS_TABLE)).select(
            "publication_number", "shard"
        )
    )
    recaptured, citers = collect_citer_observations(
        patents, target.table(FORWARD_CITATIONS_TABLE), read_captures(spark, captures)
    )
    citers = materialize(citers)
    new_citations = (
        citers.where(~col("is_stored"))
        .select("publication_number", "entry.*")
        .join(patents, "publication_number")
    )
    _append_in_order(
        target,
        {FORWARD_CITATIONS_TABLE: new_citations},
        ["publication_number", "patent_citation"],
    )
    counts = citers.groupBy("publication_number").agg(
        count_if("is_stored").alias("n_stored"),
        count_if(~col("is_stored")).alias("n_added"),
        count_if(col("entry").isNull()).alias("n_unseen"),
    )
    return recaptured.join(counts, "publication_number", "left").fillna(0)
