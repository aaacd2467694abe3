"""Ingest the captured pages for a list of patents into the store.

All variants share one job. It filters out already ingested patents, parses the remaining captures once, resolves
each patent's outcome on a few narrow columns, and appends records, citations and failures in one atomic commit.
Progress is tracked only in the store, so reruns are idempotent and an interrupted run commits nothing.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substr,
    when,
    zeroifnull,
)

from patentloom.extraction.pages import RECORD_FIELDS, parse_pages, rejected_pages
from patentloom.extraction.records import (
    cast_to_table_schema,
    explode_citations,
    add_tombstone_fields,
)
from patentloom.functions.cells import present
from patentloom.functions.patents import is_tombstone
from patentloom.operators.attempts import (
    filter_captures_by_patents,
    filter_failed_visits,
    patent_outcome,
    resolve_attempts,
    summarize_visits,
)
from patentloom.operators.joins import union_with_label
from patentloom.operators.ordering import first_per_key, add_running_totals
from patentloom.operators.stored import filter_valid_keys, get_stored_keys
from patentloom.operators.worklist import (
    SHARD_SIZE,
    validate_range,
    deduplicate_worklist,
    filter_index_range,
    assign_list_positions,
    range_shard_name,
)
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    scratch_scope,
)
from patentloom.persistence.table_set import Version
from patentloom.schemas import (
    CITATION_LISTS,
    FETCH_ORDER,
    MAIN_SHARD,
    PATENTS_TABLE,
    PREPARED_WORKLIST_LAYOUT,
    TOTAL_FIELDS,
    get_worklist_layout,
)
from patentloom.session import run_concurrently
from patentloom.sources.crawl import read_captures
from patentloom.sources.store import (
    FAILURES_TABLE,
    ORIGINS_TABLE,
    REJECTS_TABLE,
    PatentStore,
)
from patentloom.sources.worklists import read_worklist

log = logging.getLogger(__name__)

_CAPTURED_OUTCOMES = ("fetch_error", "not_found", "incomplete", "rejected", "ok")


@dataclass(frozen=True)
class IngestPolicy:
    """Options that distinguish the variants of the ingest job."""

    #: Whether to write a tombstone for a page that is still not found and retry it later.
    #: If False, a patent with any stored row is skipped.
    retry_not_found: bool = True
    #: Whether a patent counts as ingested only if it has rows in its own shard.
    per_shard: bool = False
    #: The order in which a patent's captures are tried.
    order: Sequence[str] = FETCH_ORDER


@dataclass(frozen=True)
class IngestReport:
    #: Number of listed patents per outcome: skipped, no_page, fetch_error, not_found, incomplete, rejected or ok.
    outcomes: Counter[str]
    #: Number of previously tombstoned patents for which a record was written.
    n_recovered: int
    #: Number of patents for which a tombstone was written.
    n_tombstoned: int
    #: Number of rows appended per table.
    rows: dict[str, int]

    @property
    def n_pending(self) -> int:
        return self.outcomes.total() - self.outcomes["skipped"]

    @property
    def n_failed(self) -> int:
        """Number of captured patents for which neither a record nor a tombstone was written."""
        return (
            self.n_pending
            - self.outcomes["ok"]
            - self.outcomes["no_page"]
            - self.n_tombstoned
        )


def ingest_prepared(
    spark: SparkSession, worklist: str, captures: str, store: str
) -> IngestReport:
    """Ingest the patents in a prepared worklist that have no non-tombstone record yet, retrying earlier 404s."""
    requested = deduplicate_prepared_patents(
        read_worklist(spark, worklist, PREPARED_WORKLIST_LAYOUT, store)
    )
    return ingest(
        PatentStore(spark, store),
        requested,
        read_captures(spark, captures),
        IngestPolicy(),
    )


def ingest_range(
    spark: SparkSession,
    worklist: str,
    captures: str,
    store: str,
    country: str,
    from_index: int = 0,
    to_index: int | None = None,
) -> IngestReport:
    """Ingest an index range of a raw Dutch or US worklist in file order. Defaults to the whole worklist."""
    validate_range(from_index, to_index)
    positions = assign_list_positions(
        read_worklist(spark, worklist, get_worklist_layout(country), store),
        country,
        to_index=to_index,
    )
    requested = filter_index_range(
        _lowest_positions(positions.withColumn("shard", lit(MAIN_SHARD))), from_index
    )
    return ingest(
        PatentStore(spark, store),
        requested,
        read_captures(spark, captures),
        IngestPolicy(retry_not_found=False),
    )


def ingest_shards(
    spark: SparkSession,
    worklist: str,
    captures: str,
    store: str,
    country: str = "US",
    from_index: int = 0,
    to_index: int | None = None,
    shard_size: int = SHARD_SIZE,
) -> IngestReport:
    """Ingest an index range of a worklist's numeric patents into range shards that resume independently.

    The US worklist is ordered newest first. Dutch patents have no range shards and go to the main shard in file order.
    """
    if country != "US":
        return ingest_range(
            spark, worklist, captures, store, country, from_index, to_index
        )
    validate_range(from_index, to_index)
    shard = range_shard_name(country, col("row_idx"), shard_size)
    worklist_df = read_worklist(spark, worklist, get_worklist_layout(country), store)
    positions = assign_list_positions(
        worklist_df, country, newest_first=True, to_index=to_index
    )
    requested = filter_index_range(
        _lowest_positions(positions.withColumn("shard", shard)), from_index
    )
    policy = IngestPolicy(retry_not_found=False, per_shard=True)
    return ingest(
        PatentStore(spark, store), requested, read_captures(spark, captures), policy
    )


def ingest_runs(
    spark: SparkSession, worklist: str, captures: str, store: str
) -> dict[int, IngestReport]:
    """Ingest a prepared worklist once per crawl run, oldest first, using only that run's captures."""
    captures_df = read_captures(spark, captures)
    requested, runs = run_concurrently(
        spark,
        lambda: materialize(
            deduplicate_prepared_patents(
                read_worklist(spark, worklist, PREPARED_WORKLIST_LAYOUT, store)
            )
        ),
        lambda: sorted(
            row.run_no for row in captures_df.select("run_no").distinct().collect()
        ),
    )
    return {
        run: ingest(
            PatentStore(spark, store),
            requested,
            captures_df.where(col("run_no") == run),
            IngestPolicy(),
        )
        for run in runs
    }


def ingest_all_captured(spark: SparkSession, captures: str, store: str) -> IngestReport:
    """Ingest every captured patent in publication number order, without a worklist."""
    captures_df = read_captures(spark, captures)
    requested = get_stored_keys(captures_df).withColumns(
        {
            "original_number": substr("publication_number", lit(3)),
            "row_idx": lit(None).cast("long"),
            "shard": lit(MAIN_SHARD),
        }
    )
    return ingest(PatentStore(spark, store), requested, captures_df, IngestPolicy())


def deduplicate_prepared_patents(worklist_prepared: DataFrame) -> DataFrame:
    """Return one row per patent in a prepared worklist, with the schema that ``ingest`` expects."""
    return deduplicate_worklist(
        worklist_prepared, "publication_number", "patent_num"
    ).select(
        lit(MAIN_SHARD).alias("shard"),
        "publication_number",
        present(col("patent_num")).alias("original_number"),
        col("src_order").alias("row_idx"),
    )


def _lowest_positions(positions: DataFrame) -> DataFrame:
    """Keep the lowest position per patent and shard, since variants such as ``007`` and ``7`` each have their own."""
    patents = positions.select(
        "shard", "publication_number", "original_number", "row_idx"
    )
    return first_per_key(
        patents, ["shard", "publication_number", "original_number"], ["row_idx"]
    )


def with_ingest_status(
    requested: DataFrame, patents: DataFrame, policy: IngestPolicy
) -> DataFrame:
    """Add ``is_pending`` and ``has_tombstone`` (only tombstones are stored so far) to each requested patent."""
    join_keys = (
        ["publication_number", "shard"] if policy.per_shard else ["publication_number"]
    )
    status_df = (
        filter_valid_keys(patents)
        .groupBy(*join_keys)
        .agg(bool_and(is_tombstone(col("status"))).alias("has_tombstone"))
    )
    is_pending = col("has_tombstone").isNull() | (
        col("has_tombstone") & policy.retry_not_found
    )
    return (
        requested.join(status_df, join_keys, "left")
        .withColumn("is_pending", is_pending)
        .fillna(False, ["has_tombstone"])
    )


def ingest(
    store: PatentStore,
    requested: DataFrame,
    captures: DataFrame,
    policy: IngestPolicy,
    stored: DataFrame | None = None,
) -> IngestReport:
    """Parse the captures of the requested patents that are still pending and append the results to the store.

    ``requested`` has one row per ``shard`` and ``publication_number``, with the ``original_number`` to store
    and the ``row_idx`` that determines id order. A caller with few patents can pass their ``stored``
    rows to avoid aggregating the keys of the whole store.
    """
    store.create()
    status_df = with_ingest_status(
        requested, store.table(PATENTS_TABLE) if stored is None else stored, policy
    )
    with scratch_scope(store.spark):
        report = _append_pending_patents(store, status_df, captures, policy)
    log.info("ingested into %s: %s", store.path, report)
    return report


def _append_pending_patents(
    store: PatentStore, status_df: DataFrame, captures: DataFrame, policy: IngestPolicy
) -> IngestReport:
    status_df, observation = observe_metrics(
        status_df, n_listed=count("*"), n_pending=count_if("is_pending")
    )
    pending, last_ids = run_concurrently(
        store.spark, lambda: materialize(status_df.where("is_pending")), store.last_ids
    )

    size_cols = {f"n_{name}": array_size(name) for name in CITATION_LISTS.values()}
    parsed = parse_pages(
        filter_captures_by_patents(captures, pending), RECORD_FIELDS
    ).withColumns(size_cols)
    pages, page_metrics = materialize_with_metrics(
        parsed, first_capture=F.min("capture_id")
    )
    to_append, counts = _select_patents_to_append(pending, pages, policy)

    def exclude_recorded(table: str, df: DataFrame) -> DataFrame:
        recent = store.table(table).where(
            col("capture_id") >= page_metrics["first_capture"]
        )
        return df.join(recent, "capture_id", "left_anti")

    error_tables = {
        REJECTS_TABLE: exclude_recorded(REJECTS_TABLE, rejected_pages(pages)),
        FAILURES_TABLE: exclude_recorded(
            FAILURES_TABLE, filter_failed_visits(summarize_visits(pages))
        ),
    }
    if counts["ok"] or counts["n_tombstoned"]:
        row_counts = store.append(
            _build_table_rows(_reserve_ids(to_append, last_ids), pages) | error_tables,
            last_ids,
        )
    else:
        row_counts = store.tables.write(append=error_tables)

    n_listed = observation.get["n_listed"]
    n_pending = observation.get["n_pending"]
    outcomes = Counter({outcome: counts[outcome] for outcome in _CAPTURED_OUTCOMES})
    outcomes.update(skipped=n_listed - n_pending, no_page=n_pending - outcomes.total())
    return IngestReport(
        outcomes, counts["n_recovered"], counts["n_tombstoned"], row_counts
    )


def _select_patents_to_append(
    pending: DataFrame, pages: DataFrame, policy: IngestPolicy
) -> tuple[DataFrame, dict[str, int]]:
    """Return the patents to append, with their citation list sizes, and outcome counts for all captured patents."""
    is_record = col("result") == "record"
    needs_tombstone = (
        (col("result") == "tombstone") & ~col("has_tombstone") & policy.retry_not_found
    )
    results = resolve_attempts(
        pages, policy.order, carry=[f"n_{name}" for name in CITATION_LISTS.values()]
    )
    resolved, observation = observe_metrics(
        pending.join(results, "publication_number"),
        n_recovered=count_if(is_record & col("has_tombstone")),
        n_tombstoned=count_if(needs_tombstone),
        **{
            outcome: count_if(patent_outcome() == outcome)
            for outcome in _CAPTURED_OUTCOMES
        },
    )
    return materialize(resolved.where(is_record | needs_tombstone)), observation.get


def _reserve_ids(to_append: DataFrame, last_ids: DataFrame) -> DataFrame:
    """Add ``first_<table>`` columns with the id of each patent's first new row in each table.

    Ids continue from the shard's last id in worklist order. Only keys and list sizes are sorted.
    """
    n_rows = {PATENTS_TABLE: lit(1)} | {
        table: zeroifnull(f"n_{name}") for table, name in CITATION_LISTS.items()
    }
    totals = add_running_totals(
        to_append, ["shard"], ["row_idx", "publication_number"], n_rows
    ).join(last_ids, "shard", "left")
    first_ids = {
        f"first_{table}": zeroifnull(f"last_{table}") + col(table) - n + 1
        for table, n in n_rows.items()
    }
    return materialize(
        totals.withColumns(first_ids).select(*to_append.columns, *first_ids)
    )


def _build_table_rows(to_append: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to each table. Each write reads only the columns it needs from the parsed pages."""
    is_record = col("result") == "record"
    join_keys = ["publication_number", "capture_id"]
    records = pages.select(*join_keys, *RECORD_FIELDS).join(
        to_append.where(is_record), join_keys
    )
    patents = records.drop(*CITATION_LISTS.values()).unionByName(
        add_tombstone_fields(to_append.where(~is_record))
    )
    tables = {
        PATENTS_TABLE: cast_to_table_schema(
            patents.withColumn("id", col(f"first_{PATENTS_TABLE}")), PATENTS_TABLE
        )
    }
    for table in CITATION_LISTS:
        citations = explode_citations(records, table, "shard", f"first_{table}")
        tables[table] = cast_to_table_schema(
            citations.withColumn("id", col(f"first_{table}") + col("pos")), table
        )
    return {
        **tables,
        ORIGINS_TABLE: to_append.select(
            "shard", col(f"first_{PATENTS_TABLE}").alias("id"), "row_idx", "capture_id"
        ),
    }


def read_ingested_patents(
    store: PatentStore, since: Version | None = None
) -> DataFrame:
    """Read the patent rows that ingest appended to the store after version ``since``.

    Each row has integer totals, its source ``row_idx`` and ``capture_id``, and the number of rows it
    added to each citation table in ``n_backward``, ``n_literature`` and ``n_forward``.
    """
    tables = store.stored_tables(since)
    join_keys = ["shard", "publication_number"]
    citations = union_with_label(
        {
            name: tables[table].select(*join_keys)
            for table, name in CITATION_LISTS.items()
        },
        "list",
    )
    counts = citations.groupBy(*join_keys).agg(
        *[count_if(col("list") == name).alias(name) for name in CITATION_LISTS.values()]
    )
    is_record = ~is_tombstone(col("status"))
    size_cols = {
        f"n_{name}": coalesce(when(is_record, col(name)), lit(0))
        for name in CITATION_LISTS.values()
    }
    patents = (
        tables[PATENTS_TABLE]
        .join(store.table(ORIGINS_TABLE, since), ["shard", "id"])
        .join(counts, join_keys, "left")
    )
    total_cols = {name: col(name).try_cast("int") for name in TOTAL_FIELDS}
    return patents.withColumns(total_cols | size_cols).drop(*CITATION_LISTS.values())
