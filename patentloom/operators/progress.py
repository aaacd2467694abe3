"""Crawl progress reports that combine the worklists, stored tables and captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from patentloom.extraction.pages import parse_pages
from patentloom.functions.patents import DEFAULT_SITE, office_code, page_url
from patentloom.operators.attempts import (
    count_captures,
    filter_captures_by_patents,
    get_first_good_pages,
    add_decisions,
)
from patentloom.operators.joins import union_all
from patentloom.operators.stored import (
    get_key_states,
    filter_by_patents,
    get_recorded_keys,
    get_stored_keys,
)
from patentloom.operators.worklist import (
    clean_worklist,
    deduplicate_worklist,
    assign_list_positions,
    get_list_years,
    build_worker_queue,
)
from patentloom.persistence.scratch import materialize
from patentloom.schemas import COUNTRY_WORKLIST_LAYOUTS, PLACEHOLDER

_COVERAGE_CLASSES = ("stored", "waiting", "not_found", "failing", "untouched")


def not_stored(df: DataFrame, patents: DataFrame) -> DataFrame:
    """Return the rows whose patent has neither a stored record nor a tombstone."""
    return df.join(get_stored_keys(patents), "publication_number", "left_anti")


def get_pending_patents(
    worklist: DataFrame,
    country: str,
    patents: DataFrame,
    captures: DataFrame,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return a country's patents that are not stored yet, with their worklist position, URL and capture summary."""
    pending = not_stored(assign_list_positions(worklist, country), patents)
    return pending.join(count_captures(captures), "publication_number", "left").select(
        "publication_number",
        "row_idx",
        page_url(col("publication_number"), site).alias("url"),
        coalesce("n_captures", lit(0)).alias("n_captures"),
        "last_capture_id",
    )


def summarize_run(
    worklist_prepared: DataFrame,
    patents: DataFrame,
    captures: DataFrame,
    n_workers: int,
) -> DataFrame:
    """Count the prepared worklist's rows by ``worker`` and ``outcome``. ``n_rows`` sums to the worklist size.

    Rows that were never queued have worker -1. A worker skips duplicates and patents that have a non-tombstone
    record, so only the first row of each unfinished patent takes the outcome of its captures.
    """
    deduplicated = deduplicate_worklist(worklist_prepared, "publication_number").select(
        "src_order", "publication_number"
    )
    unfinished = materialize(
        deduplicated.join(get_recorded_keys(patents), "publication_number", "left_anti")
    )
    outcomes = add_decisions(
        unfinished, parse_pages(filter_captures_by_patents(captures, unfinished))
    ).select("src_order", "outcome")
    queue = build_worker_queue(worklist_prepared, patents, n_workers)
    joined = (
        worklist_prepared.select("src_order")
        .join(queue, "src_order", "left")
        .join(outcomes, "src_order", "left")
    )
    has_no_key = col("worker").isNotNull() & col("publication_number").isNull()
    return joined.groupBy(
        coalesce("worker", lit(-1)).alias("worker"),
        coalesce("outcome", when(has_no_key, "no_page").otherwise("skipped")).alias(
            "outcome"
        ),
    ).agg(count("*").alias("n_rows"))


def compute_coverage_by_year(
    worklist_us: DataFrame, patents: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count the stored, waiting, not found, failing and untouched US patents per worklist year (0 if unknown)."""
    states = get_key_states(patents).select(
        "publication_number", "n_records", "n_tombstones"
    )
    listed = (
        get_list_years(worklist_us)
        .drop("firm")
        .join(states, "publication_number", "left")
    )
    listed = materialize(listed.fillna(0, ["year", "n_records", "n_tombstones"]))
    fetch_outcomes = (
        parse_pages(
            filter_captures_by_patents(captures, listed.where(col("n_records") == 0))
        )
        .groupBy("publication_number")
        .agg(
            *[
                bool_or(col("outcome") == outcome).alias(outcome)
                for outcome in ("good", "not_found")
            ]
        )
    )
    coverage_class = (
        when(col("n_records") > 0, "stored")
        .when(col("good"), "waiting")
        .when((col("n_tombstones") > 0) | col("not_found"), "not_found")
        .when(col("good").isNotNull(), "failing")
        .otherwise("untouched")
    )
    yearly_counts = (
        listed.join(fetch_outcomes, "publication_number", "left")
        .groupBy("year")
        .agg(
            count("*").alias("n_listed"),
            *[
                count_if(coverage_class == name).alias(f"n_{name}")
                for name in _COVERAGE_CLASSES
            ],
        )
    )
    return yearly_counts.withColumn("stored_share", col("n_stored") / col("n_listed"))


def summarize_citation_origins(
    worklists: dict[str, DataFrame], patents: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count the backward citations of worklist patents not stored yet, by patent country and origin (``cited_by``)."""
    listed = union_all(
        clean_worklist(df, country).select("publication_number")
        for country, df in worklists.items()
    )
    pending = materialize(not_stored(listed, patents))
    pages = filter_by_patents(
        get_first_good_pages(
            filter_captures_by_patents(captures, pending), ["backward"]
        ),
        pending,
    )
    citations = pages.select("publication_number", inline("backward")).where(
        col("patent_citation") != PLACEHOLDER
    )
    counts_per_patent = citations.groupBy("publication_number", "cited_by").count()
    return counts_per_patent.groupBy(
        office_code(col("publication_number")).alias("country_code"), "cited_by"
    ).agg(F.sum("count").alias("n_citations"), count("*").alias("n_patents"))


def build_crawl_frontier(
    links: DataFrame, known_patents: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the Dutch and US documents that stored pages link to but that are not in ``known_patents``.

    ``n_linked`` counts the distinct patents linking to each document, so the most linked can be fetched first.
    """
    fetchable = links.where(
        office_code(col("document")).isin(*COUNTRY_WORKLIST_LAYOUTS)
    )
    link_counts = fetchable.groupBy("document").agg(
        count_distinct("publication_number").alias("n_linked")
    )
    frontier = not_stored(
        link_counts.withColumnRenamed("document", "publication_number"), known_patents
    )
    return frontier.withColumn("url", page_url(col("publication_number"), site))
