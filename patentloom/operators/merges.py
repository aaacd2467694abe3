"""Change detection for imported rows and recaptured pages against the stored tables."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when

from patentloom.extraction.pages import parse_valid_pages
from patentloom.extraction.records import explode_citations
from patentloom.functions.patents import is_tombstone
from patentloom.operators.attempts import filter_captures_by_patents
from patentloom.operators.links import extract_links
from patentloom.operators.stored import filter_by_patents, get_stored_keys
from patentloom.persistence.scratch import materialize
from patentloom.schemas import CITATION_FIELDS, FETCH_ORDER, FORWARD_CITATIONS_TABLE

#: Fields that can change over a patent's lifetime and are compared to detect updates.
TRACKED_FIELDS = ("patent_title", "status", "total_cited_by")


def detect_patent_changes(pages: DataFrame, target: DataFrame) -> DataFrame:
    """Compare each patent's page with the target, adding its ``previous_status`` and the merge ``action``.

    The action is ``inserted``, ``recovered`` (from a tombstone), ``updated`` or ``unchanged``.
    """
    tracked = target.select(
        "publication_number", struct(*TRACKED_FIELDS).alias("before")
    )
    joined = pages.join(tracked, "publication_number", "left")
    before = col("before")
    action = (
        when(before.isNull(), "inserted")
        .when(is_tombstone(before["status"]), "recovered")
        .when(
            reduce(
                and_, [before[name].eqNullSafe(col(name)) for name in TRACKED_FIELDS]
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    return joined.select(
        *pages.columns,
        action.alias("action"),
        before["status"].alias("previous_status")
    )


def collect_citer_observations(
    patents: DataFrame, forward: DataFrame, captures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of ``patents`` that have a good capture, and one row per such patent and citing ``document``.

    Each row has an ``is_stored`` flag and the first captured citation ``entry``, null if no page lists it.
    Citers are matched on document key, so a different marker or kind code never counts as a new citer.
    """
    pages = parse_valid_pages(
        filter_captures_by_patents(captures, patents), ["forward"]
    )
    pages = materialize(pages.select("publication_number", *FETCH_ORDER, "forward"))
    recaptured = materialize(get_stored_keys(pages))
    join_keys = ["publication_number", "document"]
    first_entry = min_by(struct(*CITATION_FIELDS), struct(*FETCH_ORDER, "pos"))
    captured = (
        extract_links(explode_citations(pages, FORWARD_CITATIONS_TABLE, *FETCH_ORDER))
        .groupBy(*join_keys)
        .agg(first_entry.alias("entry"))
    )
    stored = (
        filter_by_patents(extract_links(forward), recaptured)
        .select(*join_keys)
        .distinct()
    )
    joined = stored.withColumn("is_stored", lit(True)).join(captured, join_keys, "full")
    return recaptured, joined.fillna(False, ["is_stored"])
