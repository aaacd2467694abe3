"""Aggregate each patent's fetch attempts into a single decision, page or history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    struct,
    when,
)

from patentloom.extraction.pages import parse_valid_pages
from patentloom.operators.ordering import first_per_key, last_per_key
from patentloom.operators.stored import (
    filter_valid_keys,
    filter_by_patents,
    get_stored_keys,
)
from patentloom.persistence.scratch import materialize_with_metrics
from patentloom.schemas import FETCH_ORDER, FINAL_ATTEMPT

#: Maximum estimated in-memory size of a broadcast key set.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 48


def filter_captures_by_patents(
    captures: DataFrame, patents: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the captures of the given patents. ``patents`` is evaluated more than once.

    To avoid shuffling HTML, broadcast the keys if they fit in ``broadcast_bytes``. Otherwise narrow them to
    the keys that have captures and broadcast those if they fit. A shuffle join is the last resort.
    """
    keys = patents.select("publication_number")
    size_bytes = coalesce(
        F.sum(octet_length("publication_number") + _BYTES_PER_ENTRY), lit(0)
    )
    if keys.agg(size_bytes).first()[0] <= broadcast_bytes:
        return filter_by_patents(captures, broadcast(keys))

    keys, metrics = materialize_with_metrics(
        filter_by_patents(get_stored_keys(captures), keys), size=size_bytes
    )
    return filter_by_patents(
        captures, broadcast(keys) if metrics["size"] <= broadcast_bytes else keys
    )


def resolve_attempts(
    pages: DataFrame, order_by: Sequence[str] = FETCH_ORDER, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate parsed captures into one decision per patent.

    ``result`` is ``record`` with the ``capture_id`` of the first good capture, if there is one. Otherwise it is
    ``tombstone`` if a final attempt was not found (an earlier 404 may be transient), or else ``nothing``.
    The output also includes ``n_captures``, ``last_outcome`` and the first good capture's ``carry`` columns.
    """
    sort_key = struct(*order_by)
    good_sort_key = when(col("outcome") == "good", sort_key)
    is_final_not_found = (col("outcome") == "not_found") & (
        col("attempt") == FINAL_ATTEMPT
    )
    attempts = (
        filter_valid_keys(pages)
        .groupBy("publication_number")
        .agg(
            min_by("capture_id", good_sort_key).alias("good_id"),
            *[min_by(name, good_sort_key).alias(name) for name in carry],
            min_by("capture_id", when(is_final_not_found, sort_key)).alias(
                "not_found_id"
            ),
            count("*").alias("n_captures"),
            max_by("outcome", sort_key).alias("last_outcome"),
        )
    )
    result = when(col("good_id").isNotNull(), "record").when(
        col("not_found_id").isNotNull(), "tombstone"
    )
    return attempts.select(
        "publication_number",
        result.otherwise("nothing").alias("result"),
        coalesce("good_id", "not_found_id").alias("capture_id"),
        "n_captures",
        "last_outcome",
        *carry,
    )


def patent_outcome() -> Column:
    """Map a patent's decision to ``ok``, its last capture's failure outcome, or ``no_page`` if it has no capture."""
    return when(col("result") == "record", "ok").otherwise(
        coalesce("last_outcome", lit("no_page"))
    )


def add_decisions(patents: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join each patent to its decision and add its ``outcome``."""
    return patents.join(
        resolve_attempts(pages), "publication_number", "left"
    ).withColumn("outcome", patent_outcome())


def get_first_good_pages(captures: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the given fields of each patent's first good capture."""
    pages = parse_valid_pages(filter_valid_keys(captures), fields).select(
        "publication_number", *FETCH_ORDER, *fields
    )
    return first_per_key(pages, ["publication_number"], FETCH_ORDER).select(
        "publication_number", "capture_id", *fields
    )


def get_last_good_pages(captures: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the given fields of each patent's last good capture."""
    pages = parse_valid_pages(filter_valid_keys(captures), fields).select(
        "publication_number", *FETCH_ORDER, *fields
    )
    return last_per_key(pages, ["publication_number"], FETCH_ORDER).select(
        "publication_number", "capture_id", *fields
    )


def count_captures(captures: DataFrame) -> DataFrame:
    """Return ``n_captures`` and ``last_capture_id`` for each patent without reading the HTML."""
    last_capture_id = max_by("capture_id", struct(*FETCH_ORDER))
    return (
        filter_valid_keys(captures)
        .groupBy("publication_number")
        .agg(count("*").alias("n_captures"), last_capture_id.alias("last_capture_id"))
    )


def compute_retry_yield(pages: DataFrame) -> DataFrame:
    """Compute the retry success rate, grouped by the failure outcome of each visit's first attempt.

    A visit is all captures of one patent in one run. It counts towards ``n_rescued`` if any of them is good.
    """
    visits = (
        filter_valid_keys(pages)
        .groupBy("publication_number", "run_no")
        .agg(
            min_by("outcome", struct(*FETCH_ORDER)).alias("first_outcome"),
            bool_or(col("outcome") == "good").alias("is_rescued"),
        )
    )
    failures_by_outcome = visits.where(col("first_outcome") != "good").groupBy(
        "first_outcome"
    )
    counts = failures_by_outcome.agg(
        count("*").alias("n_visits"), count_if("is_rescued").alias("n_rescued")
    )
    return counts.withColumn("rescued_share", col("n_rescued") / col("n_visits"))


def summarize_visits(pages: DataFrame) -> DataFrame:
    """Return ``n_attempts``, whether any ``succeeded``, and the last capture's outcome for each run and patent.

    ``detail`` is the error of a failed fetch or the reason a page was rejected.
    """
    capture_result = struct(
        "capture_id", "outcome", coalesce("error", "reason").alias("detail")
    )
    return (
        filter_valid_keys(pages)
        .groupBy("run_no", "publication_number")
        .agg(
            size(collect_set("attempt")).cast("long").alias("n_attempts"),
            max_by(capture_result, struct(*FETCH_ORDER)).alias("last"),
            bool_or(col("outcome") == "good").alias("succeeded"),
        )
        .select("run_no", "publication_number", "n_attempts", "last.*", "succeeded")
    )


def filter_failed_visits(visits: DataFrame) -> DataFrame:
    return visits.where(~col("succeeded")).drop("succeeded")


def build_failure_history(pages: DataFrame) -> DataFrame:
    """Return failed visits with the patent's cumulative ``n_failed_runs`` and next successful run (``recovered_run``)."""
    patent_window = Window.partitionBy("publication_number")
    history_cols = {
        "n_failed_runs": count_if(~col("succeeded")).over(
            patent_window.orderBy("run_no")
        ),
        "recovered_run": F.min(when(col("succeeded"), col("run_no"))).over(
            patent_window.orderBy(desc("run_no"))
        ),
    }
    return filter_failed_visits(summarize_visits(pages).withColumns(history_cols))


def build_status_history(captures: DataFrame) -> DataFrame:
    """Build each patent's legal status history, with each status valid from ``from_run`` to ``to_run`` (exclusive).

    Only the last good capture of each run is kept, so a patent has one row per run before any window is applied.
    ``to_run`` is null for the current status.
    """
    pages = parse_valid_pages(filter_valid_keys(captures), ["status"]).select(
        "publication_number", *FETCH_ORDER, "status"
    )
    patent_window = Window.partitionBy("publication_number").orderBy("run_no")
    runs = last_per_key(
        pages, ["publication_number", "run_no"], FETCH_ORDER
    ).withColumn("before", lag("status").over(patent_window))
    changes = runs.where(~col("status").eqNullSafe(col("before")))
    return changes.select(
        "publication_number",
        "status",
        col("run_no").alias("from_run"),
        lead("run_no").over(patent_window).alias("to_run"),
    )
