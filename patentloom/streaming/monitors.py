"""Streaming crawl monitors: hourly fetch outcomes and per-patent retry sessions."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    make_dt_interval,
    to_date,
    window,
)

from patentloom.extraction.pages import classify_captures
from patentloom.operators.ordering import first_per_key
from patentloom.operators.stored import filter_valid_keys
from patentloom.persistence.keyed_table import KeyedTable
from patentloom.persistence.scratch import materialize_with_metrics
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import CAPTURES_SCHEMA
from patentloom.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    read_capture_stream,
    run_once_per_batch,
)

#: An hour is flagged as an outage if its fetch error rate exceeds this threshold.
OUTAGE_ERROR_RATE_THRESHOLD = 0.25
SESSION_GAP_MINUTES = 10

_MAX_LOG_FOLDERS = 256
_FETCH_KEY = ["publication_number", "run_no", "attempt", "fetched_at"]
_STATE_COUNT_COLUMNS = {
    "fetch_error": "n_fetch_error",
    "not_found": "n_not_found",
    "incomplete": "n_incomplete",
    "ready": "n_loaded",
}


def hourly_outcomes_table(tables: TableSet) -> KeyedTable:
    count_fields = ", ".join(
        f"{name} bigint" for name in ("n_fetches", *_STATE_COUNT_COLUMNS.values())
    )
    return KeyedTable(
        tables,
        "hours",
        f"hour_start timestamp_ntz, {count_fields}, is_outage boolean",
        ["hour_start"],
    )


def count_hourly_outcomes(
    spark: SparkSession,
    captures: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of fetch outcome counts per clock hour and flag outages.

    Redelivered captures are deduplicated by fetch key, keeping the lowest capture id. A narrow fetch log is
    stored alongside the counts, and each batch recomputes only the affected hours. Late rows are therefore
    counted in the correct hour without a watermark, regardless of arrival order.
    """

    def process_batch(
        batch_df: DataFrame, tables: TableSet, marks: dict[str, int]
    ) -> None:
        incoming_df, metrics = materialize_with_metrics(
            batch_df, earliest=F.min("hour_start").cast("string")
        )
        if len(tables.folders("fetches")) >= _MAX_LOG_FOLDERS:
            # Compact the log, sorting by hour so that later batches can skip unaffected hours.
            sorted_log_df = tables.read("fetches", incoming_df.schema).orderBy(
                "hour_start", "capture_id"
            )
            tables.write(replace={"fetches": sorted_log_df})
        earliest_hour = lit(metrics["earliest"]).cast("timestamp_ntz")
        log_df = tables.read("fetches", incoming_df.schema).where(
            col("hour_start") >= earliest_hour
        )
        affected_df = log_df.join(
            incoming_df.select("hour_start").distinct(), "hour_start", "left_semi"
        ).unionByName(incoming_df)
        hourly_outcomes_table(tables).upsert(
            _count_by_hour(affected_df),
            also_append={"fetches": incoming_df},
            marks=marks,
        )

    classified_df = classify_captures(read_capture_stream(spark, captures, pace))
    # Add the hour to midnight, because date_trunc would convert the wall-clock time through the session time zone.
    hour_start = to_date("fetched_at").cast("timestamp_ntz") + make_dt_interval(
        hours=hour("fetched_at")
    )
    fetches_df = classified_df.select(
        *_FETCH_KEY, "capture_id", "state", hour_start.alias("hour_start")
    )
    run_once_per_batch(fetches_df, output, pace, process_batch)
    return hourly_outcomes_table(TableSet(spark, output)).read()


def _count_by_hour(captures: DataFrame) -> DataFrame:
    state_counts = [
        count_if(col("state") == state).alias(name)
        for state, name in _STATE_COUNT_COLUMNS.items()
    ]
    hourly_df = (
        first_per_key(captures, _FETCH_KEY, ["capture_id"])
        .groupBy("hour_start")
        .agg(count("*").alias("n_fetches"), *state_counts)
    )
    return hourly_df.withColumn(
        "is_outage",
        col("n_fetch_error") > col("n_fetches") * OUTAGE_ERROR_RATE_THRESHOLD,
    )


def read_retry_sessions(
    tables: TableSet, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the current sessions by merging the time slots written by ``track_retry_sessions``."""
    return _merge_spans(_session_slots_table(tables).read(), gap_minutes)


def _session_slots_table(tables: TableSet) -> KeyedTable:
    schema = (
        "publication_number string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
        "n_captures bigint, n_errors bigint, max_attempt int"
    )
    return KeyedTable(tables, "session_slots", schema, ["publication_number", "slot"])


def track_retry_sessions(
    spark: SparkSession,
    captures: str,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each patent's fetches, starting a new session after a gap of more than ``gap_minutes``.

    Spark's session windows are finalized once the watermark passes. Instead, this aggregates per patent and slot, a
    tumbling window of ``gap_minutes`` whose fetches always share a session. Each batch upserts only the updated slots.
    Slots are merged into sessions on read, so arbitrarily late rows can still extend a session or merge two.
    """

    def upsert_slots(
        updated_slots_df: DataFrame, tables: TableSet, marks: dict[str, int]
    ) -> None:
        _session_slots_table(tables).upsert(updated_slots_df, marks=marks)

    fetches_df = filter_valid_keys(
        read_parquet_stream(spark, captures, CAPTURES_SCHEMA, pace)
    ).select(
        "publication_number",
        col("fetched_at").alias("first_at"),
        col("fetched_at").alias("last_at"),
        lit(1).alias("n_captures"),
        col("error").isNotNull().cast("int").alias("n_errors"),
        col("attempt").alias("max_attempt"),
    )
    slots_df = _aggregate_spans(
        fetches_df.groupBy(
            "publication_number",
            window("first_at", f"{gap_minutes} minutes").alias("slot"),
        )
    )
    run_once_per_batch(
        slots_df.withColumn("slot", col("slot.start")),
        output,
        pace,
        upsert_slots,
        mode="update",
    )
    return read_retry_sessions(TableSet(spark, output), gap_minutes)


def _aggregate_spans(grouped: GroupedData) -> DataFrame:
    aggregations = {
        "first_at": F.min,
        "last_at": F.max,
        "n_captures": F.sum,
        "n_errors": F.sum,
        "max_attempt": F.max,
    }
    return grouped.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


def _merge_spans(spans_df: DataFrame, gap_minutes: int) -> DataFrame:
    patent_window = Window.partitionBy("publication_number").orderBy(
        "first_at", "last_at"
    )
    max_previous_end = F.max("last_at").over(
        patent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > max_previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    sessionized_df = spans_df.withColumn("opens", is_new_session).withColumn(
        "session", count_if("opens").over(patent_window)
    )
    return _aggregate_spans(
        sessionized_df.groupBy("publication_number", "session")
    ).drop("session")
