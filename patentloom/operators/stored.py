"""Views of the append-only stored tables: progress by key, current rows, and compaction."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from patentloom.functions.cells import readable_count
from patentloom.functions.patents import is_tombstone
from patentloom.operators.ordering import first_per_key
from patentloom.persistence.scratch import materialize
from patentloom.schemas import (
    CITATION_LISTS,
    INSERT_ORDER,
    PATENTS_TABLE,
    STORED_COLUMNS,
    TOTAL_FIELDS,
)


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``publication_number``."""
    return df.where(col("publication_number").isNotNull())


def filter_by_patents(df: DataFrame, patents: DataFrame) -> DataFrame:
    """Keep rows whose ``publication_number`` appears in ``patents``."""
    return df.join(
        patents.select("publication_number"), "publication_number", "left_semi"
    )


def exclude_tombstones(patents: DataFrame) -> DataFrame:
    return filter_valid_keys(patents).where(~is_tombstone(col("status")))


def get_stored_keys(patents: DataFrame) -> DataFrame:
    """Return the distinct keys of all stored patents, including those with only a tombstone."""
    return filter_valid_keys(patents).select("publication_number").distinct()


def get_recorded_keys(patents: DataFrame) -> DataFrame:
    """Return the keys of patents with at least one non-tombstone record."""
    return get_stored_keys(exclude_tombstones(patents))


def get_retryable_keys(patents: DataFrame) -> DataFrame:
    """Return the keys of patents with at least one tombstone."""
    return get_stored_keys(patents.where(is_tombstone(col("status"))))


def get_settled_keys(patents: DataFrame) -> DataFrame:
    """Return the keys of stored patents with no tombstone."""
    return (
        get_key_states(patents)
        .where(col("n_tombstones") == 0)
        .select("publication_number")
    )


def get_key_states(patents: DataFrame) -> DataFrame:
    """Count records, tombstones and shards per patent, and derive its ``state``: settled, retry or recovered."""
    tombstone_flag = is_tombstone(col("status"))
    counts = (
        filter_valid_keys(patents)
        .groupBy("publication_number")
        .agg(
            count_if(~tombstone_flag).alias("n_records"),
            count_if(tombstone_flag).alias("n_tombstones"),
            count_distinct("shard").alias("n_shards"),
        )
    )
    state = (
        when(col("n_tombstones") == 0, "settled")
        .when(col("n_records") == 0, "retry")
        .otherwise("recovered")
    )
    return counts.withColumn("state", state)


def get_current_records(patents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``publication_number``, ``shard``, ``id`` and ``columns`` from each patent's first non-tombstone record.

    The columns are evaluated before the shuffle, so pass derived expressions rather than large text columns.
    """
    records = exclude_tombstones(patents).select(
        "publication_number", *INSERT_ORDER, *columns
    )
    return first_per_key(records, ["publication_number"], INSERT_ORDER)


def get_current_rows(patents: DataFrame) -> DataFrame:
    """Return one unmodified row per patent: its first non-tombstone record, falling back to its first tombstone."""
    return first_per_key(
        filter_valid_keys(patents),
        ["publication_number"],
        [is_tombstone(col("status")), *INSERT_ORDER],
    )


def get_typed_patents(patents: DataFrame) -> DataFrame:
    """Return ``get_current_rows`` typed for analysis, with integer totals (null if unparseable) and ``is_tombstone``."""
    fields = [
        readable_count(col(name)).alias(name) if name in TOTAL_FIELDS else name
        for name in STORED_COLUMNS[PATENTS_TABLE][1:]
    ]
    tombstone_flag = is_tombstone(col("status")).alias("is_tombstone")
    return get_current_rows(patents).select(
        "publication_number", *INSERT_ORDER, *fields, tombstone_flag
    )


def compact_tables(stored_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the four tables with duplicate inserts, superseded tombstones and orphaned citations removed."""
    recorded_keys = materialize(get_recorded_keys(stored_tables[PATENTS_TABLE]))
    compacted = {PATENTS_TABLE: get_current_rows(stored_tables[PATENTS_TABLE])}
    for table in CITATION_LISTS:
        matched_citations = filter_by_patents(
            stored_tables[table], recorded_keys
        ).select(*stored_tables[table].columns)
        compacted[table] = first_per_key(
            matched_citations, STORED_COLUMNS[table], INSERT_ORDER
        )
    return compacted
