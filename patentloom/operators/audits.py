"""Consistency checks across the stored tables, for stores that were written row by row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, try_mod, when

from patentloom.functions.cells import readable_count
from patentloom.operators.joins import union_with_label
from patentloom.operators.stored import (
    get_current_records,
    filter_valid_keys,
    exclude_tombstones,
)
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    PATENTS_TABLE,
    PLACEHOLDER,
)

#: Maps each citation direction to its declared total column and its citation table.
_DIRECTIONS = {
    "backward": ("total_patent_citations", BACKWARD_CITATIONS_TABLE),
    "forward": ("total_cited_by", FORWARD_CITATIONS_TABLE),
}


def find_partial_writes(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find patents whose row count in a citation table is inconsistent with their non-tombstone record count.

    Every insert of a patent writes the same list of at least one row. So ``finding`` is ``no_rows`` for a
    record without citation rows, ``orphan`` for rows without a record, and ``uneven`` if a list was truncated.
    """
    tables = {
        **stored_tables,
        PATENTS_TABLE: exclude_tombstones(stored_tables[PATENTS_TABLE]),
    }
    labeled_keys = union_with_label(
        {
            table: filter_valid_keys(df).select("publication_number")
            for table, df in tables.items()
        }
    )
    counts = (
        labeled_keys.groupBy("publication_number")
        .agg(*[count_if(col("table_name") == table).alias(table) for table in tables])
        .withColumnRenamed(PATENTS_TABLE, "n_records")
        .unpivot(
            ["publication_number", "n_records"],
            list(CITATION_LISTS),
            "table_name",
            "n_rows",
        )
    )
    n_records = col("n_records")
    n_rows = col("n_rows")
    finding = (
        when((n_records > 0) & (n_rows == 0), "no_rows")
        .when((n_records == 0) & (n_rows > 0), "orphan")
        .when(try_mod(n_rows, n_records) != 0, "uneven")
    )
    findings = counts.select(
        "publication_number", "table_name", finding.alias("finding"), n_records, n_rows
    )
    return findings.where(col("finding").isNotNull())


def find_declared_count_mismatches(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find patents whose declared citation total is unparseable or differs from the distinct count stored."""
    totals = [
        readable_count(col(total_col)).cast("long").alias(direction)
        for direction, (total_col, _) in _DIRECTIONS.items()
    ]
    declared_counts = get_current_records(
        stored_tables[PATENTS_TABLE], *totals
    ).unpivot("publication_number", list(_DIRECTIONS), "direction", "declared")
    stored_counts = (
        union_with_label(
            {
                direction: stored_tables[table]
                for direction, (_, table) in _DIRECTIONS.items()
            },
            "direction",
        )
        .where(~col("patent_citation").isin("", PLACEHOLDER))
        .groupBy("publication_number", "direction")
        .agg(count_distinct("patent_citation").alias("listed"))
    )
    joined = declared_counts.join(
        stored_counts, ["publication_number", "direction"], "left"
    ).fillna(0, ["listed"])
    return joined.withColumn("gap", col("declared") - col("listed")).where(
        ~col("gap").eqNullSafe(0)
    )
