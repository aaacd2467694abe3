"""Find citation lists truncated by an interrupted row-by-row writer, and the page entries that can backfill them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from patentloom.extraction.records import explode_citations
from patentloom.functions.cells import readable_count
from patentloom.functions.patents import document_key
from patentloom.operators.joins import union_with_label
from patentloom.operators.stored import get_current_records
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
    PATENTS_TABLE,
    PLACEHOLDER,
)

_LIST_KEYS = ["publication_number", "shard"]
_DECLARED_TOTALS = {
    BACKWARD_CITATIONS_TABLE: "total_patent_citations",
    FORWARD_CITATIONS_TABLE: "total_cited_by",
}


def find_incomplete_lists(stored_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each citation list of a current record that may be incomplete.

    Lists are written sequentially, so a list is complete if a later list has rows, if it contains its
    placeholder, or if it is non-empty and has at least as many rows as the page declared.
    """
    tables = list(CITATION_LISTS)
    totals = [
        readable_count(col(total)).alias(total) for total in _DECLARED_TOTALS.values()
    ]
    citations = union_with_label(
        {
            table: stored_tables[table].select(
                *_LIST_KEYS, _is_placeholder(table).alias("closes")
            )
            for table in tables
        }
    )
    counts = citations.groupBy(*_LIST_KEYS).agg(
        *[count_if(col("table_name") == table).alias(table) for table in tables],
        collect_set(when(col("closes"), col("table_name"))).alias("closed"),
    )

    def build_list_status(table: str) -> Column:
        conditions = [
            array_contains("closed", table),
            *(
                col(later_table) > 0
                for later_table in tables[tables.index(table) + 1 :]
            ),
        ]
        if table in _DECLARED_TOTALS:
            conditions.append(
                (col(table) > 0) & (col(table) >= col(_DECLARED_TOTALS[table]))
            )
        is_complete = greatest(lit(False), *conditions).alias("is_complete")
        return struct(
            lit(table).alias("table_name"),
            zeroifnull(table).alias("n_rows"),
            is_complete,
        )

    patents = get_current_records(stored_tables[PATENTS_TABLE], *totals).join(
        counts, _LIST_KEYS, "left"
    )
    return (
        patents.select(*_LIST_KEYS, inline(array(*map(build_list_status, tables))))
        .where("NOT is_complete")
        .drop("is_complete")
    )


def find_missing_rows(
    incomplete_lists: DataFrame, pages: DataFrame, stored_df: DataFrame, table: str
) -> DataFrame:
    """Return the page entries missing from each patent's incomplete list in ``table``, with their ``pos`` on the page.

    Patent citations are matched by document key and literature by title. Placeholders are only added to empty lists.
    """
    join_key = (
        col("title")
        if table == LITERATURE_CITATIONS_TABLE
        else document_key(col("patent_citation"))
    )
    table_lists = incomplete_lists.where(col("table_name") == table)
    entries = explode_citations(
        pages.join(table_lists, "publication_number"), table, "shard", "n_rows"
    )
    candidates = entries.where(
        (col("n_rows") == 0) | ~_is_placeholder(table)
    ).withColumn("identity", join_key)
    return candidates.join(
        stored_df.select(*_LIST_KEYS, join_key.alias("identity")),
        [*_LIST_KEYS, "identity"],
        "left_anti",
    )


def _is_placeholder(table: str) -> Column:
    return (
        col("title" if table == LITERATURE_CITATIONS_TABLE else "patent_citation")
        == PLACEHOLDER
    )
