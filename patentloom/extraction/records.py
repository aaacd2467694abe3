"""Flatten nested patent records into rows for the four stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from patentloom.schemas import (
    CITATION_LISTS,
    LITERATURE_CITATIONS_TABLE,
    LITERATURE_FIELDS,
    PLACEHOLDER,
    TEXT_FIELDS,
    TOMBSTONE_STATUS,
    TOTAL_FIELDS,
    stored_schema,
)


def add_tombstone_fields(patents: DataFrame) -> DataFrame:
    """Add the tombstone values for a page that was not found: empty text fields, zero totals and status 404."""
    fields = dict.fromkeys(TEXT_FIELDS, lit("")) | dict.fromkeys(TOTAL_FIELDS, lit(0))
    return patents.withColumns(fields | {"status": lit(TOMBSTONE_STATUS)})


def explode_citations(
    records: DataFrame, table: str, *passthrough_columns: Column | str
) -> DataFrame:
    """Explode the citation list for ``table`` into one row per entry, with its position on the page in ``pos``."""
    entries = records.select(
        *passthrough_columns,
        posexplode(CITATION_LISTS[table]).alias("pos", "entry"),
        "publication_number"
    )
    if table == LITERATURE_CITATIONS_TABLE:
        fields = [
            (col("entry") if name == "title" else lit(PLACEHOLDER)).alias(name)
            for name in LITERATURE_FIELDS
        ]
    else:
        fields = ["entry.*"]
    return entries.select("*", *fields).drop("entry")


def cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, reorder and cast columns to match a stored table's schema. Totals are stored as strings."""
    return df.to(stored_schema(table))
