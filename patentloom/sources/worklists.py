"""Read worklists of patent numbers. All fields are kept as strings to preserve keys such as ``007``."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    when,
)

from patentloom.functions.cells import present
from patentloom.functions.csv_text import split_csv_fields, split_csv_records
from patentloom.operators.ordering import add_row_numbers
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.location import is_parquet
from patentloom.persistence.scratch import materialize
from patentloom.schemas import (
    COUNTRY_WORKLIST_LAYOUTS,
    CRAWL_TABLE_SCHEMAS,
    WorklistLayout,
)
from patentloom.sources.csv_files import read_csv_records
from patentloom.sources.files import escape_glob

log = logging.getLogger(__name__)

_IS_HEADER = "record_no = 0 AND zeroifnull(open_line) = 0"


def read_worklist(
    spark: SparkSession,
    path: str,
    layout: WorklistLayout,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Read a worklist from CSV or a previously loaded ``*.parquet`` table, with its file order in ``src_order``.

    A CSV worklist is a single file, or a folder of files that share a header and are ordered by name. All columns are
    kept as strings, and the first of any duplicate column names takes precedence. A record is malformed if it has more
    fields than the header, or an unclosed quote that consumes the following lines. Malformed records are quarantined in
    a new folder under ``<quarantine_root>/_quarantine``, or raise ``ValueError`` if ``quarantine_root`` is not set.
    """
    if is_parquet(path):
        return spark.read.schema(CRAWL_TABLE_SCHEMAS[layout.table]).parquet(path)
    records = materialize(read_csv_records(spark, path, layout.separator))
    records = records.withColumn(
        "fields", split_csv_fields(col("record"), lit(layout.separator))
    )
    header, *other_headers = [
        row.fields
        for row in records.where(_IS_HEADER).select("fields").distinct().take(2)
    ] or [[]]
    if other_headers:
        raise ValueError(
            f"the files of {path} have different headers: {header} and {other_headers[0]}"
        )
    if layout.key not in header:
        raise ValueError(f"{path} has no column {layout.key!r}; its header is {header}")

    is_malformed = (size("fields") > len(header)) | col("open_line").isNotNull()
    _quarantine_rows(records.where(is_malformed).drop("fields"), quarantine_root)
    valid_rows = add_row_numbers(
        records.where((col("record_no") > 0) & ~is_malformed).drop("record"),
        worklist_sort_columns(),
        "src_order",
    )
    names = _disambiguate_column_names(header, CRAWL_TABLE_SCHEMAS[layout.table].names)
    columns = [
        nullif(get("fields", index), lit("")).alias(name)
        for index, name in enumerate(names)
    ]
    return valid_rows.select(*columns, "src_order")


def worklist_sort_columns() -> list[Column]:
    """Return the sort keys that order records by ``file`` and ``record_no``. Split worklists sort by file number."""
    file_no = regexp_extract("file", r"/file_no=([0-9]+)/", 1).try_cast("long")
    return [file_no, col("file"), col("record_no")]


def _quarantine_rows(malformed_rows: DataFrame, quarantine_root: str | None) -> None:
    first_row = malformed_rows.first()
    if first_row is None:
        return
    reason = (
        "more fields than its header"
        if first_row.open_line is None
        else "a quote that is never closed"
    )
    message = f"record {first_row.record_no} of {first_row.file} has {reason}"
    if quarantine_root is None:
        raise ValueError(message)
    folder = f"{quarantine_root}/_quarantine/list-{uuid.uuid4().hex[:8]}"
    malformed_rows.write.parquet(folder)
    log.warning(
        "%s; all %d faulty rows are left out and kept in %s",
        message,
        malformed_rows.count(),
        folder,
    )


def _disambiguate_column_names(
    header: list[str], schema_columns: list[str]
) -> list[str]:
    """Return unique column names, appending the column index to any that is blank or would be ambiguous in Spark."""
    names, used_names = [], {"", *schema_columns}
    for index, name in enumerate(header):
        is_schema_column = (
            name in schema_columns
            and name != "src_order"
            and name not in header[:index]
        )
        while name.lower() in used_names and not is_schema_column:
            name = f"{name}_{index}"
        names.append(name)
        used_names.add(name.lower())
    return names


def parse_worklist_files(files: DataFrame) -> DataFrame:
    """Parse worklist files (``file_name``, ``country``, ``content``) into records, using each file's own header.

    The output follows ``parse_worklist_records``, with the fields ``raw_key``, ``year`` and ``firm``.
    """
    unique_files = repartition_for_fan_out(files, "file_name").dropDuplicates(
        ["file_name"]
    )
    column_mapping = {
        "raw_key": _layout_setting_by_country("key"),
        "year": lit("year"),
        "firm": lit("firm"),
    }
    records = parse_worklist_records(
        unique_files, _layout_setting_by_country("separator"), column_mapping
    )
    return records.select(
        "file_name", "record_no", "country", *column_mapping, "problem", "record"
    )


def parse_worklist_records(
    files: DataFrame, separator: Column, column_mapping: Mapping[str, Column]
) -> DataFrame:
    """Explode each file's ``content`` into records, with ``record_no`` and the fields in ``column_mapping``.

    ``column_mapping`` maps output columns to header names, and its first entry is the key. ``problem`` is null for a
    valid record, and ``too_many_fields`` for one with more fields than its header, whose raw text is kept in ``record``.
    A rejected file produces one row with a null ``record_no`` and the reason in ``problem``.
    """
    parsed = files.withColumn(
        "records",
        split_csv_records(regexp_replace("content", r"\A\ufeff", ""), separator),
    )
    parsed = _with_header_layout(
        parsed.drop("content"), get("records", 0), separator, column_mapping
    )
    exploded_records = posexplode_outer(
        when(col("refusal").isNull(), col("records"))
    ).alias("record_no", "record")
    return _extract_fields(
        parsed.select("*", exploded_records),
        files.drop("content").columns,
        separator,
        column_mapping,
        lit(False),
    )


def read_worklist_records(
    files: DataFrame, separator: str, column_mapping: Mapping[str, Column]
) -> DataFrame:
    """Read records like ``parse_worklist_records``, from the paths in the ``file`` column. Files are read in splits.

    If an unclosed quote consumes the following lines, each ``open_line`` gets the problem ``unclosed_quote``.
    """
    paths = [escape_glob(row.file) for row in files.select("file").collect()]
    records = materialize(read_csv_records(files.sparkSession, paths, separator))
    headers = files.join(records.where(_IS_HEADER).drop("open_line"), "file", "left")
    layouts = _with_header_layout(
        headers, col("record"), lit(separator), column_mapping
    ).drop("record_no", "record")
    layouts = materialize(layouts)
    is_rejected = col("refusal").isNotNull()
    rows = records.join(layouts.where(~is_rejected), "file").unionByName(
        layouts.where(is_rejected), True
    )
    return _extract_fields(
        rows,
        [*files.columns, "open_line"],
        lit(separator),
        column_mapping,
        col("open_line").isNotNull(),
    )


def _with_header_layout(
    files: DataFrame,
    header: Column,
    separator: Column,
    column_mapping: Mapping[str, Column],
) -> DataFrame:
    """Add the header's field count (``width``), each mapped column's index, and any rejection reason (``refusal``)."""
    positions = {
        f"{name}_at": array_position("header", header_name).cast("int") - 1
        for name, header_name in column_mapping.items()
    }
    rejection_reason = (
        when(separator.isNull(), "unknown_country")
        .when(col("header").isNull(), "empty_file")
        .when(col(next(iter(positions))) < 0, "no_key_column")
    )
    with_header = files.withColumn(
        "header", split_csv_fields(header, separator)
    ).withColumn("width", size("header"))
    return (
        with_header.withColumns(positions)
        .withColumn("refusal", rejection_reason)
        .drop("header")
    )


def _extract_fields(
    records: DataFrame,
    passthrough_columns: Sequence[str],
    separator: Column,
    column_mapping: Mapping[str, Column],
    has_unclosed_quote: Column,
) -> DataFrame:
    records = records.where(~col("record_no").eqNullSafe(0) | has_unclosed_quote)
    parse_error = when(has_unclosed_quote, "unclosed_quote").when(
        size("fields") > col("width"), "too_many_fields"
    )
    return records.withColumn(
        "fields", split_csv_fields(col("record"), separator)
    ).select(
        *passthrough_columns,
        col("record_no").cast("long"),
        *[
            present(get("fields", col(f"{name}_at"))).alias(name)
            for name in column_mapping
        ],
        coalesce("refusal", parse_error).alias("problem"),
        when(parse_error.isNotNull(), col("record")).alias("record"),
    )


def _layout_setting_by_country(setting: str) -> Column:
    cases = [
        when(col("country") == country, getattr(layout, setting))
        for country, layout in COUNTRY_WORKLIST_LAYOUTS.items()
    ]
    return coalesce(*cases)
