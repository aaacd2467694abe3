"""Reconcile CSV exports with the stored tables by row count and by value."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    sha2,
    size,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from patentloom.functions.cells import parse_row_id
from patentloom.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from patentloom.operators.joins import skew_safe_join, union_with_label, union_all
from patentloom.operators.ordering import first_per_key
from patentloom.schemas import MAIN_SHARD, STORED_COLUMNS

_EXPORT_KEYS = ["shard", "table_name"]


def count_shard_rows(
    tables: Mapping[str, DataFrame], also_in: DataFrame | None = None
) -> DataFrame:
    """Return ``n_rows`` per shard and table, including zeros, for every shard in ``tables`` or ``also_in``."""
    rows = union_with_label({table: df.select("shard") for table, df in tables.items()})
    if also_in is not None:
        rows = rows.unionByName(also_in.select("shard"), allowMissingColumns=True)
    counts = rows.groupBy("shard").agg(
        *[count_if(col("table_name") == table).alias(table) for table in tables]
    )
    return counts.unpivot("shard", list(tables), "table_name", "n_rows")


def measure_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of null text fields (``n_nulls``) and total text length (``n_chars``) of each stored row."""

    def compute_row_metrics(table: str) -> DataFrame:
        fields = [col(name) for name in STORED_COLUMNS[table]]
        return tables[table].select(
            "shard",
            "id",
            "publication_number",
            reduce(add, [field.isNull().cast("long") for field in fields]).alias(
                "n_nulls"
            ),
            reduce(
                add, [coalesce(length(field), lit(0)).cast("long") for field in fields]
            ).alias("n_chars"),
        )

    return union_with_label({table: compute_row_metrics(table) for table in tables})


def split_export_files(export_files: DataFrame) -> DataFrame:
    """Explode export files into rows of ``record_no`` and ``record``. An empty file yields one null record."""
    records = posexplode_outer(split_csv_records(col("content"), lit(","))).alias(
        "record_no", "record"
    )
    exploded = export_files.where(col("table_name").isNotNull()).select(
        "file_name", "shard", "table_name", records
    )
    return exploded.withColumns(
        {
            "record_no": col("record_no").cast("long"),
            "open_line": lit(None).cast("long"),
        }
    )


def count_csv_records(records: DataFrame) -> DataFrame:
    """Count records (not lines) per shard and table as ``csv_rows``, including malformed ones but not headers."""
    return records.groupBy("shard", "table_name").agg(
        count_if(col("record_no") > 0).alias("csv_rows")
    )


def row_count_verdict() -> Column:
    """Compare ``csv_rows`` with ``db_rows``, giving missing_csv, mismatch or ok. ``is_broken`` rules out ok."""
    is_ok = (col("csv_rows") == col("db_rows")) & ~col("is_broken")
    return (
        when(col("csv_rows").isNull(), "missing_csv")
        .when(is_ok, "ok")
        .otherwise("mismatch")
    )


def compare_counts(
    stored_tables: Mapping[str, DataFrame], export_counts: DataFrame
) -> DataFrame:
    """Return a row count ``verdict`` for each stored shard and table, based on ``csv_rows`` and ``is_broken``."""
    comparison = (
        count_shard_rows(stored_tables)
        .withColumnRenamed("n_rows", "db_rows")
        .join(export_counts, _EXPORT_KEYS, "left")
    )
    return comparison.select(
        *_EXPORT_KEYS, "db_rows", "csv_rows", row_count_verdict().alias("verdict")
    )


def compare_values(
    stored_tables: Mapping[str, DataFrame], files: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare rows by value and return a ``verdict`` for each table of each stored shard present in ``files``.

    ``records`` holds the records of the undamaged files. ``n_lacking`` counts stored rows with no exact match, treating
    null as an empty field. Both sides shuffle a hash instead of the full text, and duplicates are aggregated first.
    """

    def hash_rows(df: DataFrame, fields: Column, is_stored: bool) -> DataFrame:
        digest = unhex(sha2(to_json(fields), 256)).alias("digest")
        return df.select(*_EXPORT_KEYS, digest, lit(is_stored).alias("is_stored"))

    def hash_stored_table(table: str) -> DataFrame:
        fields = [
            coalesce(col(name).cast("string"), lit(""))
            for name in ("id", *STORED_COLUMNS[table])
        ]
        return hash_rows(
            stored_tables[table].withColumn("table_name", lit(table)),
            array(*fields),
            True,
        )

    data_records = records.where(
        (col("record_no") > 0) & (zeroifnull("open_line") == 0)
    )
    csv_fields = when(~_is_unclosed(), split_csv_fields(col("record"), lit(",")))
    digests = union_all(
        [
            hash_rows(data_records, csv_fields, False),
            *map(hash_stored_table, stored_tables),
        ]
    )
    n_stored = count_if("is_stored").alias("n_stored")
    n_exported = count_if(~col("is_stored")).alias("n_found")
    counts = (
        digests.groupBy(*_EXPORT_KEYS, "digest")
        .agg(n_stored, n_exported)
        .groupBy(*_EXPORT_KEYS)
        .agg(
            F.sum("n_found").alias("csv_rows"),
            F.sum(when(col("n_found") == 0, col("n_stored"))).alias("n_lacking"),
        )
    )
    file_counts = files.groupBy(*_EXPORT_KEYS).agg(
        count("*").alias("n_files"), count("damage").alias("n_damaged")
    )
    stored_counts = (
        count_shard_rows(stored_tables)
        .withColumnRenamed("n_rows", "db_rows")
        .join(files, "shard", "left_semi")
    )
    metric_cols = ["n_files", "n_damaged", "csv_rows", "db_rows", "n_lacking"]
    comparison = (
        stored_counts.join(file_counts, _EXPORT_KEYS, "left")
        .join(counts, _EXPORT_KEYS, "left")
        .fillna(0, metric_cols)
    )
    is_ok = (col("n_damaged") + col("n_lacking") == 0) & (
        col("csv_rows") == col("db_rows")
    )
    verdict = (
        when(col("n_files") == 0, "missing_csv").when(is_ok, "ok").otherwise("mismatch")
    )
    return comparison.select(*_EXPORT_KEYS, *metric_cols, verdict.alias("verdict"))


def _is_unclosed() -> Column:
    return col("open_line").isNotNull() | has_unclosed_quote(col("record"), lit(","))


def parse_exported_records(
    records: DataFrame, table: str, is_corrupt: Column | bool = False
) -> DataFrame:
    """Parse a table's exported records into columns by position, skipping headers. Empty fields become null.

    ``problem`` is null for valid records. Invalid records keep their raw text in ``record`` and are flagged as
    ``unclosed_quote``, ``wrong_field_count`` or ``bad_id``, or as ``garbled`` where ``is_corrupt`` is true.
    """
    delimiter = lit(",")
    column_names = STORED_COLUMNS[table]
    records = (
        records.where((col("table_name") == table) & (col("record_no") > 0))
        .withColumn("fields", split_csv_fields(col("record"), delimiter))
        .withColumn("id", parse_row_id(get("fields", 0)))
    )
    problem = (
        when(lit(is_corrupt), "garbled")
        .when(_is_unclosed(), "unclosed_quote")
        .when(size("fields") != len(column_names) + 1, "wrong_field_count")
        .when(col("id").isNull(), "bad_id")
    )
    return records.withColumn("problem", problem).select(
        "file_name",
        "record_no",
        "shard",
        "id",
        *[
            nullif(get("fields", index), lit("")).alias(name)
            for index, name in enumerate(column_names, 1)
        ],
        "problem",
        when(col("problem").isNotNull(), col("record")).alias("record"),
        "open_line",
    )


def restore_rows(records: DataFrame) -> DataFrame:
    """Keep the first valid ``parse_exported_records`` row per shard and id, by file name and record number."""
    valid_records = records.where(col("problem").isNull()).drop(
        "problem", "record", "open_line"
    )
    return first_per_key(
        valid_records, ["shard", "id"], ["file_name", "record_no"]
    ).drop("file_name", "record_no")


def diff_exports(
    stored_df: DataFrame, export_files: DataFrame, table: str
) -> DataFrame:
    """Return the rows of exported shards that are missing, extra, changed or duplicated in the export.

    ``finding`` is the first match among ``not_exported``, ``not_stored``, ``changed`` and ``repeated``.
    Both sides shuffle a SHA-256 digest instead of the full text.
    """
    digest = sha2(
        to_json(array(*[coalesce(name, lit("")) for name in STORED_COLUMNS[table]])),
        256,
    )
    exported_shards = (
        export_files.where(col("table_name") == table).select("shard").distinct()
    )
    sides = {
        "stored": skew_safe_join(stored_df, exported_shards, "shard", "left_semi"),
        "exported": parse_exported_records(
            split_export_files(export_files), table
        ).where(col("problem").isNull()),
    }
    digests = union_with_label(
        {
            side: df.select("shard", "id", digest.alias("digest"))
            for side, df in sides.items()
        },
        "side",
    )
    comparison = digests.groupBy("shard", "id").agg(
        count_if(col("side") == "exported").alias("n_copies"),
        bool_or(col("side") == "stored").alias("is_stored"),
        (F.min("digest") != F.max("digest")).alias("differs"),
    )
    finding = (
        when(col("n_copies") == 0, "not_exported")
        .when(~col("is_stored"), "not_stored")
        .when(col("differs"), "changed")
        .when(col("n_copies") > 1, "repeated")
    )
    return comparison.select("shard", "id", finding.alias("finding"), "n_copies").where(
        col("finding").isNotNull()
    )


def plan_sweep_actions(
    stored_tables: Mapping[str, DataFrame],
    finished_shards: DataFrame,
    export_files: DataFrame,
    expected_shards: DataFrame,
) -> DataFrame:
    """Choose a sweep action for each range shard that is stored, has export files or is in ``expected_shards``.

    ``action`` is ``no_database``, ``skipped`` or ``exported``. A shard is skipped if it is in
    ``finished_shards``, or if previous exports include both its archive and a table file.
    """

    def tag_source(shards: DataFrame, source: Column) -> DataFrame:
        return shards.select("shard", source.alias("how"))

    def has_source(source: str) -> Column:
        return bool_or(col("how") == source)

    tagged_shards = [
        *(tag_source(df, lit("stored")) for df in stored_tables.values()),
        tag_source(finished_shards, lit("finished")),
        tag_source(expected_shards, lit("expected")),
        tag_source(
            export_files, when(col("table_name").isNull(), "archive").otherwise("file")
        ),
    ]
    is_finished = has_source("finished") | (has_source("archive") & has_source("file"))
    action = (
        when(~has_source("stored"), "no_database")
        .when(is_finished, "skipped")
        .otherwise("exported")
    )
    return (
        union_all(tagged_shards)
        .where(col("shard") != MAIN_SHARD)
        .groupBy("shard")
        .agg(action.alias("action"))
    )
