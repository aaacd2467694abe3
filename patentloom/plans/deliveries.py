"""Queries that run the export jobs and read back their output, or validate previous exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from patentloom.jobs import delivery
from patentloom.operators.reconcile import (
    diff_exports,
    parse_exported_records,
    measure_rows,
    restore_rows,
    split_export_files,
)
from patentloom.schemas import (
    FORWARD_CITATIONS_TABLE,
    PATENTS_TABLE,
    STORED_TABLES,
    export_schema,
)
from patentloom.sources.crawl import Crawl
from patentloom.sources.deliveries import open_delivery
from patentloom.sources.exports import ExportFolder


def export_shard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export each shard's four tables as compressed CSV and return id ranges and record, empty-field and character counts."""
    crawl = Crawl(spark, folder)
    output_path = crawl.output("exports")
    delivery.export_shards(
        spark, crawl.new_store(*STORED_TABLES).path, output_path
    ).require_complete()
    exports = ExportFolder(spark, output_path)
    key_columns = ["shard", "table_name"]
    stats_df = (
        measure_rows({table: exports.read(table) for table in STORED_TABLES})
        .groupBy(*key_columns)
        .agg(
            count("*").alias("n_records"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("n_nulls").alias("n_empty"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    return (
        exports.manifest()
        .select(*key_columns)
        .join(stats_df, key_columns, "left")
        .fillna(0, ["n_records", "n_empty", "n_chars"])
    )


def export_new_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Export range shards incrementally and return each shard's action and record counts per table.

    The action is ``skipped`` if the shard's archive and a table file both exist from a previous export,
    ``no_database`` if the shard has no stored data, and ``exported`` otherwise.
    """
    crawl = Crawl(spark, folder)
    output_path = crawl.output("exports")
    actions_df = delivery.export_new_shards(
        spark,
        crawl.new_store(*STORED_TABLES).path,
        output_path,
        crawl.path("export_files"),
    )
    record_counts_df = (
        open_delivery(spark, output_path)
        .record_counts()
        .groupBy("shard")
        .agg(
            *[
                F.sum(when(col("table_name") == table, col("csv_rows"))).alias(
                    f"n_{table}"
                )
                for table in STORED_TABLES
            ]
        )
    )
    return actions_df.join(record_counts_df, "shard", "left").fillna(0)


def export_cited_by(spark: SparkSession, folder: str) -> DataFrame:
    """Export the main shard's forward citations as compressed CSV and read them back.

    The round trip is lossless, except that nulls and empty strings are both written as empty fields and read
    back as null.
    """
    crawl = Crawl(spark, folder)
    output_path = crawl.output("exports")
    delivery.export_main(
        spark, crawl.new_store(FORWARD_CITATIONS_TABLE).path, output_path
    ).require_complete()
    return ExportFolder(spark, output_path).read(FORWARD_CITATIONS_TABLE).drop("shard")


def export_patents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each shard's patents table as uncompressed CSV and read it back."""
    crawl = Crawl(spark, folder)
    store_path = crawl.new_store(PATENTS_TABLE).path
    output_path = crawl.output("exports")
    delivery.export_shards(
        spark, store_path, output_path, tables=[PATENTS_TABLE], compress=False
    ).require_complete()
    return (
        ExportFolder(spark, output_path)
        .read(PATENTS_TABLE)
        .select("shard", *export_schema(PATENTS_TABLE).names)
    )


def verify_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored row counts with the record counts of previous exports, per shard and table.

    Counts CSV records rather than lines because text fields may contain newlines. The verdict is ``ok``,
    ``mismatch`` or ``missing_csv``.
    """
    crawl = Crawl(spark, folder)
    return delivery.verify_exports(
        spark, crawl.new_store(*STORED_TABLES).path, crawl.path("export_files")
    )


def restore_cited_by_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the forward citations table from the valid records of previous exports.

    Records that are truncated, have the wrong number of fields or lack a parseable id are quarantined. Records
    are deduplicated by id, keeping the first.
    """
    crawl = Crawl(spark, folder)
    files_df = crawl["export_files"].where(col("table_name") == FORWARD_CITATIONS_TABLE)
    if files_df.isEmpty():
        return restore_rows(
            parse_exported_records(
                split_export_files(files_df), FORWARD_CITATIONS_TABLE
            )
        )
    return delivery.restore_table(
        spark,
        crawl.path("export_files"),
        crawl.output("restored"),
        FORWARD_CITATIONS_TABLE,
    )


def diff_exported_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patent rows that differ between previous exports and the store, even if row counts match."""
    crawl = Crawl(spark, folder)
    return diff_exports(crawl[PATENTS_TABLE], crawl["export_files"], PATENTS_TABLE)
