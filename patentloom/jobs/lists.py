"""Jobs that prepare worklists for the fetch workers."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, row_number

from patentloom.functions.cells import present
from patentloom.functions.patents import DEFAULT_SITE
from patentloom.operators.worklist import (
    assign_chunks,
    classify_worklist_rows,
    build_worker_queue,
)
from patentloom.persistence.scratch import materialize
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import (
    CRAWL_TABLE_SCHEMAS,
    PATENTS_TABLE,
    PREPARED_WORKLIST_LAYOUT,
    get_worklist_layout,
)
from patentloom.sources.exports import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from patentloom.sources.store import PatentStore
from patentloom.sources.worklists import parse_worklist_files, read_worklist

log = logging.getLogger(__name__)

ROWS_PER_FILE = 5_000
N_WORKERS = 4


def split_worklist(
    spark: SparkSession, worklist: str, output: str, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Split a prepared worklist into consecutive CSV files for separate crawl batches and return their directory.

    Each ``file_no=<n>`` partition holds one file with a header and the rows in worklist order. Missing values are
    written as empty fields. A rerun replaces the previous files only after all new files are written.
    """
    worklist_df = read_worklist(spark, worklist, PREPARED_WORKLIST_LAYOUT, output)
    cleaned_cols = {
        name: present(col(f"`{name}`"))
        for name in worklist_df.columns
        if name != "src_order"
    }
    chunks = assign_chunks(worklist_df.withColumns(cleaned_cols), rows_per_file)
    ordered = (
        chunks.repartition("file_no")
        .sortWithinPartitions("file_no", "row_idx")
        .drop("src_order", "row_idx")
    )
    tables = TableSet(spark, output)
    folder = f"{tables.new_batch()}/parts"
    ordered.write.partitionBy("file_no").options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=0
    ).csv(folder)
    tables.publish(replace={"parts": [folder]})
    return folder


def read_split_worklist(
    spark: SparkSession, output: str, columns: list[str]
) -> DataFrame:
    """Read the current split files, adding each record's ``file_no`` and its ``record_no`` within that file."""
    schema = ", ".join([*(f"`{name}` string" for name in columns), "file_no bigint"])
    records = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .csv(TableSet(spark, output).folders("parts"))
    )
    file_window = Window.partitionBy("file_no").orderBy("_read_order")
    numbered = records.withColumn("_read_order", monotonically_increasing_id())
    return numbered.select(
        "file_no",
        row_number().over(file_window).cast("long").alias("record_no"),
        *[f"`{name}`" for name in columns],
    )


def plan_worker_shares(
    spark: SparkSession,
    worklist: str,
    store: str,
    output: str,
    n_workers: int = N_WORKERS,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Assign new and previously not-found patents to fetch workers and write them partitioned by ``worker``."""
    worklist_df = read_worklist(spark, worklist, PREPARED_WORKLIST_LAYOUT, output)
    queue = build_worker_queue(
        worklist_df, PatentStore(spark, store).table(PATENTS_TABLE), n_workers, site
    )
    tables = TableSet(spark, output)
    folder = f"{tables.new_batch()}/shares"
    queue.write.partitionBy("worker").parquet(folder)
    tables.publish(replace={"shares": [folder]})
    return tables.read("shares", queue.schema).select(*queue.columns)


def load_list_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Parse a table of raw Dutch and US worklist files into ``rows``, ``quarantine`` and ``refused_files``."""
    records = materialize(
        parse_worklist_files(
            spark.read.schema(CRAWL_TABLE_SCHEMAS["worklist_files"]).parquet(files)
        )
    )
    valid_df = records.where(col("problem").isNull()).drop("problem", "record")
    tables = TableSet(spark, output)
    row_counts = tables.write(
        replace={
            "rows": valid_df,
            "quarantine": records.where(col("record").isNotNull()).select(
                "file_name", "record_no", "problem", "record"
            ),
            "refused_files": records.where(col("record_no").isNull()).select(
                "file_name", "country", "problem"
            ),
        }
    )
    log.info("loaded list files into %s: %s", output, row_counts)
    return tables.read("rows", valid_df.schema)


def report_dropped_rows(
    spark: SparkSession, worklist_nl: str, worklist_us: str, output: str
) -> DataFrame:
    """Write the rows removed by numeric cleaning to ``dropped`` and return row counts by country and ``verdict``."""
    paths = {"NL": worklist_nl, "US": worklist_us}
    worklists = {
        country: read_worklist(spark, path, get_worklist_layout(country), output)
        for country, path in paths.items()
    }
    classified = materialize(classify_worklist_rows(worklists))
    TableSet(spark, output).write(
        replace={"dropped": classified.where(col("verdict") != "kept")}
    )
    return classified.groupBy("country", "verdict").agg(
        count("*").alias("n_rows"), F.min("src_order").alias("first_src_order")
    )
