"""Load pages that were saved as one HTML file per patent."""

import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    timestamp_millis,
    udf,
    xxhash64,
)

from patentloom.functions.text import percent_decode
from patentloom.operators.joins import union_all
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import materialize_with_metrics
from patentloom.schemas import CAPTURES_SCHEMA, FINAL_ATTEMPT
from patentloom.session import parallelism, create_small_df

#: Limits how many pages a Python UDF holds in memory. An Arrow or RDD batch can otherwise contain thousands.
SMALL_UDF_BATCH_CONFIG = {"spark.sql.execution.python.udf.maxRecordsPerBatch": "16"}
_PAGES_PER_TASK = 10_000
#: Matches the files and folders that Spark's built-in file sources ignore.
_HIDDEN_FILE_PATTERN = re.compile(rb"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def read_page_folder(
    spark: SparkSession, folder: str, name_pattern: str = r"(.*)\.html?"
) -> DataFrame:
    """Return one row per page file under ``folder``: ``publication_number``, ``html``, ``path`` and ``saved_at``.

    The first group of ``name_pattern`` captures the publication number from the file name, where characters that are
    invalid in file names are percent-encoded. Files whose names do not match are skipped without being read.
    """
    location = Location(spark, folder)
    anchored_pattern = rf"\A(?:{name_pattern})\z"
    file_name = substring_index("path", "/", -1)
    if location.is_mounted() and os.path.isdir(location.mounted_path()):
        files = _read_mounted_files(
            spark, location.mounted_path(), file_name.rlike(anchored_pattern)
        )
    else:
        scan = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        files = scan.where(
            percent_decode(col("_metadata.file_name")).rlike(anchored_pattern)
        )
        # Spark packs only a few dozen small files into a task. Coalesce to avoid writing many tiny Parquet files.
        files = files.coalesce(_compute_task_count(spark, len(scan._jdf.inputFiles())))
    return files.select(
        percent_decode(regexp_extract(file_name, anchored_pattern, 1)).alias(
            "publication_number"
        ),
        make_valid_utf8(col("content").cast("string")).alias("html"),
        "path",
        col("modificationTime").alias("saved_at"),
    )


def pages_to_captures(pages: DataFrame, run_no: int = 1) -> DataFrame:
    """Convert saved pages to the captures schema for ingestion. ``capture_id`` is a hash of the path and save time.

    A saved page is the end result of fetching, so it is treated as the visit's final attempt.
    """
    capture_columns = {
        "capture_id": shiftrightunsigned(xxhash64("path", "saved_at"), 1),
        "run_no": lit(run_no),
        "attempt": lit(FINAL_ATTEMPT),
        "fetched_at": col("saved_at"),
        "url": col("path"),
        "error": lit(None),
    }
    return pages.withColumns(capture_columns).select(
        *[col(field.name).cast(field.dataType) for field in CAPTURES_SCHEMA]
    )


def _compute_task_count(spark: SparkSession, n_files: int) -> int:
    return max(min(parallelism(spark), n_files), n_files // _PAGES_PER_TASK + 1)


def _read_mounted_files(
    spark: SparkSession, folder: str, path_filter: Column
) -> DataFrame:
    """Read files like the ``binaryFile`` source, but without holding a file index in driver memory."""

    @udf("content binary, modified long", useArrow=False)
    def read_file(entry: bytes) -> tuple[bytes, int]:
        with open(bytes(entry), "rb") as file:
            return file.read(), os.fstat(file.fileno()).st_mtime_ns // 1_000_000

    path = concat(lit("file:"), make_valid_utf8(col("entry").cast("string")))
    matching_files = (
        _list_mounted_files(spark, folder).withColumn("path", path).where(path_filter)
    )
    repartitioned = matching_files.repartition(
        _compute_task_count(spark, matching_files.count()), "entry"
    )
    files = repartitioned.withColumn(
        "file", read_file.asNondeterministic()("entry")
    ).where(length("file.content") > 0)
    return files.select(
        "path",
        "file.content",
        timestamp_millis("file.modified").alias("modificationTime"),
    )


def _list_mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the OS path (``entry``) of every file under a folder, using a distributed breadth-first traversal."""

    def list_entries(parent: Row) -> Iterator[tuple[bytes, bool]]:
        with os.scandir(bytes(parent.entry)) as entries:
            for entry in entries:
                if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name) and (
                    entry.is_file() or entry.is_dir()
                ):
                    yield entry.path, entry.is_dir()

    folders = create_small_df(spark, [(os.fsencode(folder),)], "entry binary")
    n_folders = 1
    levels = []
    while n_folders:
        entries_rdd = repartition_for_fan_out(
            folders, "entry", at_most=n_folders
        ).rdd.flatMap(list_entries)
        level = spark.createDataFrame(
            entries_rdd, "entry binary, is_folder boolean", verifySchema=False
        )
        level, metrics = materialize_with_metrics(
            level, n_folders=count_if("is_folder")
        )
        folders = level.where("is_folder")
        n_folders = metrics["n_folders"]
        levels.append(level)
    return union_all(levels).where("NOT is_folder").select("entry")
