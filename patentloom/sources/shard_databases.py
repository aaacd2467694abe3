"""Read the stored tables from a crawl's SQLite files in bounded memory, regardless of file size.

A file on a file system mounted by the executors is opened read-only and split into id ranges that are read in parallel.
SQLite cannot seek in other storage, such as HDFS, so Spark reads those files in splits and streams them to one task,
which spools them to a temporary copy, reads it by id range and deletes it. Losing an executor reruns only that task.
"""

import os
import time
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    to_json,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from patentloom.operators.joins import union_all
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import (
    materialize,
    materialize_partitioned,
    materialize_with_count,
    get_spool_folder,
)
from patentloom.schemas import MAIN_SHARD, STORED_TABLES
from patentloom.sources.files import (
    UNREADABLE,
    FileSet,
    escape_glob,
    iter_file_contents,
)
from patentloom.sources.sqlite_files import (
    LOCKED,
    READ_ERRORS,
    fetch_rows,
    plan_id_ranges,
    compute_watermark_digest,
    open_database,
    classify_read_error,
)

#: The main database. A range shard uses ``patent_data_<shard>.db``, and a serial run ``patent_data_<country>.db``.
MAIN_DATABASE = "patent_data.db"
#: How long to wait for a writer to release its lock.
LOCK_TIMEOUT_SECONDS = 30
_RANGE_DATABASE_PATTERN = r"\Apatent_data_([A-Z]{2}_[0-9]+_[0-9]+)\.db\z"
_MAIN_DATABASE_PATTERN = r"\Apatent_data(_[A-Z]{2})?\.db\z"
#: Suffixes of the sidecar files that hold part of a database's state.
_JOURNAL_SUFFIXES = "-journal", "-wal"

_WATERMARKS_TYPE = "array<struct<table_name: string, id: bigint, digest: string>>"
_ORIGIN_FIELDS = dict.fromkeys(
    ["database_file", "shard", "table_name", "problem"], pa.string()
)
_CHUNKS_SCHEMA = pa.schema(
    _ORIGIN_FIELDS
    | {"path": pa.string(), "first_id": pa.int64(), "last_id": pa.int64()}
)
_SPAN_FIELDS = {
    "of_table": pa.string(),
    **dict.fromkeys(["n_rows", "first", "last"], pa.int64()),
    "last_digest": pa.string(),
}
_ROWS_SCHEMA = pa.schema(
    _ORIGIN_FIELDS | {"id": pa.int64(), "fields": pa.list_(pa.string())} | _SPAN_FIELDS
)
#: Every SQLite table leaf page starts with this byte, so using it as the delimiter keeps the chunks small.
_PAGE_START = "\r"


def range_database_name(shard: Column) -> Column:
    return format_string("patent_data_%s.db", url_encode(shard))


def row_digest(fields: Column) -> Column:
    return xxhash64(to_json(fields))


def find_databases(
    spark: SparkSession, source: str, shard: str | None = None
) -> DataFrame:
    """List the ``database_file`` at ``source``, or each ``*.db`` in that folder, with the ``shard`` parsed from its name.

    Names that identify no shard fall back to ``shard``, which by default leaves the file unrecognised. ``edition`` is a
    fingerprint that changes on any write to the file or its journal. ``marks``, the per-table watermarks, starts empty.
    """
    database_name = col("database_file")
    now = time.time()
    files = (
        _list_database_files(spark, source)
        .listing()
        .withColumn("database_file", _extract_database_name(col("file")))
    )
    is_database_file = substring_index("file", "/", -1) == database_name
    databases = files.groupBy("database_file").agg(
        F.max(when(is_database_file, regexp_replace("file", r"\Afile:/*", "/"))).alias(
            "path"
        ),
        F.max(when(is_database_file, col("size"))).alias("size"),
        collect_list("uri").alias("uris"),
        F.max("modified").alias("modified"),
        bit_xor(xxhash64("file", "size", "modified")).alias("edition"),
    )
    range_shard = nullif(
        regexp_extract(database_name, _RANGE_DATABASE_PATTERN, 1), lit("")
    )
    resolved_shard = coalesce(
        when(database_name.rlike(_MAIN_DATABASE_PATTERN), MAIN_SHARD),
        range_shard,
        lit(shard),
    )
    metadata = {
        "shard": resolved_shard,
        "marks": array().cast(_WATERMARKS_TYPE),
        "listed_at": timestamp_seconds(lit(now)),
    }
    return databases.dropna(subset="path").withColumns(metadata)


def read_databases(
    databases: DataFrame,
    source: str,
    rows_per_piece: int = 200_000,
    wait_seconds: float = LOCK_TIMEOUT_SECONDS,
    with_spans: bool = False,
) -> DataFrame:
    """Read and materialize every row's ``table_name``, ``id``, text ``fields`` and ``digest``, with its file and shard.

    Each database is read as a consistent snapshot. One that cannot be read in full gets a row with its ``problem``:
    ``locked`` if waiting for a writer timed out, otherwise ``unreadable``. ``with_spans`` adds a row for each fetched
    batch: ``of_table``, ``n_rows``, the ``first`` and ``last`` id, and the ``last_digest`` for the watermark.
    Problem and span rows have a null ``table_name``. Filters on that column benefit from partition pruning.
    """
    if Location(databases.sparkSession, source).is_mounted():
        rows = _read_in_place(databases, rows_per_piece, wait_seconds)
    else:
        rows = _read_with_optimistic_retry(
            databases, source, rows_per_piece, wait_seconds
        )
    return rows if with_spans else rows.where("of_table IS NULL").drop(*_SPAN_FIELDS)


def plan_read_chunks(
    databases: DataFrame,
    rows_per_piece: int,
    wait_seconds: float = LOCK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Split the rows after each table's watermark into id ranges of at most ``rows_per_piece`` rows."""

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                with open_database(file["path"], wait_seconds) as database:
                    ranges = plan_id_ranges(
                        database, _get_watermarks(file), rows_per_piece
                    )
                chunks = [
                    file | dict(zip(["table_name", "first_id", "last_id"], id_range))
                    for id_range in ranges
                ]
            except READ_ERRORS as error:
                chunks = [file | {"problem": classify_read_error(error)}]
            yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)

    files = databases.select("database_file", "shard", "path", "marks")
    return repartition_for_fan_out(files, "path", at_most=files.count()).mapInArrow(
        plan_partition, from_arrow_schema(_CHUNKS_SCHEMA)
    )


def _list_database_files(spark: SparkSession, source: str) -> FileSet:
    location = Location(spark, source)
    suffix_glob = f"{{,{','.join(_JOURNAL_SUFFIXES)}}}"
    if not location.is_file():
        return FileSet(spark, source, f"*.db{suffix_glob}", recursive=False)
    return FileSet(spark, escape_glob(str(location)) + suffix_glob, recursive=False)


def _extract_database_name(file: Column) -> Column:
    return regexp_replace(
        substring_index(file, "/", -1), rf"(?:{'|'.join(_JOURNAL_SUFFIXES)})\z", ""
    )


def _get_watermarks(file: dict) -> dict[str, tuple[int, str]]:
    return {
        watermark["table_name"]: (watermark["id"], watermark["digest"])
        for watermark in file["marks"]
    }


def _read_range_batches(
    database, file: dict, table: str, first_id: int, last_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of an id range as Arrow batches, followed by a batch with one span row per fetch."""
    origin = {
        "database_file": file["database_file"],
        "shard": file["shard"],
        "table_name": table,
    }
    spans = []
    for rows in fetch_rows(database, table, first_id, last_id):
        origin_arrays = [
            pa.repeat(pa.scalar(origin.get(name), dtype), len(rows))
            for name, dtype in _ORIGIN_FIELDS.items()
        ]
        ids = [row[0] for row in rows]
        null_span_arrays = [
            pa.nulls(len(rows), dtype) for dtype in _SPAN_FIELDS.values()
        ]
        yield pa.record_batch(
            [*origin_arrays, ids, [row[1:] for row in rows], *null_span_arrays],
            schema=_ROWS_SCHEMA,
        )
        spans.append(
            dict(
                zip(
                    _SPAN_FIELDS,
                    [
                        table,
                        len(ids),
                        ids[0],
                        ids[-1],
                        compute_watermark_digest(rows[-1]),
                    ],
                )
            )
        )
    yield _build_file_metadata_batch(file, *spans)


def _build_file_metadata_batch(file: dict, *metadata_rows: dict) -> pa.RecordBatch:
    """Build a batch of file-level metadata rows, which have no ``table_name``."""
    origin = {"database_file": file["database_file"], "shard": file["shard"]}
    return pa.RecordBatch.from_pylist(
        [origin | row for row in metadata_rows], _ROWS_SCHEMA
    )


def _materialize_by_table(rows: DataFrame) -> DataFrame:
    return materialize_partitioned(
        rows.withColumn("digest", row_digest(col("fields"))),
        "table_name",
        len(STORED_TABLES) + 1,
    )


def _read_in_place(
    databases: DataFrame, rows_per_piece: int, wait_seconds: float
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            if chunk["problem"]:
                yield _build_file_metadata_batch(chunk, {"problem": chunk["problem"]})
                continue
            try:
                with open_database(chunk["path"], wait_seconds) as database:
                    yield from _read_range_batches(
                        database,
                        chunk,
                        chunk["table_name"],
                        chunk["first_id"],
                        chunk["last_id"],
                    )
            except READ_ERRORS as error:
                yield _build_file_metadata_batch(
                    chunk, {"problem": classify_read_error(error)}
                )

    chunks, n_chunks = materialize_with_count(
        plan_read_chunks(databases, rows_per_piece, wait_seconds)
    )
    repartitioned = repartition_for_fan_out(
        chunks, "path", "table_name", "first_id", at_most=n_chunks
    )
    return _materialize_by_table(
        repartitioned.mapInArrow(read_partition, from_arrow_schema(_ROWS_SCHEMA))
    )


def _read_with_optimistic_retry(
    databases: DataFrame, source: str, rows_per_piece: int, wait_seconds: float
) -> DataFrame:
    """Read copies of the databases and retry any whose files changed meanwhile, since unmounted storage has no locks."""
    spark = databases.sparkSession
    deadline = time.monotonic() + wait_seconds
    results = []
    databases = materialize(
        databases.select("database_file", "shard", "marks", "edition", "uris")
    )
    while True:
        rows = _materialize_by_table(_read_copies(databases, source, rows_per_piece))
        current_listing = find_databases(spark, source).select(
            "database_file", "edition", "uris"
        )
        changed = databases.join(
            current_listing, ["database_file", "edition"], "left_anti"
        ).drop("edition", "uris")
        changed, n_changed = materialize_with_count(
            changed.join(current_listing, "database_file", "left")
        )
        unreadable = _with_problem(
            databases.join(
                rows.where("table_name IS NULL"), "database_file", "left_anti"
            ),
            UNREADABLE,
        )
        rows = rows.dropna("all", subset=["id", "problem", "of_table"]).unionByName(
            unreadable, allowMissingColumns=True
        )
        results.append(
            rows.join(changed, "database_file", "left_anti") if n_changed else rows
        )
        databases = changed
        if not n_changed or time.monotonic() > deadline:
            return union_all(results).unionByName(
                _with_problem(changed, LOCKED), allowMissingColumns=True
            )


def _with_problem(databases: DataFrame, problem: str) -> DataFrame:
    return databases.select("database_file", "shard", lit(problem).alias("problem"))


def _read_copies(databases: DataFrame, source: str, rows_per_piece: int) -> DataFrame:
    """Read the databases from temporary copies, adding a row with a null id for each one that reached a task.

    Only names and watermarks are collected to the driver, which is no more than Spark's own file index holds.
    """
    spark = databases.sparkSession
    databases_by_name = {
        row.database_file: row.asDict(True) for row in databases.collect()
    }
    owners = {
        name + suffix: file
        for name, file in databases_by_name.items()
        for suffix in ("", *_JOURNAL_SUFFIXES)
    }
    files = _list_database_files(spark, source).only(
        [uri for file in databases_by_name.values() for uri in file["uris"] or ()]
    )
    chunks = files.pieces(_PAGE_START).withColumn(
        "database_file", _extract_database_name(col("file"))
    )
    sorted_chunks = repartition_for_fan_out(
        chunks, "database_file", at_most=len(databases_by_name)
    )
    sorted_chunks = sorted_chunks.sortWithinPartitions(
        "database_file", "file", "split", "line_no"
    )
    read_partition = partial(
        _spool_and_read, owners, get_spool_folder(spark), rows_per_piece
    )
    return sorted_chunks.select("file", "size", "bytes").mapInArrow(
        read_partition, from_arrow_schema(_ROWS_SCHEMA)
    )


def _spool_and_read(
    owners: dict[str, dict],
    spool: str,
    rows_per_piece: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    contents = (
        (uri.rsplit("/", 1)[1], chunks) for uri, chunks in iter_file_contents(batches)
    )
    for file, database_contents in groupby(
        contents, lambda content: owners[content[0]]
    ):
        os.makedirs(spool, exist_ok=True)
        with TemporaryDirectory(dir=spool) as temp_dir:
            try:
                for name, chunks in database_contents:
                    with Path(temp_dir, name).open("wb") as local_copy:
                        local_copy.writelines(chunks)
                # Open the copy read-write so that SQLite can roll back uncommitted changes from its journal.
                with open_database(
                    Path(temp_dir, file["database_file"]), 0, "rw"
                ) as database:
                    for id_range in plan_id_ranges(
                        database, _get_watermarks(file), rows_per_piece
                    ):
                        yield from _read_range_batches(database, file, *id_range)
                problem = None
            except READ_ERRORS as error:
                problem = classify_read_error(error)
        yield _build_file_metadata_batch(file, {"problem": problem})
