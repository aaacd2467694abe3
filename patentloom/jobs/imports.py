"""Jobs that import the SQLite files of a single-machine crawl, or sync incrementally from one that is still running."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from patentloom.jobs.delivery import range_shards
from patentloom.operators.joins import union_with_label
from patentloom.operators.reconcile import row_count_verdict
from patentloom.operators.worklist import SHARD_SIZE
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import (
    materialize,
    materialize_scoped,
    materialize_with_count,
    materialize_with_metrics,
)
from patentloom.schemas import MAIN_SHARD, STORED_COLUMNS, STORED_TABLES
from patentloom.sources.deliveries import open_delivery
from patentloom.sources.files import ZERO_BYTES
from patentloom.sources.shard_databases import (
    MAIN_DATABASE,
    LOCK_TIMEOUT_SECONDS,
    find_databases,
    range_database_name,
    read_databases,
    row_digest,
)
from patentloom.sources.store import (
    IMPORT_CHECKS,
    IMPORT_WATERMARKS_TABLE,
    IMPORTED,
    PatentStore,
)

log = logging.getLogger(__name__)

_FILE_KEYS = ["database_file", "shard"]
_ROW_KEYS = ["shard", "table_name", "id"]
_TABLE_KEYS = ["database_file", "table_name"]
_LEDGER_COLUMNS = [*_TABLE_KEYS, "id", "digest"]
#: Object stores have coarse modification times, so a file newer than this may change without a new timestamp.
_FILE_SETTLE_INTERVAL = "INTERVAL 1 MINUTE"
#: IDs compress so well that Spark, which sizes partitions by shuffle bytes, would make one task sort gigabytes of them.
_IDS_PER_TASK = 250_000


def import_databases(
    spark: SparkSession,
    source: str,
    store: str,
    from_index: int = 0,
    to_index: int | None = None,
    shard_size: int = SHARD_SIZE,
    shard: str | None = None,
    wait_seconds: int = LOCK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Import an SQLite file, or a folder of them, and return the files that were skipped with their ``problem``.

    The shard is derived from the file name: its range, or ``main`` for the main and serial databases. Any other name is
    ``unrecognised`` unless ``shard`` is given. With ``to_index``, only the US shards in the index range are imported,
    and those without a file are reported as ``missing``. The other problems are ``zero_bytes``, ``unreadable``, and
    ``locked`` if a writer still holds the lock after ``wait_seconds``.
    """
    requested_shards = (
        None
        if to_index is None
        else range_shards(spark, from_index, to_index, shard_size)
    )
    files = import_files(
        PatentStore(spark, store), source, requested_shards, shard, wait_seconds
    )
    return files.where(col("problem").isNotNull()).select(*_FILE_KEYS, "problem")


def sync_databases(
    spark: SparkSession,
    source: str,
    store: str,
    shard: str | None = None,
    wait_seconds: int = LOCK_TIMEOUT_SECONDS,
) -> DataFrame:
    """Copy the rows that crawlers have committed to an SQLite file, or a folder of them, since the last sync.

    Each database is read as a consistent snapshot, starting at the watermarks of the last sync or import. Watermarks
    are committed with the rows, so an interrupted sync is safe to rerun. The result has each file's ``n_new`` row count
    and its ``outcome``: ``copied``, ``unchanged``, or a problem as for ``import-databases``. Files with a problem are
    retried on the next sync.
    """
    files = import_files(
        PatentStore(spark, store),
        source,
        shard=shard,
        wait_seconds=wait_seconds,
        from_marks=True,
    )
    outcome = coalesce(
        "problem", when(col("n_new") > 0, "copied").otherwise("unchanged")
    )
    return files.select(*_FILE_KEYS, outcome.alias("outcome"), "n_new")


def adopt_working_folder(
    spark: SparkSession, source: str, store: str, csv_folder: str | None = None
) -> DataFrame:
    """Import all databases in a crawl's working folder, and reconcile their row counts with their CSV exports.

    ``source`` may also be a single database, with its exports in ``csv_folder``. The result has one ``verdict`` per
    database table, or a single one for a skipped database. It is also written to the store as ``import_checks``.
    """
    target_store = PatentStore(spark, store)
    files = import_files(target_store, source)
    db_counts = files.where(col("problem").isNull()).unpivot(
        _FILE_KEYS, list(STORED_TABLES), "table_name", "db_rows"
    )
    if csv_folder:
        csv_counts = open_delivery(spark, csv_folder, shard=MAIN_SHARD).record_counts()
    else:
        database_file = when(col("shard") == MAIN_SHARD, MAIN_DATABASE).otherwise(
            range_database_name(col("shard"))
        )
        csv_counts = (
            open_delivery(spark, source)
            .record_counts()
            .withColumn("database_file", database_file)
        )
    checks = db_counts.join(
        csv_counts.drop("shard"),
        [key for key in _TABLE_KEYS if key in csv_counts.columns],
        "left",
    ).select(
        "database_file",
        "table_name",
        "shard",
        "db_rows",
        "csv_rows",
        row_count_verdict().alias("verdict"),
    )
    skipped_files = files.where(col("problem").isNotNull()).select(
        *_FILE_KEYS, col("problem").alias("verdict")
    )
    target_store.tables.write(
        replace={
            IMPORT_CHECKS: checks.unionByName(skipped_files, allowMissingColumns=True)
        }
    )
    return target_store.table(IMPORT_CHECKS)


def import_files(
    store: PatentStore,
    source: str,
    requested_shards: DataFrame | None = None,
    shard: str | None = None,
    wait_seconds: float = LOCK_TIMEOUT_SECONDS,
    from_marks: bool = False,
) -> DataFrame:
    """Append rows that have not been imported yet from the files at ``source``, optionally only for ``requested_shards``.

    Returns each file with its ``problem``, or with its per-table row counts and total number of new rows. No rows are
    imported from a file with a problem. With ``from_marks``, reading resumes at the watermarks of earlier imports.
    """
    spark = store.spark
    watermarks = store.table(IMPORT_WATERMARKS_TABLE)

    def run_import() -> DataFrame:
        files = find_databases(spark, source, shard)
        if requested_shards is not None:
            expected_files = requested_shards.withColumn(
                "database_file", range_database_name(col("shard"))
            )
            files = expected_files.join(files.drop("shard"), "database_file", "left")
        skip_reason = (
            when(col("path").isNull(), "missing")
            .when(col("shard").isNull(), "unrecognised")
            .when(col("size") == 0, ZERO_BYTES)
        )
        files = materialize(files.withColumn("refusal", skip_reason))
        files_to_read = files.where(col("refusal").isNull())
        if from_marks:
            files_to_read = _resume_from_watermarks(
                files_to_read, watermarks, Location(spark, source).is_mounted()
            )
        raw_df = read_databases(
            files_to_read, source, wait_seconds=wait_seconds, with_spans=True
        )

        rows = raw_df.where("table_name IS NOT NULL")
        metadata_rows = raw_df.where("table_name IS NULL")
        id_ranges, metrics = materialize_with_metrics(
            _summarize_id_ranges(metadata_rows),
            n_problems=count("problem"),
            n_spans=count("*"),
        )
        failures = id_ranges.where("problem IS NOT NULL")
        valid_ranges = id_ranges.where("problem IS NULL")
        if metrics["n_problems"]:
            # Always broadcast per-file metadata, since shuffling by file would send all of a file's rows to one task.
            rows = rows.join(broadcast(failures), "database_file", "left_anti")
        new_watermarks = _advance_watermarks(
            watermarks, valid_ranges, files_to_read, failures
        )
        appended_ranges = _append_new_rows(
            store.create(),
            rows,
            valid_ranges,
            new_watermarks,
            has_rows=metrics["n_spans"] > metrics["n_problems"],
        )

        details = failures.select("database_file", "problem").unionByName(
            valid_ranges, allowMissingColumns=True
        )
        details = details.unionByName(
            appended_ranges.select("database_file", col("n_rows").alias("n_new")), True
        )
        table_counts = [
            F.sum(when(col("table_name") == table, col("n_rows"))).alias(table)
            for table in STORED_TABLES
        ]
        file_stats = details.groupBy("database_file").agg(
            F.max("problem").alias("problem"),
            *table_counts,
            F.sum("n_new").alias("n_new"),
        )
        problem = coalesce("refusal", "problem").alias("problem")
        return (
            files.join(file_stats, "database_file", "left")
            .select(*_FILE_KEYS, problem, *STORED_TABLES, "n_new")
            .fillna(0)
        )

    return materialize_scoped(spark, run_import)


def _resume_from_watermarks(
    databases: DataFrame, watermarks: DataFrame, is_mounted: bool
) -> DataFrame:
    """Attach watermarks to the databases. Unmounted files must be copied to be read, so unchanged ones are skipped."""
    file_watermarks = watermarks.groupBy("database_file").agg(
        collect_list(struct("table_name", "id", "digest")).alias("known")
    )
    with_watermarks = databases.join(
        file_watermarks, "database_file", "left"
    ).withColumn("marks", coalesce("known", "marks"))
    return (
        with_watermarks
        if is_mounted
        else with_watermarks.join(watermarks, ["database_file", "edition"], "left_anti")
    )


def _summarize_id_ranges(metadata_rows: DataFrame) -> DataFrame:
    """Return the row count, the ``first`` and ``last`` ID, and the file-level ``problem`` for each file and table."""
    id_ranges = (
        metadata_rows.repartition("database_file")
        .groupBy(*_FILE_KEYS, col("of_table").alias("table_name"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("last_digest", "last").alias("digest"),
            F.max("problem").alias("problem"),
        )
    )
    return id_ranges.withColumn(
        "problem", F.max("problem").over(Window.partitionBy("database_file"))
    )


def _advance_watermarks(
    watermarks: DataFrame,
    id_ranges: DataFrame,
    databases: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """Upsert the last row read from each file and table, and record the ``edition`` of fully read unmounted files."""
    updates = id_ranges.select(*_TABLE_KEYS, col("last").alias("id"), "digest")
    merged = watermarks.join(updates, _TABLE_KEYS, "left_anti").unionByName(
        updates, allowMissingColumns=True
    )
    has_reliable_edition = ~col("path").startswith("/") & (
        col("modified") < col("listed_at") - expr(_FILE_SETTLE_INTERVAL)
    )
    completed_files = databases.join(failures, "database_file", "left_anti").where(
        has_reliable_edition
    )
    with_editions = merged.join(
        completed_files.select("database_file", col("edition").alias("read")),
        "database_file",
        "left",
    )
    return with_editions.withColumn("edition", coalesce("read", "edition")).select(
        *watermarks.columns
    )


def _append_new_rows(
    store: PatentStore,
    rows: DataFrame,
    id_ranges: DataFrame,
    watermarks: DataFrame,
    has_rows: bool,
) -> DataFrame:
    """Append the new rows, commit ``watermarks`` with them, and return the ID ranges of the new rows."""
    changed_watermarks = watermarks.exceptAll(store.table(IMPORT_WATERMARKS_TABLE))
    if not has_rows and changed_watermarks.isEmpty():
        return id_ranges
    last_ids = store.last_ids()
    last_stored_ids = last_ids.toDF("shard", *STORED_TABLES).unpivot(
        "shard", None, "table_name", "last_stored"
    )
    new_rows, id_ranges, n_ranges = _find_new_rows(
        store, rows, id_ranges, last_stored_ids
    )
    if not n_ranges and changed_watermarks.isEmpty():
        return id_ranges

    offsets, n_offsets = materialize_with_count(
        _compute_id_offsets(new_rows, last_stored_ids, id_ranges).where("shift != 0")
    )
    with_offsets = (
        new_rows.join(broadcast(offsets), _TABLE_KEYS, "left")
        if n_offsets
        else new_rows.withColumn("shift", lit(0))
    )
    tables = {
        table: with_offsets.where(col("table_name") == table).select(
            (col("id") + zeroifnull("shift")).alias("id"),
            *[get("fields", i).alias(name) for i, name in enumerate(columns)],
            "shard",
        )
        for table, columns in STORED_COLUMNS.items()
    }
    written = store.append(
        tables | {IMPORTED: new_rows.select(*_LEDGER_COLUMNS)},
        last_ids,
        {IMPORT_WATERMARKS_TABLE: watermarks},
    )
    log.info("imported into %s: %s", store.path, written)
    return id_ranges


def _find_new_rows(
    store: PatentStore,
    rows: DataFrame,
    id_ranges: DataFrame,
    last_stored_ids: DataFrame,
) -> tuple[DataFrame, DataFrame, int]:
    """Drop rows that were already imported from a file of the same name or are already stored under the same ID.

    Returns the new rows, their ID ranges and the number of ranges. The store and the import ledger are scanned only
    from the lowest ID that could be a duplicate. As long as the files are append-only, no rows are compared.
    """
    last_read_ids = store.table(IMPORT_WATERMARKS_TABLE).select(
        *_TABLE_KEYS, col("id").alias("last_read")
    )
    id_bounds = id_ranges.join(last_stored_ids, ["shard", "table_name"], "left").join(
        last_read_ids, _TABLE_KEYS, "left"
    )
    first_id = col("first")
    store_start_id, ledger_start_id, n_ranges = id_bounds.agg(
        F.min(when(first_id <= col("last_stored"), first_id)),
        F.min(when(first_id <= coalesce("last_read", first_id), first_id)),
        count("*"),
    ).first()
    if store_start_id is None and (
        ledger_start_id is None or not store.tables.folders(IMPORTED)
    ):
        return rows, id_ranges.withColumn("n_stored", lit(0)), n_ranges

    ledger = store.table(IMPORTED).where(col("id") >= lit(ledger_start_id))
    stored_digests = union_with_label(
        {
            table: df.select(
                "shard",
                "id",
                row_digest(array(*STORED_COLUMNS[table])).alias("stored_digest"),
            )
            for table, df in store.stored_tables().items()
        }
    ).where(col("id") >= lit(store_start_id))
    unseen_rows = rows.select(*_LEDGER_COLUMNS, "shard", "fields").join(
        ledger, _LEDGER_COLUMNS, "left_anti"
    )
    # A row past its file's watermark is new even if another file in the shard stored an identical row under that ID.
    is_new = (col("id") > col("last_read")) | ~col("digest").eqNullSafe(
        col("stored_digest")
    )
    candidates = unseen_rows.join(broadcast(last_read_ids), _TABLE_KEYS, "left").join(
        stored_digests, _ROW_KEYS, "left"
    )
    new_rows = materialize(candidates.where(is_new))
    return new_rows, *materialize_with_count(_id_ranges_with_stored_counts(new_rows))


def _id_ranges_with_stored_counts(new_rows: DataFrame) -> DataFrame:
    """Return the ID ranges of rows compared against the store, with the number of IDs already in use as ``n_stored``."""
    return new_rows.groupBy(*_FILE_KEYS, "table_name").agg(
        count("*").alias("n_rows"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        count("stored_digest").alias("n_stored"),
    )


def _compute_id_offsets(
    new_rows: DataFrame, last_stored_ids: DataFrame, id_ranges: DataFrame | None = None
) -> DataFrame:
    """Compute the ID offset per file and table: 0 unless an ID collides, else all rows shift past the shard's last ID."""
    table_window = Window.partitionBy("shard", "table_name")
    id_ranges = (
        _id_ranges_with_stored_counts(new_rows) if id_ranges is None else id_ranges
    )
    id_ranges = id_ranges.withColumn("has_rival", count("*").over(table_window) > 1)
    id_ranges, metrics = materialize_with_metrics(
        id_ranges,
        n_claims=F.sum(when(col("has_rival"), col("n_rows"))),
        shards=collect_set(when(col("has_rival"), col("shard"))),
    )
    needs_offset = col("n_stored") > 0
    if metrics["n_claims"]:
        # Only the main shard and a caller-specified shard can have multiple files. The scan skips all other shards.
        multi_file_rows = new_rows.where(col("shard").isin(*metrics["shards"]))
        candidates = multi_file_rows.join(
            broadcast(id_ranges.where("has_rival")), _TABLE_KEYS, "left_semi"
        )
        id_ranges = id_ranges.join(
            _count_id_conflicts(candidates, metrics["n_claims"]), _TABLE_KEYS, "left"
        )
        needs_offset |= col("n_lost") > 0
    n_shifted_ids = F.sum(when(needs_offset, col("last") - col("first") + 1)).over(
        table_window.orderBy("database_file")
    )
    new_last_id = (
        greatest("last_stored", F.max("last").over(table_window)) + n_shifted_ids
    )
    offset = when(needs_offset, new_last_id - col("last")).otherwise(0).alias("shift")
    return id_ranges.join(last_stored_ids, ["shard", "table_name"], "left").select(
        "database_file", "table_name", offset
    )


def _count_id_conflicts(rows: DataFrame, n_rows: int) -> DataFrame:
    """For each file and table, count the IDs that also occur in an earlier file of the same shard, as ``n_lost``."""
    first_file = F.min("database_file").over(Window.partitionBy(*_ROW_KEYS))
    partitioned_ids = rows.select(*_ROW_KEYS, "database_file").repartition(
        n_rows // _IDS_PER_TASK + 1, *_ROW_KEYS
    )
    conflicts = partitioned_ids.withColumn(
        "is_lost", col("database_file") != first_file
    ).where("is_lost")
    return conflicts.groupBy(*_TABLE_KEYS).agg(count("*").alias("n_lost"))
