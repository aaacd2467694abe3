"""The patent store: the four stored tables and their metadata tables, written atomically."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patentloom.persistence.location import Location
from patentloom.persistence.scratch import materialize
from patentloom.persistence.table_set import TableSet, Version
from patentloom.schemas import STORED_TABLES, stored_schema

#: Pages that could not be extracted, each with the reason.
REJECTS_TABLE = "rejects"
#: Lineage of each ingested patent row: its worklist position and source capture.
ORIGINS_TABLE = "origins"
#: Patents whose capture failed in a crawl run, each with the outcome of its last attempt.
FAILURES_TABLE = "failures"
#: Rows imported from database files, tracked to keep imports idempotent, and the latest check of those files.
IMPORTED = "imported"
IMPORT_CHECKS = "import_checks"
#: The last row read from each table of each database file, after which an incremental sync resumes.
IMPORT_WATERMARKS_TABLE = "import_marks"
#: The shard and id that each row had before the latest resharding.
MOVES_TABLE = "moves"
_LAST_IDS_TABLE = "last_ids"

_SCHEMAS = {
    **{table: stored_schema(table) for table in STORED_TABLES},
    REJECTS_TABLE: "capture_id bigint, publication_number string, reason string",
    ORIGINS_TABLE: "shard string, id bigint, row_idx bigint, capture_id bigint",
    FAILURES_TABLE: "run_no int, publication_number string, n_attempts long, capture_id long, outcome string, detail string",
    IMPORTED: "database_file string, table_name string, id bigint, digest bigint",
    IMPORT_CHECKS: "database_file string, table_name string, shard string, db_rows long, csv_rows long, verdict string",
    IMPORT_WATERMARKS_TABLE: "database_file string, table_name string, id bigint, digest string, edition bigint",
    MOVES_TABLE: "table_name string, shard string, id bigint, old_shard string, old_id bigint",
    _LAST_IDS_TABLE: ", ".join(
        ["shard string", *(f"last_{table} bigint" for table in STORED_TABLES)]
    ),
}


class PatentStore:
    """A snapshot of the store at ``path`` as of opening, plus any changes made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = TableSet(spark, path)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "PatentStore":
        """Open an existing store, raising ``FileNotFoundError`` if there is none."""
        store = cls(spark, path)
        if not store.exists():
            raise FileNotFoundError(f"there is no patent store at {path}")
        return store

    @property
    def version(self) -> Version:
        return self.tables.version

    def exists(self) -> bool:
        return self.version.number > 0

    def create(self) -> "PatentStore":
        """Create each of the four stored tables as an empty table if it does not exist."""
        self.tables.publish(append={table: [] for table in STORED_TABLES})
        return self

    def adopt(self, paths: Mapping[str, str | Sequence[str]]) -> None:
        """Register Parquet tables from earlier runs in place. They are read, but never modified or copied."""

        def get_unregistered_paths(
            table: str, table_paths: str | Sequence[str]
        ) -> list[str]:
            uris = [
                str(Location(self.spark, path))
                for path in (
                    [table_paths] if isinstance(table_paths, str) else table_paths
                )
            ]
            return [uri for uri in uris if uri not in self.tables.folders(table)]

        self.tables.publish(
            append={
                table: get_unregistered_paths(table, table_paths)
                for table, table_paths in paths.items()
            }
        )

    def table(self, name: str, since: Version | None = None) -> DataFrame:
        """Read a table, optionally limited to the rows written after version ``since``."""
        return self.tables.read(name, _SCHEMAS[name], since)

    def stored_tables(self, since: Version | None = None) -> dict[str, DataFrame]:
        return {table: self.table(table, since) for table in STORED_TABLES}

    def register_views(self) -> None:
        """Register the current version of the four stored tables as temporary views of the same names."""
        for name, df in self.stored_tables().items():
            df.createOrReplaceTempView(name)

    def last_ids(self) -> DataFrame:
        """Return each table's maximum id, as ``last_<table>``, for every non-empty shard.

        ``append`` persists these values, so only the rows written since then are scanned, not the whole store.
        """
        max_ids = self.table(_LAST_IDS_TABLE)
        saved_version = self.tables.version_at(
            self.version.marks.get(_LAST_IDS_TABLE, 0)
        )
        changed_tables = [
            table
            for table in STORED_TABLES
            if self.tables.folders(table, saved_version)
        ]
        if not changed_tables:
            return max_ids
        for table in changed_tables:
            new_ids = self.table(table, saved_version).select(
                "shard", col("id").alias(f"last_{table}")
            )
            max_ids = max_ids.unionByName(new_ids, allowMissingColumns=True)
        return materialize(
            max_ids.groupBy("shard").agg(
                *[F.max(name).alias(name) for name in max_ids.columns[1:]]
            )
        )

    def append(
        self,
        rows_by_table: Mapping[str, DataFrame],
        last_ids: DataFrame,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, int]:
        """Atomically append rows whose ids continue from ``last_ids``, and return the count appended to each table.

        The metadata tables in ``replace`` are overwritten in the same commit.
        """
        replace = {**(replace or {}), _LAST_IDS_TABLE: last_ids}
        row_counts = self.tables.write(
            rows_by_table, replace, marks={_LAST_IDS_TABLE: self.version.number}
        )
        return {table: row_counts[table] for table in rows_by_table}
