"""Access to a crawl folder, which holds worklists, captures, stored tables and past exports as ``<name>.parquet``.

If the folder also contains a patent store named ``store``, the stored tables are read from it instead.
"""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.parallel import repartition_if_small
from patentloom.persistence.scratch import scratch_path
from patentloom.schemas import (
    CAPTURES_SCHEMA,
    CRAWL_TABLE_SCHEMAS,
    INSERT_ORDER,
    PATENTS_TABLE,
    STORED_TABLES,
)
from patentloom.session import apply_defaults
from patentloom.sources.store import PatentStore


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read captured pages, repartitioning small inputs so that parsing runs in parallel."""
    return repartition_if_small(
        spark.read.schema(CAPTURES_SCHEMA).parquet(path), "capture_id"
    )


class Crawl:
    """Read-only access to a crawl folder. Jobs write their output to new folders in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._store = PatentStore(spark, f"{self.folder}/store")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table in STORED_TABLES and self._store.exists():
            return self._store.table(table)
        return self.spark.read.schema(CRAWL_TABLE_SCHEMAS[table]).parquet(
            self.path(table)
        )

    def pages(self) -> DataFrame:
        """Return the captures, partitioned for HTML parsing."""
        return read_captures(self.spark, self.path("captures"))

    def texts(self) -> DataFrame:
        """Return the stored patents, partitioned for tokenization."""
        return repartition_if_small(self[PATENTS_TABLE], *INSERT_ORDER)

    def stored_tables(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in STORED_TABLES}

    def output(self, label: str) -> str:
        """Return a new scratch path for a job's output."""
        return scratch_path(self.spark, label)

    def new_store(self, *tables: str) -> PatentStore:
        """Create a writable store seeded with the given stored tables of the crawl, without copying their data."""
        store = PatentStore(self.spark, self.output("store"))
        get_location = self._store.tables.folders if self._store.exists() else self.path
        store.adopt({table: get_location(table) for table in tables})
        return store
