"""Helpers to read and write crawl tables without Spark, compare results, and inject job failures."""

import math
import uuid
from contextlib import contextmanager
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patentloom.persistence.table_set import TableSet
from patentloom.schemas import CRAWL_TABLE_SCHEMAS, STORED_TABLES
from patentloom.sources.store import REJECTS_TABLE, PatentStore
from tests.support.page_model import parse_page


class CrawlData:
    """Exposes the tables in a crawl folder as plain Python rows and as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.rows = cache(self._rows)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _rows(self, table: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(self.path(table)).to_pylist()
        ]
        sort_cols = [
            name
            for name in ("src_order", "file_name", "shard", "id")
            if name in CRAWL_TABLE_SCHEMAS[table].names
        ]
        return sorted(rows, key=lambda row: [getattr(row, name) for name in sort_cols])

    @cached_property
    def pages(self) -> list[SimpleNamespace]:
        """The captures in fetch order, each with the fields parsed by the reference page model."""
        return self.pages_of("captures")

    def pages_of(self, table: str) -> list[SimpleNamespace]:
        captures = sorted(
            self.rows(table), key=lambda row: (row.run_no, row.attempt, row.capture_id)
        )
        return [
            SimpleNamespace(
                **vars(row), **parse_page(row.html, row.publication_number, row.error)
            )
            for row in captures
        ]

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        connection = duckdb.connect()
        for table in CRAWL_TABLE_SCHEMAS:
            path_glob = (
                f"{self.path(table)}/*.parquet"
                if Path(self.path(table)).is_dir()
                else self.path(table)
            )
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{path_glob}')")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def write_rows(file_path: Path, table: str, rows: list[dict]) -> str:
    """Write crawl table rows to a single Parquet file. Missing columns are filled with null."""
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(CRAWL_TABLE_SCHEMAS[table])),
        file_path,
    )
    return str(file_path)


def write_crawl(
    folder: Path, tables: dict[str, list[dict]], n_files: int = 1
) -> CrawlData:
    """Write a crawl folder. Omitted tables are written empty."""
    for table in CRAWL_TABLE_SCHEMAS:
        for part in range(n_files):
            write_rows(
                folder / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                tables.get(table, [])[part::n_files],
            )
    return CrawlData(folder)


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-300)
            )
            assert (
                is_close or a == b
            ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scanned_rows():
    """Record the output row count of each file scan in the plan of every Parquet write in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if scan.getClass().getSimpleName() == "FileSourceScanExec":
                (
                    scan.executeColumnar()
                    if scan.supportsColumnar()
                    else scan.execute()
                ).count()
                row_counts.append(scan.longMetric("numOutputRows").value())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", count_and_write):
        yield row_counts


def as_remote_uri(spark: SparkSession, folder: Path) -> str:
    """Return a ViewFS URI for a local folder. Like an HDFS URI, it can only be opened through Spark."""
    mount_table = f"m{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", folder.parent.as_uri()
    )
    return f"viewfs://{mount_table}/in/{folder.name}"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing():
    """Crash the job in the block after it writes its files but before it publishes them."""
    original_publish = TableSet.publish

    def crash_on_publish(table_set, append=None, replace=None, marks=None):
        if any({**(append or {}), **(replace or {})}.values()):
            raise SimulatedCrash("stopped on purpose")
        original_publish(table_set, append, replace, marks)

    with mock.patch.object(TableSet, "publish", crash_on_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def read_store_contents(spark: SparkSession, path: str) -> dict[str, list[tuple]]:
    """Return all rows of a store's four data tables and its rejects table, in deterministic order."""
    store = PatentStore(spark, path)
    return {
        table: sorted(store.table(table).collect(), key=lambda row: (row[-1], row[0]))
        for table in (*STORED_TABLES, REJECTS_TABLE)
    }
