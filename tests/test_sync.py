"""Test incremental sync from databases with active writers. All rows and file corruption are synthetic."""

import os
import shutil
import sqlite3
import threading
from contextlib import closing
from unittest import mock

import pytest

from patentloom.jobs.imports import sync_databases
from patentloom.persistence.scratch import SPOOL_SETTING
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, STORED_COLUMNS
from patentloom.sources import shard_databases
from patentloom.sources.shard_databases import find_databases, read_databases
from patentloom.sources.sqlite_files import fetch_rows, plan_id_ranges, open_database
from patentloom.sources.store import IMPORT_WATERMARKS_TABLE, PatentStore
from tests.support.tables import (
    as_remote_uri,
    scanned_rows,
    settings,
    stopped_before_publishing,
)

MAIN = "patent_data.db"
RANGE = "patent_data_US_0_100.db"


def open_writer_connection(path) -> sqlite3.Connection:
    conn = sqlite3.connect(path, timeout=0, check_same_thread=False)
    columns = ", ".join(STORED_COLUMNS[BACKWARD_CITATIONS_TABLE])
    conn.execute(
        f"CREATE TABLE IF NOT EXISTS {BACKWARD_CITATIONS_TABLE} (id INTEGER PRIMARY KEY, {columns})"
    )
    return conn


def insert(conn: sqlite3.Connection, *titles: str | bytes) -> None:
    conn.executemany(
        f"INSERT INTO {BACKWARD_CITATIONS_TABLE} (title) VALUES (CAST(? AS TEXT))",
        zip(titles),
    )


def commit_titles(path, *titles: str | bytes) -> None:
    with closing(open_writer_connection(path)) as conn, conn:
        insert(conn, *titles)


def run_sync(spark, source, store_path, **options) -> dict[str, tuple[str, int]]:
    report_df = sync_databases(spark, str(source), str(store_path), **options)
    return {row.database_file: (row.outcome, row.n_new) for row in report_df.collect()}


def read_stored_titles(spark, store_path) -> list[str]:
    return [
        row.title
        for row in PatentStore(spark, str(store_path))
        .table(BACKWARD_CITATIONS_TABLE)
        .orderBy("shard", "id")
        .collect()
    ]


def test_sync_copies_committed_rows_exactly_once_and_retries_locked_file(
    spark, tmp_path
):
    store_path = tmp_path / "store"
    commit_titles(tmp_path / MAIN, "a", b"bad \xff byte")
    commit_titles(tmp_path / RANGE, "r")
    (tmp_path / "patent_data_NL.db").touch()
    (tmp_path / "patent_data_US.db").write_text("this is not a database")
    invalid_outcomes = {
        "patent_data_NL.db": ("zero_bytes", 0),
        "patent_data_US.db": ("unreadable", 0),
    }

    with closing(open_writer_connection(tmp_path / MAIN)) as writer:
        writer.execute("BEGIN EXCLUSIVE")
        insert(writer, "rolled back")
        assert run_sync(spark, tmp_path, store_path, wait_seconds=1) == {
            MAIN: ("locked", 0),
            RANGE: ("copied", 1),
            **invalid_outcomes,
        }
    commit_titles(tmp_path / RANGE, "r")
    with stopped_before_publishing():
        run_sync(spark, tmp_path, store_path)
    assert run_sync(spark, tmp_path, store_path) == {
        MAIN: ("copied", 2),
        RANGE: ("copied", 1),
        **invalid_outcomes,
    }
    assert read_stored_titles(spark, store_path) == ["r", "r", "a", "bad \ufffd byte"]

    files_before = set(store_path.rglob("*"))
    assert run_sync(spark, tmp_path / MAIN, store_path) == {MAIN: ("unchanged", 0)}
    assert set(store_path.rglob("*")) == files_before


def test_sync_streams_remote_file_with_journal_and_skips_it_when_unchanged(
    spark, tmp_path
):
    titles = ["\r\n" * 100_000, *map(str, range(3_000))]
    crawl_dir = tmp_path / "crawl"
    store_path = tmp_path / "store"
    crawl_dir.mkdir()
    commit_titles(tmp_path / MAIN, *titles)
    with closing(open_writer_connection(tmp_path / MAIN)) as writer, closing(
        open_writer_connection(tmp_path / RANGE)
    ) as wal_writer:
        # Shrink the page cache so that uncommitted rows spill to the database file.
        writer.execute("PRAGMA cache_size = 1")
        insert(writer, *["not committed" * 99] * 200)
        wal_writer.execute("PRAGMA journal_mode = WAL")
        with wal_writer:
            insert(wal_writer, "only in the log")
        for name in (MAIN, f"{MAIN}-journal", RANGE, f"{RANGE}-wal"):
            os.utime(shutil.copy(tmp_path / name, crawl_dir), (1, 1))

    size_limits = {
        "spark.sql.sources.binaryFile.maxLength": "10",
        "spark.sql.files.maxPartitionBytes": "100000",
    }
    with settings(spark, size_limits | {SPOOL_SETTING: f"{tmp_path}/spool"}):
        source = as_remote_uri(spark, crawl_dir)
        assert run_sync(spark, source, store_path) == {
            MAIN: ("copied", len(titles)),
            RANGE: ("copied", 1),
        }
        assert read_stored_titles(spark, store_path) == ["only in the log", *titles]
        (tmp_path / "spool").rmdir()
        assert run_sync(spark, source, store_path) == {
            MAIN: ("unchanged", 0),
            RANGE: ("unchanged", 0),
        }
        assert not (tmp_path / "spool").exists()


@pytest.mark.parametrize(
    ("wait_seconds", "expected"),
    [(0, {(None, "locked")}), (600, {(1, None), (2, None)})],
)
def test_copy_is_discarded_after_concurrent_write(
    spark, tmp_path, wait_seconds, expected
):
    commit_titles(tmp_path / MAIN, "a")
    source = as_remote_uri(spark, tmp_path)
    pending_titles = ["b" * 10_000]

    def write_then_find_databases(*args):
        while pending_titles:
            commit_titles(tmp_path / MAIN, pending_titles.pop())
        return find_databases(*args)

    with mock.patch.object(
        shard_databases, "find_databases", write_then_find_databases
    ):
        result_df = read_databases(
            find_databases(spark, source), source, wait_seconds=wait_seconds
        )
    assert {(row.id, row.problem) for row in result_df.collect()} == expected


def test_reader_waits_for_lock_and_reads_snapshot_without_blocking_writers(tmp_path):
    commit_titles(tmp_path / MAIN, *["x" * 800_000] * 6)
    with closing(open_writer_connection(tmp_path / MAIN)) as writer, open_database(
        tmp_path / MAIN, 30
    ) as reader:
        writer.execute("BEGIN EXCLUSIVE")
        threading.Timer(0.5, writer.rollback).start()
        [id_range] = plan_id_ranges(reader, {}, 100)
        id_batches = []
        for batch in fetch_rows(reader, *id_range):
            id_batches.append([row[0] for row in batch])
            commit_titles(tmp_path / MAIN, "later")
    assert id_batches == [[1, 2, 3], [4, 5, 6]]


def test_sync_keeps_identical_rows_from_different_files_in_same_shard(spark, tmp_path):
    commit_titles(tmp_path / "patent_data_US.db", "b")
    for title in "ab":
        commit_titles(tmp_path / MAIN, title)
        run_sync(spark, tmp_path, tmp_path / "store")
    assert read_stored_titles(spark, tmp_path / "store") == ["a", "b", "b"]


def test_sync_resumes_from_watermark_and_restarts_when_file_is_replaced(
    spark, tmp_path
):
    store_path = tmp_path / "store"
    commit_titles(tmp_path / MAIN, *["x" * 200] * 1_000)
    run_sync(spark, tmp_path, store_path)
    with (tmp_path / MAIN).open("r+b") as file:
        file.seek(20 * 4096)
        file.write(b"\xff" * 4096)
    commit_titles(tmp_path / MAIN, "beyond the damage")
    assert run_sync(spark, tmp_path, store_path) == {MAIN: ("copied", 1)}

    (tmp_path / MAIN).write_bytes(b"")
    commit_titles(tmp_path / MAIN, "a new start")
    assert run_sync(spark, tmp_path, store_path) == {MAIN: ("copied", 1)}
    assert read_stored_titles(spark, store_path)[1_000:] == [
        "beyond the damage",
        "a new start",
    ]


def test_sync_scans_new_rows_at_most_twice(spark, tmp_path):
    for n_rows in (2_000, 20_000):
        commit_titles(tmp_path / MAIN, *map(str, range(n_rows)))
        with scanned_rows() as scan_row_counts:
            assert run_sync(spark, tmp_path, tmp_path / "store") == {
                MAIN: ("copied", n_rows)
            }
        assert n_rows < sum(scan_row_counts) < 2.2 * n_rows


def test_null_empty_and_duplicate_rows_sync_once_and_advance_watermark(spark, tmp_path):
    titles = [*["x" * 800_000] * 4, "", "", None, None]
    store_path = tmp_path / "store"
    commit_titles(tmp_path / MAIN, *titles)
    commit_titles(tmp_path / RANGE)
    assert run_sync(spark, tmp_path, store_path) == {
        MAIN: ("copied", 8),
        RANGE: ("unchanged", 0),
    }
    [watermark] = (
        PatentStore(spark, str(store_path)).table(IMPORT_WATERMARKS_TABLE).collect()
    )
    commit_titles(tmp_path / MAIN, None)
    with open_database(tmp_path / MAIN, 0) as reader:
        assert plan_id_ranges(
            reader, {watermark.table_name: (watermark.id, watermark.digest)}, 100
        ) == [(BACKWARD_CITATIONS_TABLE, 9, 9)]
    assert run_sync(spark, tmp_path, store_path) == {
        MAIN: ("copied", 1),
        RANGE: ("unchanged", 0),
    }
    assert read_stored_titles(spark, store_path) == [*titles, None]
