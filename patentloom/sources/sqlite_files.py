"""Read one of a crawl's SQLite files inside a task, without blocking crawlers that may be writing to it.

The tables are append-only with increasing ids, so the maximum ids seen in one transaction define a consistent snapshot
of the whole database. Rows up to those ids can be fetched later, in short queries that do not block writers.
"""

import hashlib
import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from pathlib import Path

from patentloom.schemas import STORED_COLUMNS, STORED_TABLES
from patentloom.sources.files import UNREADABLE

LOCKED = "locked"
#: Exceptions raised when reading a locked or corrupt file.
READ_ERRORS = sqlite3.DatabaseError, UnicodeDecodeError, EOFError

#: Delimiter used to join a row's fields before computing its SHA-256 digest.
_FIELD_SEPARATOR = "\x1f"
#: A read-only connection gets ``SQLITE_READONLY`` while an interrupted writer's hot journal awaits rollback.
_LOCK_ERROR_CODES = sqlite3.SQLITE_BUSY, sqlite3.SQLITE_LOCKED, sqlite3.SQLITE_READONLY
_CHARACTERS_PER_FETCH = 1 << 21
_CHARACTERS_PER_CELL = 16
_MIN_ROW_ID = -(2**63)


def open_database(
    path: str | Path, wait_seconds: float, mode: str = "ro"
) -> closing[sqlite3.Connection]:
    """Open a connection that waits for locks and decodes invalid UTF-8 as U+FFFD."""
    # If a listed file does not exist, this executor is missing the mount, which must fail the job.
    uri = f"{Path(path).resolve(strict=True).as_uri()}?mode={mode}"
    database = sqlite3.connect(uri, timeout=wait_seconds, uri=True)
    database.text_factory = lambda value: value.decode(errors="replace")
    return closing(database)


def classify_read_error(error: Exception) -> str:
    """Classify one of the ``READ_ERRORS`` as transient (``LOCKED``) or as corruption (``UNREADABLE``)."""
    return (
        LOCKED
        if getattr(error, "sqlite_errorcode", 0) & 0xFF in _LOCK_ERROR_CODES
        else UNREADABLE
    )


def plan_id_ranges(
    database: sqlite3.Connection,
    watermarks: Mapping[str, tuple[int, str]],
    rows_per_range: int,
) -> list[tuple[str, int, int]]:
    """Return ``(table, first_id, last_id)`` ranges covering the committed rows, using one index lookup per range.

    Each table resumes after its watermark: the id and digest of the last row previously read. If that row no longer
    exists, the file has been replaced, and the table is read from the beginning.
    """
    ranges = []
    with database:
        database.execute("BEGIN")
        existing_names = {
            name for (name,) in database.execute("SELECT name FROM sqlite_schema")
        }
        for table in (table for table in STORED_TABLES if table in existing_names):
            watermark_id, digest = watermarks.get(table, (None, None))
            next_id = (
                watermark_id + 1
                if digest and digest == _fetch_row_digest(database, table, watermark_id)
                else _MIN_ROW_ID
            )
            [max_id] = database.execute(f"SELECT max(id) FROM {table}").fetchone()
            while max_id is not None and next_id <= max_id:
                [first_id] = database.execute(
                    f"SELECT min(id) FROM {table} WHERE id >= ?", [next_id]
                ).fetchone()
                next_id = first_id + rows_per_range
                ranges.append((table, first_id, min(next_id - 1, max_id)))
    return ranges


def fetch_rows(
    database: sqlite3.Connection, table: str, first_id: int, last_id: int
) -> Iterator[list[tuple]]:
    """Yield the id and text fields of a range's rows in size-limited batches. No lock is held between batches."""
    while first_id <= last_id:
        rows, size = [], 0
        with closing(_select(database, table, first_id, last_id)) as cursor:
            while size < _CHARACTERS_PER_FETCH and (row := cursor.fetchone()):
                rows.append(row)
                size += _CHARACTERS_PER_CELL * len(row) + sum(
                    map(len, filter(None, row[1:]))
                )
        if not rows:
            return
        if rows[-1][0] < first_id:
            raise sqlite3.DatabaseError(f"the rows of {table} are out of order")
        yield rows
        first_id = rows[-1][0] + 1


def compute_watermark_digest(row: tuple) -> str:
    """Hash a fetched row for its watermark, so that a later read can verify that the row still exists."""
    return hashlib.sha256(
        _FIELD_SEPARATOR.join(value or "" for value in row[1:]).encode()
    ).hexdigest()


def _select(
    database: sqlite3.Connection, table: str, first_id: int, last_id: int
) -> sqlite3.Cursor:
    text_columns = ", ".join(f"CAST({name} AS TEXT)" for name in STORED_COLUMNS[table])
    return database.execute(
        f"SELECT id, {text_columns} FROM {table} WHERE id BETWEEN ? AND ? ORDER BY id",
        [first_id, last_id],
    )


def _fetch_row_digest(
    database: sqlite3.Connection, table: str, row_id: int
) -> str | None:
    row = _select(database, table, row_id, row_id).fetchone()
    return row and compute_watermark_digest(row)
