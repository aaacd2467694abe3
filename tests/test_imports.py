"""Tests for importing SQLite databases, using synthetic rows and simulated file corruption."""

import re
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import DataFrameWriter

from patentloom.jobs.imports import (
    _compute_id_offsets,
    adopt_working_folder,
    import_databases,
    sync_databases,
)
from patentloom.jobs.maintenance import compact_store
from patentloom.persistence.scratch import materialize
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, PATENTS_TABLE, STORED_COLUMNS
from patentloom.sources.shard_databases import (
    find_databases,
    plan_read_chunks,
    read_databases,
)
from patentloom.sources.store import IMPORT_CHECKS, PatentStore
from tests.support.tables import (
    assert_same_rows,
    as_remote_uri,
    scanned_rows,
    settings,
    read_store_contents,
)


def write_database(path, rows: list[tuple]) -> None:
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            f"CREATE TABLE {BACKWARD_CITATIONS_TABLE} (id INTEGER PRIMARY KEY, {', '.join(STORED_COLUMNS[BACKWARD_CITATIONS_TABLE])})"
        )
        connection.executemany(
            f"INSERT INTO {BACKWARD_CITATIONS_TABLE} VALUES (?, ?, ?, ?, ?, ?, ?)", rows
        )


def test_import_assigns_same_shard_by_range_folder_or_file_and_skips_invalid_files(
    spark, tmp_path
):
    db_path = tmp_path / "patent_data_US_0_100.db"
    store = f"{tmp_path}/store"
    write_database(db_path, [(1, "007", 0, None, "", "é\n", "examiner")])
    (tmp_path / "patent_data_US_200_300.db").write_text("this is not a database")
    write_database(tmp_path / "notes.db", [(1, *"abcdef")])
    original_bytes = db_path.read_bytes()

    skipped_df = import_databases(spark, str(tmp_path), store, 0, 300, shard_size=100)
    assert_same_rows(
        skipped_df.select("shard", "problem"),
        [("US_100_200", "missing"), ("US_200_300", "unreadable")],
    )
    skipped_df = import_databases(spark, str(tmp_path), store).select(
        "database_file", "problem"
    )
    assert_same_rows(
        skipped_df,
        [("notes.db", "unrecognised"), ("patent_data_US_200_300.db", "unreadable")],
    )
    assert import_databases(spark, str(db_path), store).isEmpty()
    contents = read_store_contents(spark, store)
    assert contents[BACKWARD_CITATIONS_TABLE] == [
        (1, "007", "0", None, "", "é\n", "examiner", "US_0_100")
    ]
    assert contents[PATENTS_TABLE] == []
    assert db_path.read_bytes() == original_bytes


def test_remote_working_folder_is_imported_once_and_validated(spark, tmp_path):
    write_database(tmp_path / "patent_data.db", [(1, *"abcdef"), (3, *"ghijkl")])
    write_database(tmp_path / "patent_data_US.db", [(1, *"mnopqr"), (2, *"stuvwx")])
    write_database(tmp_path / "patent_data_US_0_100.db", [(1, *"abcdef")])
    for folder in ("output/US_patent_data", "US_0_100"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / f"{BACKWARD_CITATIONS_TABLE}.csv").write_text("id\n1\n3\n")
    store = f"{tmp_path}/store"

    checks_df = adopt_working_folder(spark, as_remote_uri(spark, tmp_path), store)
    assert (
        checks_df.count()
        == PatentStore(spark, store).table(IMPORT_CHECKS).count()
        == 12
    )
    assert_same_rows(
        checks_df.where(f"table_name = '{BACKWARD_CITATIONS_TABLE}'").drop(
            "table_name"
        ),
        [
            ("patent_data.db", "main", 2, 2, "ok"),
            ("patent_data_US.db", "main", 2, None, "missing_csv"),
            ("patent_data_US_0_100.db", "US_0_100", 1, 2, "mismatch"),
        ],
    )
    main_shard_rows = [
        row[:2]
        for row in read_store_contents(spark, store)[BACKWARD_CITATIONS_TABLE]
        if row.shard == "main"
    ]
    assert main_shard_rows == [(1, "a"), (3, "g"), (4, "m"), (5, "s")]

    compact_store(spark, store)
    rerun_checks_df = adopt_working_folder(
        spark, f"{tmp_path}/patent_data_US.db", store, f"{tmp_path}/US_0_100"
    )
    assert (
        "patent_data_US.db",
        BACKWARD_CITATIONS_TABLE,
        "main",
        2,
        2,
        "ok",
    ) in rerun_checks_df.collect()
    assert read_store_contents(spark, store)[BACKWARD_CITATIONS_TABLE] == []


def test_large_table_is_read_in_chunks_planned_without_a_full_scan(spark, tmp_path):
    ids = [*range(1, 2500), 10**15]
    db_path = tmp_path / "patent_data_US_0_10000.db"
    write_database(db_path, [(row_id, "x" * 200, *"bcdef") for row_id in ids])
    df = read_databases(
        find_databases(spark, str(tmp_path)), str(tmp_path), rows_per_piece=1200
    )
    assert sorted(row.id for row in df.collect()) == ids

    with db_path.open("r+b") as db_file:
        db_file.seek(20 * 4096)
        db_file.write(b"\xff" * 4096)
    chunks_df = plan_read_chunks(
        find_databases(spark, str(tmp_path)), rows_per_piece=1200
    )
    assert [chunk.table_name for chunk in chunks_df.collect()] == [
        BACKWARD_CITATIONS_TABLE
    ] * 4
    assert [
        row.problem
        for row in import_databases(spark, str(db_path), f"{tmp_path}/store").collect()
    ] == ["unreadable"]
    assert (
        read_store_contents(spark, f"{tmp_path}/store")[BACKWARD_CITATIONS_TABLE] == []
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_rows_are_not_hash_partitioned_by_database_file(spark, tmp_path, written_plans):
    write_database(tmp_path / "patent_data.db", [(1, *"abcdef")])
    (tmp_path / "patent_data_US.db").write_text("this is not a database")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        import_databases(spark, str(tmp_path), f"{tmp_path}/store")
        with closing(
            sqlite3.connect(tmp_path / "patent_data.db")
        ) as connection, connection:
            connection.execute(
                f"INSERT INTO {BACKWARD_CITATIONS_TABLE} (publication_number) VALUES ('g')"
            )
        sync_databases(spark, str(tmp_path), f"{tmp_path}/store")
    assert [
        row[:2]
        for row in read_store_contents(spark, f"{tmp_path}/store")[
            BACKWARD_CITATIONS_TABLE
        ]
    ] == [(1, "a"), (2, "g")]
    payload_plans = [plan for plan in written_plans if "fields#" in plan]
    assert payload_plans and not any(
        "hashpartitioning(database_file" in plan for plan in payload_plans
    )


@pytest.mark.parametrize(
    ("shard", "n_tasks", "shift"), [("'main'", "3", 300_000), ("database_file", "1", 0)]
)
def test_id_collisions_are_checked_per_shard_with_bounded_partition_size(
    spark, written_plans, shard, n_tasks, shift
):
    # The two files have one id in common.
    ids_df = spark.range(600_000).selectExpr(
        "if(id < 300000, 'a', 'b') database_file", "if(id < 300000, id + 1, id) id"
    )
    incoming_df = ids_df.selectExpr(
        "*", f"{shard} shard", "'t' table_name", "bigint(null) stored_digest"
    )
    stored_df = spark.createDataFrame(
        [], "shard string, table_name string, last_stored long"
    )
    assert_same_rows(
        materialize(_compute_id_offsets(materialize(incoming_df), stored_df)),
        [("a", "t", 0), ("b", "t", shift)],
    )
    exchange_pattern = (
        r"Exchange hashpartitioning\(shard#\d+, table_name#\d+, id#\d+L, (\d+)\)"
    )
    assert (re.findall(exchange_pattern, written_plans[-1]) or ["1"]) == [n_tasks]


def test_single_file_shard_is_not_rescanned_for_id_collisions(spark, tmp_path):
    n_rows = 150_000
    write_database(tmp_path / "patent_data.db", [(1, None, *"bcdef")])
    write_database(
        tmp_path / "patent_data_US.db", [(1, None, *"bcdef"), (2, "", *"bcdef")]
    )
    write_database(tmp_path / "patent_data_NL.db", [])
    write_database(
        tmp_path / "patent_data_US_0_100.db",
        [(row_id, *"abcdef") for row_id in range(n_rows)],
    )
    with scanned_rows() as scan_counts:
        adopt_working_folder(spark, str(tmp_path), f"{tmp_path}/store")
    assert n_rows < sum(scan_counts) < 2.5 * n_rows
    main_shard_df = (
        PatentStore(spark, f"{tmp_path}/store")
        .table(BACKWARD_CITATIONS_TABLE)
        .where("shard = 'main'")
    )
    assert_same_rows(
        main_shard_df.select("id", "publication_number"),
        [(1, None), (3, None), (4, "")],
    )
