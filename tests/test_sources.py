"""Test source readers, versioned tables and scratch storage. Malformed input files are synthetic."""

from types import SimpleNamespace

import pytest

from patentloom.jobs.maintenance import load_page_folder
from patentloom.persistence.keyed_table import KeyedTable
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import materialize, scratch_path, scratch_scope
from patentloom.persistence.table_set import ConcurrentWriteError, TableSet
from patentloom.schemas import CAPTURES_SCHEMA, COUNTRY_WORKLIST_LAYOUTS
from patentloom.session import run_concurrently, create_small_df
from patentloom.sources.worklists import read_worklist
from tests.support.tables import assert_same_rows, settings


def test_csv_worklist_preserves_string_values_and_row_order(spark, tmp_path):
    csv_path = tmp_path / "list.csv"
    csv_path.write_bytes(
        '﻿appln_nr_original;firm.name\r\n007;"a;""b""\nc"\r\n\r\n 5.0 ;back\\slash\r\n9\r\n'.encode()
    )
    worklist_df = read_worklist(spark, str(csv_path), COUNTRY_WORKLIST_LAYOUTS["NL"])
    assert_same_rows(
        worklist_df,
        [("007", 'a;"b"\nc', 0), (" 5.0 ", "back\\slash", 1), ("9", None, 2)],
    )
    with pytest.raises(ValueError, match="no column 'patent_num'"):
        read_worklist(spark, str(csv_path), COUNTRY_WORKLIST_LAYOUTS["US"])


def test_worklist_preserves_row_order_across_input_splits(spark, tmp_path):
    for name, keys in (("b.csv", range(500, 4000)), ("a.csv", range(500))):
        (tmp_path / name).write_text(
            "patent_num\n" + "".join(f"{key}\n" for key in keys)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        worklist_df = read_worklist(
            spark, str(tmp_path), COUNTRY_WORKLIST_LAYOUTS["US"]
        )
    assert_same_rows(worklist_df, [(str(n), n) for n in range(4000)])


def test_load_page_folder_preserves_html_in_captures(spark, tmp_path):
    files = {
        "US1.html": "﻿<p>é\r\n\n",
        "deep/NL2.htm": "x" * 300_000,
        "a%2Fb+c 100%25.html": "<b>",
        "notes.txt": "no page",
    }
    for name, content in files.items():
        (tmp_path / "pages" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "pages" / name).write_bytes(content.encode())
    captures_df = load_page_folder(spark, f"{tmp_path}/pages", f"{tmp_path}/captures")
    assert captures_df.schema == CAPTURES_SCHEMA
    assert_same_rows(
        captures_df.select("publication_number", "html"),
        zip(["US1", "NL2", "a/b+c 100%"], files.values()),
    )


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, tmp_path):
    writer = TableSet(spark, str(tmp_path))
    writer.write(append={"a": spark.range(2), "b": spark.range(1)})
    stale = TableSet(spark, str(tmp_path))
    writer.write(append={"a": spark.range(2, 3)}, replace={"b": spark.range(0)})
    with pytest.raises(ConcurrentWriteError):
        stale.write(append={"a": spark.range(9)})

    latest = TableSet(spark, str(tmp_path))
    assert [
        tables.read(name, "id long").count()
        for tables in (stale, latest)
        for name in "ab"
    ] == [2, 1, 3, 0]
    assert_same_rows(latest.read("a", "id long", since=stale.version), [(2,)])


def test_table_set_opens_at_latest_version(spark, tmp_path):
    for version_number in range(20):
        tables = TableSet(spark, str(tmp_path))
        assert tables.version.number == version_number
        tables.publish(marks={"batch": version_number})


def test_multi_table_write_is_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        TableSet(spark, str(tmp_path)).write(
            append={
                "a": spark.range(2),
                "b": spark.range(1).selectExpr("int(raise_error('on purpose')) id"),
            }
        )
    assert TableSet(spark, str(tmp_path)).read("a", "id long").isEmpty()


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        TableSet(spark, str(tmp_path)), "t", "key string, n int", ["key"], max_layers=2
    )
    expected = {}
    for updates in (
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"c": [5, 6]},
        {},
        {"b": [7], "c": [8]},
    ):
        table.upsert(
            create_small_df(
                spark,
                [(key, n) for key in updates for n in updates[key]],
                "key string, n int",
            )
        )
        expected |= updates
        assert_same_rows(
            table.read(), [(key, n) for key in expected for n in expected[key]]
        )
        assert len(table.tables.folders("t")) <= 2


def test_small_upserts_do_not_rewrite_large_base_layer(spark, tmp_path):
    table = KeyedTable(
        TableSet(spark, str(tmp_path)), "t", "id long, n long", ["id"], max_layers=3
    )
    table.upsert(spark.range(50_000).selectExpr("id", "id AS n"))
    [base_layer] = table.tables.folders("t")
    for n in range(1, 5):
        table.upsert(create_small_df(spark, [(0, -n)], "id long, n long"))
    assert table.tables.folders("t")[0] == base_layer
    assert_same_rows(table.read().where("id < 2"), [(0, -4), (1, 1)])


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: materialize(spark.range(2)).inputFiles()
        )
    assert scoped_files and not any(
        Location(spark, file).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
