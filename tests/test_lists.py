"""Tests for the files written by the worklist preparation jobs, using synthetic worklists."""

from pathlib import Path

import pytest

from patentloom.jobs import lists
from patentloom.persistence.table_set import TableSet
from patentloom.plans.worklists import slice_newest_range
from patentloom.schemas import PATENTS_TABLE
from patentloom.sources.store import PatentStore
from tests.support.samples import make_prepared_worklist, make_stored_rows
from tests.support.tables import assert_same_rows, write_crawl, write_rows


def read_csv_files(folder: str) -> list[tuple[str, str]]:
    return sorted(
        (file.parent.name, file.read_text())
        for file in Path(folder.removeprefix("file:")).glob("*/*.csv")
    )


def test_split_worklist_writes_one_file_per_chunk_and_overwrites_on_rerun(
    spark, tmp_path
):
    header = "publication_number,note.1\n"
    output_path = f"{tmp_path}/parts"
    (tmp_path / "list.csv").write_text(
        f'{header}US3, x \nUS1,NA\n,\nUS1,"a,""b"""\nUS0,\n'
    )
    assert read_csv_files(
        lists.split_worklist(
            spark, f"{tmp_path}/list.csv", output_path, rows_per_file=2
        )
    ) == [
        ("file_no=1", f"{header}US3, x \nUS1,\n"),
        ("file_no=2", f'{header},\nUS1,"a,""b"""\n'),
        ("file_no=3", f"{header}US0,\n"),
    ]
    lists.split_worklist(spark, f"{tmp_path}/list.csv", output_path, rows_per_file=4)
    positions_df = lists.read_split_worklist(
        spark, output_path, ["publication_number", "note.1"]
    ).select("file_no", "record_no")
    assert_same_rows(positions_df, [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)])

    (tmp_path / "empty.csv").write_text(header)
    assert (
        read_csv_files(
            lists.split_worklist(spark, f"{tmp_path}/empty.csv", output_path)
        )
        == []
    )


def test_worker_shares_preserve_duplicates_and_requeue_all_tombstones(spark, tmp_path):
    worklist_path = write_rows(
        tmp_path / "list.parquet",
        "worklist_prepared",
        make_prepared_worklist("US1", "US2", "US3", "US3", "US4"),
    )
    patents = make_stored_rows(
        *(
            {"publication_number": key, "status": status}
            for key, status in [("US1", ""), ("US2", "404"), ("US2", "")]
        )
    )
    PatentStore(spark, f"{tmp_path}/store").adopt(
        {
            PATENTS_TABLE: write_rows(
                tmp_path / "patents.parquet", PATENTS_TABLE, patents
            )
        }
    )
    assignments_df = lists.plan_worker_shares(
        spark, worklist_path, f"{tmp_path}/store", f"{tmp_path}/shares", n_workers=3
    )
    assert_same_rows(
        assignments_df.select("worker", "publication_number"),
        [(0, "US2"), (1, "US3"), (2, "US3"), (0, "US4")],
    )
    assert len(list(tmp_path.glob("shares/*/shares/worker=*"))) == 3
    with pytest.raises(ValueError, match="at least one worker"):
        lists.plan_worker_shares(
            spark, worklist_path, f"{tmp_path}/store", f"{tmp_path}/shares", n_workers=0
        )


def test_invalid_files_are_rejected_and_records_with_extra_fields_are_quarantined(
    spark, tmp_path
):
    input_files = [
        ("a", "US", "year,patent_num\n1,2,3\n4,007\n"),
        ("b", "DE", "x\n"),
        ("c", "NL", "\n"),
        ("d", "NL", "patent_num\n1\n"),
    ]
    rows = [
        dict(zip(("file_name", "country", "content"), input_file))
        for input_file in input_files
    ]
    loaded_df = lists.load_list_files(
        spark,
        write_rows(tmp_path / "files.parquet", "worklist_files", rows),
        f"{tmp_path}/out",
    )
    tables = TableSet(spark, f"{tmp_path}/out")
    assert_same_rows(loaded_df, [("a", 2, "US", "007", "4", None)])
    assert_same_rows(
        tables.read("quarantine", "file_name string, record_no long, record string"),
        [("a", 1, "1,2,3")],
    )
    rejected_df = tables.read("refused_files", "file_name string, problem string")
    assert_same_rows(
        rejected_df,
        [("b", "unknown_country"), ("c", "empty_file"), ("d", "no_key_column")],
    )


def test_dropped_rows_are_written_with_drop_reason(spark, tmp_path):
    (tmp_path / "nl.csv").write_text("appln_nr_original\n7\n007\n7\nNA\nD1\n")
    (tmp_path / "us.csv").write_text("patent_num\n7\n")
    lists.report_dropped_rows(
        spark, f"{tmp_path}/nl.csv", f"{tmp_path}/us.csv", f"{tmp_path}/out"
    )
    dropped_df = TableSet(spark, f"{tmp_path}/out").read(
        "dropped", "raw_key string, verdict string"
    )
    assert_same_rows(
        dropped_df,
        [("007", "alias"), ("7", "repeat"), ("NA", "missing"), ("D1", "not_numeric")],
    )


def test_slice_newest_range_applies_and_validates_bounds(spark, tmp_path):
    rows = [
        {"src_order": i, "patent_num": str(i), "year": year}
        for i, year in enumerate(["1999", None, "2005", "2001"])
    ]
    folder = write_crawl(tmp_path, {"worklist_us": rows}).folder
    for bounds, expected in {
        (1, 3): ["US3", "US0"],
        (3, 10**12): ["US1"],
        (2, 2): [],
        (0, 0): [],
    }.items():
        assert [
            row.publication_number
            for row in sorted(slice_newest_range(spark, folder, *bounds).collect())
        ] == expected
    with pytest.raises(ValueError, match="negative"):
        slice_newest_range(spark, folder, -1, 3)
