"""Tests that CSV records parse identically from files and tables. All inputs, valid or malformed, are synthetic."""

import gzip
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, posexplode, substring_index

from patentloom.functions.csv_text import split_csv_fields, split_csv_records
from patentloom.persistence.scratch import materialize
from patentloom.schemas import COUNTRY_WORKLIST_LAYOUTS
from patentloom.session import create_small_df
from patentloom.sources import csv_files
from patentloom.sources.csv_files import count_records, read_csv_records, stream_records
from patentloom.sources.files import FileSet
from patentloom.sources.worklists import (
    parse_worklist_files,
    read_worklist_records,
    read_worklist,
)
from tests.support.csv_model import read_records
from tests.support.tables import assert_same_rows, settings


def reassemble_records(records_df):
    """Return records by file name, concatenating the lines of each unterminated record. Duplicates are preserved."""
    input_rows = records_df.withColumn(
        "file", substring_index("file", "/", -1)
    ).collect()
    unterminated_records = defaultdict(list)
    for row in sorted(
        (row for row in input_rows if row.open_line is not None),
        key=lambda row: row.open_line,
    ):
        assert (
            row.open_line == len(unterminated_records[row[:2]])
            and "\n" not in row.record[:-1]
        )
        unterminated_records[row[:2]].append(row.record)
    assert all(len(lines) > 1 for lines in unterminated_records.values())
    rows = [row[:3] for row in input_rows if row.open_line is None]
    rows += [
        (*record_key, "".join(lines))
        for record_key, lines in unterminated_records.items()
    ]
    return create_small_df(
        records_df.sparkSession, rows, "file string, record_no long, record string"
    )


def test_small_input_splits_match_whole_text_parsing(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', '""', ',"', ",", "\n", "\n", "\r\n", "\r", "a", "é"]
    texts = {f"{n}.csv": "".join(rng.choices(tokens, k=n * 4)) for n in range(1, 40)}
    texts |= {
        "cr.csv": "a\n\r",
        "cut.csv": 'a\n"b\n\n',
        "long.csv": 'h\n"' + "x\n" * 200 + '",y\r\nz\r',
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes((rng.choice(["", "﻿"]) + text).encode())
    texts["packed.csv.gz"] = 'id\r\n1,"x\ny"\n2\n'
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(texts["packed.csv.gz"].encode())
    )

    small_split_conf = {
        "maxPartitionBytes": "60",
        "openCostInBytes": "0",
        "maxPartitionNum": "8",
    }
    with settings(
        spark,
        {f"spark.sql.files.{name}": value for name, value in small_split_conf.items()},
    ):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
            records_df = read_csv_records(spark, str(tmp_path), ",")
            counts = count_records(FileSet(spark, str(tmp_path)).lines(), ",").collect()
    records_df = reassemble_records(records_df)
    files_df = create_small_df(
        spark, list(texts.items()), "file string, content string"
    )
    assert_same_rows(
        records_df,
        files_df.select(
            "file", posexplode(split_csv_records(col("content"), lit(",")))
        ).collect(),
    )
    expected = [
        (name, record_no, fields)
        for name in texts
        for record_no, (fields, _) in enumerate(read_records(texts[name]))
    ]
    assert_same_rows(
        records_df.withColumn("record", split_csv_fields(col("record"), lit(","))),
        expected,
    )
    assert Counter({file.rsplit("/")[-1]: n for file, n in counts}) == Counter(
        name for name, _, _ in expected
    )


def test_splits_gzip_files_into_records_without_shuffle(spark, tmp_path, capsys):
    rng = random.Random(4)
    tokens = ['"', '""', ',"', ",", "\n", "\n", "\r\n", "\r", "a", "é"]
    texts = {
        f"{n}.csv.gz": "".join(rng.choices(tokens, k=n * 5)) + "\n" for n in range(40)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    files_df = create_small_df(
        spark, list(texts.items()), "file string, content string"
    )
    expected = files_df.select(
        "file", posexplode(split_csv_records(col("content"), lit(",")))
    ).collect()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        records_df = stream_records(FileSet(spark, str(tmp_path)).lines(), ",")
        assert_same_rows(reassemble_records(records_df), expected)
    records_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_count_records_does_not_write_or_shuffle_record_text(spark, tmp_path, capsys):
    (tmp_path / "open.csv").write_text('id\n1\n"' + "never closed\n" * 50_000)
    with mock.patch.object(DataFrameWriter, "parquet") as mock_write:
        counts_df = count_records(FileSet(spark, str(tmp_path)).lines(), ",")
        counts_df.explain()
        assert (
            [row.n_records for row in counts_df.collect()],
            mock_write.call_count,
        ) == ([3], 0)
    downstream_plan, upstream_plan = capsys.readouterr().out.split("MapInArrow")
    assert (upstream_plan.count("Exchange"), downstream_plan.count("Exchange")) == (
        0,
        1,
    )


def test_uncompressed_files_shuffle_only_multiline_records(spark, tmp_path, capsys):
    (tmp_path / "list.csv").write_text('id\n"two\nlines"\n' + "one line\n" * 1_000)

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    with mock.patch.object(csv_files, "materialize", explain_and_materialize):
        records_df = read_csv_records(spark, str(tmp_path), ",")
    assert "Exchange" not in capsys.readouterr().out
    records_df.explain()
    single_line_plan, _, multiline_plan = capsys.readouterr().out.partition(
        "collect_list"
    )
    assert [
        plan.count("Exchange hashpartitioning")
        for plan in (single_line_plan, multiline_plan)
    ] == [0, 1]
    assert records_df.count() == 1_002


def test_unclosed_quote_quarantines_lines_separately_and_reports_all_keys(
    spark, tmp_path
):
    unterminated_lines = [
        '2,"open\n',
        *(f"{number},firm\n" for number in range(3, 20_000)),
    ]
    path = tmp_path / "list.csv"
    path.write_text("".join(['patent_num,firm\n1,"two\nlines"\n', *unterminated_lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        worklist_df = read_worklist(
            spark, str(path), COUNTRY_WORKLIST_LAYOUTS["US"], f"{tmp_path}/out"
        )
    assert_same_rows(worklist_df, [("1", "two\nlines", 0)])
    [quarantine_path] = tmp_path.glob("out/_quarantine/*")
    assert_same_rows(
        spark.read.parquet(str(quarantine_path)).select("open_line", "record"),
        enumerate(unterminated_lines),
    )

    records_df = read_worklist_records(
        FileSet(spark, str(path)).listing().select("file"),
        ",",
        {"key": lit("patent_num")},
    )
    assert_same_rows(
        records_df.groupBy("record_no", "problem").count(),
        [(1, None, 1), (2, "unclosed_quote", 19_998)],
    )


def test_worklist_parses_identically_from_file_and_table(spark, tmp_path):
    text = ",patent_num,Year,year,firm,patent_num\r\n0,1,x,1999,a\rb,9\n1,1,234,x,1999,a,9\r\n2,007\n"
    (tmp_path / "list.csv").write_bytes(text.encode())
    worklist_df = read_worklist(
        spark, f"{tmp_path}/list.csv", COUNTRY_WORKLIST_LAYOUTS["US"], f"{tmp_path}/out"
    )
    assert worklist_df.columns == [
        "_0",
        "patent_num",
        "Year_2",
        "year",
        "firm",
        "patent_num_5",
        "src_order",
    ]
    expected = [("1", "1999", "a\rb", 0), ("007", None, None, 1)]
    assert_same_rows(
        worklist_df.select("patent_num", "year", "firm", "src_order"), expected
    )

    files_df = create_small_df(
        spark,
        [("list.csv", "US", text)],
        "file_name string, country string, content string",
    )
    parsed_df = (
        parse_worklist_files(files_df)
        .where("problem IS NULL")
        .select("raw_key", "year", "firm")
    )
    assert_same_rows(parsed_df, [row[:3] for row in expected])
    [quarantine_path] = tmp_path.glob("out/_quarantine/*")
    assert_same_rows(
        spark.read.parquet(str(quarantine_path)).drop("file"),
        [(2, "1,1,234,x,1999,a,9", None)],
    )


def test_read_worklist_raises_on_extra_fields_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("patent_num,year\n1,234,1999\n")
    with pytest.raises(ValueError, match="record 1 of .*a.csv has more fields"):
        read_worklist(spark, str(tmp_path), COUNTRY_WORKLIST_LAYOUTS["US"])
    (tmp_path / "b.csv").write_text("year,patent_num\n")
    with pytest.raises(ValueError, match="different headers"):
        read_worklist(spark, str(tmp_path), COUNTRY_WORKLIST_LAYOUTS["US"])
