"""Tests for validating, restoring and repairing exports, using synthetic rows and simulated file corruption."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    FORWARD_CITATIONS_TABLE,
    export_schema,
)
from patentloom.session import parallelism
from patentloom.sources.files import FileSet
from patentloom.sources.store import PatentStore
from tests.support.samples import make_stored_rows
from tests.support.tables import settings, write_rows

HEADER = ",".join(export_schema(FORWARD_CITATIONS_TABLE).names)
TITLES = [random.Random(seed).randbytes(40).hex() for seed in range(3_000)]


def build_export_csv(titles: list[str]) -> bytes:
    return "".join(
        [
            f"{HEADER}\n",
            *(f"{row_id},,,,,{title},\n" for row_id, title in enumerate(titles, 1)),
        ]
    ).encode()


GZIPPED_EXPORT = gzip.compress(build_export_csv(TITLES))
TRUNCATED_GZIP = GZIPPED_EXPORT[: len(GZIPPED_EXPORT) // 2]


@pytest.fixture
def store(spark, tmp_path) -> str:
    rows = [
        *make_stored_rows(*({"title": title} for title in TITLES)),
        *make_stored_rows({"title": "a"}, {"title": "b"}, shard="US_0_1"),
    ]
    rows = [{name: row[name] for name in ("id", "title", "shard")} for row in rows] + [
        {"id": 1, "shard": "US_1_2"}
    ]
    tables = {
        table: write_rows(tmp_path / f"{table}.parquet", table, rows)
        for table in (BACKWARD_CITATIONS_TABLE, FORWARD_CITATIONS_TABLE)
    }
    PatentStore(spark, f"{tmp_path}/store").adopt(tables)
    return f"{tmp_path}/store"


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("[!.]*.csv*")
    }


def test_small_files_share_partitions_and_large_file_is_split(spark, tmp_path):
    small_files = {f"{i}.csv": b"a\nb\n" for i in range(10 * parallelism(spark))}
    files = FileSet(
        spark,
        write_files(tmp_path, small_files | {"large.csv": build_export_csv(TITLES)}),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        lines = files.lines().withColumn("task", spark_partition_id()).collect()
    assert len(lines) == 2 * len(small_files) + 1 + len(TITLES)
    assert len({line.task for line in lines if line.size == 4}) <= parallelism(spark)
    assert len({line.task for line in lines if line.size > 4}) == 3


def test_listing_many_shard_folders_does_not_trigger_a_spark_job(spark, tmp_path):
    files = FileSet(
        spark,
        write_files(
            tmp_path,
            {
                f"US_{i}_{i + 1}/{FORWARD_CITATIONS_TABLE}.csv": b"id\n"
                for i in range(50)
            },
        ),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        lines_df = files.lines()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert lines_df.count() == 50
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("listing") == []
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", None)
        is None
    )
