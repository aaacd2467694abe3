"""Test the physical plan properties that determine whether a job scales to a large crawl."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from patentloom.operators.joins import skew_safe_join
from patentloom.operators.ordering import top_k_per_key
from patentloom.plans.catalog import QUERIES
from tests.support.tables import settings

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, messy, monkeypatch, plan_of):
    """Return a function that captures the physical plans of a named query's Parquet writes and final result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    def capture_plans(name: str) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        with settings(
            spark, {**NO_BROADCAST_CONFIG, "spark.sql.maxMetadataStringLength": "2000"}
        ):
            result_plan = plan_of(QUERIES[name](spark, messy.folder))
        return "\n".join([*plans, result_plan])

    return capture_plans


def test_ingest_parses_each_page_once_and_prunes_columns_on_resume(plans_of):
    plans = plans_of("ingest_prepared_worklist")
    assert plans.count("MapInArrow") == 1
    read_schemas = re.findall(r"patent_datas\.parquet.*ReadSchema: struct<(.*)>", plans)
    assert set(read_schemas) == {
        "publication_number:string,status:string",
        "id:bigint,shard:string",
    }


def test_counting_captures_prunes_html_column(plans_of):
    assert "html" not in plans_of("pending_us_patents")


@pytest.mark.parametrize(
    "name",
    [
        "rank_us_newest_first",
        "plan_worker_shares",
        "rebuild_and_deliver",
        "co_citation_pairs",
        "harmonize_assignees",
        "citation_chain_depth",
        "citation_main_path",
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(plans_of, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        plans_of(name),
    )


def test_export_does_not_shuffle(spark, messy, monkeypatch, plan_of):
    plans, original_write = [], DataFrameWriter.csv
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, path: plans.append(plan_of(writer._df))
        or original_write(writer, path),
    )
    QUERIES["export_cited_by"](spark, messy.folder)
    assert plans and "Exchange" not in "".join(plans)


def test_iterative_query_cleans_up_intermediate_tables(spark, messy, tmp_path):
    with mock.patch(
        "patentloom.persistence.scratch._shared_folder", return_value=str(tmp_path)
    ):
        QUERIES["citation_components"](spark, messy.folder)
    assert [table_dir.name.partition("-")[0] for table_dir in tmp_path.glob("*/*")] == [
        "result"
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 3)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(top_k_per_key(df, ["key"], ["id"], 2)),
    )


def test_skew_safe_join_splits_hot_key_across_partitions(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(300_000, numPartitions=16).select(
        skewed_key.alias("key"), xxhash64("id").alias("payload")
    )
    scaled_down_config = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONFIG | scaled_down_config):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), "key").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            n
            for _, n, _ in joined_df.groupBy("task")
            .agg(count("count"), F.max("payload"))
            .collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 20_000
