"""Shared streaming utilities: file sources, trigger configuration and idempotent micro-batch processing."""

import os.path
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from patentloom.operators.parallel import underutilizes_cores
from patentloom.persistence.location import Location
from patentloom.persistence.scratch import scratch_scope
from patentloom.persistence.table_set import TableSet
from patentloom.schemas import CAPTURES_SCHEMA
from patentloom.sources.files import escape_glob


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, the stream processes all available input and stops."""

    #: Maximum number of files per micro-batch.
    max_files: int | None = None
    #: If set, keep running and poll for new files at this interval, such as ``5 minutes``.
    every: str | None = None


def read_parquet_stream(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream Parquet files from the given directories, oldest first. A single file yields a bounded stream."""
    return _build_stream_reader(spark, trigger_config).load(
        _build_glob_pattern(spark, paths), "parquet", schema
    )


def read_file_path_stream(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob_filter: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Recursively stream the paths matching ``glob_filter`` as a ``file`` column, without opening the files."""
    reader = _build_stream_reader(spark, trigger_config).options(
        pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(_build_glob_pattern(spark, paths), "binaryFile", schema).select(
        col("path").alias("file")
    )


def _build_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_config.max_files)
        if trigger_config.max_files
        else reader
    )


def _build_glob_pattern(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """Build a glob matching exactly ``paths``, since the file source otherwise accepts only a single directory."""
    if isinstance(paths, str) and not Location(spark, paths).is_file():
        return paths
    uris = [
        str(Location(spark, path))
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    escaped_uris = [escape_glob(uri) for uri in uris]
    parent = os.path.commonprefix(escaped_uris).rpartition("/")[0]
    return f"{parent}/{{{','.join(uri[len(parent) + 1 :] for uri in escaped_uris)}}}"


def read_capture_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream captures, repartitioning them if parsing would otherwise underutilize the available cores."""
    captures_df = read_parquet_stream(spark, path, CAPTURES_SCHEMA, trigger_config)
    if underutilizes_cores(spark.read.schema(CAPTURES_SCHEMA).parquet(path)):
        return captures_df.repartition(
            spark.sparkContext.defaultParallelism, "capture_id"
        )
    return captures_df


def run(
    stream_df: DataFrame,
    checkpoint: str,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch until the query terminates. A restart may replay the last batch."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_once_per_batch(
    stream_df: DataFrame,
    output_path: str,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, TableSet, dict[str, int]], None],
    mode: str = "append",
    checkpoint: str = "_checkpoint",
) -> None:
    """Run a stream like ``run``, but apply each micro-batch exactly once.

    ``process_batch`` receives the batch, the tables at ``output_path`` and a batch id marker, which it must commit
    together with its changes. Batches that are already committed are skipped.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        spark = stream_df.sparkSession
        tables = TableSet(spark, output_path)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if batch_id > tables.version.marks.get(query_id, -1):
            with scratch_scope(spark):
                process_batch(batch_df, tables, {query_id: batch_id})
        else:
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    run(
        stream_df,
        f"{output_path}/{checkpoint}",
        trigger_config,
        process_if_uncommitted,
        mode,
    )
