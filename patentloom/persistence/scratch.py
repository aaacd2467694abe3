"""Materialize intermediate results on shared storage.

Results that are reused, or that end an iteration step, are written as Parquet under
``spark.checkpoint.dir``. Unlike a cache, they survive executor loss. Unlike a plain checkpoint,
they support column pruning and have a known size, which Spark uses to decide whether to broadcast them.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from patentloom.persistence.location import Location, TemporaryFolder
from patentloom.session import defaulting

SPOOL_SETTING = "spark.patentloom.spool.dir"
#: Default Parquet row group size, which each writer buffers in memory.
_ROW_GROUP_BYTES = 128 << 20

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that long-running streams do not accumulate scratch data."""
    folder = TemporaryFolder(spark, _shared_folder(spark))
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def _application_folder(spark: SparkSession) -> str:
    shared_folder = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    with _application_folders_lock:
        if key not in _application_folders:
            _application_folders[key] = str(TemporaryFolder(spark, shared_folder))
        return _application_folders[key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def get_spool_folder(spark: SparkSession) -> str:
    """Return an OS folder where tasks can stage files for libraries that cannot read through Hadoop.

    Uses ``SPOOL_SETTING`` if set, falling back to the shared folder if it is mounted.
    """
    spool_dir = spark.conf.get(SPOOL_SETTING, None)
    shared_folder = Location(spark, _shared_folder(spark))
    if spool_dir or shared_folder.is_mounted():
        return spool_dir or shared_folder.mounted_path()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SPOOL_SETTING} to a mounted folder that every executor can write to"
        )
    return tempfile.gettempdir()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``rows`` once and write the result to the scratch folder, truncating its lineage."""
    return save(rows, scratch_path(rows.sparkSession, label))


def materialize_partitioned(
    rows: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Materialize ``rows`` partitioned by a low-cardinality column, so that filters on it can prune partitions.

    Each task keeps one writer open per partition value to avoid a sort. The writers split one row group's memory budget.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, "step")
    with defaulting(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1)}
    ):
        rows.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // n_partitions
        ).partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def materialize_scoped(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it wrote."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        return save(build_df(), path)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the same rows and an ``Observation`` of ``aggregates``, populated by the first action on those rows."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute ``aggregates`` over all of them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


class AppendOnlyTable:
    """An append-only scratch table for iterative jobs. All of its parts are read in a single scan."""

    def __init__(self, initial_rows: DataFrame):
        self._spark = initial_rows.sparkSession
        self._schema = initial_rows.schema
        self._folders = []
        self.append(initial_rows)

    def append(self, rows: DataFrame, **aggregates: Column) -> dict:
        """Write a new part and return its metrics: ``n_rows`` and the given ``aggregates``."""
        rows, observation = observe_metrics(rows, n_rows=count("*"), **aggregates)
        folder = scratch_path(self._spark, "part")
        rows.write.parquet(folder)
        self._folders.append(folder)
        return observation.get

    def newest(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folders[-1])

    def whole(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._folders)
