"""Session defaults for jobs with one document per row. They never affect results, and explicit settings override them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patentloom.persistence.scratch import materialize_scoped
from patentloom.session import RUNTIME_DEFAULTS, apply_defaults

#: Document lengths vary by orders of magnitude, so Arrow batches sent to Python are capped by bytes, not row count.
CORPUS_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    return apply_defaults(spark, RUNTIME_DEFAULTS | CORPUS_DEFAULTS)


def run_with_shuffle_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` with shuffle file cleanup enabled, unless the session already configures it.

    Each step of ``build`` ends in a materialized table, so its shuffle files can be deleted immediately.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize_scoped(spark, build)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_scoped(spark, build)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
