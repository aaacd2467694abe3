"""Repartitioning helpers for stages where per-row cost is far higher than the input size suggests to Spark."""

from pyspark.sql import DataFrame

from patentloom.persistence.location import Location
from patentloom.session import parallelism

#: Spark's minimum file split size, which applies however costly the data is to process once decompressed.
_MIN_SPLIT_BYTES = 4 << 20


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether the input files are so few and small that most cores would be idle."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Keep the file paths in the JVM, and fetch them only if there are few.
    files = df._jdf.inputFiles()
    return (
        0 < len(files) < cores
        and sum(Location(spark, file).size() for file in files)
        < cores * _MIN_SPLIT_BYTES // 2
    )


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. A large scan is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *unique_key) if underutilizes_cores(df) else df


def repartition_for_fan_out(
    df: DataFrame, *keys: str, at_most: int | None = None
) -> DataFrame:
    """Repartition to the shuffle partition count, capped at ``at_most``, before a step that multiplies rows.

    Adaptive execution sizes tasks by their input, and would coalesce these rows into a few overloaded partitions.
    """
    n_partitions = parallelism(df.sparkSession)
    return df.repartition(
        n_partitions if at_most is None else max(1, min(n_partitions, at_most)), *keys
    )
