"""Joins and unions shared by the jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patentloom.persistence.scratch import materialize


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated by the join key.

    Adaptive execution splits a skewed partition only when both sides come straight from a shuffle. An
    aggregate by the join key is fused with the join instead, which would leave the hot key in one task.
    Materializing the aggregate first prevents that, and lets Spark broadcast it if its actual size allows.
    """
    return df.join(
        materialize(aggregated), on if isinstance(on, str) else list(on), how
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, recording the name of each row's source in ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
