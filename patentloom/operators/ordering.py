"""Skew-safe first/last per key, top-k, row numbers and running totals. None sends a whole group to one task."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from patentloom.persistence.scratch import materialize

Ordering = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. ``order_by`` must be unique within a key.

    Partial aggregation emits one row per key from each task, so a hot key costs no more than any other.
    """
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _select_one_per_key(df, keys, order_by, max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Aggregating each column separately lets Spark prune unused columns and hash-aggregate numeric ones.
        return (
            df.groupBy(*keys)
            .agg(*[agg_func(name, order_by[0]).alias(name) for name in value_cols])
            .select(*df.columns)
        )
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a 1-based ``rank``.

    Up to its window group limit threshold, Spark applies the rank filter before the shuffle, so a key receives
    at most ``k`` rows from each task. A larger ``k`` falls back to ranking over range partitions.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = add_running_totals(df, keys, order_by, {"rank": lit(1)})
    return ranked.where(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def global_top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the first ``k`` rows overall, with a 1-based ``rank``. Only those ``k`` are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def add_row_numbers(
    df: DataFrame, order_by: Ordering, output_col: str = "row_idx"
) -> DataFrame:
    """Add consecutive 0-based row numbers. ``order_by`` must be unique across rows.

    Rows are range-partitioned, then sorted and numbered within each partition. Materializing them keeps those
    numbers stable across task retries; each partition is then offset by the sizes of the preceding ones. Only
    one row per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    offsets, n_preceding = {}, 0
    for partition_id, min_id, n_rows in sorted(
        numbered.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    ):
        offsets[partition_id] = n_preceding - min_id
        n_preceding += n_rows
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = get(from_json(lit(offsets_json), "array<bigint>"), col("_range"))
    return numbered.withColumn(output_col, col(output_col) + offset).drop("_range")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per key for each of ``amounts``, up to and including the current row.

    A plain window would sort all rows of a hot key in one task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the key's total from the preceding partitions. Only the first key of
    a partition can have an offset, so the broadcast has at most one row per partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = materialize(
        partitioned.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
    )
    local_totals = local_totals.withColumn("_key", struct(*keys))

    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = local_totals.groupBy("_range", "_key").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = subtotals.select(
        "_range",
        "_key",
        *[F.sum(name).over(preceding_window).alias(f"_{name}") for name in amounts],
    )
    with_offsets = local_totals.join(
        broadcast(offsets.dropna()), ["_range", "_key"], "left"
    )
    totals = [
        (col(name) + coalesce(col(f"_{name}"), lit(0))).alias(name) for name in amounts
    ]
    return with_offsets.select(*df.columns, *totals)
