"""A sort-merge range join that matches strings to their prefixes.

In sorted order, the strings with a given prefix form one interval, and any two such intervals are nested or disjoint.
Both sides are range-partitioned on the same bounds and sorted together. A single scan then matches them using a stack
of open intervals.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, explode, lit, xxhash64

from patentloom.persistence.scratch import materialize_with_count
from patentloom.session import parallelism

_SAMPLES_PER_RANGE = 20


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return every ``point`` and ``prefix`` pair where the point's ``key`` starts with the prefix's ``key``.

    ``points`` has the columns ``key`` and ``point``, and ``prefixes`` has a unique ``key`` and ``prefix``. Keys must
    not be null. Either side may be of any size: neither is broadcast, and hot keys are salted across several ranges.
    """
    points, n_points = materialize_with_count(
        points.withColumn("salt", xxhash64("point"))
    )
    bounds = _sample_range_bounds(points, n_points, prefixes)

    @arrow_udf("int")
    def get_point_range(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_right(bounds, salted_key)
                for salted_key in zip(keys.to_pylist(), salts.to_pylist())
            ],
            pa.int32(),
        )

    @arrow_udf("array<int>")
    def get_prefix_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            [_get_ranges_for_prefix(bounds, key) for key in keys.to_pylist()],
            pa.list_(pa.int32()),
        )

    interval_starts = prefixes.select(
        explode(get_prefix_ranges("key")).alias("range"), lit(True).alias("opens"), "*"
    )
    probes = points.select(
        get_point_range("key", "salt").alias("range"),
        lit(False).alias("opens"),
        "key",
        "point",
    )
    events = interval_starts.unionByName(probes, allowMissingColumns=True)
    sorted_events = events.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("key", desc("opens"))
    return sorted_events.mapInArrow(
        _match_sorted_prefixes, events.select("point", "prefix").schema
    )


def _sample_range_bounds(
    points: DataFrame, n_points: int, prefixes: DataFrame
) -> list[tuple[str, int]]:
    """Sample both sides to find (key, salt) bounds that split them into ranges of roughly equal size."""
    target_sample_size = _SAMPLES_PER_RANGE * parallelism(points.sparkSession)
    keys = points.select("key", "salt").union(prefixes.select("key", xxhash64("key")))
    sample = keys.sample(
        min(1.0, target_sample_size / max(n_points + prefixes.count(), 1)), seed=0
    )
    return sorted(map(tuple, sample.collect()))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _get_ranges_for_prefix(bounds: list[tuple[str, int]], prefix: str) -> list[int]:
    first = bisect_right(bounds, (prefix,))
    last = bisect_right(bounds, prefix, key=lambda bound: bound[0][: len(prefix)])
    return list(range(first, last + 1))


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack = []
    for batch in batches:
        row_indices, matched_prefixes = [], []
        for row_index, (key, is_prefix) in enumerate(
            zip(batch["key"].to_pylist(), batch["opens"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_prefix:
                stack.append((key, batch["prefix"][row_index].as_py()))
            else:
                row_indices += [row_index] * len(stack)
                matched_prefixes += [prefix for _, prefix in stack]
        points = batch["point"].take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            {
                "point": points,
                "prefix": pa.array(matched_prefixes, batch["prefix"].type),
            }
        )
