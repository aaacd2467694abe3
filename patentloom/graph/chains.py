"""Longest-path depths and main path weights of prior-art citation chains.

Both use dynamic programming over a DAG in which every edge points to an earlier date. Advancing one edge per Spark
job would take as many jobs as the longest chain has edges. Instead, the timeline is partitioned into date bands,
which are processed in order. Most edges cross bands, and each band propagates its values along them once. The few
intra-band edges form connected components, which are traversed in parallel. Bands are narrowed until no component
exceeds a fixed size limit, which always succeeds because no edge lies within a single day. Every edge is processed
once, and the number of jobs is independent of chain length.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    length,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from patentloom.graph.components import connected_components
from patentloom.graph.edges import citation_edges
from patentloom.operators.links import get_document_dates
from patentloom.persistence.scratch import (
    AppendOnlyTable,
    materialize,
    materialize_scoped,
    materialize_with_metrics,
)
from patentloom.session import run_concurrently, parallelism

#: Maximum number of edges per connected component, and maximum fraction of all edges inside one band.
MAX_TASK_EDGES = 1_000_000
MAX_BAND_SHARE = 0.2

#: Dates are encoded as 23-bit day numbers, which cover the years 1 to 9999.
_DAY_BITS = 23
#: Log path counts are summed in buckets of this width so that ``exp`` cannot overflow.
_LOG_BUCKET_WIDTH = 500.0
_VALUES_SCHEMA = "node bigint, value double"
_ROWS_PER_BATCH = 10_000


def build_dated_graph(all_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the dated documents with integer ``node`` IDs, and the edges that cite a strictly earlier document.

    Each edge has ``citing``, ``citing_date`` and ``citing_node`` columns, and their ``cited`` equivalents.
    """
    documents, edges = run_concurrently(
        all_links.sparkSession,
        lambda: materialize(
            get_document_dates(all_links).withColumn(
                "node", monotonically_increasing_id()
            )
        ),
        lambda: materialize(citation_edges(all_links)),
    )
    for endpoint in ("citing", "cited"):
        edges = edges.join(
            documents.toDF(endpoint, f"{endpoint}_date", f"{endpoint}_node"), endpoint
        )
    return documents, materialize(edges.where(col("citing_date") > col("cited_date")))


def chain_depths(
    all_links: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute the ``depth`` of the longest prior-art chain for each document with a dated edge."""
    documents, edges = build_dated_graph(all_links)
    values = _propagate_values(
        _partition_into_bands(edges, max_task_edges), "cited", "citing", _LONGEST_PATH
    )
    all_values = values.unionByName(
        edges.select(col("cited_node").alias("node"), lit(0.0).alias("value"))
    )
    depths = all_values.groupBy("node").agg(F.max("value").cast("int").alias("depth"))
    return documents.join(depths, "node").drop("node")


def main_path_weights(
    all_links: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each dated edge's ``weight``: the fraction of all source-to-sink citation paths that use it.

    This is the search path count (Batagelj, 2003): the number of paths into the citing node times the number of
    paths out of the cited node. Counts grow exponentially with path length, so they are computed in log space.
    """
    _, edges = build_dated_graph(all_links)
    banded_graph = _partition_into_bands(edges, max_task_edges)
    incoming_counts, outgoing_counts = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            _total_log_counts(
                _propagate_values(banded_graph, "citing", "cited", _PATH_COUNT)
            )
        ),
        lambda: materialize(
            _total_log_counts(
                _propagate_values(banded_graph, "cited", "citing", _PATH_COUNT)
            )
        ),
    )
    edge_counts = edges.join(
        incoming_counts.toDF("citing_node", "leading"), "citing_node", "left"
    )
    edge_counts = edge_counts.join(
        outgoing_counts.toDF("cited_node", "following"), "cited_node", "left"
    )
    log_count = coalesce("leading", lit(0.0)) + coalesce("following", lit(0.0))
    edge_counts, metrics = materialize_with_metrics(
        edge_counts.select(
            "citing",
            "cited",
            log_count.alias("chains"),
            col("leading").isNull().alias("starts_chain"),
        ),
        most=coalesce(F.max("chains"), lit(0.0)),
    )
    scaled_count = exp(col("chains") - metrics["most"])
    scaled_total = edge_counts.where("starts_chain").agg(F.sum(scaled_count)).first()[0]
    return edge_counts.select(
        "citing", "cited", (scaled_count / lit(scaled_total)).alias("weight")
    )


class _Recurrence(NamedTuple):
    """Defines a node's value: 0 without predecessors, otherwise ``combine`` over each one's value plus ``step``."""

    step: float
    combine: Callable[[float, float], float]
    #: DataFrame version of ``combine``, grouping by all columns but ``value``. May leave several partial rows per group.
    reduce: Callable[[DataFrame], DataFrame]


def _group_by_node(values: DataFrame) -> GroupedData:
    return values.groupBy(*values.drop("value").columns)


def _sum_log_counts(values: DataFrame) -> DataFrame:
    bucketed = values.withColumn(
        "floor", floor(col("value") / _LOG_BUCKET_WIDTH) * _LOG_BUCKET_WIDTH
    )
    log_sum_exp = col("floor") + log(F.sum(exp(col("value") - col("floor"))))
    return _group_by_node(bucketed).agg(log_sum_exp.alias("value")).drop("floor")


def _total_log_counts(values: DataFrame) -> DataFrame:
    bucket_sums = (
        _sum_log_counts(values)
        .groupBy("node")
        .agg(collect_list("value").alias("parts"), F.max("value").alias("most"))
    )
    scaled_sum = aggregate("parts", lit(0.0), lambda acc, x: acc + exp(x - col("most")))
    return bucket_sums.select("node", (col("most") + log(scaled_sum)).alias("value"))


_LONGEST_PATH = _Recurrence(
    1.0, max, lambda values: _group_by_node(values).agg(F.max("value").alias("value"))
)
_PATH_COUNT = _Recurrence(0.0, np.logaddexp, _sum_log_counts)


class _BandedGraph(NamedTuple):
    #: The first day of each band, which also serves as its ID.
    bands: list[int]
    #: Cross-band edges, with ``<endpoint>_node``, ``<endpoint>_day`` and ``<endpoint>_band`` for both endpoints.
    crossing: DataFrame
    #: Intra-band edges, with the same columns plus their connected component ID in ``piece``.
    inner: DataFrame


def _partition_into_bands(edges: DataFrame, max_task_edges: int) -> _BandedGraph:
    """Partition edges into date bands sized to the capacity of all tasks, narrowing them if a component is too large."""
    spark = edges.sparkSession
    endpoints = ("citing", "cited")
    day_cols = [
        (unix_date(f"{end}_date") + (1 << (_DAY_BITS - 1))).alias(f"{end}_day")
        for end in endpoints
    ]
    edges = edges.select("citing_node", "cited_node", *day_cols)
    max_band_edges = min(
        max_task_edges * parallelism(spark), MAX_BAND_SHARE * edges.count()
    )
    is_intra_band = col("citing_band") == col("cited_band")
    while True:
        bands = _find_band_boundaries(edges, max_band_edges)
        banded_edges = edges.withColumns(
            {
                f"{end}_band": _band_for_day(col(f"{end}_day"), bands)
                for end in endpoints
            }
        )
        inner = materialize_scoped(
            spark, partial(_with_components, banded_edges.where(is_intra_band))
        )
        if (
            max_band_edges <= max_task_edges
            or inner.groupBy("piece")
            .count()
            .where(col("count") > max_task_edges)
            .isEmpty()
        ):
            return _BandedGraph(bands, banded_edges.where(~is_intra_band), inner)
        max_band_edges = max(max_band_edges / 4, max_task_edges)


def _band_for_day(day: Column, bands: list[int]) -> Column:
    if len(bands) == 1:
        return lit(bands[0])
    earlier = bands[: len(bands) // 2]
    later = bands[len(bands) // 2 :]
    return when(day < later[0], _band_for_day(day, earlier)).otherwise(
        _band_for_day(day, later)
    )


def _with_components(inner: DataFrame) -> DataFrame:
    components = connected_components(inner.select("citing_node", "cited_node")).toDF(
        "citing_node", "piece"
    )
    return inner.join(components, "citing_node").sortWithinPartitions("citing_band")


def _propagate_values(
    graph: _BandedGraph, source: str, target: str, recurrence: _Recurrence
) -> DataFrame:
    """Return partial (``node``, ``value``) rows that combine to the value of each node that has a predecessor.

    Each band reads only its incoming messages and joins only its own values to its outgoing edges. All data is
    written sorted by band, so that scans can skip the other bands.
    """
    edge_cols = col(f"{source}_node").alias("source"), col(f"{target}_node").alias(
        "node"
    )
    cross_band_edges = materialize(
        graph.crossing.orderBy(f"{source}_band", f"{source}_node", f"{target}_node")
    )
    empty_df = cross_band_edges.select(
        lit(0).alias("band"), edge_cols[1], lit(0.0).alias("value")
    ).limit(0)
    messages = AppendOnlyTable(empty_df)
    results = AppendOnlyTable(empty_df.drop("band"))
    sorted_bands = sorted(graph.bands, reverse=source == "citing")
    for band in sorted_bands:
        is_source_in_band = col(f"{source}_band") == band
        received = recurrence.reduce(
            messages.whole().where(col("band") == band).drop("band")
        )
        inner = graph.inner.where(is_source_in_band).select(
            *edge_cols, "piece", _traversal_day(source, target)
        )
        results.append(
            received.unionByName(_propagate_within_band(inner, received, recurrence))
        )
        if band != sorted_bands[-1]:
            out_edges = cross_band_edges.where(is_source_in_band).select(
                *edge_cols, col(f"{target}_band").alias("band")
            )
            edge_values = out_edges.join(
                results.newest().toDF("source", "value"), "source", "left"
            )
            new_messages = edge_values.select(
                "band", "node", (zeroifnull("value") + recurrence.step).alias("value")
            )
            messages.append(
                recurrence.reduce(new_messages).sortWithinPartitions("band")
            )
    return results.whole()


def _traversal_day(source: str, target: str) -> Column:
    """Return a ``day`` sort key that increases in the direction of traversal."""
    return (col(f"{target}_day") * (-1 if source == "citing" else 1)).alias("day")


def _find_band_boundaries(edges: DataFrame, max_band_edges: float) -> list[int]:
    """Return the first day of each band, bisecting the date range until no span exceeds ``max_band_edges``.

    Only oversized spans are collected to the driver. There are few, since each holds more than that many edges.
    """
    edge_days = edges.select(
        col("citing_day").alias("day"), col("cited_day").alias("source_day")
    )
    # An edge lies inside an aligned span of 2^k days if its two day numbers differ only in their lowest k bits.
    differing_bits = length(F.bin(col("day").bitwiseXOR(col("source_day"))))
    spans = (
        edge_days.groupBy("day", differing_bits.alias("differing_bits"))
        .count()
        .withColumn("k", explode(sequence(lit(1), lit(_DAY_BITS))))
        .groupBy(expr("shiftleft(shiftright(day, k), k)").alias("first_day"), "k")
        .agg(
            F.sum(when(col("differing_bits") <= col("k"), col("count"))).alias(
                "n_inside"
            ),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )
    oversized_spans = {
        (span.first_day, span.k): span
        for span in spans.where(col("n_inside") > max_band_edges).collect()
    }

    def split_span(first_day: int, k: int) -> Iterator[int]:
        span = oversized_spans.get((first_day, k))
        if span is None:
            yield first_day
            return
        midpoint = first_day + (1 << (k - 1))
        if span.earliest < midpoint:
            yield from split_span(first_day, k - 1)
        if span.latest >= midpoint:
            yield from split_span(midpoint, k - 1)

    # A span in which no edge starts merges into the preceding band without adding edges to it.
    return sorted({0, *split_span(0, _DAY_BITS)})


def _propagate_within_band(
    inner: DataFrame, seeds: DataFrame, recurrence: _Recurrence
) -> DataFrame:
    """Compute the contributions of intra-band edges to their target nodes, seeded with values from other bands."""
    step = recurrence.step
    combine = recurrence.combine

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        updates = {}
        for _, component_rows in groupby(rows, itemgetter(0)):
            if len(updates) >= _ROWS_PER_BATCH:
                yield pa.record_batch(
                    {"node": list(updates), "value": list(updates.values())}
                )
                updates = {}
            values = {}
            for _, source, node, value in component_rows:
                if source is not None:
                    value = values.get(source, 0.0) + step
                    updates[node] = (
                        combine(updates[node], value) if node in updates else value
                    )
                values[node] = combine(values[node], value) if node in values else value
        if updates:
            yield pa.record_batch(
                {"node": list(updates), "value": list(updates.values())}
            )

    source_seeds = seeds.join(
        inner.select(col("source").alias("node"), "piece").distinct(), "node"
    )
    partitioned_df = inner.unionByName(
        source_seeds, allowMissingColumns=True
    ).repartition("piece")
    sorted_df = partitioned_df.sortWithinPartitions("piece", asc_nulls_first("day"))
    return sorted_df.select("piece", "source", "node", "value").mapInArrow(
        traverse_partition, _VALUES_SCHEMA
    )
