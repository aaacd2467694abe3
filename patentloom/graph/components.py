"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from patentloom.graph.edges import build_indexed_graph
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize, materialize_with_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in either column of ``pairs`` to its connected component ID, in ``group``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration ranks the nodes by a new hash,
    maps each to a nearby low-ranked representative and contracts the graph, until no edges remain. The graph
    shrinks by a constant factor per iteration, so even a long chain converges quickly.
    """
    edges = materialize(pairs.toDF("a", "b"))
    mappings = []
    for iteration in count():
        rank_a, rank_b = (xxhash64(lit(iteration), endpoint) for endpoint in "ab")
        min_neighbours = materialize(
            symmetrize_edges(edges).groupBy("a").agg(min_by("b", rank_b).alias("b"))
        )
        parents = min_neighbours.select(
            "a", when(rank_b < rank_a, col("b")).otherwise(col("a"))
        ).toDF("node", "group")
        # Take the first hop even to a higher-ranked neighbour, so that all leaves of a hub merge in one iteration.
        mappings.append(
            materialize(
                compose_group_mappings(
                    [min_neighbours.toDF("node", "group"), parents, parents, parents]
                )
            )
        )
        edges, n_edges = materialize_with_count(
            to_undirected_edges(contract_edges(edges, mappings[-1]))
        )
        if not n_edges:
            return compose_group_mappings(mappings)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions: from ``a`` to ``b`` and from ``b`` to ``a``."""
    return edges.select(
        inline(
            array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
        )
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Normalise edges so that ``a`` < ``b``, dropping self-loops and duplicates."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.where(col("a") != col("b")).distinct()


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace the endpoints ``a`` and ``b`` of each edge with their group IDs."""
    for endpoint in ("a", "b"):
        edges = (
            edges.join(groups.select(col("node").alias(endpoint), "group"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return edges


def compose_group_mappings(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level node to its final group, where each level's nodes are the previous level's groups.

    A group with no entry in the next level keeps its ID.
    """
    composed = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        parents = composed.select(
            col("node").alias("group"), col("group").alias("above")
        )
        composed = level.join(parents, "group", "left").select(
            "node", coalesce("above", "group").alias("group")
        )
    return composed


def label_groups(groups: DataFrame, documents: DataFrame, label_col: str) -> DataFrame:
    """Label each ``document`` with its group's smallest key, in ``label_col``, and its size, in ``n_documents``."""
    members = materialize(groups.join(documents, "node").select("document", "group"))
    summary = members.groupBy("group").agg(
        F.min("document").alias(label_col), F.count("*").alias("n_documents")
    )
    return skew_safe_join(members, summary, "group").drop("group")


def citation_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected ``component`` of every document, ignoring citation direction."""
    documents, indexed_edges = build_indexed_graph(edges)
    return label_groups(connected_components(indexed_edges), documents, "component")
