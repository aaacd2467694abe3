"""Technology communities: groups of documents that cite mostly among themselves.

This is the Louvain method (Blondel and others, 2008) with simultaneous moves. Nodes move to the neighbouring
community that raises modularity most, the communities become the nodes of a smaller graph, and so on while
that pays. Every step is a join or an aggregate that is combined before its shuffle, so hubs do no harm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from patentloom.graph.components import (
    symmetrize_edges,
    compose_group_mappings,
    label_groups,
    contract_edges,
    to_undirected_edges,
)
from patentloom.graph.edges import build_indexed_graph
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

#: Far below any real difference in gain; it only decides ties, and in favour of staying.
_TIE_BREAK_EPSILON = 1e-7


def technology_communities(
    edges: DataFrame, sweeps: int = 3, min_gain: float = 0.05
) -> DataFrame:
    """The ``community`` of every document. Communities grow only along edges, so none spans two components.

    Each level makes ``sweeps`` passes of moves. The search ends with the first level that adds less than
    ``min_gain`` to the modularity, relative to what was reached before.
    """
    documents, pairs = build_indexed_graph(edges)
    arcs, total = materialize_with_count(
        symmetrize_edges(to_undirected_edges(pairs)).withColumn(
            "weight", lit(1).cast("long")
        )
    )
    nodes, modularity = _degrees_and_modularity(arcs, total)
    levels = [nodes.withColumn("group", col("node"))]
    while total:
        groups = _initialize_communities(arcs, nodes, total)
        half = pmod(xxhash64("a", lit(len(levels))), lit(2))
        for sweep in range(1, sweeps):
            groups = _move_nodes(arcs, groups, total, takes_turn=half == sweep % 2)
        arcs = materialize(
            contract_edges(arcs, groups)
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
        nodes, reached = _degrees_and_modularity(arcs, total)
        if reached > modularity:
            levels.append(groups)
        if reached - modularity <= min_gain * abs(modularity):
            break
        modularity = reached
    return label_groups(
        compose_group_mappings(levels[1:] or levels), documents, "community"
    )


def _degrees_and_modularity(arcs: DataFrame, total: int) -> tuple[DataFrame, float]:
    """Each ``node`` with its ``degree``, and the modularity of taking every node as one community."""
    inside = F.sum(when(col("a") == col("b"), col("weight")).otherwise(0))
    nodes = arcs.groupBy(col("a").alias("node")).agg(
        F.sum("weight").alias("degree"), inside.alias("inside")
    )
    share = col("inside") / total - (col("degree") / total) ** 2
    nodes, found = materialize_with_metrics(nodes, modularity=F.sum(share))
    return nodes.drop("inside"), round(found["modularity"] or 0.0, 9)


def _modularity_gain(weight: Column, volume: Column, total: int) -> Column:
    """What joining a community is worth: the weight into it, less what chance would put there."""
    return weight - col("degree") * (volume / total)


def _tie_breaker(group: str) -> Column:
    """A tiny fixed preference among communities. Ordering by one number keeps the choice a hash aggregate."""
    return xxhash64(group) * (_TIE_BREAK_EPSILON / 2**64)


def _initialize_communities(arcs: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """The first pass. Nodes move only towards a heavier neighbour, so no two can just swap places."""
    neighbours = arcs.join(nodes.toDF("a", "degree"), "a").join(
        nodes.toDF("b", "volume"), "b"
    )
    gain = _modularity_gain(col("weight"), col("volume"), total)
    is_heavier = array("volume", xxhash64("b")) > array("degree", xxhash64("a"))
    best = max_by("b", when(is_heavier & (gain > 0), gain + _tie_breaker("b")))
    moved = neighbours.groupBy("a", "degree").agg(coalesce(best, "a").alias("group"))
    return materialize(moved.withColumnRenamed("a", "node"))


def _move_nodes(
    arcs: DataFrame, groups: DataFrame, total: int, takes_turn: Column
) -> DataFrame:
    """Move the nodes whose turn it is to their best community. The others stay, which damps oscillation."""
    outgoing = arcs.where(takes_turn & (col("a") != col("b")))
    towards = outgoing.join(groups.withColumnRenamed("node", "b"), "b").select(
        "a", "group", "weight"
    )
    members = groups.select(col("node").alias("a"), "degree", col("group").alias("own"))
    staying = members.select("a", col("own").alias("group"), lit(0).alias("weight"))
    options = (
        towards.unionByName(staying)
        .groupBy("a", "group")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = materialize(groups.groupBy("group").agg(F.sum("degree").alias("volume")))

    is_own = col("group") == col("own")
    gain = _modularity_gain(
        col("weight"), col("volume") - when(is_own, col("degree")).otherwise(0), total
    )
    best = max_by(
        "group",
        gain + when(is_own, _TIE_BREAK_EPSILON).otherwise(_tie_breaker("group")),
    )
    moved = (
        options.join(volumes, "group")
        .join(members, "a")
        .groupBy("a", "degree")
        .agg(best.alias("group"))
    )
    return materialize(moved.withColumnRenamed("a", "node"))
