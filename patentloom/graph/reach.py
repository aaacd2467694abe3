"""Reachability in the citation graph: the direct and transitive citers of a document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from patentloom.persistence.scratch import AppendOnlyTable, materialize
from patentloom.session import create_small_df


def citation_generations(edges: DataFrame, root: str | None = None) -> DataFrame:
    """Find every document with a citation path to ``root``, which defaults to the most cited document.

    ``generation`` is the shortest path length, and ``via`` is the smallest key that the document cites in the
    previous generation. The breadth-first search runs until the frontier is empty.
    """
    edges = materialize(edges)
    if root is None:
        citer_counts = edges.groupBy(col("cited").alias("document")).count()
        root_df = (
            citer_counts.orderBy(desc("count"), "document").limit(1).select("document")
        )
    else:
        root_df = create_small_df(edges.sparkSession, [(root,)], "document string")
    visited = AppendOnlyTable(
        root_df.withColumns({"generation": lit(0), "via": lit(None).cast("string")})
    )
    while True:
        frontier = visited.newest().select(col("document").alias("cited"), "generation")
        citers = edges.join(frontier, "cited").groupBy(col("citing").alias("document"))
        candidates = citers.agg(
            (F.max("generation") + 1).alias("generation"), F.min("cited").alias("via")
        )
        if not visited.append(
            candidates.join(visited.whole(), "document", "left_anti")
        )["n_rows"]:
            return visited.whole()


def approx_indirect_citers(
    edges: DataFrame, steps: int = 3, precision: int = 11
) -> DataFrame:
    """Count each cited document's direct citers (``n_direct``) and estimate those within ``steps`` hops (``n_within``).

    A set of indirect citers can cover most of the graph, so each is stored as a HyperLogLog sketch of at most
    2^``precision`` bytes and merged along the edges (HyperANF; Boldi, Rosa and Vigna, 2011). Every sketch includes
    its own document, which is subtracted at the end, so a cycle cannot make a document count as its own citer.
    """
    edges = materialize(edges)
    members = edges.select(
        col("cited").alias("document"),
        explode(array("citing", "cited")).alias("member"),
    )
    sketches = members.groupBy("document").agg(
        count_if(col("member") != col("document")).alias("n_direct"),
        hll_sketch_agg("member", precision).alias("sketch"),
    )
    for _ in range(steps - 1):
        sketches = materialize(sketches)
        citer_sketches = edges.join(
            sketches.select(col("document").alias("citing"), "sketch"), "citing"
        )
        incoming = citer_sketches.select(
            col("cited").alias("document"), lit(0).alias("n_direct"), "sketch"
        )
        by_document = sketches.unionByName(incoming).groupBy("document")
        sketches = by_document.agg(
            F.max("n_direct").alias("n_direct"), hll_union_agg("sketch").alias("sketch")
        )
    return sketches.select(
        "document",
        "n_direct",
        greatest(hll_sketch_estimate("sketch") - 1, "n_direct").alias("n_within"),
    )
