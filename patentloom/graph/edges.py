"""Build a single citation graph from the directed links in the two citation tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    monotonically_increasing_id,
    posexplode,
)

from patentloom.persistence.scratch import materialize


def citation_edges(all_links: DataFrame) -> DataFrame:
    """Return the distinct (``citing``, ``cited``) pairs."""
    return all_links.select("citing", "cited").distinct()


def aggregate_edges(all_links: DataFrame) -> DataFrame:
    """Aggregate links into edges, with backward and forward row counts and a flag for examiner citations."""
    return all_links.groupBy("citing", "cited").agg(
        count_if(col("side") == "backward").alias("n_backward_rows"),
        count_if(col("side") == "forward").alias("n_forward_rows"),
        bool_or(col("cited_by").eqNullSafe("examiner")).alias("by_examiner"),
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the out-degree (``n_references``) and in-degree (``n_citers``) of each ``document`` in the graph."""
    endpoints = edges.select(
        posexplode(array("citing", "cited")).alias("end", "document")
    )
    return endpoints.groupBy("document").agg(
        count_if(col("end") == 0).alias("n_references"),
        count_if(col("end") == 1).alias("n_citers"),
    )


def build_indexed_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their degrees and a unique integer ``node`` ID, and the edges from ``a`` to ``b``.

    Iterative algorithms join and aggregate repeatedly, which is much cheaper on integer keys than on strings.
    """
    edges = materialize(edges)
    documents = materialize(
        compute_degrees(edges).withColumn("node", monotonically_increasing_id())
    )
    node_ids = documents.select("document", "node")
    indexed_edges = edges.join(node_ids.toDF("citing", "a"), "citing").join(
        node_ids.toDF("cited", "b"), "cited"
    )
    return documents, indexed_edges.select("a", "b")
