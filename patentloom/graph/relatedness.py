"""Metrics based on shared citations: co-citation, bibliographic coupling and the disruption index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, sqrt, when

from patentloom.graph.edges import compute_degrees
from patentloom.operators.overlap import find_overlapping_sets
from patentloom.persistence.scratch import materialize

_PAIR_COLUMN_RENAMES = {"a": "document_a", "b": "document_b"}


def co_citation_pairs(edges: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find document pairs with at least ``min_shared`` citers in common; ``strength`` is Salton's cosine."""
    pairs = find_overlapping_sets(
        edges.select("cited", "citing"), min_shared
    ).withColumnsRenamed(_PAIR_COLUMN_RENAMES)
    return pairs.withColumn(
        "strength", col("n_shared") / sqrt(col("n_a").cast("double") * col("n_b"))
    )


def bibliographic_coupling(
    edges: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Find document pairs whose reference lists largely overlap, such as a patent and its continuation."""
    pairs = find_overlapping_sets(
        edges.select("citing", "cited"), min_shared, min_jaccard
    ).withColumnsRenamed(_PAIR_COLUMN_RENAMES)
    return pairs.withColumn(
        "jaccard", col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    ).drop("n_a", "n_b")


def disruption_index(edges: DataFrame) -> DataFrame:
    """Compute the disruption index of each document that has both references and citers.

    A citer is consolidating if it shares a reference with the document. The index is 1 if no citer is consolidating
    and -1 if all are. For each edge, only the shorter reference list is expanded and semi-joined to the longer one,
    so neither a highly cited document nor a huge reference list causes a join explosion.
    """
    edges = materialize(edges)
    documents = materialize(compute_degrees(edges).where(col("n_references") > 0))
    ref_counts = documents.select("document", "n_references")
    edges_with_counts = edges.join(
        ref_counts.toDF("citing", "n_citing"), "citing"
    ).join(ref_counts.toDF("cited", "n_cited"), "cited")
    citer_is_shorter = col("n_citing") <= col("n_cited")
    oriented_edges = edges_with_counts.where(col("n_citing") > 1).select(
        "citing",
        col("cited").alias("document"),
        when(citer_is_shorter, col("citing")).otherwise(col("cited")).alias("shorter"),
        when(citer_is_shorter, col("cited")).otherwise(col("citing")).alias("longer"),
    )
    references = edges.select("citing", "cited")
    candidate_refs = oriented_edges.join(
        references.toDF("shorter", "reference"), "shorter"
    )
    shared_refs = candidate_refs.join(
        references.toDF("longer", "reference"), ["longer", "reference"], "left_semi"
    )
    consolidating_counts = shared_refs.groupBy("document").agg(
        count_distinct("citing").alias("n_consolidating")
    )
    focal_documents = (
        documents.where(col("n_citers") > 0)
        .join(consolidating_counts, "document", "left")
        .fillna(0)
    )
    return focal_documents.withColumn(
        "disruption", (col("n_citers") - 2 * col("n_consolidating")) / col("n_citers")
    )
