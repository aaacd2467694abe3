"""PageRank influence scores for documents in the citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, get, lit, pmod, sequence

from patentloom.graph.edges import build_indexed_graph
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.scratch import AppendOnlyTable, materialize_with_count

#: Longer reference lists are salted into buckets of about this size to avoid skewed tasks.
_PART_SIZE = 100_000
_MIN_EDGES_PER_TASK = 50_000


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``n_citers`` and the PageRank ``score`` of every document after a fixed number of iterations.

    Each iteration propagates scores by one hop and uniformly redistributes the mass lost to damping and dangling
    nodes. A score is therefore a sum of teleport amounts, each propagated for some number of hops. Spark
    propagates one unit of mass per document along the edges. Since scores sum to 1, the teleport amounts can be
    derived from the total mass at each step, so no iteration has to update every document.
    """
    documents, indexed_edges = build_indexed_graph(edges)
    documents = documents.withColumn(
        "n_parts", floor(col("n_references") / _PART_SIZE) + 1
    )
    targets = documents.select(col("node").alias("b"), col("n_parts").alias("b_parts"))
    weighted_edges, n_edges = materialize_with_count(
        indexed_edges.withColumnRenamed("a", "node")
        .join(documents, "node")
        .join(targets, "b")
        .withColumns(
            {"part": pmod("b", "n_parts"), "share": damping / col("n_references")}
        )
        .select("node", "part", "b", "b_parts", "share", "n_citers")
    )
    # Uncited documents never receive mass, so their edges are needed only in the first iteration. The remaining
    # edges are partitioned once and cached, so that later iterations shuffle only the rank contributions.
    active_edges = repartition_for_fan_out(
        weighted_edges.where(col("n_citers") > 0),
        "node",
        "part",
        at_most=n_edges // _MIN_EDGES_PER_TASK,
    )
    active_edges = active_edges.sortWithinPartitions("node", "part").persist()

    contributions = AppendOnlyTable(
        documents.select(
            "node", "n_parts", lit(0).alias("step"), lit(1.0).alias("amount")
        )
    )
    mass_totals = [max(documents.count(), 1)]
    try:
        for iteration in range(iterations):
            new_contributions = _propagate_rank(
                contributions.newest(), active_edges if iteration else weighted_edges
            )
            mass_totals.append(
                contributions.append(new_contributions, total=F.sum("amount"))["total"]
                or 0.0
            )
    finally:
        active_edges.unpersist()

    score = F.sum(col("amount") * get(lit(_teleport_amounts(mass_totals)), col("step")))
    scores = contributions.whole().groupBy("node").agg(score.alias("score"))
    return documents.join(scores, "node").select("document", "n_citers", "score")


def _propagate_rank(contributions: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    salted = contributions.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    by_target = weighted_edges.join(salted, ["node", "part"]).groupBy(
        "b", "b_parts", col("step") + 1
    )
    return by_target.agg(F.sum(col("amount") * col("share"))).toDF(
        *contributions.columns
    )


def _teleport_amounts(mass_totals: list[float]) -> list[float]:
    """Derive the per-document teleport amounts from the total mass at each step, most recent iteration first."""
    amounts = []
    for _ in mass_totals:
        propagated_mass = sum(
            amount * total for amount, total in zip(amounts, mass_totals[1:])
        )
        amounts.insert(0, (1 - propagated_mass) / mass_totals[0])
    return amounts
