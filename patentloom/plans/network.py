"""Queries over the citation graph."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.graph import chains, communities, components, reach, relatedness
from patentloom.graph.edges import citation_edges, aggregate_edges
from patentloom.graph.pagerank import pagerank
from patentloom.operators.links import build_directed_links
from patentloom.persistence.scratch import materialize_scoped, save
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, FORWARD_CITATIONS_TABLE
from patentloom.sources.crawl import Crawl


def load_links(crawl: Crawl) -> DataFrame:
    return build_directed_links(
        crawl[BACKWARD_CITATIONS_TABLE], crawl[FORWARD_CITATIONS_TABLE]
    )


def load_edges(crawl: Crawl) -> DataFrame:
    return citation_edges(load_links(crawl))


def build_citation_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write backward and forward citations as a single edge table that records which sources contain each edge."""
    crawl = Crawl(spark, folder)
    return save(aggregate_edges(load_links(crawl)), crawl.output("edges"))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's PageRank using 20 iterations."""
    return materialize_scoped(spark, lambda: pagerank(load_edges(Crawl(spark, folder))))


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component. Small components indicate isolated technology areas."""
    return materialize_scoped(
        spark, lambda: components.citation_components(load_edges(Crawl(spark, folder)))
    )


def technology_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of documents that mostly cite each other."""
    return materialize_scoped(
        spark,
        lambda: communities.technology_communities(load_edges(Crawl(spark, folder))),
    )


def citation_generations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the direct and transitive citers of ``root`` (default: the most cited patent), by generation."""
    return materialize_scoped(
        spark,
        lambda: reach.citation_generations(load_edges(Crawl(spark, folder)), root),
    )


def approx_indirect_citers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's number of direct and indirect citers within three hops."""
    estimates_df = materialize_scoped(
        spark,
        lambda: reach.approx_indirect_citers(load_edges(Crawl(spark, folder)), steps=3),
    )
    return estimates_df.withColumnRenamed("n_within", "n_within_three")


def citation_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of each document's longest citation chain through successively older prior art."""
    return materialize_scoped(
        spark, lambda: chains.chain_depths(load_links(Crawl(spark, folder)))
    )


def citation_main_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute edge weights for main path analysis: the fraction of all citation chains that traverse each edge."""
    return materialize_scoped(
        spark, lambda: chains.main_path_weights(load_links(Crawl(spark, folder)))
    )


def co_citation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of documents that are frequently cited together.

    A pair needs at least three common citers. ``strength`` normalizes that count by both documents' citation counts.
    """
    return relatedness.co_citation_pairs(load_edges(Crawl(spark, folder)))


def bibliographic_coupling(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of patents that share at least half of their references.

    A pair also needs at least three common references. The result is exact, even for highly cited references.
    """
    return relatedness.bibliographic_coupling(load_edges(Crawl(spark, folder)))


def disruption_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the disruption index, which measures whether a patent is cited instead of or alongside its prior art.

    ``disruption`` ranges from -1 (every citer also cites one of the patent's references) to 1 (none does).
    """
    return relatedness.disruption_index(load_edges(Crawl(spark, folder)))
