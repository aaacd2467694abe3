"""Tests for graph algorithms on edge cases: long chains, very large path counts, hubs and planted communities."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, concat_ws, explode, lit

from patentloom.graph.chains import chain_depths, main_path_weights
from patentloom.graph.communities import technology_communities
from patentloom.graph.components import citation_components
from patentloom.graph.reach import citation_generations
from patentloom.operators import overlap
from patentloom.plans import network
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, FORWARD_CITATIONS_TABLE
from patentloom.session import create_small_df
from patentloom.sources.crawl import Crawl
from tests.support import graph_model
from tests.support.samples import make_stored_rows
from tests.support.tables import assert_same_rows, write_crawl


def create_edges_df(spark, edges):
    return create_small_df(spark, list(edges), "citing string, cited string")


@pytest.fixture(scope="module")
def ladder(tmp_path_factory):
    """Build 700 daily layers of three documents, each citing the whole previous layer. The 3^700 paths overflow a double."""
    edges = [
        ((day + 1, i), (day, j))
        for day in range(700)
        for i in range(3)
        for j in range(3)
    ]
    edges += [((690, 0), (685, 7)), ((300, 9), (20, 1)), ((12, 0), (9, 1))]

    def make_row(patent, citation):
        publication_date = date(1969, 1, 1) + timedelta(citation[0])
        return {
            "publication_number": str(patent),
            "patent_citation": str(citation),
            "publication_date": str(publication_date),
        }

    tables = {
        BACKWARD_CITATIONS_TABLE: make_stored_rows(
            *(make_row(*edge) for edge in edges)
        ),
        FORWARD_CITATIONS_TABLE: make_stored_rows(
            *(make_row(*edge[::-1]) for edge in edges)
        ),
    }
    return write_crawl(tmp_path_factory.mktemp("ladder"), tables)


def test_computes_full_chain_depth_across_many_bands(spark, ladder):
    depths_df = chain_depths(
        network.load_links(Crawl(spark, ladder.folder)), max_task_edges=400
    )
    assert_same_rows(depths_df, graph_model.citation_chain_depth(ladder))


def test_path_counts_do_not_overflow(spark, ladder):
    assert_same_rows(
        main_path_weights(network.load_links(Crawl(spark, ladder.folder))),
        graph_model.citation_main_path(ladder),
    )


def test_salting_long_reference_lists_preserves_pagerank(spark, messy, monkeypatch):
    monkeypatch.setattr("patentloom.graph.pagerank._PART_SIZE", 5)
    assert_same_rows(
        network.citation_pagerank(spark, messy.folder),
        graph_model.citation_pagerank(messy),
    )


def test_long_path_forms_single_connected_component(spark):
    path_edges = [(f"P{n:04d}", f"P{n + 1:04d}") for n in range(600)]
    components_df = citation_components(
        create_edges_df(spark, [*path_edges, ("B", "A"), ("A", "B")])
    )
    assert_same_rows(
        components_df.groupBy("component", "n_documents").count(),
        [("P0000", 601, 601), ("A", 2, 2)],
    )


def test_generations_from_explicit_root_traverse_cycle_once(spark):
    cycle_edges = [(f"P{(n + 1) % 36}", f"P{n}") for n in range(36)]
    expected = [
        (f"P{(5 + n) % 36}", n, f"P{(4 + n) % 36}" if n else None) for n in range(36)
    ]
    assert_same_rows(
        citation_generations(create_edges_df(spark, cycle_edges), root="P5"), expected
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(2, 0.0), (3, 0.5), (4, 0.3), (2, 0.7)]
)
def test_overlap_join_matches_brute_force(spark, monkeypatch, min_shared, min_jaccard):
    monkeypatch.setattr(overlap, "_TILE", 7)
    rng = random.Random(min_shared)
    sets = {
        f"S{n:03d}": {
            "hub",
            *(str(int(rng.paretovariate(0.5)) % 60) for _ in range(rng.randrange(14))),
        }
        for n in range(150)
    }
    sets["all"] = set().union(*sets.values())
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= min_jaccard
    ]
    members_df = create_edges_df(
        spark, [(name, element) for name in sets for element in sets[name]]
    )
    assert expected
    assert_same_rows(
        overlap.find_overlapping_sets(members_df, min_shared, min_jaccard), expected
    )


def test_hubs_generate_no_candidate_pairs_below_jaccard_threshold(spark):
    # Each of 100,000 documents cites three shared hubs and three unique documents: five billion non-matching pairs.
    unique_citations = [concat_ws("-", lit(prefix), "id") for prefix in "xyz"]
    members_df = spark.range(100_000).select(
        "id", explode(array(*map(lit, ["hub1", "hub2", "hub3"]), *unique_citations))
    )
    assert overlap.find_overlapping_sets(
        members_df, min_shared=3, min_jaccard=0.5
    ).isEmpty()


def test_large_set_is_not_rescanned_per_candidate_pair(spark):
    # One set has 400,000 elements. Each of 100,000 small sets has four of them, plus two common to all small sets.
    base_df = spark.range(400_000).select(
        (col("id") % 100_000).alias("set"), col("id").alias("element")
    )
    common_df = spark.range(100_000).select("id", explode(lit([-1, -2])))
    members_df = base_df.union(base_df.withColumn("set", lit(-1))).union(common_df)
    pair_counts_df = (
        overlap.find_overlapping_sets(members_df, min_shared=3)
        .groupBy("a", "n_shared")
        .count()
    )
    assert_same_rows(pair_counts_df, [(-1, 4, 100_000)])


def test_detects_planted_communities(spark):
    cliques = [[f"C{clique}-{n}" for n in range(8)] for clique in range(6)]
    bridges = [(cliques[n][1], cliques[n - 1][2]) for n in range(6)]
    communities_df = technology_communities(
        create_edges_df(
            spark,
            [edge for clique in cliques for edge in combinations(clique, 2)] + bridges,
        )
    )
    assert_same_rows(
        communities_df,
        [(document, clique[0], 8) for clique in cliques for document in clique],
    )


def test_communities_partition_graph_with_high_modularity(spark, supplied):
    edges = {tuple(sorted(edge)) for edge in graph_model.edges(supplied)}
    rows = network.technology_communities(spark, supplied.folder).collect()
    community_by_doc = {row.document: row.community for row in rows}
    component_by_doc = {
        document: n
        for n, component in enumerate(graph_model.find_connected_components(edges))
        for document in component
    }
    community_sizes = Counter(community_by_doc.values())
    assert sorted(row.document for row in rows) == sorted(component_by_doc)
    for document, label, n_documents in rows:
        assert (
            community_by_doc[label] == label <= document
            and component_by_doc[label] == component_by_doc[document]
            and n_documents == community_sizes[label]
        )

    internal_edge_fraction = sum(
        community_by_doc[a] == community_by_doc[b] for a, b in edges
    ) / len(edges)
    degree_sums = Counter(
        community_by_doc[document] for edge in edges for document in edge
    )
    assert (
        internal_edge_fraction
        - sum((n / degree_sums.total()) ** 2 for n in degree_sums.values())
        > 0.5
    )
