"""Tests for nearest-neighbour patent search against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from patentloom.plans.reports import nearest_patents_by_text
from patentloom.schemas import PATENTS_TABLE, SUBJECT_FIELDS
from tests.support import crawl_model
from tests.support.samples import make_stored_rows
from tests.support.tables import write_crawl


def pairwise_cosine_similarities(crawl) -> dict[str, dict[str, float]]:
    term_counts = {
        key: Counter(
            re.findall(
                "[A-Za-z]+",
                " ".join(getattr(row, name) or "" for name in SUBJECT_FIELDS),
            )
        )
        for key, row in crawl_model.get_stored_records(crawl).items()
    }
    term_counts = {
        key: Counter(map(str.lower, counts.elements()))
        for key, counts in term_counts.items()
    }
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    vectors = np.array(
        [[counts[term] for term in doc_freq] for counts in term_counts.values()]
    )
    vectors = vectors * np.log(len(term_counts) / np.array(list(doc_freq.values())))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return {
        key: {
            other_key: similarity
            for other_key, similarity in zip(term_counts, row)
            if other_key != key and similarity > 0
        }
        for key, row in zip(term_counts, vectors @ vectors.T)
    }


def test_neighbours_have_exact_similarities_and_are_near_optimal(spark, crawl):
    similarities = pairwise_cosine_similarities(crawl)
    n_near_optimal = 0
    rows = nearest_patents_by_text(spark, crawl.folder).orderBy("rank").collect()
    for key, neighbours in crawl_model.group_rows_by(rows).items():
        assert [row.rank for row in neighbours] == list(
            range(1, len({row.neighbour for row in neighbours}) + 1)
        )
        assert (
            neighbours
            == sorted(
                neighbours, key=lambda row: (-round(row.similarity, 9), row.neighbour)
            )[:10]
        )
        assert [row.similarity for row in neighbours] == pytest.approx(
            [similarities[key][row.neighbour] for row in neighbours]
        )
        n_near_optimal += sum(row.similarity for row in neighbours) >= 0.9 * sum(
            sorted(similarities[key].values())[-10:]
        )
    assert n_near_optimal >= 0.99 * sum(map(bool, similarities.values())) > 0


def test_tile_payload_is_under_four_bytes_per_word(spark, tmp_path, monkeypatch):
    rng, n_words = random.Random(0), 50
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(300)]
    rows = (
        {
            "publication_number": f"US{i}",
            "abstract": " ".join(rng.sample(vocabulary, n_words)),
        }
        for i in range(60)
    )
    crawl = write_crawl(tmp_path, {PATENTS_TABLE: make_stored_rows(*rows)})
    dataframe_cls = type(spark.range(0))
    bytes_per_word = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size_and_map(tiles_df, *args):
        if tiles_df.columns == ["members"]:
            members = tiles_df.toArrow()["members"].combine_chunks().flatten()
            bytes_per_word.append(members.nbytes / len(members) / n_words)
        return original_map_in_arrow(tiles_df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", record_size_and_map)
    neighbours = nearest_patents_by_text(spark, crawl.folder).collect()
    similarities = pairwise_cosine_similarities(crawl)
    assert len(neighbours) == 600 and max(bytes_per_word) < 4
    assert all(
        row.similarity == pytest.approx(similarities[row[0]][row.neighbour], abs=1e-12)
        for row in neighbours
    )
