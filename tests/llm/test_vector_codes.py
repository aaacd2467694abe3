import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from patentloom.llm.ball_search import BallSearch
from patentloom.llm.queries import vector_codes
from patentloom.llm.vector_codes import compress_vectors, decode_vectors, encode_vectors
from patentloom.session import create_small_df
from tests.llm.samples import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_k_means(vectors, n_centroids=256):
    """Return reference codes, errors and codebooks by comparing every subvector with every centroid."""
    fixed_point = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(
        np.int64
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(fixed_point, 4, axis=1):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codes.append(
            pairwise_squared_distances(subvectors, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
        codebooks.append(centroids.tolist())
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def generate_clustered_vectors(n_vectors):
    rng = np.random.default_rng(0)
    return (
        np.tile(rng.normal(size=(10, 8)), (n_vectors // 10, 1))
        + rng.normal(0, 0.01, (n_vectors, 8))
    ).tolist()


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 50, 5 * 10**8]),
    st.integers(1, 40),
    st.integers(1, 4),
)
def test_ball_search_is_exact_for_any_initial_assignment_including_ties(
    seed, limit, n_centroids, n_dims
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-limit, limit, (n, n_dims)) for n in (200, n_centroids)
    )
    nearest = BallSearch(centroids).nearest(points, rng.integers(n_centroids, size=200))
    assert (
        nearest.tolist()
        == pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
    )


def test_tight_clusters_fall_within_stable_regions():
    points = np.floor(np.array(generate_clustered_vectors(500)) * 1024).astype(np.int64)
    assert not BallSearch(points[:10]).rings(points, np.arange(500) % 10).any()


def test_query_matches_brute_force_k_means(spark, corpus):
    ids, vectors, labels = zip(*collect_sorted(corpus.embeddings()))
    codes, errors, codebooks = brute_force_k_means(vectors)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = list(
        zip(
            ids,
            map(bytes.hex, codes),
            errors,
            map(error_by_label.get, labels),
            [digest] * len(ids),
        )
    )
    assert (
        list(map(tuple, collect_sorted(vector_codes(spark, corpus.folder)))) == expected
    )


def test_round_trip_approximates_input_including_heavily_duplicated_vector(spark):
    vectors = generate_clustered_vectors(400) + generate_clustered_vectors(10)[:1] * 200
    vectors_df = create_small_df(
        spark, list(enumerate(vectors)), VECTORS_SCHEMA
    ).repartition(5)
    encoded_df, codebooks = compress_vectors(vectors_df, n_entries=16)
    _, codes, errors = map(list, zip(*collect_sorted(encoded_df)))
    assert (codes, errors, codebooks.entries.tolist()) == brute_force_k_means(
        vectors, 16
    )
    assert collect_sorted(encode_vectors(vectors_df, codebooks)) == collect_sorted(
        encoded_df
    )
    assert np.allclose(
        [
            row.embedding
            for row in collect_sorted(decode_vectors(encoded_df, codebooks))
        ],
        vectors,
        atol=0.06,
    )


def test_invalid_vectors_are_dropped_and_unencodable_vectors_get_null_codes(spark):
    valid = [
        (7, [0.5, -0.0004, 2.0, 1e5]),
        (7, [0.5, -0.0004, 2.0, 1e5]),
        (7, [1.0] * 4),
        (None, [0.0] * 4),
    ]
    unencodable = [
        (1, []),
        (2, [1.0] * 3),
        (3, [1.0] * 8),
        (4, [3e38] * 4),
        (5, [1e6] * 4),
    ]
    invalid = [
        (0, None),
        (0, [1.0, None, 1.0, 1.0]),
        (0, [float("nan")] * 4),
        (0, [float("-inf")] * 4),
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(valid + unencodable + invalid)]
    extra_columns = ["code", "error", "length", "count", "slot", "_", "a.b"]
    vectors_df = create_small_df(
        spark, indexed_rows, f"row int, {VECTORS_SCHEMA}"
    ).withColumns(dict.fromkeys(extra_columns, lit("own")))
    encoded_df, codebooks = compress_vectors(vectors_df)
    codes, errors, _ = brute_force_k_means([vector for _, vector in valid])
    result = collect_sorted(decode_vectors(encoded_df, codebooks))
    assert [(row.code, row.error) for row in result] == [
        *zip(codes, errors),
        *[(None, None)] * len(unencodable),
    ]
    assert [row.embedding is None for row in result] == [False] * len(valid) + [
        True
    ] * len(unencodable)
    assert {row[name] for row in result for name in extra_columns[2:]} == {"own"}


@pytest.mark.parametrize("n_vectors", [0, 300])
def test_query_aggregates_null_labels_as_one_group_and_handles_empty_input(
    spark, tmp_path, n_vectors
):
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(generate_clustered_vectors(n_vectors))
    ]
    create_small_df(spark, rows, f"{VECTORS_SCHEMA}, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = vector_codes(spark, str(tmp_path)).collect()
    assert [row.label_error for row in result] == [
        sum(row.error for row in result)
    ] * n_vectors
