import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from patentloom.llm import tiling
from patentloom.llm.near_dedup import group_near_copies
from patentloom.llm.setsketch import JaccardEstimator, SetSketcher, merge
from patentloom.llm.tile_links import SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    lower_ascii,
    generate_text,
    words_of,
)


def expected_duplicate_groups(texts, width):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(words_of, map(lower_ascii, texts))
    ]
    groups = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= 80 * (len(left) + len(right) - n_common):
            min_group, max_group = sorted((groups[left_id], groups[right_id]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (len(shingles), group, doc_id == group)
        for doc_id, (shingles, group) in enumerate(zip(shingle_sets, groups))
    ]


def random_hashes(seed, n):
    return np.random.default_rng(seed).integers(0, 2**64, n, np.uint64)


@pytest.fixture(scope="module")
def texts():
    base_text = generate_text("family", 120)
    long_text = generate_text("long", 40_000)
    chain_words = [f"w{n}" for n in range(400)]
    return [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base_text, seed, 14 - seed % 14) for seed in range(200)),
        *(
            " ".join(chain_words[start : start + 91])
            for start in (*range(0, 200, 10), 201, 206)
        ),
        *(generate_text(seed, 50) for seed in range(30)),
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *[base_text] * 20,
        "a b a b a",
        "b a b a b a b",
        long_text,
        replace_random_words(long_text, 0, 300),
        long_text[:100_000] + generate_text("other end", 20_000),
    ]


@pytest.mark.parametrize("width, block_words", [(2, 8_000), (5, 600_000)])
def test_groups_match_all_pairs_comparison_regardless_of_block_size(
    spark, texts, width, block_words
):
    grouped = collect_sorted(
        group_near_copies(
            documents(spark, texts), SimilarityConfig(width), block_words
        ).drop("text")
    )
    assert [row[1:] for row in grouped] == expected_duplicate_groups(texts, width)


def test_splits_boilerplate_cluster_without_losing_duplicate_pairs(spark):
    rng = random.Random(0)
    boilerplate = generate_text("boilerplate", 16)
    texts = [
        " ".join([boilerplate, *rng.choices("abcdefghij", k=rng.randint(2, 7))])
        for _ in range(500)
    ]
    with mock.patch.object(
        tiling, "rare_shingle_buckets", wraps=tiling.rare_shingle_buckets
    ) as split_spy:
        grouped = collect_sorted(
            group_near_copies(
                documents(spark, texts), SimilarityConfig(2), 10_000
            ).drop("text")
        )
    assert split_spy.called and [
        row[1:] for row in grouped
    ] == expected_duplicate_groups(texts, 2)


def test_merged_sketches_equal_sketch_of_union():
    sketch = SetSketcher(240).sketch
    hashes = random_hashes(0, 3_000)
    assert (
        merge(sketch(hashes[:2_000]), sketch(hashes[1_500:])) == sketch(hashes)
    ).all()
    assert (merge(sketch(hashes[:0]), sketch(hashes[:1])) == sketch(hashes[:1])).all()


@pytest.mark.parametrize(
    "n_left, n_common, n_right",
    [(100, 800, 100), (0, 400, 100), (300, 200, 500), (1, 8, 1)],
)
def test_joint_estimate_is_unbiased_and_at_least_as_precise_as_register_matching(
    n_left, n_common, n_right
):
    sketch = SetSketcher(240).sketch
    true_jaccard = n_common / (n_left + n_common + n_right)
    joint_estimates, naive_estimates = [], []
    for seed in range(200):
        hashes = random_hashes(seed, n_left + n_common + n_right)
        left = sketch(hashes[: n_left + n_common])
        right = sketch(hashes[n_left:])
        estimator = JaccardEstimator(
            left, n_left + n_common, right[None], np.array([n_common + n_right])
        )
        assert estimator.could_reach(0.8) == (true_jaccard >= 0.8)
        joint_estimates.append(estimator.similarity)
        naive_estimates.append(np.mean(left == right))
    assert np.mean(joint_estimates) == pytest.approx(true_jaccard, abs=0.01)
    assert (
        np.std(joint_estimates)
        <= 1.02 * np.std(naive_estimates)
        <= 1.2 * np.sqrt(true_jaccard * (1 - true_jaccard) / 240)
    )
