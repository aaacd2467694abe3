"""Tests for term-pair novelty metrics, using synthetic patents and texts."""

import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from patentloom.analytics import novelty
from patentloom.schemas import PATENTS_TABLE, stored_schema
from tests.support.tables import assert_same_rows, settings

TERMS = ["".join(letters) for letters in product("abcde", repeat=4)]


def generate_patents(n_patents: int, n_terms: int) -> dict[str, tuple[int, str]]:
    rng = random.Random(7)
    weights = [1 / (20 + i) for i in range(len(TERMS))]
    texts = (
        " ".join(["claim", "wherein", *rng.choices(TERMS, weights, k=n_terms)])
        for _ in range(n_patents)
    )
    return {f"US{i}": (rng.randrange(1990, 1996), text) for i, text in enumerate(texts)}


def compute_novelty(spark, patents: dict, copies: int = 1):
    rows = [
        {
            "id": row_id,
            "shard": "main",
            "status": "Active",
            "publication_number": key,
            "claims": text,
        }
        for row_id, (key, (_, text)) in enumerate(patents.items())
    ]
    years = [(key, year) for key, (year, _) in patents.items()]
    return novelty.text_novelty(
        spark.createDataFrame(rows * copies, stored_schema(PATENTS_TABLE)),
        spark.createDataFrame(years, "publication_number string, year int"),
    )


def expected_novelty(patents: dict) -> list[tuple]:
    pairs_by_patent = {}
    years_by_pair = defaultdict(list)
    expected = []
    for key, (year, text) in patents.items():
        if key and year:
            pairs_by_patent[key, year] = list(
                combinations(
                    sorted(set(re.findall("[a-z]{4,}", (text or "").lower()))), 2
                )
            )
            for pair in pairs_by_patent[key, year]:
                years_by_pair[pair].append(year)
    for (key, year), pairs in pairs_by_patent.items():
        novel_pairs = [pair for pair in pairs if min(years_by_pair[pair]) == year]
        expected.append(
            (
                key,
                year,
                len(pairs),
                len(novel_pairs),
                sum(
                    usage_year > year
                    for pair in novel_pairs
                    for usage_year in years_by_pair[pair]
                ),
            )
        )
    return expected


def find_shuffle_exchanges(plan) -> list:
    """Return the shuffle exchange nodes of an executed physical plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return find_shuffle_exchanges(
            plan.plan() if node_type.endswith("QueryStageExec") else plan.executedPlan()
        )
    child_exchanges = [
        exchange
        for i in range(plan.children().size())
        for exchange in find_shuffle_exchanges(plan.children().apply(i))
    ]
    return (
        [plan, *child_exchanges]
        if node_type == "ShuffleExchangeExec"
        else child_exchanges
    )


def test_novelty_matches_reference_for_null_empty_and_duplicate_rows(spark):
    edge_cases = {
        None: (1900, "claim wherein"),
        "undated": (None, "claim wherein"),
        "null": (1991, None),
        "empty": (1991, ""),
        "short": (1991, "a of  the"),
        "one": (1991, "Claim CLAIM claim"),
        "unshared": (1980, "zebra quokka"),
    }
    patents = generate_patents(60, 40) | edge_cases
    assert_same_rows(
        compute_novelty(spark, patents, copies=2), expected_novelty(patents)
    )
    assert_same_rows(compute_novelty(spark, edge_cases), expected_novelty(edge_cases))
    assert compute_novelty(spark, {}).collect() == []


def test_shuffle_record_count_is_well_below_pair_count(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = compute_novelty(spark, generate_patents(100, 200))
        n_pairs = sum(row.n_pairs for row in result_df.collect())
    shuffles = find_shuffle_exchanges(result_df._jdf.queryExecution().executedPlan())
    assert (
        0
        < sum(
            shuffle.longMetric("shuffleRecordsWritten").value() for shuffle in shuffles
        )
        < n_pairs / 5
    )


@pytest.mark.parametrize("n_common", [0, 5])
def test_partitions_scale_with_pair_count_and_term_chunking_preserves_counts(
    spark, monkeypatch, n_common
):
    overrides = {
        "_COMMON_TERMS": n_common,
        "_TERMS_PER_PIECE": 7,
        "_PAIRS_PER_TASK": 2_000,
        "_PAIRS_PER_PART": 100,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(novelty, name, value)
    patents = generate_patents(60, 40)
    result_df = compute_novelty(spark, patents)
    assert_same_rows(result_df, expected_novelty(patents))
    exchange_pattern = r"Exchange hashpartitioning\(a#\d+, part#\d+, (\d+)\)"
    assert (
        int(
            re.search(
                exchange_pattern,
                result_df._jdf.queryExecution().executedPlan().toString(),
            )[1]
        )
        >= 20
    )
