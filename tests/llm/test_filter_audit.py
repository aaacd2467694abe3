import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from patentloom.llm.filter_audit import audit_filters, positional_popcounts
from patentloom.llm.queries import filter_interactions
from patentloom.session import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words_of


def expected_filter_report(docs, filter_names):
    """Compute the expected report from ``docs``, given as (partition, failed filters, labels) tuples."""
    rows, shapley = [], Counter()
    for part in {part for part, _, _ in docs}:
        part_docs = [
            (failed, labels) for doc_part, failed, labels in docs if doc_part == part
        ]
        for order in map("".join, permutations(filter_names)):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [labels for failed, labels in remaining if name in failed]
                remaining = [
                    (failed, labels)
                    for failed, labels in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for failed, _ in part_docs) - len(
                    removed
                )
                n_unique = sum(failed == {name} for failed, _ in part_docs)
                removed_per_label = [
                    sum(labels[i] for labels in removed)
                    for i in range(len(part_docs[0][1]))
                ]
                shapley[part, name] += len(removed)
                rows.append(
                    (
                        part,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                        name,
                    )
                )
    return sorted((*row, shapley[row[0], name], name) for *row, name in rows)


@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 3), st.integers(1, 130)),
        min_size=1,
        max_size=8,
    )
)
def test_carry_save_popcounts_match_naive_bit_counts(runs):
    words, groups, repeats = np.array(runs).T
    words, groups = np.repeat(words, repeats), np.repeat(groups, repeats)
    expected = [
        [sum(words[groups == group] >> bit & 1) for bit in range(32)]
        for group in range(groups.max() + 1)
    ]
    assert positional_popcounts(words, groups).tolist() == expected


@pytest.mark.parametrize("names", ["x", "xyz", "VWXYZ"])
def test_report_matches_brute_force_over_filter_permutations(spark, names):
    rng = random.Random(names)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["é", "", None]),
            rng.choices([True, False, None], [1, 3, 1], k=len(names) + 1),
        )
        for _ in range(700)
    ]
    docs_df = create_small_df(
        spark, rows, "source string, flags array<boolean>"
    ).repartition(3)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["part", "word", "step", "kept", "survivors", "a.b"], lit("own"))
    )
    filters = {name: col("flags")[i] for i, name in enumerate(names)}
    report_df = audit_filters(
        docs_df, filters, col("source"), {"good": col("flags")[len(names)]}
    )
    evaluated_docs = [
        (
            part or "",
            {name for name, failed in zip(names, flags) if failed},
            [bool(flags[-1])],
        )
        for part, flags in rows
    ]
    assert sorted(map(tuple, report_df.collect())) == expected_filter_report(
        evaluated_docs, names
    )


@pytest.mark.parametrize("names", [[], list("ABCDEF"), ["long"]])
def test_rejects_invalid_filter_count_or_name(spark, names):
    with pytest.raises(ValueError, match="one-letter"):
        audit_filters(spark.range(1), dict.fromkeys(names, lit(True)), lit(""))


def run_filter_audit(spark, corpus_dir, docs, labels):
    create_small_df(
        spark, docs, "doc_id long, text string, source string"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return sorted(map(tuple, filter_interactions(spark, str(corpus_dir)).collect()))


def test_query_handles_edge_case_rows_and_threshold_boundaries(spark, tmp_path):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    texts = [
        *EDGE_CASE_TEXTS,
        make_text(199, 199),
        make_text(200, 100),
        make_text(201, 100),
        generate_text(0, 60_000),
    ]
    texts += ["A" + "😀" * 49, "A" + "😀" * 48, "É" * 50, make_text(200, 100), None]
    docs = [(i, text, [None, "", "web"][i % 3]) for i, text in enumerate(texts)]
    docs += [docs[3], docs[-2], (None, "one", "web"), (None, "alone", None)]
    labels = [
        (0, 1, None),
        (1, 1, 1),
        (1, 0, 1),
        (3, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]

    def get_failed_filters(doc_id, text):
        words = words_of(text)
        earlier_texts = {
            other_text or ""
            for other_id, other_text, _ in docs
            if None not in (other_id, doc_id) and other_id < doc_id
        }
        failure_flags = [len(words) < 200, 100 * len(set(words)) < 50 * len(words)]
        failure_flags += [
            100 * sum("A" <= char <= "Z" for char in text) > 2 * len(text),
            set(text) & set("#$%&*|"),
            text in earlier_texts,
        ]
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    evaluated_docs = [
        (
            part or "",
            get_failed_filters(doc_id, text or ""),
            [doc_id in (0, 1), doc_id in (1, 3)],
        )
        for doc_id, text, part in docs
    ]
    assert run_filter_audit(spark, tmp_path, docs, labels) == expected_filter_report(
        evaluated_docs, "ABCDE"
    )


def test_empty_corpus_returns_empty_report(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []
