import random
from collections import Counter

from pyspark.sql.functions import assert_true, col

from patentloom.llm.quality_rules import (
    QualityRule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
    build_standard_rules,
    compute_text_metrics,
)
from patentloom.llm.queries import quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    words_of,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n"], k=n)) for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 5,
        "a " * 6,
        generate_text(1, 60_000) + " " + generate_text(1, 30),
    ]
    metrics = compute_text_metrics(col("text"))
    actual = collect_sorted(
        documents(spark, texts).select(
            "doc_id", *[metrics[name] for name in COUNT_COLUMNS]
        )
    )
    assert [row[1:] for row in actual] == [expected_counts(text) for text in texts]


def test_each_standard_rule_rejects_violating_text(spark):
    words = generate_text(2, 60).split()
    lines = [generate_text(seed, 8) for seed in range(20)]
    # Synthetic texts, deliberately corrupted to trigger each rule.
    texts_by_rule = {
        None: " ".join(words),
        "too_few_words": "just four short words",
        "repeated_windows": " ".join(words[:20] * 3),
        "odd_word_length": " ".join(word * 9 for word in words),
        "symbols": "### ".join(words),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(f"{line}\nmenu" for line in lines),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    docs = documents(spark, list(texts_by_rule.values()))
    rows = collect_sorted(
        apply_cascade(
            docs,
            plan_cascade(docs, build_standard_rules(compute_text_metrics(col("text")))),
        )
    )
    assert [(row.failed_rule, row.kept) for row in rows] == [
        (name, name is None) for name in texts_by_rule
    ]


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    rules = [
        QualityRule(name, None) for name in ("costly", "cheap", "redundant", "useless")
    ]
    outcome_counts = {
        (False, True, True, False): 30,
        (True, False, False, False): 35,
        (False,) * 4: 35,
    }
    steps = order_rules(rules, [100, 1, 2, 3], outcome_counts)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.3),
        ("costly", 0.5),
        ("redundant", 0),
        ("useless", 0),
    ]


def test_measures_rule_costs_on_sample(spark):
    docs = documents(
        spark, [generate_text(seed, 3_000) for seed in range(60)]
    ).repartition(2)
    has_odd_id = col("doc_id") % 2 == 1
    slow_rule = QualityRule(
        "slow", (compute_text_metrics(col("text"))["n_repeat_words"] >= 0) & has_odd_id
    )
    first, second = plan_cascade(docs, [slow_rule, QualityRule("fast", has_odd_id)])
    assert (first.rule.name, first.rejection) == ("fast", 0.5)
    assert first.nanoseconds < second.nanoseconds


def test_cascade_short_circuits_after_first_failed_rule(spark):
    raise_on_junk = assert_true(col("text") != "junk").isNotNull()
    cascade = [
        CascadeStep(QualityRule("junk", col("text") == "junk"), 1, 1),
        CascadeStep(QualityRule("trap", raise_on_junk), 1, 0),
    ]
    rows = collect_sorted(
        apply_cascade(documents(spark, ["junk", "fine"]).repartition(2), cascade)
    )
    assert [row.failed_rule for row in rows] == ["junk", None]


def test_query_matches_reference_counts_and_agrees_with_labels(spark, corpus):
    rows = collect_sorted(quality_verdicts(spark, corpus.folder))
    assert [row[1:6] for row in rows] == [
        expected_counts(row.text) for row in collect_sorted(corpus.texts())
    ]
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    quality_by_id = {row.doc_id: row.quality for row in corpus.labels().collect()}
    correct = [
        row.kept == quality_by_id[row.doc_id]
        for row in rows
        if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert sum(correct) >= 0.97 * len(correct)
