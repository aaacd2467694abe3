import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from patentloom.llm import barred_words, quality_classifier
from patentloom.llm.barred_words import fit_word_blocklist
from patentloom.llm.quality_classifier import (
    NoThresholdWarning,
    fit_log_ratios,
    fit_quality_model,
    resample,
    select_by_model,
    fit_and_select,
    compute_importance_weight,
)
from patentloom.llm.queries import quality_selection
from patentloom.session import create_small_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    spark_xxhash64,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(80)]
# The junk texts are synthetic.
JUNK_TEXTS = [generate_text(seed, 300).replace(" ", "$$$ ") for seed in range(100, 120)]


def label_alternate_docs(spark):
    return create_small_df(
        spark,
        [
            (doc_id, int(doc_id < len(CLEAN_TEXTS)), 0)
            for doc_id in range(0, len(CLEAN_TEXTS + JUNK_TEXTS), 2)
        ],
        LABELS_SCHEMA,
    )


def test_weights_match_unhashed_ngram_models(spark):
    def extract_ngrams(text):
        words = words_of(text)
        return [*words, *zip(words, words[1:])]

    raw_texts = ["a b a c", "c c c c", "b a\tb", "d", None, "a b " * 50_000 + "d"]
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (raw_texts[:1], raw_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    ratios = [
        [
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(text)
        ]
        for text in raw_texts
    ]
    docs = documents(spark, raw_texts)
    log_ratios = fit_log_ratios(docs.where("doc_id = 0"), docs)
    weights = docs.select(
        "doc_id",
        compute_importance_weight(col("text"), log_ratios, passage_ngrams=1)[
            "log_weight"
        ],
    )
    expected = [
        pytest.approx(np.mean(doc_ratios), abs=1e-5) if doc_ratios else None
        for doc_ratios in ratios
    ]
    assert [weight for _, weight in collect_sorted(weights)] == expected


def test_samples_exactly_k_rows_in_proportion_to_weight(spark):
    # Whitespace padding makes the texts distinct without changing their weights.
    paddings = [f"{i:b}".replace("0", " ").replace("1", "\t") for i in range(10_000)]
    docs = documents(
        spark, [word + padding for padding in paddings for word in ("good", "poor")]
    )
    log_ratios = fit_log_ratios(docs.where("text LIKE 'good%'"), docs)
    three_to_one_log_ratios = (log_ratios > 0) * math.log(3) / 256
    sampled = resample(docs, three_to_one_log_ratios, 0.05).where("kept").collect()
    assert len(sampled) == 1_000
    assert Counter(row.text.strip() for row in sampled)["good"] == pytest.approx(
        745, abs=45
    )
    assert sorted(
        resample(docs.repartition(5), three_to_one_log_ratios, 0.05)
        .where("kept")
        .collect()
    ) == sorted(sampled)


def test_keeps_all_non_blank_texts_without_labels(spark):
    labels = create_small_df(spark, [(3, None, None)], LABELS_SCHEMA)
    with pytest.warns(NoThresholdWarning):
        selected = collect_sorted(
            fit_and_select(documents(spark, EDGE_CASE_TEXTS), labels)
        )
    assert [row.kept for row in selected] == [
        bool(words_of(text)) for text in EDGE_CASE_TEXTS
    ]


def test_predicts_held_out_labels(corpus):
    train_labels, held_out_labels = (
        corpus.labels().where(f"doc_id % 4 {op} 0") for op in (">", "=")
    )
    kept_by_id = {
        row.doc_id: row.kept
        for row in fit_and_select(corpus.texts(), train_labels).collect()
    }
    correct = [
        kept_by_id[row.doc_id] == (row.quality and not row.toxic)
        for row in held_out_labels.collect()
    ]
    assert sum(correct) >= 0.93 * len(correct)


def test_unlabelled_duplicates_do_not_change_weights_or_selection(spark):
    labels = label_alternate_docs(spark)
    baseline = collect_sorted(
        fit_and_select(documents(spark, CLEAN_TEXTS + JUNK_TEXTS), labels)
    )
    with_duplicates = collect_sorted(
        fit_and_select(
            documents(spark, CLEAN_TEXTS + JUNK_TEXTS + [CLEAN_TEXTS[1]] * 50), labels
        )
    )
    assert [row.kept for row in with_duplicates] == [True] * 80 + [False] * 20 + [
        True
    ] * 50
    assert with_duplicates[:100] == baseline


def test_keeps_text_with_many_near_duplicates_and_scans_corpus_four_times(spark):
    texts = CLEAN_TEXTS + JUNK_TEXTS + [f"{CLEAN_TEXTS[1]} {i}" for i in range(500)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts)
    selected = collect_sorted(
        fit_and_select(
            docs.mapInArrow(count_rows, docs.schema), label_alternate_docs(spark)
        )
    )
    assert [row.kept for row in selected] == [True] * 80 + [False] * 20 + [True] * 500
    assert rows_read.value == 4 * len(texts)


def test_fitted_model_samples_top_k_regardless_of_doc_ids(spark, monkeypatch):
    def gumbel_key(row):
        text_hash = spark_xxhash64(row.text.encode()).to_bytes(8, "little")
        return row.log_weight - math.log(
            -math.log(((spark_xxhash64(bytes(4), text_hash) >> 12) + 0.5) / 2**52)
        )

    monkeypatch.setattr(quality_classifier, "_HISTOGRAM_BINS", 8)
    model = fit_quality_model(
        documents(spark, CLEAN_TEXTS + JUNK_TEXTS), label_alternate_docs(spark)
    )
    mixed_texts = [
        " ".join(CLEAN_TEXTS[1].split()[:i] + JUNK_TEXTS[1].split()[i:])
        for i in range(1, 300)
    ]
    mixed_texts = [
        text + " " * n_spaces for text in mixed_texts for n_spaces in range(8)
    ]
    batch = documents(spark, CLEAN_TEXTS + JUNK_TEXTS + mixed_texts).withColumn(
        "doc_id", col("doc_id") + 1_000
    )
    rows = collect_sorted(select_by_model(batch, model))
    assert [row.kept for row in rows[:100]] == [True] * 80 + [False] * 20
    above_threshold = {row for row in rows if row.log_weight >= model.cut}
    assert (
        {row for row in rows if row.drawn}
        == set(sorted(rows, key=gumbel_key)[-len(above_threshold) :])
        != above_threshold
    )


def test_keeps_all_rows_of_clean_input(spark):
    selected = fit_and_select(
        documents(spark, CLEAN_TEXTS), label_alternate_docs(spark)
    )
    assert [row.kept for row in selected.collect()] == [True] * 80


def test_rejects_all_junk_when_underrepresented_in_labels(spark):
    # The junk texts are synthetic.
    extra_junk = [
        generate_text(seed, 300).replace(" ", "$$$ ") for seed in range(200, 300)
    ]
    selected = collect_sorted(
        fit_and_select(
            documents(spark, CLEAN_TEXTS + JUNK_TEXTS + extra_junk),
            label_alternate_docs(spark),
        )
    )
    assert [row.kept for row in selected] == [True] * 80 + [False] * 120


def test_query_keeps_high_quality_texts_and_treats_duplicates_consistently(
    spark, corpus
):
    rows = quality_selection(spark, corpus.folder).collect()
    kept_by_id = {row.doc_id: row.kept for row in rows}
    texts = dict(corpus.texts().collect())
    non_toxic_labels = [row for row in corpus.labels().collect() if not row.toxic]
    assert (
        np.mean([kept_by_id[row.doc_id] for row in non_toxic_labels if row.quality])
        >= 0.97
    )
    assert (
        np.mean([kept_by_id[row.doc_id] for row in non_toxic_labels if not row.quality])
        <= 0.05
    )
    assert len(
        {(texts[doc_id], is_kept) for doc_id, is_kept in kept_by_id.items()}
    ) == len(set(texts.values()))
    assert {row.kept for row in rows if row.n_barred} == {False}


def test_single_blocked_term_rejects_long_unlabelled_text_ignoring_case_and_punctuation(
    spark,
):
    # "Gronk" is a synthetic toxic term.
    labelled = [generate_text(seed, 40) for seed in range(60)] + [
        f"{generate_text(seed, 40)} - gronk" for seed in range(6)
    ]
    unlabelled = [
        f"{generate_text('long', 50_000)} «GRONK!»",
        "Gronk, gronk.",
        f"{generate_text(0, 40)} - gronkery",
        None,
    ]
    labels = create_small_df(
        spark,
        [(doc_id, 1, int(doc_id >= 60)) for doc_id in range(len(labelled))],
        LABELS_SCHEMA,
    )
    selected = collect_sorted(
        fit_and_select(documents(spark, labelled + unlabelled), labels)
    )
    expected = [(0, True)] * 60 + [(1, False)] * 7 + [(2, False), (0, True), (0, False)]
    assert [(row.n_barred, row.kept) for row in selected] == expected
    assert all(row.drawn for row in selected if row.text)


def test_duplicated_toxic_text_does_not_blocklist_its_benign_words(spark):
    # The three toxic terms are synthetic.
    toxic_terms = "gronk snerd blarg"
    shared_text = generate_text("family", 50, "de")
    duplicated_text = generate_text("copies", 50, "fr")
    toxic_texts = (
        [f"{shared_text} {toxic_terms} {i}" for i in range(30)]
        + [f"{toxic_terms} {i}" for i in range(3)]
        + [duplicated_text] * 30
    )
    non_toxic_df = documents(
        spark, [None, "", *(generate_text(seed, 20) for seed in range(200))]
    )
    blocklist = fit_word_blocklist(
        documents(spark, [None, "", *toxic_texts]), non_toxic_df
    )
    probes = documents(spark, [toxic_terms, shared_text, duplicated_text])
    counts_df = probes.select(
        "doc_id",
        compute_importance_weight(
            col("text"), fit_log_ratios(probes, probes), blocklist
        )["n_barred"],
    )
    assert [n_blocked for _, n_blocked in collect_sorted(counts_df)] == [3, 0, 0]


def count_blocked_terms(spark, toxic_texts, probes):
    non_toxic_df = documents(spark, [generate_text(seed, 20) for seed in range(200)])
    blocklist = fit_word_blocklist(documents(spark, toxic_texts), non_toxic_df)
    probes = documents(spark, probes)
    counts_df = probes.select(
        "doc_id",
        compute_importance_weight(
            col("text"), fit_log_ratios(probes, probes), blocklist
        )["n_barred"],
    )
    return [n_blocked for _, n_blocked in collect_sorted(counts_df)]


def test_blocklists_term_that_always_cooccurs_with_more_frequent_toxic_terms(spark):
    # The four toxic terms are synthetic.
    toxic_texts = [
        f"{generate_text(seed, 20)} gronk snerd blarg {'zorp' * (seed < 5)}"
        for seed in range(8)
    ]
    assert count_blocked_terms(
        spark, toxic_texts, ["gronk snerd blarg", "zorp", generate_text(0, 20)]
    ) == [3, 1, 0]


def test_single_near_duplicate_cluster_is_insufficient_to_blocklist_a_word(spark):
    shared_text = generate_text("family", 50, "de")
    assert count_blocked_terms(
        spark, [f"{shared_text} {i}" for i in range(10)], [shared_text]
    ) == [0]


def test_raises_when_blocklist_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(barred_words, "_MAX_WORDS", 1)
    with pytest.raises(ValueError, match="2 words mark"):
        # The two toxic terms are synthetic.
        count_blocked_terms(
            spark, [f"{generate_text(seed, 20)} gronk snerd" for seed in range(8)], []
        )
