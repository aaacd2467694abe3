import zlib
from itertools import combinations

import numpy as np
import pytest

from patentloom.llm.language_id import (
    fit_proportions,
    identify_languages,
    fit_language_model,
    select_languages,
)
from patentloom.llm.queries import document_languages
from patentloom.session import create_small_df
from tests.llm.samples import SYLLABLES, documents, collect_sorted, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 400, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        create_small_df(
            spark,
            [*rows, (None, "xx"), ("123", "yy"), ("no label", None)],
            LABELLED_SCHEMA,
        )
    )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("de", "en", "fr", "ru")


def test_predicts_single_language_for_monolingual_text(spark, model):
    predictions = collect_sorted(
        identify_languages(
            documents(spark, [generate_text("new", 30, lang) for lang in SYLLABLES]),
            model,
        )
    )
    assert [(row.lang_pred, row.lang_shares) for row in predictions] == [
        (lang, {lang: 1.0}) for lang in SYLLABLES
    ]
    assert all(0.99 < row.score <= 1 for row in predictions)


def test_estimates_language_proportions_over_entire_text(spark, model):
    word_counts = [
        {"en": 300, "de": 100},
        {"fr": 100, "ru": 200, "de": 100},
        {"en": 20_000, "fr": 40_000},
    ]
    doc_segments = [
        {lang: generate_text("mix", n_words, lang) for lang, n_words in counts.items()}
        for counts in word_counts
    ]
    predictions = collect_sorted(
        identify_languages(
            documents(
                spark, [" ".join(segments.values()) for segments in doc_segments]
            ),
            model,
        )
    )
    for row, segments in zip(predictions, doc_segments):
        expected_shares = {
            lang: len(segment.encode()) / len(row.text.encode())
            for lang, segment in segments.items()
        }
        assert row.lang_shares == pytest.approx(expected_shares, abs=0.02)
        assert (row.lang_pred, row.score) == (
            max(expected_shares, key=expected_shares.get),
            max(row.lang_shares.values()),
        )


def test_penalty_controls_detection_of_secondary_language(spark, model):
    docs_df = documents(
        spark,
        [
            f"{generate_text(1, 300)} {generate_text(2, 6, 'de')} {generate_text(3, 300)}"
        ],
    )
    assert set(identify_languages(docs_df, model).first().lang_shares) == {"en"}
    assert set(identify_languages(docs_df, model, penalty=0.1).first().lang_shares) == {
        "en",
        "de",
    }


def test_single_language_score_is_at_least_uniform_probability(spark, model):
    texts = [
        f"{generate_text(seed, 8)} {generate_text(seed, 3, 'ru')}"
        for seed in range(200)
    ]
    predictions = identify_languages(
        documents(spark, texts), model, penalty=100
    ).collect()
    assert min(row.score for row in predictions) >= 1 / len(model.languages)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted(
        identify_languages(
            documents(spark, [None, "", " 12 + 3! ", "😀", "a", "字"]), model
        )
    )
    assert [(row.lang_pred, row.score, row.lang_shares) for row in predictions[:4]] == [
        ("und", 0.0, {})
    ] * 4
    assert all(row.lang_pred in model.languages for row in predictions[4:])


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(create_small_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["some words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            create_small_df(spark, [("a", "en"), ("b", "de")], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** [2, 3]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(likelihoods @ np.array([grid, 1 - grid])).sum(axis=0)
    shares, log_likelihood = fit_proportions(likelihoods)
    assert (shares[0], log_likelihood) == pytest.approx(
        (grid[grid_log_likelihoods.argmax()], grid_log_likelihoods.max()), abs=0.005
    )


def test_held_out_accuracy_meets_threshold(spark, corpus):
    predictions = collect_sorted(document_languages(spark, corpus.folder))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(predictions, collect_sorted(corpus.documents()))
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("seed", range(20))
def test_language_selection_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    true_languages = rng.choice(4, 60, p=rng.dirichlet([0.4] * 4))
    likelihoods = np.exp(rng.normal(size=(60, 4)) + 6 * np.eye(4)[true_languages])

    def penalised_log_likelihood(subset):
        return fit_proportions(likelihoods[:, subset])[1] - 3 * np.log1p(60) * len(
            subset
        )

    best_subset = max(
        (
            list(subset)
            for size in range(1, 5)
            for subset in combinations(range(4), size)
        ),
        key=penalised_log_likelihood,
    )
    assert select_languages(likelihoods, 3)[0].tolist() == best_subset


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        create_small_df(
            spark,
            [(generate_text(0, 200), lang) for lang in ("zz", "aa")],
            LABELLED_SCHEMA,
        )
    )
    [row] = identify_languages(
        documents(spark, [generate_text(1, 50)]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5))
