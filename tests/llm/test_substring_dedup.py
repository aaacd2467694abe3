import random

import pytest

from patentloom.llm import substring_dedup
from patentloom.llm.batches import window_hashes
from patentloom.llm.columns import document_key
from patentloom.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
    words_of,
)


def expected_deduplicated_texts(texts, k):
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen_windows
            for offset in range(k)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen_windows.update(windows)
    return deduplicated


def assert_matches_reference(spark, texts, k):
    rows = collect_sorted(remove_repeated_spans(documents(spark, texts), k))
    assert [words_of(row.text) for row in rows] == expected_deduplicated_texts(texts, k)
    for row, text in zip(rows, texts):
        assert row.n_removed == len(words_of(text)) - len(words_of(row.text))
        assert row.n_removed or row.text == text


@pytest.mark.parametrize("k", [1, 7])
def test_heavily_overlapping_texts_match_brute_force(spark, k):
    rng = random.Random(k)
    texts = [
        " ".join(rng.choices("aab" if n % 2 else "abcd", k=rng.randrange(40)))
        for n in range(150)
    ]
    assert_matches_reference(spark, [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS], k)


def test_shared_passages_duplicates_and_cycles_match_brute_force(spark):
    base = generate_text("base", 400)
    words = base.split()
    texts = [
        f"{generate_text(0, 60_000)} {base}",
        *(replace_random_words(base, seed, seed) for seed in range(8)),
        base,
        base.replace(" ", "\n\t"),
        base.upper(),
        *(
            " ".join([f"own{n}", *words[100 : 100 + n], f"end{n}"])
            for n in (49, 50, 51)
        ),
        "loop " * 300,
        "start " + "loop " * 70,
        "tick tock " * 60,
        "tock tick " * 25,
        generate_text("twice", 60) + " " + generate_text("twice", 60),
    ]
    assert_matches_reference(spark, texts, 50)


def test_compacts_long_passage_into_one_span_per_non_branching_path(spark):
    passage = generate_text("passage", 1_000)
    docs = documents(
        spark, [f"a {passage} b", f"c d {passage}", " ".join(passage.split()[:600])]
    )
    spans = find_repeated_spans(docs.select(document_key("doc_id", "text"), "text"), 50)
    actual = sorted(spans.select("doc.id", "start", "stop", "source_id").collect())
    assert actual == [(1, 2, 602, 0), (1, 553, 1_002, 0), (2, 0, 600, 0)]


def test_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda words, width: window_hashes(words, width) % 16 + 1,
    )
    assert_matches_reference(
        spark,
        [
            generate_text(0, 200),
            generate_text(1, 200),
            generate_text(0, 80) + " " + generate_text(2, 80),
        ],
        50,
    )


def test_preserves_whitespace_between_remaining_words(spark):
    _, row = collect_sorted(
        remove_repeated_spans(
            documents(spark, ["a b c d", "x\ty\na b  c d z\n\nend"]), 3
        )
    )
    assert (row.text, row.removed_spans) == ("x\ty\nz\n\nend", [(2, 6)])
