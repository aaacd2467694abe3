import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from patentloom.llm import apportionment
from patentloom.llm.mixing import mix_sources, render_blocks
from patentloom.llm.queries import source_mix
from patentloom.session import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted, words_of

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["Z", "a", "b", "c", "é", "\uffff", "😀", None]
BLOCK, SHARD = 16, 50


def round_robin_weight():
    return 1 + col("source_no") % 3


def exact_targets(sizes):
    """Compute each source's target word count as an exact fraction. ``sizes`` must be in source order."""
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sizes)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sizes
            }
        capped |= over_cap


def allocate_seats_sequentially(sizes):
    targets = exact_targets(sizes)
    seat_counts = Counter()
    assignments = []
    for _ in range(round(sum(sizes.values()) / BLOCK)):
        eligible = [
            source
            for source in sizes
            if (seat_counts[source] + 1) * BLOCK <= 3 * sizes[source]
        ]
        assignments.append(
            max(
                eligible,
                key=lambda source: targets[source]
                / (2 * seat_counts[source] + Fraction(1)),
            )
        )
        seat_counts[assignments[-1]] += 1
    return assignments


@pytest.fixture(scope="module")
def rows():
    """Generate documents whose words encode their doc id and position. Sources are skewed: one is large, two are tiny."""
    rng = random.Random(0)
    sources = [
        source
        for source, n in zip(SOURCES, [150, 20, 1, 30, 8, 3, 25, 14])
        for _ in range(n)
    ]
    return [
        (doc_id, " ".join(f"{doc_id}:{n}" for n in range(rng.randrange(90))), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        create_small_df(spark, rows, DOCS_SCHEMA),
        round_robin_weight(),
        block_words=BLOCK,
        blocks_per_shard=SHARD,
    )


def test_targets_and_quotas_match_sequential_allocation(rows, mix):
    sizes = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in SOURCES
    }
    assert {row.source: row.target for row in mix.documents.collect()} == pytest.approx(
        exact_targets(sizes)
    )
    expected = Counter(
        (seat // SHARD, source)
        for seat, source in enumerate(allocate_seats_sequentially(sizes))
    )
    assert {
        (shard, source): quota for shard, source, quota in mix.quotas.collect()
    } == expected


def test_blocks_have_fixed_length_and_contain_exactly_the_sampled_words(
    spark, rows, mix
):
    blocks = render_blocks(mix, create_small_df(spark, rows, DOCS_SCHEMA)).collect()
    assert sorted(block.seat for block in blocks) == list(range(len(blocks)))
    assert {len(block.text.split()) for block in blocks} == {BLOCK}
    words = [
        (word, int(word.split(":")[0]), block.source)
        for block in blocks
        for word in block.text.split()
    ]
    assert all(rows[doc_id][2] == source for _, doc_id, source in words)
    sampled_counts = Counter({row.doc_id: row.taken for row in mix.documents.collect()})
    assert Counter(doc_id for _, doc_id, _ in words) == sampled_counts
    repeat_counts = {
        source: {
            n
            for (_, _, word_source), n in Counter(words).items()
            if word_source == source
        }
        for source in SOURCES
    }
    assert (
        repeat_counts["Z"],
        max(repeat_counts["b"]),
        max(map(max, repeat_counts.values())),
    ) == ({1}, 3, 3)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, mix, monkeypatch):
    monkeypatch.setattr(apportionment, "_NUMBERS_AT_ONCE", 7)
    docs_df = create_small_df(spark, rows[::-1], DOCS_SCHEMA).repartition(5)
    same_seed_df, other_seed_df = (
        mix_sources(
            docs_df, round_robin_weight(), block_words=BLOCK, seed=seed
        ).documents
        for seed in (0, 1)
    )
    assert (
        collect_sorted(mix.documents)
        == collect_sorted(same_seed_df)
        != collect_sorted(other_seed_df)
    )


def test_returns_each_edge_case_row_exactly_once(spark):
    rows = [
        (i, text, [None, "web"][i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [
        rows[4],
        (None, "a b", "web"),
        (20, None, "no words"),
        (21, "a b c", "no weight"),
    ]
    extra_columns = dict.fromkeys(
        ["size", "row", "doc", "weight", "target", "taken", "source_no", "a.b"],
        lit("own"),
    )
    weight = when(~col("source").eqNullSafe("no weight"), 1)
    result = mix_sources(
        create_small_df(spark, rows, DOCS_SCHEMA).withColumns(extra_columns),
        weight,
        block_words=3,
    ).documents.collect()
    assert Counter(row[:3] for row in result) == Counter(
        (doc_id, source, len(words_of(text))) for doc_id, text, source in rows
    )
    assert all(row.taken == 3 * row.size for row in result if row.source == "web")
    assert [
        (row.target, row.taken)
        for row in result
        if row.source in ("no words", "no weight")
    ] == [(0, 0)] * 2
    assert sum(row.taken for row in result) == pytest.approx(
        sum(row.size for row in result), abs=2
    )


@pytest.mark.parametrize("rows", [[], [(0, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(create_small_df(spark, rows, DOCS_SCHEMA), round_robin_weight())
    assert ([row.taken for row in mix.documents.collect()], mix.quotas.collect()) == (
        [0] * len(rows),
        [],
    )


def test_query_samples_each_source_within_tolerance_of_target(spark, corpus):
    sizes = Counter()
    sampled_counts = Counter()
    result = source_mix(spark, corpus.folder).collect()
    for row in corpus.documents().orderBy("source").collect():
        sizes[row.source] += len(words_of(row.text))
    for row in result:
        sampled_counts[row.source] += row.taken
    targets = {source: float(target) for source, target in exact_targets(sizes).items()}
    assert {(row.source, row.source_size, row.target) for row in result} == {
        (source, sizes[source], targets[source]) for source in sizes
    }
    assert sampled_counts == pytest.approx(targets, rel=0.01) and all(
        0 <= row.taken <= 3 * row.size for row in result
    )
