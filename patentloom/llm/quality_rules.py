"""Heuristic quality rules, applied as a short-circuit cascade.

A document is rejected as soon as one rule fails, so rule order affects the cost but never which documents are kept.
Each rule is profiled on a sample, and the one with the most rejections per unit of time runs first. Later rules are
ranked on the documents that pass the earlier ones (Babu et al., "Adaptive ordering of pipelined stream filters", 2004).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    java_method,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.llm.columns import WORD_PATTERN, find_all, let, with_derived_columns


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A named predicate that rejects a document. A null in ``fails`` counts as a pass."""

    name: str
    fails: Column


@dataclass(frozen=True, eq=False)
class CascadeStep:
    """A rule in a cascade, with its mean cost per document and its rejection rate among the documents that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection: float


def compute_text_metrics(
    text: Column, words: Column | None = None
) -> dict[str, Column]:
    """Return the count metrics used by the standard rules. All are 0 for a null or empty text.

    Pass a precomputed ``words`` column to avoid tokenising the text again for each metric.
    """
    text = coalesce(text, lit(""))
    words = find_all(text) if words is None else words
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_matches(pattern: str, column: Column = text) -> Column:
        return regexp_count(column, lit(pattern))

    has_ellipsis = text.contains("...") | text.contains("…")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(
            words, lambda arr: _count_words_in_repeated_ngrams(arr, 5)
        ),
        "n_lines": size(lines),
        "n_letterless_words": count_matches(
            r"\s[^\s\p{L}]++(?!\S)", concat(lit(" "), text)
        ),
        "n_capital_runs": count_matches(r"\p{Lu}{2,}"),
        "n_bullet_lines": count_matches(r"(?dm)^[ \t]*+[-*•‣◦][ \t]"),
        "n_cut_off_lines": when(
            has_ellipsis, count_matches(r"(?dm)(?:\.\.\.|…)[ \t\r]*+$")
        ).otherwise(0),
    }
    return {name: value.cast("long") for name, value in metrics.items()}


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes equal n-grams adjacent.

    Most texts have no repeated n-gram. A cheap hash check rules those out, so n-gram strings are built only for the rest.
    """

    def has_duplicate_ngram_hashes(hashes: Column) -> Column:
        ngram_hashes = transform(
            hashes, lambda _, i: xxhash64(F.slice(hashes, i + 1, ngram_size))
        )
        return size(array_distinct(ngram_hashes)) < size(hashes)

    def filter_repeated(sorted_ngrams: Column) -> Column:
        def is_same_ngram(i: Column, j: Column) -> Column:
            return get(sorted_ngrams, i)["window"] == get(sorted_ngrams, j)["window"]

        return F.filter(
            sorted_ngrams,
            lambda _, i: is_same_ngram(i, i - 1) | is_same_ngram(i, i + 1),
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts, lambda start, i: least(lit(ngram_size), get(starts, i + 1) - start)
        )
        return aggregate(span_lengths, lit(0), lambda total, n: total + n)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        return let(
            sort_array(let(sort_array(indexed_ngrams), filter_repeated)["start"]),
            count_covered_words,
        )

    positions = sequence(lit(1), size(words) - ngram_size + 1)
    ngrams = transform(
        positions, lambda pos: concat_ws(" ", F.slice(words, pos, ngram_size))
    )
    may_have_repeats = let(
        transform(words, lambda word: xxhash64(word)), has_duplicate_ngram_hashes
    )
    return when(
        (size(words) > ngram_size) & may_have_repeats, count_repeated_words(ngrams)
    ).otherwise(0)


def build_base_rules(metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Build the rules every document must pass: at least 10 words, with at most 20% of them in repeated n-grams."""
    return [
        QualityRule("too_few_words", metrics["n_words"] < 10),
        QualityRule(
            "repeated_windows",
            100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
        ),
    ]


def build_standard_rules(metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Build the base rules plus heuristics adapted from Rae et al. (2021), for space-delimited writing systems."""
    n_words = metrics["n_words"]
    n_lines = metrics["n_lines"]
    return [
        *build_base_rules(metrics),
        QualityRule(
            "odd_word_length", ~metrics["word_chars"].between(2 * n_words, 15 * n_words)
        ),
        QualityRule("symbols", 100 * metrics["n_symbols"] > 10 * n_words),
        QualityRule("few_letters", 100 * metrics["n_letterless_words"] > 30 * n_words),
        QualityRule("shouting", 100 * metrics["n_capital_runs"] > 50 * n_words),
        QualityRule("repeated_lines", 100 * metrics["n_dup_lines"] > 30 * n_lines),
        QualityRule("bullet_list", 100 * metrics["n_bullet_lines"] > 90 * n_lines),
        QualityRule("cut_off_lines", 100 * metrics["n_cut_off_lines"] > 30 * n_lines),
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_size: int = 2_000,
    id_col: str = "doc_id",
) -> list[CascadeStep]:
    """Order ``rules`` by profiling all of them on about ``sample_size`` documents, sampled by id hash.

    Only one row per combination of failed rules is collected. If ``docs`` is empty, the given order is preserved.
    """
    sample = docs.where(pmod(xxhash64(id_col), lit(max(docs.count(), 1))) < sample_size)
    profiles = sample.select(
        array(*[_profile_rule(rule) for rule in rules]).alias("trials")
    )
    total_times = array(
        *[F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules))]
    )
    outcomes = (
        profiles.groupBy("trials.failed").agg(count("*"), total_times).collect()
        if rules
        else []
    )
    n_sampled = max(sum(n for _, n, _ in outcomes), 1)
    costs = [
        max(sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes) / n_sampled, 1.0)
        for i in range(len(rules))
    ]
    return order_rules(rules, costs, {tuple(failed): n for failed, n, _ in outcomes})


def _profile_rule(rule: QualityRule) -> Column:
    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    failed = coalesce(rule.fails, lit(False)).alias("failed")
    return let(
        nano_time(),
        lambda start_ns: struct(failed, (nano_time() - start_ns).alias("nanoseconds")),
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by rejections per unit cost, breaking ties by lower cost.

    ``outcomes`` maps each tuple of per-rule failure flags to its document count.
    """
    remaining, steps = list(range(len(rules))), []
    while remaining:
        n_rejected = {
            i: sum(n for failed, n in outcomes.items() if failed[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                n_rejected[best] / max(sum(outcomes.values()), 1),
            )
        )
        outcomes = {failed: n for failed, n in outcomes.items() if not failed[best]}
        remaining.remove(best)
    return steps


def apply_cascade(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add ``kept`` and ``failed_rule``, the first rule in the cascade that the document fails (null if none).

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get the same result.
    Under the standard rules, a null or empty text fails ``too_few_words``. Texts may be of any length, other columns
    pass through unless an output column overwrites them, and empty input gives empty output.
    """
    failures = [when(step.rule.fails, step.rule.name) for step in cascade]
    first_failure = coalesce(*failures, lit(None).cast("string"))
    return with_derived_columns(
        docs,
        first_failure,
        lambda failure: {"kept": failure.isNull(), "failed_rule": failure},
    )
