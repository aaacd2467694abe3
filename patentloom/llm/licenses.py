"""License detection by k-gram matching and diagonal chaining.

Each word k-gram of a document is joined on its hash to an index of template k-grams. Hits are grouped by *diagonal*:
the position in the document minus the position in the template. All hits of a verbatim copy lie on one diagonal, and
an inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are chained into a span, which is
reported if enough of the template's words match exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    exists,
    flatten,
    greatest,
    last,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.columns import (
    ascii_lower,
    document_key,
    find_all,
    window_slice,
    explode_sliding_windows,
    text_or_empty,
    join_results,
)
from patentloom.llm.license_templates import STANDARD_TEMPLATES, Template
from patentloom.llm.settings import configure_corpus_session
from patentloom.persistence.scratch import materialize
from patentloom.session import create_small_df

#: A word is a run of ASCII letters, digits and non-ASCII characters, so ASCII punctuation never prevents a match.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_MAX_BROADCAST_GRAMS = 200_000
_INDEX_SCHEMA = "template int, label string, min_score double, length int, place int, gram array<string>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    k: int = 3,
    max_shift: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, an array of all spans in each full text that match a template, sorted by start position.

    Each span has word offsets ``start`` and ``stop`` (zero-based, ``stop`` exclusive), the ``template`` index into
    ``templates``, its ``label``, and a ``score``: the number of matching words divided by the template length or span
    length, whichever is greater. Diagonals are chained across up to ``max_shift`` inserted or deleted words. Matching
    is ASCII case-insensitive. Overlapping matches of different templates are all reported, except that of two
    ``exclusive`` matches with different labels only the higher-scoring is kept, with ties going to the earlier
    template. Null or empty text gives an empty array, and rows with a null or duplicate id are each matched on their
    own text. Texts may be of any length, other columns pass through unless an output column overwrites them, and empty
    input returns no rows.
    """
    configure_corpus_session(docs.sparkSession)
    key = document_key(id_col, text_col)
    tokenized = docs.select(
        key,
        find_all(ascii_lower(text_or_empty(text_col)), LICENSE_WORD_PATTERN).alias(
            "words"
        ),
    )
    spans = _verified_spans(
        _chain_diagonals(
            _aggregate_diagonals(_match_kgrams(tokenized, templates, k)), max_shift
        )
    )
    span = struct("start", "stop", "template", "label", "score")
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    matches = materialize(
        spans_by_doc.withColumn(
            "spans", _suppress_overlapping_matches(col("spans"), templates)
        )
    )
    return join_results(
        docs,
        key,
        matches,
        lambda result: {"licenses": coalesce(result["spans"], array())},
    )


def _match_kgrams(
    tokenized: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Join document k-grams to template k-grams by hash. A template shorter than k words is indexed as one gram."""
    grams = []
    for template_id, template in enumerate(templates):
        tokens = re.findall(
            LICENSE_WORD_PATTERN, template.text.encode().lower().decode()
        )
        metadata = template_id, template.label, float(template.min_score), len(tokens)
        grams += [
            (*metadata, i, tokens[i : i + k])
            for i in range(max(len(tokens) - k + 1, 1))
            if tokens
        ]
    index = create_small_df(tokenized.sparkSession, grams, _INDEX_SCHEMA).withColumn(
        "hash", xxhash64("gram")
    )
    windows = explode_sliding_windows(
        tokenized, "words", sorted({len(gram) for *_, gram in grams})
    )
    doc_gram = window_slice("words")
    hashed = windows.select(
        "doc", "start", xxhash64(doc_gram).alias("hash"), doc_gram.alias("seen")
    )
    return hashed.join(
        broadcast(index) if len(grams) <= _MAX_BROADCAST_GRAMS else index, "hash"
    )


def _aggregate_diagonals(hits: DataFrame) -> DataFrame:
    """Aggregate each diagonal's hits into a word range and the template positions whose words match exactly."""
    positions = sequence("place", col("place") + size("gram") - 1)
    diagonal = (col("start") - col("place")).alias("diagonal")
    return hits.groupBy(
        "doc", "template", "label", "min_score", "length", diagonal
    ).agg(
        F.min("start").alias("start"),
        F.max(col("start") + size("gram")).alias("stop"),
        _union_positions(when(col("seen") == col("gram"), positions)).alias("agreeing"),
    )


def _chain_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Assign ``chain`` ids. A diagonal extends the previous one if it is nearby and advances in the template."""
    window = Window.partitionBy("doc", "template").orderBy(
        "start", desc("stop"), "diagonal"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_nested = col("inside")
    position = col("start") - col("diagonal")
    flagged = diagonals.withColumn(
        "inside", col("stop") <= zeroifnull(F.max("stop").over(preceding))
    )
    prev = last(
        when(~is_nested, struct("diagonal", position.alias("place"))), ignorenulls=True
    ).over(preceding)
    is_near = F.abs(col("diagonal") - col("last.diagonal")) <= max_shift
    # A phrase repeated within a template also produces a spurious diagonal, nested in the range of the true one.
    # Keep nested diagonals that are nearby: they cover the text between two offsetting edits and belong to the span.
    filtered = flagged.withColumn("last", prev).where(~is_nested | is_near)
    starts_chain = when(
        is_nested | is_near & (position > col("last.place")), 0
    ).otherwise(1)
    return filtered.withColumn("chain", F.sum(starts_chain).over(window))


def _verified_spans(chained: DataFrame) -> DataFrame:
    spans = chained.groupBy(
        "doc", "template", "label", "min_score", "length", "chain"
    ).agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        size(_union_positions(col("agreeing"))).alias("n"),
    )
    score = col("n") / greatest("length", col("stop") - col("start"))
    return spans.withColumn("score", score).where(col("score") >= col("min_score"))


def _suppress_overlapping_matches(
    spans: Column, templates: Sequence[Template]
) -> Column:
    """Drop exclusive matches that overlap a better exclusive match with a different label."""
    exclusive_ids = [
        template_id
        for template_id, template in enumerate(templates)
        if template.exclusive
    ]

    def suppresses(other: Column, span: Column) -> Column:
        conflicts = other["template"].isin(exclusive_ids) & (
            other["label"] != span["label"]
        )
        wins_tie = (other["score"] == span["score"]) & (
            other["template"] < span["template"]
        )
        overlaps = (other["start"] < span["stop"]) & (span["start"] < other["stop"])
        return conflicts & overlaps & ((other["score"] > span["score"]) | wins_tie)

    return F.filter(
        spans,
        lambda span: ~(
            span["template"].isin(exclusive_ids)
            & exists(spans, lambda x: suppresses(x, span))
        ),
    )


def _union_positions(positions: Column) -> Column:
    return array_distinct(flatten(collect_set(positions)))
