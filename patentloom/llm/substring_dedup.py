"""Cross-document substring deduplication using a compacted de Bruijn graph.

Each window of k words (a *k-mer*) is an edge from its first k - 1 words to its last k - 1, and a document is a walk.
Edges shared by multiple documents are joined to adjacent edges to find where walks branch, start or end. Walks always
traverse the nonbranching paths between those points in full, so a passage of any length needs only one row per
occurrence. Each occurrence is then verified against the actual words, so hash collisions cannot cause false removals.

Only a small part of the graph is built. A k-mer's *minimizer* is the minimum hash over its windows of k / 2 words.
Equal k-mers have the same minimizer and adjacent k-mers usually do, so a few minimizers per document identify the
candidate duplicate k-mers with no false negatives (as in Chikhi, Limasset and Medvedev, 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    nullifzero,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from patentloom.llm.batches import (
    distinct,
    to_list_array,
    sliding_window_reduce,
    window_hashes,
    word_hashes,
)
from patentloom.llm.columns import (
    WORD_PATTERN,
    document_key,
    find_all,
    let,
    text_or_empty,
    join_results,
)
from patentloom.llm.settings import configure_corpus_session, run_with_shuffle_cleanup
from patentloom.persistence.scratch import materialize


def remove_repeated_spans(
    docs: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove all words covered by a ``k``-word window that also appears in a document with a smaller id.

    Windows are matched on the original input. ``removed_spans`` lists the removed word ranges, which are disjoint,
    zero-based ``[start, stop)`` intervals, and ``n_removed`` counts their words. Other words keep trailing whitespace.

    Texts that are null, shorter than ``k`` words, or only repeat internally are unchanged. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. There is no limit on text
    length. Other columns pass through unless overwritten by an output column, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = configure_corpus_session(docs.sparkSession)
    key = document_key(id_col, text_col)
    texts = docs.where(col(id_col).isNotNull()).select(
        key, text_or_empty(text_col).alias("text")
    )

    def collect_spans_by_document() -> DataFrame:
        sorted_spans = sort_array(collect_set(struct("start", "stop")))
        return (
            find_repeated_spans(texts, k)
            .groupBy("doc")
            .agg(let(sorted_spans, _merge_spans).alias("spans"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            text_col: when(result.isNull(), col(text_col)).otherwise(
                _remove_spans(text_or_empty(text_col), spans)
            ),
            "removed_spans": spans,
            "n_removed": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["stop"] - span["start"],
            ),
        }

    return join_results(
        docs,
        key,
        run_with_shuffle_cleanup(spark, collect_spans_by_document),
        build_output_columns,
    )


def find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    """Return ``doc``, ``start``, ``stop`` and ``source_id`` (the first document containing it) for each repeated span.

    ``texts`` must have the columns ``doc`` (see ``document_key``) and ``text``. Exact duplicates traverse the same
    edges, so only the first copy is added to the graph and each later copy is reported as a single span.
    """
    summaries = materialize(
        texts.select(
            "doc",
            _digest(col("text")),
            _summarize_text(col("text"), k).alias("outline"),
        )
    )
    first_copy_aggs = F.min("doc").alias("doc"), F.first("outline").alias("outline")
    unique_docs = materialize(summaries.groupBy("digest").agg(*first_copy_aggs))
    full_text_spans = summaries.select(
        "digest", "doc", lit(0).alias("start"), col("outline.n_words").alias("stop")
    )

    candidates = materialize(
        _sort_merge_join(texts, _find_shared_minimizers(unique_docs), "doc")
    )
    occurrences = materialize(_extract_kmer_occurrences(candidates, k))
    paths = _find_path_occurrences(
        occurrences,
        _find_path_endpoints(materialize(_find_repeated_edges(occurrences))),
    )

    spans = materialize(_resolve_path_spans(paths, candidates, k)).unionByName(
        full_text_spans.where(col("stop") >= k)
    )
    sources = spans.groupBy("digest").agg(
        F.min("doc.id").alias("source_id"), F.max("doc.id").alias("last_id")
    )
    spans_with_source = _sort_merge_join(
        spans, sources.where(col("source_id") < col("last_id")), "digest"
    )
    return (
        spans_with_source.where(col("source_id") < col("doc.id"))
        .select("doc", "start", "stop", "source_id")
        .distinct()
    )


def _sort_merge_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Always sort-merge join, as ``right_df`` grows with the corpus. Materializing it lets Spark split skewed keys."""
    return rows.join(materialize(right_df).hint("merge"), key)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _compute_minimizers(words: np.ndarray, k: int) -> np.ndarray:
    """Return the minimizer of each k-mer."""
    window_size = (k + 1) // 2
    return sliding_window_reduce(
        window_hashes(words, window_size), k - window_size + 1, np.minimum
    ).view(np.int64)


def _summarize_text(text: Column, k: int) -> Column:
    @arrow_udf("struct<n_words: int, minimizers: array<long>>")
    def summarize(texts: pa.Array) -> pa.Array:
        documents = word_hashes(texts)
        minimizers = to_list_array(
            [distinct(_compute_minimizers(words, k)) for words in documents], np.int64
        )
        n_words = pa.array(map(len, documents), pa.int32())
        return pa.StructArray.from_arrays(
            [n_words, minimizers], ["n_words", "minimizers"]
        )

    return summarize(text)


def _find_shared_minimizers(unique_docs: DataFrame) -> DataFrame:
    """Return the minimizers each document shares with other documents, omitting documents that share none."""
    minimizers = unique_docs.select(
        "doc", explode("outline.minimizers").alias("minimizer")
    )
    shared = (
        minimizers.groupBy("minimizer")
        .count()
        .where(col("count") > 1)
        .select("minimizer")
    )
    by_document = _sort_merge_join(minimizers, shared, "minimizer").groupBy("doc")
    return by_document.agg(collect_list("minimizer").alias("shared"))


def _extract_kmer_occurrences(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``start``, ``kmer`` (hash) and ``before`` (previous hash, or 0) for each k-mer with a shared minimizer."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = []
            for row, (words, shared) in enumerate(
                zip(word_hashes(batch["text"]), batch["shared"])
            ):
                kmers = np.concatenate([[0], window_hashes(words, k).view(np.int64)])
                starts = np.flatnonzero(
                    np.isin(_compute_minimizers(words, k), shared.values.to_numpy())
                ).astype(np.int32)
                occurrences.append(
                    (
                        np.full(len(starts), row),
                        starts,
                        kmers[starts + 1],
                        kmers[starts],
                    )
                )
            if occurrences:
                rows, *columns = map(np.concatenate, zip(*occurrences))
                yield pa.record_batch(
                    [batch["doc"].take(rows), *columns],
                    ["doc", "start", "kmer", "before"],
                )

    doc_type = candidates.schema["doc"].dataType.simpleString()
    return candidates.mapInArrow(
        extract_occurrences, f"doc {doc_type}, start int, kmer long, before long"
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return k-mers found in multiple documents, with their occurrence count and predecessor (``before``) if unique."""
    edges = occurrences.groupBy("kmer").agg(
        count("*").alias("n_walks"),
        when(F.min("before") == F.max("before"), nullifzero(F.min("before"))).alias(
            "before"
        ),
        (F.min("doc.id") < F.max("doc.id")).alias("repeated"),
    )
    return edges.where("repeated").drop("repeated")


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the k-mers that start (``opens`` is true) or end (``opens`` is false) a nonbranching path.

    An edge extends a path if it has a single predecessor and both edges have the same occurrence count.
    """
    incoming = edges.select(
        col("kmer").alias("junction"), "n_walks", col("kmer").alias("last")
    )
    outgoing = edges.select(
        col("before").alias("junction"), "n_walks", col("kmer").alias("first")
    )
    is_branching = col("junction").isNull()
    junctions = incoming.join(
        outgoing.where(~is_branching), ["junction", "n_walks"], "full"
    )
    unmatched = junctions.where(col("first").isNull() | col("last").isNull())
    endpoints = unmatched.unionByName(
        outgoing.where(is_branching), allowMissingColumns=True
    )
    return endpoints.select(
        coalesce("first", "last").alias("kmer"), col("last").isNull().alias("opens")
    )


def _find_path_occurrences(occurrences: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the sorted offsets of the first and last k-mers of the paths in each document."""
    endpoint_occurrences = _sort_merge_join(
        occurrences.drop("before"), endpoints, "kmer"
    )
    return endpoint_occurrences.groupBy("doc").agg(
        sort_array(collect_set(when(col("opens"), col("start")))).alias("firsts"),
        sort_array(collect_set(when(~col("opens"), col("start")))).alias("lasts"),
    )


def _resolve_path_spans(paths: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Convert each path occurrence to a word range with a digest of the actual words in that range."""

    def build_spans(words: Column) -> Column:
        def build_span(first: Column, last: Column) -> Column:
            passage = array_join(F.slice(words, first + 1, last + k - first), " ")
            return struct(
                _digest(passage), first.alias("start"), (last + k).alias("stop")
            )

        return zip_with("firsts", "lasts", build_span)

    return _sort_merge_join(candidates, paths, "doc").select(
        "doc", inline(let(find_all(col("text")), build_spans))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i - 1)["stop"] < span["start"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["stop"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def select_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    return array_join(
        let(find_all(text, rf"{WORD_PATTERN}\s*"), select_remaining_words), ""
    )
