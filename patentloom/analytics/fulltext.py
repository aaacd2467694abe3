"""Full-text search, text similarity and term trends for patents."""

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from patentloom.functions.cells import round_down
from patentloom.functions.text import words
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.links import extract_dated_links
from patentloom.operators.ordering import first_per_key, global_top_k, top_k_per_key
from patentloom.operators.stored import get_current_records, get_recorded_keys
from patentloom.persistence.scratch import materialize, materialize_with_metrics
from patentloom.schemas import INSERT_ORDER, SUBJECT_FIELDS, TEXT_FIELDS
from patentloom.session import run_concurrently

#: Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75


def search(patents: DataFrame, query: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` patents for ``query``, ranked by BM25 over the full text.

    Each text is reduced map-side to its length and one term frequency per query term.
    """
    terms = {
        f"f_{word}": word for word in map(str.lower, re.findall("[A-Za-z]+", query))
    }
    if not terms:
        raise ValueError(f"there is no word to search for in {query!r}")
    doc_length = size("words")
    term_frequencies = [
        (doc_length - size(array_remove("words", word))).alias(name)
        for name, word in terms.items()
    ]
    tokenized = patents.withColumn("words", words(*TEXT_FIELDS))
    term_counts, corpus_stats = materialize_with_metrics(
        get_current_records(
            tokenized, "patent_title", doc_length.alias("length"), *term_frequencies
        ),
        n_patents=count("*"),
        mean_length=avg("length"),
        **{name: count_if(col(name) > 0) for name in terms},
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * try_divide("length", lit(corpus_stats["mean_length"]))
    )
    score = sum(
        math.log(
            1
            + (corpus_stats["n_patents"] - corpus_stats[name] + 0.5)
            / (corpus_stats[name] + 0.5)
        )
        * ((BM25_K1 + 1) * col(name) / (col(name) + length_norm))
        for name in terms
    )
    matches = term_counts.where(sum(map(col, terms)) > 0).select(
        "publication_number", "patent_title", score.alias("score")
    )
    return global_top_k(
        matches, [F.round("score", 9).desc(), "publication_number"], k
    ).select("rank", *matches.columns)


def compute_tfidf_weights(patents: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight``, ``n_patents`` and ``idf`` of each ``word`` in each patent's subject fields."""
    tokenized = get_current_records(patents, words(*SUBJECT_FIELDS).alias("words"))
    term_frequencies = (
        tokenized.select("publication_number", explode_outer("words").alias("word"))
        .groupBy("publication_number", "word")
        .count()
    )
    # A patent without words keeps one placeholder row, with an empty word and a null weight.
    term_frequencies, n_patents = run_concurrently(
        patents.sparkSession,
        lambda: materialize(term_frequencies.fillna("")),
        get_recorded_keys(patents).count,
    )
    idf = log(n_patents / col("n_patents"))
    weight = when(col("word") != "", col("count") * idf)
    doc_frequencies = term_frequencies.groupBy("word").agg(
        count("*").alias("n_patents")
    )
    return skew_safe_join(term_frequencies, doc_frequencies, "word").withColumns(
        {"idf": idf, "weight": weight}
    )


def citation_text_similarity(edges: DataFrame, patents: DataFrame) -> DataFrame:
    """Compute ``n_shared_words`` and TF-IDF cosine similarity for each edge between two stored patents.

    Each vector is a single map bounded by the size of the patent's text, so an edge takes one row, not one per word.
    """
    weight = col("weight")
    vectors = materialize(
        compute_tfidf_weights(patents)
        .groupBy("publication_number")
        .agg(
            map_from_entries(
                collect_list(when(weight.isNotNull(), struct("word", weight)))
            ).alias("weights"),
            sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )
    # Most edges cite a document that is not stored. Drop them with a semi-join before attaching the vectors.
    pairs = (
        edges.join(
            vectors.select(col("publication_number").alias("cited")),
            "cited",
            "left_semi",
        )
        .join(vectors.toDF("citing", "x", "x_norm"), "citing")
        .join(vectors.toDF("cited", "y", "y_norm"), "cited")
    )
    pairs = pairs.withColumn(
        "products",
        array_compact(map_values(map_zip_with("x", "y", lambda _, x, y: x * y))),
    )
    dot_product = aggregate(
        "products", lit(0.0), lambda total, product: total + product
    )
    cosine = try_divide(dot_product, col("x_norm") * col("y_norm"))
    return pairs.select(
        "citing",
        "cited",
        size("products").cast("long").alias("n_shared_words"),
        coalesce(cosine, lit(0.0)).alias("similarity"),
    )


def title_term_trends(
    forward: DataFrame,
    period_years: int = 5,
    per_period: int = 20,
    min_letters: int = 4,
) -> DataFrame:
    """Return the terms whose share of citing titles in each period most exceeds their share across all periods."""
    titled_links = extract_dated_links(forward).where(col("title").isNotNull())
    titles_by_period = titled_links.select(
        "document",
        *INSERT_ORDER,
        "title",
        round_down(year("published"), period_years).alias("period"),
    )
    terms = array_distinct(
        F.filter(words("title"), lambda word: length(word) >= min_letters)
    )
    # Append an empty sentinel term to every document; its count is the number of documents in the period.
    is_total = col("term") == ""
    counts, metrics = materialize_with_metrics(
        first_per_key(titles_by_period, ["document"], INSERT_ORDER)
        .select("period", explode(array_append(terms, "")).alias("term"))
        .groupBy("period", "term")
        .agg(count("*").alias("n_documents")),
        n_all=F.sum(when(is_total, col("n_documents"))),
    )
    # There are at most as many periods as calendar years, which bounds the broadcast and window partition sizes.
    period_totals = broadcast(
        counts.where(is_total).select("period", col("n_documents").alias("n_period"))
    )
    term_stats = (
        counts.where(~is_total)
        .withColumn("n_term", F.sum("n_documents").over(Window.partitionBy("term")))
        .join(period_totals, "period")
    )
    n_all = lit(metrics["n_all"]).cast("long")
    # Rank by the exact integer numerator of the excess so that floating-point rounding cannot break ties.
    n_documents, n_term = (
        col(name).cast("decimal(18)") for name in ("n_documents", "n_term")
    )
    numerator = n_documents * n_all - n_term * col("n_period")
    top_terms = top_k_per_key(
        term_stats.withColumn("numerator", numerator),
        ["period"],
        [desc("numerator"), "term"],
        per_period,
    )
    excess = col("numerator").cast("double") / col("n_period") / n_all
    return top_terms.select(
        "period", "rank", "term", "n_documents", excess.alias("excess")
    )
