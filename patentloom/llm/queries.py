"""Named queries over a corpus folder. Each applies one operator to a whole table and returns the full result."""

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    map_keys,
    regexp_count,
    sha2,
    size,
    struct,
    try_sum,
    unhex,
    when,
)

from patentloom.llm.bpe import decode_ids, encode_texts
from patentloom.llm.columns import find_all, text_or_empty
from patentloom.llm.corpus import Corpus, load_default_vocabulary, get_surrogate_key
from patentloom.llm.decontamination import find_contamination
from patentloom.llm.filter_audit import audit_filters, flag_exact_duplicates
from patentloom.llm.language_id import identify_languages, fit_language_model
from patentloom.llm.license_templates import BASE_PHRASES, STANDARD_TEMPLATES
from patentloom.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from patentloom.llm.mixing import mix_sources
from patentloom.llm.near_dedup import group_near_copies
from patentloom.llm.pii import pseudonymise
from patentloom.llm.quality_classifier import fit_and_select
from patentloom.llm.quality_rules import (
    apply_cascade,
    build_base_rules,
    plan_cascade,
    build_standard_rules,
    compute_text_metrics,
)
from patentloom.llm.substring_dedup import remove_repeated_spans
from patentloom.llm.tile_links import SimilarityConfig
from patentloom.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from patentloom.llm.vector_codes import compress_vectors
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize
from patentloom.session import create_small_df

#: The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def reference_sql(query: str) -> str:
    """Load the DuckDB SQL that must return the same rows as ``query``. It reads views named after the corpus tables."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it passes the full cascade."""
    reported_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = compute_text_metrics(col("text"), col("words"))
    tokenised = (
        Corpus(spark, folder)
        .texts()
        .withColumn("words", find_all(text_or_empty("text")))
    )
    docs = tokenised.withColumns({name: metrics[name] for name in reported_cols})
    metrics |= {name: col(name) for name in reported_cols}
    evaluated = apply_cascade(docs, plan_cascade(docs, build_standard_rules(metrics)))
    base_failed = greatest(*[rule.fails for rule in build_base_rules(metrics)])
    return evaluated.select(
        "doc_id", *reported_cols, base_failed.alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language with a model trained on the 80% of documents that are not ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = Corpus(spark, folder).documents().withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _to_sorted_csv(map_keys("lang_shares")).alias("langs"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it contains, and their maximum coverage."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.texts(), corpus.benchmark()).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    vocabulary = load_default_vocabulary()
    return decode_ids(
        encode_texts(Corpus(spark, folder).texts(), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates, plus the entity count and kinds."""
    pseudonymised = pseudonymise(
        Corpus(spark, folder).texts(), get_surrogate_key(spark)
    )
    n_entities = size("entities").cast("long").alias("n_entities")
    return pseudonymised.select(
        "doc_id",
        "text",
        n_entities,
        _to_sorted_csv(col("entities.kind")).alias("kinds"),
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(Corpus(spark, folder).texts()).withColumn(
        "words", find_all(text_or_empty("text"))
    )
    n_words = (size("words") + col("n_removed")).alias("n_words")
    kept_sha256 = sha2(array_join("words", " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", n_words, "n_removed", kept_sha256)


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight, using documents labelled good as the target, and whether it is kept.

    A document is kept if it is sampled (``drawn``) and contains no word from the blocklist learned from toxic examples.
    """
    corpus = Corpus(spark, folder)
    selected = fit_and_select(corpus.texts(), corpus.labels())
    return selected.select("doc_id", "log_weight", "kept", "drawn", "n_barred")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (2-word shingles, 0.8 similarity) and whether it is the first in it."""
    grouped = group_near_copies(
        Corpus(spark, folder).texts(), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return where each document mentions any of the three base licenses, all detected licenses, and the best score."""
    n_words = regexp_count(text_or_empty("text"), lit(LICENSE_WORD_PATTERN)).cast(
        "long"
    )
    scanned = scan_licenses(
        Corpus(spark, folder).texts().withColumn("n_words", n_words)
    )
    base_template_ids = [STANDARD_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "licenses", lambda span: span["template"].isin(base_template_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        _to_sorted_csv(base_spans["label"]).alias("base_labels"),
        _to_sorted_csv(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``.

    ``rule`` is the rule matching the raw URL. If none matches, the canonical URL is checked. The default is to allow.
    """
    evaluated = apply_url_rules(
        Corpus(spark, folder).urls(), create_small_df(spark, URL_RULES, RULES_SCHEMA)
    )
    rule = when(~col("canonicalised"), col("rule")).alias("rule")
    return evaluated.select("page_id", "host", "path", rule, "verdict")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove per source in all 120 orderings, including counts of good and toxic documents.

    A document fails A if it is short, B if it repeats its words, C if it has many capitals, D if it has markup symbols,
    and E if it is an exact duplicate of an earlier document.
    """
    corpus = Corpus(spark, folder)
    text = col("text")
    n_words = size("words")
    row_filters = {
        "A": n_words < 200,
        "B": 2 * size(array_distinct("words")) < n_words,
        "C": 50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": greatest(*[text.contains(symbol) for symbol in "#$%&*|"]),
    }
    tokenised = (
        corpus.documents()
        .withColumn("text", text_or_empty("text"))
        .withColumn("words", find_all(text))
    )
    flagged = tokenised.withColumns(row_filters | {"digest": unhex(sha2(text, 256))})
    flagged = flag_exact_duplicates(
        materialize(flagged.select("doc_id", "source", "digest", *row_filters))
    )
    labels = (
        corpus.labels()
        .groupBy("doc_id")
        .agg(
            bool_or(col("quality") == 1).alias("good"),
            bool_or(col("toxic") == 1).alias("toxic"),
        )
    )
    filters = {name: col(name) for name in row_filters} | {"E": col("is_copy")}
    label_flags = {name: col(name) for name in ("good", "toxic")}
    return audit_filters(
        flagged.join(labels, "doc_id", "left"), filters, col("source"), label_flags
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's 4-byte code and quantisation error, its label's total error, and a codebook digest."""
    encoded, codebooks = compress_vectors(Corpus(spark, folder).embeddings())
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encoded.withColumn("label", struct("label"))
    return skew_safe_join(
        encoded,
        encoded.groupBy("label").agg(try_sum("error").alias("label_error")),
        "label",
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights cycling 1, 2, 3."""
    mix = mix_sources(
        Corpus(spark, folder).documents(), weight=1 + col("source_no") % 3
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _to_sorted_csv(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
