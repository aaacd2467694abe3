"""Quality selection by importance resampling (Xie et al., "Data selection for language models", 2023).

Two bag-of-n-grams models are estimated over hashed unigrams and bigrams: one from high-quality *target* documents, one
from the whole *raw* corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log-weights and taking the top k samples k documents without replacement, in proportion to their weights.
Independently of sampling, a document is rejected if it contains a word from a blocklist learned from toxic examples.

Model fitting counts each group of exact or near duplicates once. Sampling counts each group of exact duplicates once,
and all its members get the same result.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from patentloom.llm.barred_words import (
    EMPTY_BLOCKLIST,
    fit_word_blocklist,
    is_blocklisted,
)
from patentloom.llm.batches import (
    split_by_row,
    hash_words,
    split_words,
    window_hashes,
    word_hashes,
)
from patentloom.llm.columns import text_or_empty, join_results
from patentloom.llm.rare_findings import exclude_keys
from patentloom.llm.settings import configure_corpus_session
from patentloom.llm.text_families import compute_fingerprints, add_dedup_weights
from patentloom.operators.joins import union_all
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
#: Log-ratios are rounded to multiples of this value, so their sums are exact and recomputed weights are identical.
_RESOLUTION = 2.0**-20
_PASSAGE_NGRAMS = 256
_HISTOGRAM_BINS = 1 << 14


class NoThresholdWarning(UserWarning):
    """No weight threshold could be calibrated from the labels, so no text will be rejected based on its weight."""


@dataclass(frozen=True, eq=False)
class QualityModel:
    #: Log-ratio of target probability to raw corpus probability for each n-gram bucket.
    log_ratios: np.ndarray
    #: Log-weight threshold that best separates good examples from bad ones, or negative infinity if there is none.
    cut: float
    #: Sorted hashes of the blocklisted words. A document containing any of them is rejected.
    barred: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on a corpus and the ``quality`` and ``toxic`` labels of some of its ids. It can score any table.

    Training uses at most ``max_examples`` labelled ids from each class (toxic, good, other), chosen by lowest hash.
    The raw model covers all documents. Null labels are ignored, and conflicting labels resolve to the maximum.
    Emits a ``NoThresholdWarning`` unless the corpus has good and bad examples that a threshold can separate.
    """
    with scratch_scope(configure_corpus_session(docs.sparkSession)):
        text = text_or_empty(text_col)
        sampled_labels = broadcast(_sample_labels(labels, max_examples, id_col))
        labelled = docs.select(col(id_col).alias("id"), text.alias("text")).join(
            sampled_labels, "id", "left"
        )
        example_text = when(
            coalesce("quality", "toxic").isNotNull(), col("text")
        ).alias("text")
        features = materialize(
            labelled.select(
                *compute_fingerprints(col("text")), "quality", "toxic", example_text
            )
        )

        quality_labelled = features.where(
            col("quality").isin(0, 1) & ~col("toxic").eqNullSafe(1)
        )
        examples = add_dedup_weights(
            quality_labelled.select("text", "quality"), quality_labelled
        )
        target_counts = _count_ngrams(examples.where("quality = 1"))
        raw_counts = _count_ngrams(
            add_dedup_weights(docs.select(text.alias("text")), features)
        )
        threshold = _calibrate_threshold(
            examples.where("quality = 1"),
            examples.where("quality = 0"),
            target_counts,
            raw_counts,
        )
        blocklist = fit_word_blocklist(
            features.where("toxic = 1"), features.where("toxic = 0")
        )
    if threshold == -math.inf:
        warnings.warn(
            "no cut parts labelled good texts from junk, so every text with a word is drawn",
            NoThresholdWarning,
            2,
        )
    return QualityModel(
        _compute_log_ratios(target_counts, raw_counts), threshold, blocklist
    )


def select_by_model(
    docs: DataFrame, model: QualityModel, seed: int = 0, text_col: str = "text"
) -> DataFrame:
    """Like ``resample``, but the sample size is the number of texts that meet the model's threshold. Ids are unused."""
    return _join_verdicts(
        docs, _sample_by_threshold(docs, model, seed, text_col), text_col
    )


def drop_rejected(
    docs: DataFrame, model: QualityModel, seed: int = 0, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``select_by_model`` keeps, with their columns unchanged."""
    rejected = _sample_by_threshold(docs, model, seed, text_col).where("NOT kept")
    return exclude_keys(docs, xxhash64(text_or_empty(text_col)), rejected)


def fit_and_select(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit a model on ``docs`` and apply ``select_by_model`` to them. The texts are scanned four times in total."""
    return select_by_model(
        docs,
        fit_quality_model(docs, labels, max_examples, id_col, text_col),
        text_col=text_col,
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    share: float,
    seed: int = 0,
    text_col: str = "text",
    blocklist: np.ndarray = EMPTY_BLOCKLIST,
) -> DataFrame:
    """Add ``log_weight``, ``n_barred`` (blocklist hits), ``drawn`` (sampled) and ``kept`` (sampled with no hits).

    ``share`` is the fraction to sample from the distinct texts that contain words. The noise is a hash of the seed and
    text, so sampling is deterministic and duplicates are kept or rejected together. A text that is null or has no words
    gets a null weight and is never sampled. Texts may be of any length, other columns pass through unless an output
    column overwrites them, and empty input gives empty output.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    k = bround(count("log_weight") * share)
    return _join_verdicts(
        docs,
        _sample_gumbel_top_k(docs, log_ratios, blocklist, k, seed, text_col),
        text_col,
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, text_col: str = "text"
) -> np.ndarray:
    """Return the log-ratio of each n-gram bucket's probability in ``target`` to its probability in ``raw``.

    Both models use add-one smoothing at the scale of the target counts. If the target has no words, all ratios are 1.
    """
    with scratch_scope(configure_corpus_session(raw.sparkSession)):
        text_dfs = [
            docs.select(text_or_empty(text_col).alias("text")) for docs in (target, raw)
        ]
        return _compute_log_ratios(
            *[_count_ngrams(add_dedup_weights(df)) for df in text_dfs]
        )


def compute_importance_weight(
    text: Column,
    log_ratios: np.ndarray,
    blocklist: np.ndarray = EMPTY_BLOCKLIST,
    passage_ngrams: int = _PASSAGE_NGRAMS,
) -> Column:
    """Return a struct of the full text's ``log_weight`` and ``n_barred``, its number of words in ``blocklist``.

    The weight is normalised to ``passage_ngrams`` n-grams to avoid length bias. It is null for a text without words.
    """

    @arrow_udf("struct<log_weight: double, n_barred: long>")
    def score_texts(texts: pa.Array) -> pa.Array:
        words, row_indices = split_words(texts)
        ngrams = map(
            _hash_ngrams_to_buckets,
            split_by_row(hash_words(words), row_indices, len(texts)),
        )
        log_weights = [
            log_ratios[buckets].mean() * passage_ngrams if len(buckets) else None
            for buckets in ngrams
        ]
        n_blocklisted = np.bincount(
            row_indices[is_blocklisted(words, blocklist)], minlength=len(texts)
        )
        return pa.StructArray.from_arrays(
            [pa.array(log_weights, pa.float64()), n_blocklisted],
            ["log_weight", "n_barred"],
        )

    return score_texts(text)


def _sample_labels(labels: DataFrame, max_examples: int, id_col: str) -> DataFrame:
    deduplicated = (
        labels.groupBy(id_col)
        .agg(F.max("quality"), F.max("toxic"))
        .toDF("id", "quality", "toxic")
    )
    label_class = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 1, "good")
        .otherwise("other")
    )
    sorted_by_hash = materialize(deduplicated.dropna(subset="id")).orderBy(
        xxhash64("id"), "id"
    )
    samples = [
        sorted_by_hash.where(label_class == name).limit(max_examples)
        for name in ("toxic", "good", "other")
    ]
    return materialize(union_all(samples))


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return (
        np.round(np.log((target_counts + 1) / (expected + 1)) / _RESOLUTION)
        * _RESOLUTION
    )


def _hash_ngrams_to_buckets(words: np.ndarray) -> np.ndarray:
    return (
        np.concatenate([words, window_hashes(words, 2)]) >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)


def _count_ngrams(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_BUCKETS)
        for batch in batches:
            for words, dedup_weight in zip(
                word_hashes(batch["text"]), batch["share"].to_numpy()
            ):
                np.add.at(counts, _hash_ngrams_to_buckets(words), dedup_weight)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_partition, "bucket long, n double")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    # The dedup weights of a text sum to 1, so rounding removes any floating-point dependence on summation order.
    return np.rint(
        np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), _N_BUCKETS)
    )


def _leave_one_out_weight(
    text: Column, target_counts: np.ndarray, raw_counts: np.ndarray
) -> Column:
    """Compute the log-weight of a target text with its own n-grams excluded from the target model.

    Including them inflates the weight, and a threshold calibrated on inflated weights is too high for unlabelled texts.
    """
    n_target = target_counts.sum()
    n_raw = max(raw_counts.sum(), 1)

    def compute_log_weight(buckets: np.ndarray) -> float:
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        expected = raw_counts[unique_buckets] * ((n_target - len(buckets)) / n_raw)
        return (
            np.average(
                np.log((target_counts[unique_buckets] - counts + 1) / (expected + 1)),
                weights=counts,
            )
            * _PASSAGE_NGRAMS
        )

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams = map(_hash_ngrams_to_buckets, word_hashes(texts))
        return pa.array(
            [
                compute_log_weight(buckets) if len(buckets) else None
                for buckets in ngrams
            ],
            pa.float64(),
        )

    return score_texts(text)


def _calibrate_threshold(
    good: DataFrame, bad: DataFrame, target_counts: np.ndarray, raw_counts: np.ndarray
) -> float:
    """Return the log-weight threshold that misclassifies the fewest examples, midway between its neighbouring bins.

    Examples are binned by integer log-weight, which matches the scale of the noise. Ties go to the lowest threshold.
    """
    text, dedup_weight = col("text"), col("share")
    scored = good.select(
        _leave_one_out_weight(text, target_counts, raw_counts), dedup_weight, lit(0.0)
    ).union(
        bad.select(
            compute_importance_weight(
                text, _compute_log_ratios(target_counts, raw_counts)
            )["log_weight"],
            lit(0.0),
            dedup_weight,
        )
    )
    histogram = (
        scored.toDF("log_weight", "good", "junk")
        .groupBy(floor("log_weight"))
        .sum("good", "junk")
        .collect()
    )
    bin_starts, n_good, n_bad = (
        np.rint(sorted(row for row in histogram if row[0] is not None)).reshape(-1, 3).T
    )
    if not (n_good.any() and n_bad.any()):
        return -math.inf
    split_idx = np.argmax(np.cumsum([0, *(n_bad - n_good)[:-1]]))
    return (
        float(bin_starts[split_idx - 1] + 1 + bin_starts[split_idx]) / 2
        if split_idx
        else -math.inf
    )


def _sample_by_threshold(
    docs: DataFrame, model: QualityModel, seed: int, text_col: str
) -> DataFrame:
    return _sample_gumbel_top_k(
        docs,
        model.log_ratios,
        model.barred,
        count_if(col("log_weight") >= model.cut),
        seed,
        text_col,
    )


def _sample_gumbel_top_k(
    docs: DataFrame,
    log_ratios: np.ndarray,
    blocklist: np.ndarray,
    k: Column,
    seed: int,
    text_col: str,
) -> DataFrame:
    """Run Gumbel top-k sampling with one row per text hash (``wording``). ``k`` is an aggregate over their weights."""
    text = text_or_empty(text_col)
    scored = docs.select(
        xxhash64(text).alias("wording"),
        compute_importance_weight(text, log_ratios, blocklist).alias("own"),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "wording"), 12) + 0.5) / 2.0**52
    perturbed = col("log_weight") - log(-log(uniform))
    texts = scored.select("wording", "own.*").distinct().withColumn("key", perturbed)
    texts, metrics = materialize_with_metrics(
        texts, k=k, low=F.min("key"), high=F.max("key")
    )
    is_sampled = coalesce(
        col("key") >= _find_kth_largest_key(texts, **metrics), lit(False)
    )
    return texts.withColumns(
        {"kept": is_sampled & (col("n_barred") == 0), "drawn": is_sampled}
    ).drop("key")


def _find_kth_largest_key(texts: DataFrame, k: int, low: float, high: float) -> float:
    """Find the k-th largest key with fixed-size histograms, narrowing the range to the bin containing it each pass."""
    key = col("key")
    while k and low < high:
        bins = texts.where(key.between(low, high)).groupBy(
            floor((key - low) / (high - low) * _HISTOGRAM_BINS)
        )
        for _, n_keys, low, high in sorted(
            bins.agg(count("*"), F.min(key), F.max(key)).collect(), reverse=True
        ):
            if k <= n_keys:
                break
            k -= n_keys
    return low if k else math.inf


def _join_verdicts(docs: DataFrame, verdicts: DataFrame, text_col: str) -> DataFrame:
    text_hash = xxhash64(text_or_empty(text_col))
    return join_results(
        docs,
        text_hash,
        verdicts,
        lambda verdict: {name: verdict[name] for name in verdicts.columns[1:]},
    )
