"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is split into short segments, each
assumed to be monolingual, and expectation-maximisation estimates the mixture proportions. A language is selected only
if it improves the log-likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from patentloom.llm.columns import text_or_empty, with_derived_columns
from patentloom.llm.settings import configure_corpus_session

UNDETERMINED = "und"

_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
#: Bitmasks that extract the 2-, 3- and 4-byte n-grams from a 4-byte window.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
#: Lowercases ASCII letters and maps every other ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
    for byte in range(256)
)
_SEGMENT_BYTES = 16
_BLOCK_BYTES = 1024 * _SEGMENT_BYTES
#: Weight of the uniform distribution interpolated into each language's n-gram distribution.
_SMOOTHING = 0.01
#: Floor on a segment's likelihood relative to its best language, so that a few outlier words cannot add a language.
_LIKELIHOOD_FLOOR = 1e-3

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted ``languages`` and a matrix of log-probabilities indexed by n-gram bucket and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled document that contains at least one letter.

    The model takes half a megabyte per language, regardless of corpus size. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """
    configure_corpus_session(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.where(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} names more than {max_languages} languages")
    partial = labelled.where(col("text").rlike(r"\p{L}")).mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    )
    totals = partial.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((_N_BUCKETS, len(languages)))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[totals["bucket"].to_numpy(), lang_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(
        axis=0
    ) + _SMOOTHING / _N_BUCKETS
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for buckets in _ngram_blocks(text):
                np.add.at(counts[lang], buckets.ravel(), 1)
    for lang, totals in counts.items():
        nonzero = np.flatnonzero(totals).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
        )


def _ngram_blocks(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, indexed by n-gram order and position, in blocks of bounded size."""
    normalized = b" %b  " % b" ".join(
        text.lower().encode().translate(_CASE_FOLD_TABLE).split()
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1)
    for start in range(0, len(windows), _BLOCK_BYTES):
        ngrams = windows[start : start + _BLOCK_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)).astype(
            np.intp
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 3.0
) -> DataFrame:
    """Add ``lang_shares``, the dominant language ``lang_pred`` and its ``score``, computed over each full text.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the segment count. The
    score is the dominant language's share or, for monolingual text, its posterior probability. Ties are broken
    alphabetically. Null text, text without letters, or a model without languages gives ``und``, score 0 and no shares.
    Only the text is read, so duplicate rows get the same result. Texts may be of any length, other columns pass
    through unless an output column overwrites them, and empty input returns no rows.
    """
    languages = model.languages
    log_probs_bc = configure_corpus_session(docs.sparkSession).sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(text: str | None) -> tuple:
        if text is None or not languages:
            return UNDETERMINED, 0.0, []
        likelihoods = _segment_likelihoods(text, log_probs_bc.value)
        selected, shares = select_languages(likelihoods, penalty)
        dominant = selected[shares.argmax()]
        lang_lls = np.log(likelihoods).sum(axis=0)
        score = (
            shares.max()
            if len(selected) > 1
            else np.exp(lang_lls[dominant] - np.logaddexp.reduce(lang_lls))
        )
        return (
            languages[dominant],
            min(score, 1.0),
            [(languages[i], share) for i, share in zip(selected, shares)],
        )

    @arrow_udf("struct<lang: string, score: double, shares: map<string, double>>")
    def predict_languages(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text) for text in texts.to_pylist()], _PREDICTION_TYPE)

    return with_derived_columns(
        docs,
        predict_languages(
            when(text_or_empty(text_col).rlike(r"\p{L}"), text_or_empty(text_col))
        ),
        lambda result: {
            "lang_pred": result["lang"],
            "score": result["score"],
            "lang_shares": result["shares"],
        },
    )


def _segment_likelihoods(text: str, log_probabilities: np.ndarray) -> np.ndarray:
    """Return likelihoods by segment and language, relative to each segment's best language.

    N-grams of different orders overlap, so their log-likelihoods are averaged.
    """
    blocks = []
    for buckets in _ngram_blocks(text):
        by_position = log_probabilities.take(buckets, axis=0).sum(axis=0)
        blocks.append(
            np.add.reduceat(by_position, np.arange(0, len(by_position), _SEGMENT_BYTES))
        )
    log_likelihoods = np.concatenate(blocks, dtype=np.float64) / len(_NGRAM_MASKS)
    return (
        np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        + _LIKELIHOOD_FLOOR
    )


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and proportions of the mixture with the best penalised log-likelihood.

    Languages are added in descending order of their share in the full mixture. That mixture's log-likelihood is an
    upper bound for any subset, so the search stops early once the penalty outweighs the largest possible gain.
    """
    scaled_penalty = penalty * np.log1p(len(likelihoods))
    lang_lls = np.log(likelihoods).sum(axis=0)
    best = (np.array([lang_lls.argmax()]), np.ones(1))
    best_score = lang_lls.max()
    all_shares, upper_bound = fit_proportions(likelihoods)
    ranking = np.argsort(-all_shares, kind="stable")
    for n_added in range(1, len(ranking)):
        if upper_bound - n_added * scaled_penalty <= best_score:
            break
        selected = np.sort(ranking[: n_added + 1])
        shares, log_likelihood = fit_proportions(likelihoods[:, selected])
        if log_likelihood - n_added * scaled_penalty > best_score:
            best = (selected, shares)
            best_score = log_likelihood - n_added * scaled_penalty
    return best


def fit_proportions(
    likelihoods: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Fit the columns' mixture proportions by expectation-maximisation and return them with their log-likelihood."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        previous = shares
        shares = (
            shares
            * (np.reciprocal(likelihoods @ shares) @ likelihoods)
            / len(likelihoods)
        )
        if np.abs(shares - previous).max() < tolerance:
            return shares, np.log(likelihoods @ shares).sum()
