"""A word blocklist that rejects documents regardless of their importance weight.

Smoothing and length normalisation keep importance weights stable, but they also dilute a few insults in a long and
otherwise good text. Words that separate toxic from non-toxic examples therefore bypass both: any text that contains one
is dropped. Words are compared by 64-bit hash, ignoring case and surrounding punctuation.
"""

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, zeroifnull

from patentloom.llm.batches import (
    split_by_row,
    distinct,
    hash_strings,
    to_list_array,
    split_words,
)
from patentloom.llm.columns import text_or_empty
from patentloom.llm.settings import configure_corpus_session
from patentloom.llm.text_families import add_dedup_weights
from patentloom.persistence.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)

EMPTY_BLOCKLIST = np.empty(0, np.int64)

_PUNCTUATION = punctuation + "¡¿«»„“”‘’…"
#: Minimum ratio of toxic to non-toxic examples containing a blocklisted word. The non-toxic count is add-one smoothed.
_MIN_ODDS = 4
#: Minimum ratio of a blocklisted word's rate in toxic examples to its rate in non-toxic ones. Both minimums must hold.
_MIN_LIFT = 30
#: The blocklist is serialised with every task, so its size is capped. Exceeding this suggests the labels do not mark abuse.
_MAX_WORDS = 1 << 20


def fit_word_blocklist(
    toxic_df: DataFrame, non_toxic_df: DataFrame, text_col: str = "text"
) -> np.ndarray:
    """Return the sorted hashes of the words that are strongly associated with the toxic examples.

    Each cluster of exact or near-duplicate toxic texts counts once; otherwise all its rare words would be blocklisted.
    Null and empty texts contribute no words. The blocklist is empty unless both classes have examples.
    """
    if toxic_df.isEmpty():
        return EMPTY_BLOCKLIST
    with scratch_scope(configure_corpus_session(toxic_df.sparkSession)):
        texts = add_dedup_weights(
            toxic_df.select(text_or_empty(text_col).alias("text"))
        )
        word_sets = texts.select(
            "share", _distinct_word_hashes_column(col("text")).alias("words")
        )
        word_sets, metrics = materialize_with_metrics(
            word_sets, n_families=F.round(zeroifnull(F.sum("share")))
        )
        if metrics["n_families"] < _MIN_ODDS:
            return EMPTY_BLOCKLIST
        toxic_counts = (
            word_sets.withColumn("word", explode("words"))
            .groupBy("word")
            .agg(F.round(F.sum("share")).alias("count"))
        )
        counts = toxic_counts.join(
            _document_frequencies(non_toxic_df, text_col).hint("merge"), "word", "left"
        )
        min_odds = max(
            _MIN_ODDS, _MIN_LIFT * metrics["n_families"] / (non_toxic_df.count() + 1)
        )
        blocklist = counts.where(
            col("count") >= min_odds * (zeroifnull("n_documents") + 1)
        ).select("word")
        blocklist, n_words = materialize_with_count(blocklist)
        if n_words > _MAX_WORDS:
            raise ValueError(
                f"{n_words} words mark the toxic examples; fit on fewer examples, or check their labels"
            )
        return np.sort(blocklist.toArrow()["word"].to_numpy())


def is_blocklisted(words: pa.DictionaryArray, blocklist: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``words`` (from ``split_words``) that are in ``blocklist``."""
    if not len(blocklist):
        return np.zeros(len(words), bool)
    return np.isin(_hash_normalized_words(words.dictionary), blocklist)[
        words.indices.to_numpy()
    ]


def _hash_normalized_words(words: pa.Array) -> np.ndarray:
    return hash_strings(pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))).view(np.int64)


def _distinct_word_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the distinct word hashes of each text, excluding punctuation-only words."""
    words, row_indices = split_words(texts)
    hashes = _hash_normalized_words(words.dictionary)[words.indices.to_numpy()]
    non_empty = hashes != _hash_normalized_words(pa.array([""]))[0]
    return to_list_array(
        [
            distinct(row)
            for row in split_by_row(
                hashes[non_empty], row_indices[non_empty], len(texts)
            )
        ],
        np.int64,
    )


def _distinct_word_hashes_column(text: Column) -> Column:
    @arrow_udf("array<long>")
    def word_hashes_udf(texts: pa.Array) -> pa.Array:
        return _distinct_word_hashes(texts)

    return word_hashes_udf(text)


def _document_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(
                _distinct_word_hashes(batch["text"]).values.to_numpy(),
                return_counts=True,
            )
            yield pa.record_batch({"word": words, "n": counts})

    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_per_batch, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n_documents"))
