"""NumPy helpers for splitting Arrow batches of text into words, and for hashing words and sliding windows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words of all texts and each word's row index. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return one array of 64-bit word hashes per text."""
    words, row_indices = split_words(texts)
    return split_by_row(hash_words(words), row_indices, len(texts))


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return the 64-bit hash of each word, hashing each distinct word only once."""
    return hash_strings(words.dictionary)[words.indices.to_numpy()]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_by_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> list[np.ndarray]:
    """Split ``values`` into one array per row. The input must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining overlapping windows of doubling width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` words."""
    return sliding_window_reduce(hashes, width, _hash_pair)


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIERS[0] + right
    mixed ^= mixed >> np.uint64(31)
    return mixed * _ODD_MULTIPLIERS[1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row, reinterpreting the bits as ``dtype``."""
    offsets = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *(x.view(dtype) for x in arrays)])
    )
