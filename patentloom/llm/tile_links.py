"""Near-duplicate detection within a tile, a bounded set of documents compared by a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm.batches import (
    split_by_row,
    distinct,
    sliding_window_reduce,
    split_words,
)
from patentloom.llm.setsketch import JaccardEstimator

_INITIAL_COMPARISONS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle_words``-word shingle sets reach a Jaccard similarity of ``percent``.

    Texts are compared if their sketches match in any of ``n_bands`` LSH bands of ``band_size`` registers. With the
    defaults, the false negative rate is 5 in a million at the threshold and 6 in a billion at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    band_size: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )

    def reached(
        self, n_common: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * n_common >= self.percent * (total_size - n_common)


def pad_to_shingle_width(words: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad a sequence shorter than ``width`` to form one shingle. Empty sequences are unchanged."""
    return np.pad(words, (0, width - len(words))) if 0 < len(words) < width else words


def build_exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Dictionary-encode each text's distinct shingles as collision-free, zero-based ids, valid only within this call."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    words, row_indices = split_words(pc.ascii_lower(texts))
    word_ids = split_by_row(
        words.indices.to_numpy().astype(np.int64) + 1, row_indices, len(texts)
    )
    sequences = [pad_to_shingle_width(sequence, width) for sequence in word_ids]
    shingles = sliding_window_reduce(np.concatenate(sequences), width, encode_pairs)
    offsets = np.cumsum([0, *map(len, sequences)])
    return [
        distinct(shingles[start : max(start, stop - width + 1)])
        for start, stop in zip(offsets, offsets[1:])
    ]


def find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges (``a``, ``b``) that preserve the connected components of the tile's near-duplicate graph.

    There are fewer edges than rows. Rows with the same ``group`` are known to be connected. A pair is skipped if it is
    already connected, shares no LSH band, has too few cross-group shingles, or is ruled out by its sketch estimate.
    The remaining pairs are verified with exact Jaccard similarity.
    """
    tile = tile.combine_chunks()
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    bands = np.unique(
        registers.view(f"V{2 * similarity.band_size}"), return_inverse=True
    )[1].reshape(len(tile), -1)
    shingle_sets = build_exact_shingle_sets(
        tile["text"].chunk(0), similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    initial_roots = pc.index_in(tile["group"], tile["group"]).to_numpy()
    n_cross_group = _count_cross_group_shingles(shingle_sets, initial_roots)
    roots = initial_roots.copy()
    shingle_mask = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        estimator = JaccardEstimator(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimator.could_reach(similarity.percent / 100)]
        if not len(candidates):
            return candidates
        shingle_mask[shingle_sets[row]] = True
        is_common = shingle_mask[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        shingle_mask[shingle_sets[row]] = False
        n_common = np.add.reduceat(
            is_common, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return candidates[similarity.reached(n_common, sizes[candidates] + sizes[row])]

    for row in range(1, len(tile)):
        candidates = np.flatnonzero(roots[:row] != roots[row])
        max_overlap = np.minimum(n_cross_group[candidates], n_cross_group[row])
        candidates = candidates[
            similarity.reached(max_overlap, sizes[candidates] + sizes[row])
        ]
        n_equal_bands = np.count_nonzero(bands[candidates] == bands[row], axis=1)
        candidates = candidates[
            np.argsort(-n_equal_bands, kind="stable")[: np.count_nonzero(n_equal_bands)]
        ]
        # One match connects all candidates in its group, so verify a small batch of the most likely matches first.
        batch_size = _INITIAL_COMPARISONS
        while len(candidates):
            roots[
                np.isin(roots, roots[verify_candidates(row, candidates[:batch_size])])
            ] = roots[row]
            candidates = candidates[batch_size:][
                roots[candidates[batch_size:]] != roots[row]
            ]
            batch_size *= _INITIAL_COMPARISONS

    merged_rows = np.flatnonzero(roots != initial_roots)
    return pa.table(
        {
            "a": tile["group"].take(merged_rows),
            "b": tile["group"].take(roots[merged_rows]),
        }
    )


def _count_cross_group_shingles(
    shingle_sets: list[np.ndarray], groups: np.ndarray
) -> np.ndarray:
    """Count each set's shingles that occur in other groups, an upper bound on its overlap with any set in them."""
    shingles = np.concatenate(shingle_sets)
    shingle_groups = np.repeat(
        groups, [len(shingle_set) for shingle_set in shingle_sets]
    )
    reference_group = np.zeros(shingles.max() + 1, groups.dtype)
    is_cross_group = np.zeros(shingles.max() + 1, bool)
    reference_group[shingles] = shingle_groups
    is_cross_group[shingles[reference_group[shingles] != shingle_groups]] = True
    return np.array(
        [np.count_nonzero(is_cross_group[shingle_set]) for shingle_set in shingle_sets]
    )
