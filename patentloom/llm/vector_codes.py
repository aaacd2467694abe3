"""Product quantisation: each subvector is encoded as one byte, the index of its nearest codebook centroid.

The codebooks are fitted to all vectors by ball k-means. Each iteration persists the vectors with their codes, because
the next one starts each subvector's search from its previous centroid. Only per-centroid sums are shuffled, never the
vectors, and the driver holds just the codebooks. Integer arithmetic keeps the results independent of partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    desc,
    floor,
    forall,
    lit,
    size,
    transform,
)

from patentloom.llm.ball_search import BallSearch
from patentloom.llm.columns import with_derived_columns
from patentloom.llm.settings import configure_corpus_session
from patentloom.persistence.location import TemporaryFolder
from patentloom.persistence.scratch import materialize, save, scratch_path


@dataclass(frozen=True, eq=False)
class Codebooks:
    #: Integer centroids, with shape (n_parts, n_entries, subvector dimension).
    entries: np.ndarray
    #: A component x is stored as ``floor(scale * x)``.
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of all components in decimal, used to check that two tables of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def compress_vectors(
    df: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Replace each vector by its ``code`` of ``n_parts`` bytes and its squared ``error``, and return the codebooks too.

    Centroids are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates the centroid of each non-empty cluster to the floor
    of its mean. A final assignment produces the codes.

    Rows whose vector is null or has a null or non-finite component are dropped. The dimension is the most common
    length divisible by ``n_parts``, the shorter on a tie. A vector of another length, or so large that its error could
    overflow 64 bits, keeps its row with a null code and error. Rows are not deduplicated; null ids sort last, and equal
    ids sort by vector. Other columns pass through unless an output overwrites them. Empty input gives empty output.
    """
    if min(n_parts, n_entries, scale) < 1 or n_entries > 256 or n_rounds < 0:
        raise ValueError(
            "n_parts and scale must be positive, n_entries from 1 to 256, and n_rounds not negative"
        )
    spark = configure_corpus_session(df.sparkSession)
    scaled = _scale_to_integers(df, scale, vector_col)
    codebooks = Codebooks(
        _init_centroids(scaled, n_parts, n_entries, id_col, vector_col), scale
    )
    encoded, invalid = _split_invalid_vectors(scaled, codebooks, vector_col)
    folder = None
    for _ in range(n_rounds if codebooks.entries.size else 0):
        previous_folder = folder
        folder = TemporaryFolder(spark, scratch_path(spark, "codes"))
        encoded = save(
            _reassign_codes(encoded, codebooks, vector_col), f"{folder}/rows"
        )
        codebooks = _update_centroids(encoded, codebooks, vector_col)
        if previous_folder:
            previous_folder.discard()
    result = materialize(
        _reassign_codes(encoded, codebooks, vector_col).union(invalid).drop(vector_col)
    )
    if folder:
        folder.discard()
    return result, codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Encode vectors with fitted codebooks. Invalid rows and other columns are handled as in ``compress_vectors``."""
    valid, invalid = _split_invalid_vectors(
        _scale_to_integers(df, codebooks.scale, vector_col), codebooks, vector_col
    )
    return _reassign_codes(valid, codebooks, vector_col).union(invalid).drop(vector_col)


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add or overwrite ``vector_col`` with the vector reconstructed from ``code``, or null for a null code."""
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    @arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes = _unpack_codes(codes.drop_null(), len(centroids))
        offsets = (
            np.cumsum([0, *codes.is_valid().to_pylist()], dtype=np.int32)
            * codebooks.dimension
        )
        return pa.ListArray.from_arrays(
            offsets,
            centroids[np.arange(len(centroids)), indexes].ravel(),
            mask=codes.is_null(),
        )

    return df.withColumn(vector_col, decode("code"))


def _scale_to_integers(df: DataFrame, scale: int, vector_col: str) -> DataFrame:
    finite = df.where(
        forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    )
    integers = transform(
        vector_col, lambda x: floor(x.cast("double") * scale).try_cast("int")
    )
    return finite.withColumn(vector_col, integers)


def _is_valid_vector(vector_col: str, dimension: int) -> Column:
    limit = isqrt((2**63 - 1) // max(dimension, 1)) // 2
    is_valid = (size(vector_col) == dimension) & forall(
        vector_col, lambda x: x.between(-limit, limit)
    )
    return coalesce(is_valid & lit(dimension > 0), lit(False))


def _init_centroids(
    df: DataFrame, n_parts: int, n_entries: int, id_col: str, vector_col: str
) -> np.ndarray:
    length_counts = df.groupBy(size(vector_col).alias("length")).count()
    most_common = (
        length_counts.where(f"length > 0 AND length % {n_parts} = 0")
        .orderBy(desc("count"), "length")
        .first()
    )
    valid = df.where(
        _is_valid_vector(vector_col, most_common.length if most_common else 0)
    ).select(id_col, vector_col)
    seed_vectors = [
        vector
        for _, vector in valid.orderBy(asc_nulls_last(id_col), vector_col).take(
            n_entries
        )
    ]
    subvector_dim = len(seed_vectors[0]) // n_parts if seed_vectors else 0
    return (
        np.array(seed_vectors, np.int64)
        .reshape(len(seed_vectors), n_parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _split_invalid_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, with every subvector assigned to centroid 0, and the invalid rows, with a null code."""
    is_valid = _is_valid_vector(vector_col, codebooks.dimension)
    null_error = lit(None).cast("long")
    return (
        df.where(is_valid).withColumns(
            {"code": lit(bytes(len(codebooks.entries))), "error": null_error}
        ),
        df.where(~is_valid).withColumns(
            {"code": lit(None).cast("binary"), "error": null_error}
        ),
    )


def _split_subvectors(vectors: pa.Array, codebooks: Codebooks) -> np.ndarray:
    """Split vectors into an array of shape (n_parts, number of vectors, subvector dimension)."""
    n_parts, _, subvector_dim = codebooks.entries.shape
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, n_parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _unpack_codes(codes: pa.Array, n_parts: int) -> np.ndarray:
    return (
        np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        .reshape(-1, n_parts)
        .astype(np.int64)
    )


def _reassign_codes(
    encoded: DataFrame, codebooks: Codebooks, vector_col: str
) -> DataFrame:
    @arrow_udf("struct<code: binary, error: long>")
    def assign(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = [BallSearch(centroids) for centroids in codebooks.entries]
        for vectors, codes in batches:
            subvectors = _split_subvectors(vectors, codebooks)
            nearest = list(
                map(
                    BallSearch.nearest,
                    searches,
                    subvectors,
                    _unpack_codes(codes, len(subvectors)).T,
                )
            )
            new_codes = pa.array(
                [code.tobytes() for code in np.stack(nearest, axis=1).astype(np.uint8)],
                pa.binary(),
            )
            errors = sum(map(BallSearch.errors, searches, subvectors, nearest))
            yield pa.StructArray.from_arrays([new_codes, errors], ["code", "error"])

    return with_derived_columns(
        encoded,
        assign(vector_col, "code"),
        lambda result: {"code": result["code"], "error": result["error"]},
    )


def _update_centroids(
    encoded: DataFrame, codebooks: Codebooks, vector_col: str
) -> Codebooks:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    # Pad each subvector with a constant 1 so that the sums also yield the cluster sizes.
    shape = n_parts, n_entries, subvector_dim + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            subvectors = np.pad(
                _split_subvectors(batch[0], codebooks),
                [(0, 0), (0, 0), (0, 1)],
                constant_values=1,
            )
            np.add.at(
                sums,
                (np.arange(n_parts)[:, None], _unpack_codes(batch[1], n_parts).T),
                subvectors,
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = encoded.select(vector_col, "code").mapInArrow(
        sum_partition, "slot long, total long"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape, np.int64)
    sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    sums, counts = sums[..., :-1], sums[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )
