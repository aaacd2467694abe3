"""Join sparse per-document results back to all documents without shuffling the text of unmatched ones.

Results are broadcast if their measured size is small enough. Otherwise a fixed-size bitmap (a single-hash Bloom filter)
identifies rows that definitely have no match, and only the remaining rows are joined. The first column of the results
is their unique key. The results should be materialized, because they are read more than once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.columns import unused_column_name, join_results
from patentloom.persistence.scratch import materialize

_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 100
#: The bitmap has at most ``2 ** _WORD_INDEX_BITS`` 64-bit words.
_WORD_INDEX_BITS = 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast. Measures its contents, as compressed file size is unreliable."""
    n_bytes = F.sum(_BYTES_PER_ROW + octet_length(to_json(struct("*"))))
    return rows.agg(zeroifnull(n_bytes)).first()[0] <= _BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


def partition_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in the first column of ``keys`` and those whose key definitely is not."""

    def get_bitmap_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        return shiftrightunsigned(hashed, 64 - _WORD_INDEX_BITS), hashed.bitwiseAND(
            63
        ).cast("int")

    temp_col = unused_column_name(rows)
    word_idx, bit_idx = get_bitmap_position(col(keys.columns[0]))
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx)).alias(
        f"{temp_col}bits"
    )
    bitmap = materialize(keys.groupBy(word_idx.alias(temp_col)).agg(bits))
    word_idx, bit_idx = get_bitmap_position(col(f"{temp_col}key"))
    joined = rows.withColumn(f"{temp_col}key", key).join(
        broadcast(bitmap), word_idx == col(temp_col), "left"
    )
    is_set = getbit(zeroifnull(f"{temp_col}bits"), bit_idx) == 1
    helper_cols = [f"{temp_col}key", *bitmap.columns]
    return joined.where(is_set).drop(*helper_cols), joined.where(~is_set).drop(
        *helper_cols
    )


def with_sparse_findings(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the same output as ``join_results``, optimised for the case where few rows have a match."""
    if fits_broadcast(results):
        return join_results(rows, key, results, build_columns, "broadcast")
    candidates, unmatched = partition_by_keys(rows, key, results)
    unmatched_with_defaults = unmatched.withColumns(
        dict(build_columns(lit(None).cast(results.schema)))
    )
    return join_results(candidates, key, results, build_columns).union(
        unmatched_with_defaults
    )


def exclude_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the first column of ``keys`` (an anti join), with their columns unchanged."""
    keep_col = f"{unused_column_name(rows)}stays"
    flagged = with_sparse_findings(
        rows,
        key,
        keys.select(keys.columns[0]),
        lambda match: {keep_col: match.isNull()},
    )
    return flagged.where(keep_col).drop(keep_col)
