"""Filter overlap analysis: what each filter removes under every ordering, computed in one pass over the documents.

Five filters have 32 subsets. A document's *survival bitmask* has one bit per subset, set if the document passes all
filters in that subset. A positional popcount over the bitmasks gives the survivor count of every subset. The documents
left after a step depend only on the set of filters applied so far, so these counts are enough for the whole report.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from patentloom.llm.columns import join_results
from patentloom.persistence.scratch import materialize

MAX_FILTERS = 5
_WORD_BITS = 1 << MAX_FILTERS
#: Number of words summed per chunk. One less than a power of two needs only full adders, and yields six bit planes.
_WORDS_PER_SUM = 63
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including rows with zero counts.

    ``filters`` maps up to five one-letter names to their failure conditions. For each step's ``filter``, ``kept`` and
    ``removed`` count the documents it retains and drops, ``redundant`` those that fail it but were already dropped, and
    ``unique_fails`` those that fail only this filter. ``<label>_lost`` counts the removals for each of the ``labels``.
    ``shapley`` sums the filter's ``removed`` over all orderings; divide by their number to get its Shapley value.

    Null conditions are false, a null part becomes the empty string, and duplicate rows are counted separately. Text is
    never shuffled, so it may be of any length. Only the given expressions are read, so column names cannot collide.
    Empty input returns no rows.
    """
    labels, n_subsets = labels or {}, 1 << len(filters)
    sorted_counts = sort_array(collect_list(struct("label", "subset", "survivors")))
    survivors = count_subset_survivors(docs, filters, part, list(labels.values()))
    parts = survivors.groupBy("part").agg(sorted_counts["survivors"].alias("survivors"))
    filter_bit = col("own")
    prior_mask = col("earlier")

    def count_survivors(subset: Column, label: int = 0) -> Column:
        return get("survivors", label * n_subsets + subset)

    def count_removed(subset: Column, label: int = 0) -> Column:
        return count_survivors(subset, label) - count_survivors(
            subset.bitwiseOR(filter_bit), label
        )

    removals = transform(
        lit(_count_orders_by_subset(len(filters))),
        lambda n, subset: n * count_removed(subset),
    )
    return parts.select(
        "*",
        inline(
            from_json(lit(json.dumps(_enumerate_steps(list(filters)))), _STEPS_SCHEMA)
        ),
    ).select(
        "part",
        "filter_order",
        "step",
        count_survivors(prior_mask + filter_bit).alias("kept"),
        count_removed(prior_mask).alias("removed"),
        (count_removed(lit(0)) - count_removed(prior_mask)).alias("redundant"),
        count_removed(n_subsets - 1 - filter_bit).alias("unique_fails"),
        *[
            count_removed(prior_mask, label).alias(f"{name}_lost")
            for label, name in enumerate(labels, 1)
        ],
        aggregate(removals, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "shapley"
        ),
        "filter",
    )


def count_subset_survivors(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count ``survivors`` per ``part``, ``label`` and ``subset``, a bitmask in which bit i represents filter i.

    Label 0 covers all documents, and ``labels`` are numbered from 1. Only partial counts are shuffled, so a skewed part
    adds no cost.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters with one-letter names")
    n_subsets = 1 << len(filters)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            group_ids, label_masks = parts.indices.to_numpy(), [
                column.to_numpy() for column in batch.columns[1:]
            ]
            counts = np.stack(
                [
                    positional_popcounts(masks, group_ids)[:, :n_subsets]
                    for masks in label_masks
                ]
            )
            label, group, subset = np.indices(counts.shape, np.int32).reshape(3, -1)
            columns = {
                "part": parts.dictionary.take(group),
                "label": label,
                "subset": subset,
            }
            yield pa.record_batch(columns | {"survivors": counts.ravel()})

    part_key = coalesce(make_valid_utf8(part.cast("string")), lit("")).alias("part")
    flags = array(lit(True), *labels).alias("flags")
    bitmasks = docs.select(
        part_key, survival_bitmask(list(filters.values())).alias("word"), flags
    )
    mask_cols = [
        when(get("flags", i), col("word")).otherwise(0).alias(f"w{i}")
        for i in range(len(labels) + 1)
    ]
    counts = bitmasks.select("part", *mask_cols).mapInArrow(
        count_batches, "part string, label int, subset int, survivors long"
    )
    return counts.groupBy("part", "label", "subset").agg(
        F.sum("survivors").alias("survivors")
    )


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Build a document's survival bitmask: each failed filter clears the bits of the subsets that contain it."""
    all_ones = lit((1 << _WORD_BITS) - 1)

    def build_filter_mask(index: int, condition: Column) -> Column:
        fail_mask = sum(
            1 << subset for subset in range(_WORD_BITS) if not subset >> index & 1
        )
        return when(condition, fail_mask).otherwise(all_ones)

    return reduce(
        lambda acc, mask: acc.bitwiseAND(mask),
        map(build_filter_mask, range(MAX_FILTERS), fail_conditions),
    )


def positional_popcounts(words: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Count how many 32-bit words in each group have each bit set. Group ids are zero-based.

    Carry-save adders reduce three words to a sum word and a carry word, counting all bit positions in parallel.
    Only the few remaining bit planes are unpacked.
    """
    sizes = np.bincount(group_ids)
    n_chunks = sizes // _WORDS_PER_SUM + 1
    chunk_offsets = np.cumsum(n_chunks) - n_chunks
    indices = np.arange(len(words)) + np.repeat(
        chunk_offsets * _WORDS_PER_SUM - (np.cumsum(sizes) - sizes), sizes
    )
    padded = np.zeros(n_chunks.sum() * _WORDS_PER_SUM, np.uint32)
    padded[indices] = words[np.argsort(group_ids)]

    addends = list(padded.reshape(-1, _WORDS_PER_SUM).T)
    weight = 1
    counts = 0
    while addends:
        carries = []
        while len(addends) > 1:
            a, b, c, *addends = addends
            addends.append(a ^ b ^ c)
            carries.append(a & b | c & (a ^ b))
        counts += weight * (addends[0][:, None] >> np.arange(_WORD_BITS) & 1)
        addends, weight = carries, 2 * weight
    return np.add.reduceat(counts, chunk_offsets)


def flag_exact_duplicates(
    df: DataFrame, digest_col: str = "digest", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``is_copy``, true if a row with a smaller id has the same digest. Null ids are ignored in the comparison.

    The join key includes the id as well as the digest, so a large duplicate group does not skew a single task.
    """
    min_ids = df.groupBy(digest_col).agg(F.min(id_col).alias(id_col))
    key = struct(id_col, digest_col).alias("key")
    has_id = col(id_col).isNotNull()
    return join_results(
        df,
        key,
        materialize(min_ids.select(key)),
        lambda match: {"is_copy": match.isNull() & has_id},
    )


def _enumerate_steps(names: Sequence[str]) -> list[dict]:
    """List every step of every ordering, with bitmasks for its filter (``own``) and the prior ones (``earlier``)."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    return [
        dict(
            filter_order=order,
            step=i + 1,
            filter=name,
            own=bits[name],
            earlier=sum(map(bits.get, order[:i])),
        )
        for order in map("".join, permutations(names))
        for i, name in enumerate(order)
    ]


def _count_orders_by_subset(n_filters: int) -> list[int]:
    """For each subset, count the orderings in which exactly that subset precedes a given filter outside it."""
    sizes = [subset.bit_count() for subset in range((1 << n_filters) - 1)]
    return [factorial(size) * factorial(n_filters - 1 - size) for size in sizes]
