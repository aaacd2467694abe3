"""Approximate metrics from bounded-size sketches, each built in a single pass."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    nullif,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from patentloom.functions.patents import office_code
from patentloom.operators.links import extract_links
from patentloom.operators.stored import exclude_tombstones
from patentloom.persistence.scratch import materialize_with_count
from patentloom.schemas import TEXT_FIELDS

#: The Bloom filter uses two bytes per key and sets six bits in one 64-bit word: about 0.4% false positives.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6
_WORDS_PER_ROW = 512


def build_citer_sketches(forward: DataFrame, precision: int = 14) -> DataFrame:
    """Count links and build citer and assignee HyperLogLog sketches per shard, each at most 2^``precision`` bytes."""
    return (
        extract_links(forward)
        .groupBy("shard")
        .agg(
            count("*").alias("n_links"),
            hll_sketch_agg("document", precision).alias("citers"),
            hll_sketch_agg(nullif("assignee", lit("")), precision).alias("assignees"),
        )
    )


def estimate_distinct_citers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per shard (level 1) and overall (level 0) by merging ``build_citer_sketches`` output."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
        for name in ("citers", "assignees")
    ]
    merged = sketches.rollup("shard").agg(
        (1 - grouping("shard")).alias("level"),
        F.sum("n_links").alias("n_links"),
        *estimates,
    )
    return merged.fillna("ALL").select(
        "level", "shard", "n_links", "n_citers", "n_assignees"
    )


def text_length_quantiles(
    patents: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute length quantiles per text field and country, with a relative rank error of at most 1/``accuracy``."""
    lengths = exclude_tombstones(patents).select(
        office_code(col("publication_number")).alias("country"),
        *[length(name).cast("long").alias(name) for name in TEXT_FIELDS],
    )
    unpivoted = lengths.unpivot(
        "country", list(TEXT_FIELDS), "field", "length"
    ).dropna()
    stats = unpivoted.groupBy("country", "field").agg(
        count("*").alias("n_values"),
        F.max("length").alias("max_length"),
        percentile_approx(
            "length", [percent / 100 for percent in percents], accuracy
        ).alias("length"),
    )
    quantiles = inline(arrays_zip(lit(list(percents)).alias("percent"), "length"))
    exploded = stats.select("country", "field", "n_values", "max_length", quantiles)
    return exploded.select(
        "country", "field", "percent", "n_values", "max_length", "length"
    )


def find_frequent_assignees(
    mentions: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every assignee with at least ``share`` of all mentions, and none below ``share - tolerance``.

    A frequent-items sketch that tracks m items has an error below 3.5/m of the total. The sketch is sized for
    half the tolerance, and the threshold is set halfway between the two bounds.
    """
    threshold = share - tolerance / 2
    k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(7 / tolerance)
    summary = mentions.agg(
        expr(f"approx_top_k(assignee, {k}, {max_items_tracked})").alias("leaders"),
        count("*").alias("n_total"),
    )
    top_assignees = summary.select(
        inline("leaders").alias("assignee", "n_rows"), "n_total"
    )
    return top_assignees.where(col("n_rows") >= col("n_total") * threshold)


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of distinct ``publication_number`` values, as a table of word arrays.

    All bits for a key fall in one word, so the filter is built with a grouped bitwise OR and probed with an
    equi-join. No single node has to hold the entire filter.
    """
    keys, n_keys = materialize_with_count(keys)
    n_words = n_keys // _KEYS_PER_WORD + 32
    nonzero_words = keys.groupBy(_bloom_word_index(n_words).alias("word_no")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    first_word = col("word_no") - col("word_no") % _WORDS_PER_ROW
    word_maps = nonzero_words.groupBy(first_word.alias("first_word")).agg(
        map_from_entries(collect_list(struct("word_no", "bits"))).alias("filled")
    )
    word_indices = sequence(
        "first_word", least(col("first_word") + _WORDS_PER_ROW, lit(n_words)) - 1
    )
    words = transform(
        word_indices,
        lambda word_index: coalesce(try_element_at("filled", word_index), lit(0)),
    )
    return word_maps.select(
        lit(n_words).cast("long").alias("n_words"), "first_word", words.alias("words")
    )


def probe_bloom_filter(bloom_filter: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` flag for each ``publication_number``. False means the key is definitely new."""
    first_row = bloom_filter.select("n_words").first()
    words = bloom_filter.select(
        "first_word", posexplode("words").alias("offset", "bits")
    )
    words = words.select((col("first_word") + col("offset")).alias("word_no"), "bits")
    probes = keys.withColumn(
        "word_no", _bloom_word_index(first_row.n_words if first_row else 1)
    ).join(words, "word_no", "left")
    return probes.select(
        *keys.columns,
        col("bits")
        .bitwiseAND(_bloom_bit_mask())
        .eqNullSafe(_bloom_bit_mask())
        .alias("maybe_stored"),
    )


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("publication_number"), lit(n_words))


def _bloom_bit_mask() -> Column:
    digest = xxhash64(lit("mask"), "publication_number")
    bit_positions = [
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
