"""An index of the token windows that identify benchmark items.

Items with the same template under one tokenization (``reading``) form a *family*, represented by its first item. A
window is *shared* if it occurs at many positions across families, or verbatim in many items, as instruction boilerplate
does. Shared windows identify no particular item and are excluded, which bounds the join fan-out of a document window no
matter how many items contain it. A family's *own* tokens are those not covered by any shared window. A family that has
no own tokens, or is shorter than a window, is indexed as a single full-length window. Placeholder-only windows would
match any table of numbers, so they are left to the verbatim tokenization.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.llm.columns import (
    document_key,
    window_slice,
    explode_sliding_windows,
    text_or_empty,
)
from patentloom.llm.templates import PLACEHOLDERS, extract_templates
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize

#: Number of leading tokens used to prefilter windows. The full window is hashed only if its prefix is in the index.
PREFIX_TOKENS = 3


@dataclass(frozen=True)
class BenchmarkIndex:
    #: One row per prefix hash (``head``), with the ``widths`` of the windows that start with that prefix.
    heads: DataFrame
    #: One row per window, with its ``hash``, its ``family`` and its start position (``place``) in the template.
    windows: DataFrame
    #: One row per ``family``, with its first ``item``, that item's values (``asked``) and its ``own`` token positions.
    families: DataFrame


def prefix_hash() -> Column:
    return xxhash64(
        "reading",
        *[get("template", col("start") + offset) for offset in range(PREFIX_TOKENS)]
    )


def window_hash() -> Column:
    return xxhash64("reading", window_slice("template"))


def index_benchmark(
    benchmark: DataFrame, window_size: int, max_occurrences: int
) -> BenchmarkIndex:
    """Index the items (``item_id``, ``text``). Windows that occur more than ``max_occurrences`` times are shared."""
    items = extract_templates(
        benchmark.select(
            document_key("item_id", "text").alias("item"),
            text_or_empty("text").alias("text"),
        )
    )
    variants = items.groupBy("reading", "template", "values").agg(
        F.min("item").alias("item")
    )
    variants = materialize(
        variants.withColumn("family", xxhash64("reading", "template"))
    )

    def covered_positions(starts_col: str) -> Column:
        spans = transform(
            coalesce(starts_col, array()),
            lambda start: sequence(start, start + (window_size - 1)),
        )
        return flatten(spans)

    first_items = variants.groupBy("family").agg(
        F.min(struct("item", "reading", "template", "values")).alias("first")
    )
    families = first_items.select("family", "first.*").join(
        _classify_window_starts(variants, window_size, max_occurrences),
        "family",
        "left",
    )
    is_single_window = size("own") == 0
    length = size("template")
    families = families.withColumn(
        "own", array_except(covered_positions("telling"), covered_positions("shared"))
    ).withColumns(
        {
            "own": when(is_single_window, sequence(lit(0), length - 1)).otherwise(
                col("own")
            ),
            "width": when(is_single_window, length).otherwise(window_size),
            "telling": when(is_single_window, array(lit(0))).otherwise(col("telling")),
        }
    )
    families = materialize(families)
    windows = families.withColumn("start", explode("telling")).where(
        _has_literal_token()
    )
    return BenchmarkIndex(
        materialize(
            windows.groupBy(prefix_hash().alias("head")).agg(
                collect_set("width").alias("widths")
            )
        ),
        materialize(
            windows.select(
                window_hash().alias("hash"), "family", col("start").alias("place")
            )
        ),
        families.select("family", "item", col("values").alias("asked"), "own"),
    )


def _has_literal_token() -> Column:
    return size(array_except(window_slice("template"), lit(list(PLACEHOLDERS)))) > 0


def _classify_window_starts(
    variants: DataFrame, window_size: int, max_occurrences: int
) -> DataFrame:
    """Return the start positions of each family's ``shared`` windows and of its distinctive (``telling``) windows."""
    windows = explode_sliding_windows(variants, "template", [window_size]).withColumns(
        {
            "hash": window_hash(),
            "wording": xxhash64(window_slice("values")),
            "is_anchored": _has_literal_token(),
        }
    )
    is_boilerplate = (count("*") > max_occurrences) & (
        F.min("wording") == F.max("wording")
    )
    is_shared = is_boilerplate | (count_distinct("family", "start") > max_occurrences)
    shared_flags = windows.groupBy("hash").agg(is_shared.alias("is_shared"))
    classified = skew_safe_join(
        windows.select("hash", "family", "start", "is_anchored"), shared_flags, "hash"
    )
    return classified.groupBy("family").agg(
        collect_set(when(col("is_shared"), col("start"))).alias("shared"),
        collect_set(when(~col("is_shared") & col("is_anchored"), col("start"))).alias(
            "telling"
        ),
    )
