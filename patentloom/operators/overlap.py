"""An exact set similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

A set that must share t elements with another cannot do so with its t - 1 most frequent elements alone. Those
form its suffix and generate no candidates, which keeps very frequent elements from causing a pair explosion.
Candidates are joined on the rarer prefix elements, and their exact overlap is computed by probing one suffix.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from patentloom.operators.ordering import add_running_totals
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.scratch import materialize
from patentloom.session import run_concurrently

#: Sets that share an element are salted into tiles of about this size to spread the join across tasks.
_TILE = 500
_ROUNDING_TOLERANCE = 1e-9


class _OverlapThreshold(NamedTuple):
    min_shared: int
    min_jaccard: float

    def needed(self, n_a: Column, n_b: Column) -> Column:
        """Return the minimum overlap required for two sets of these sizes."""
        jaccard_overlap = (n_a + n_b) * self.min_jaccard / (1 + self.min_jaccard)
        return greatest(
            lit(self.min_shared), ceil(jaccard_overlap - _ROUNDING_TOLERANCE)
        )


def find_overlapping_sets(
    members: DataFrame, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Find every pair of sets that shares at least ``min_shared`` elements and meets ``min_jaccard``.

    ``members`` holds distinct (set, element) rows. The result has the sets ``a`` and ``b`` with ``a < b``,
    ``n_shared``, and their sizes ``n_a`` and ``n_b``.
    """
    if min_shared < 2:
        raise ValueError(
            "sets must share at least two elements; one would pair all holders of every element"
        )
    threshold = _OverlapThreshold(min_shared, min_jaccard)
    ranked = _rank_elements(materialize(members.toDF("set", "element")), min_shared)
    pairs = _verify_candidates(_join_on_prefixes(ranked, threshold), ranked, threshold)
    ordered_pair_cols = {
        name: when(col("a") < col("b"), col(name)).otherwise(col(other))
        for name, other in {"a": "b", "b": "a", "n_a": "n_b", "n_b": "n_a"}.items()
    }
    return pairs.where(
        col("n_shared") >= threshold.needed(col("n_a"), col("n_b"))
    ).withColumns(ordered_pair_cols)


def _rank_elements(members: DataFrame, min_size: int) -> DataFrame:
    """Add each member's set size ``n`` and its ``rank`` within the set, most frequent element first.

    Sets smaller than ``min_size`` and elements that occur in only one set are dropped.
    """
    element_counts = members.groupBy("element").agg(count("*").alias("frequency"))
    sizes, frequencies = run_concurrently(
        members.sparkSession,
        lambda: materialize(
            members.groupBy("set")
            .agg(count("*").alias("n"))
            .where(col("n") >= min_size)
        ),
        lambda: materialize(element_counts.where(col("frequency") > 1)),
    )
    eligible = members.join(sizes, "set").join(frequencies, "element")
    return materialize(
        add_running_totals(
            eligible, ["set"], [desc("frequency"), desc("element")], {"rank": lit(1)}
        )
    )


def _extract_prefixes(
    ranked: DataFrame, min_overlap: Column, struct_col: str
) -> DataFrame:
    """Return each set's prefix elements, with the set's metadata in a struct that sorts by suffix boundary."""
    with_suffix_size = ranked.withColumn("n_tail", min_overlap - 1)
    set_metadata = struct("frequency", "element", "set", "n", "n_tail").alias(
        struct_col
    )
    boundaries = with_suffix_size.where(col("rank") == col("n_tail")).select(
        "set", set_metadata
    )
    return (
        with_suffix_size.where(col("rank") > col("n_tail"))
        .join(boundaries, "set")
        .select("element", "frequency", struct_col)
    )


def _join_on_prefixes(ranked: DataFrame, threshold: _OverlapThreshold) -> DataFrame:
    """Generate candidate pairs of a ``smaller`` and a ``larger`` set, with their prefix overlap as ``n_head``.

    A set needs more overlap with a set at least as large than with the smallest possible match, so its suffix
    is longer on the ``smaller`` side of the join.
    """
    n = col("n")
    n_tiles = ceil(col("frequency") / _TILE)
    smaller_prefixes = _extract_prefixes(ranked, threshold.needed(n, n), "smaller")
    larger_prefixes = _extract_prefixes(
        ranked, threshold.needed(n, n * threshold.min_jaccard), "larger"
    )
    salted = smaller_prefixes.withColumn("tile", pmod(xxhash64("smaller.set"), n_tiles))
    replicated = larger_prefixes.withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    joined = repartition_for_fan_out(salted, "element", "tile").join(
        replicated, ["element", "tile"]
    )

    is_ordered_pair = struct("smaller.n", "smaller.set") < struct(
        "larger.n", "larger.set"
    )
    passes_size_filter = col("smaller.n") >= threshold.needed(
        col("smaller.n"), col("larger.n")
    )
    return (
        joined.where(is_ordered_pair & passes_size_filter)
        .groupBy("smaller", "larger")
        .agg(count("*").alias("n_head"))
    )


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, threshold: _OverlapThreshold
) -> DataFrame:
    """Compute the exact ``n_shared`` for the candidates that can still meet the threshold.

    Every shared element not counted in the prefix overlap is in the suffix with the rarer boundary element.
    That set becomes ``a``, and its suffix is looked up in ``b``.
    """
    a, b = col("a"), col("b")
    ordered_pairs = candidates.select(
        least("smaller", "larger"), greatest("smaller", "larger"), "n_head"
    )
    viable_pairs = ordered_pairs.toDF("a", "b", "n_head").where(
        col("n_head") + a["n_tail"] >= threshold.needed(a["n"], b["n"])
    )
    longest_suffixes = ranked.where(col("rank") < threshold.needed(col("n"), col("n")))
    suffixes = (
        viable_pairs.withColumn("set", a["set"])
        .join(longest_suffixes, "set")
        .where(col("rank") <= a["n_tail"])
    )
    probed = suffixes.select(
        *viable_pairs.columns, b["set"].alias("set"), "element"
    ).join(ranked, ["set", "element"], "left")
    return probed.groupBy(a["set"].alias("a"), b["set"].alias("b")).agg(
        (F.max("n_head") + count("rank")).alias("n_shared"),
        F.max(a["n"]).alias("n_a"),
        F.max(b["n"]).alias("n_b"),
    )
