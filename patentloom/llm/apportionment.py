"""Budget allocation across sources: capped weighted targets, and whole blocks by the Sainte-Laguë method.

There can be as many sources as web hosts, so they are never collected to the driver. ``source_no`` is their unique key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from patentloom.operators.ordering import add_row_numbers
from patentloom.operators.parallel import repartition_for_fan_out

_NUMBERS_AT_ONCE = 1 << 16


def allocate_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column: each source's share of the budget by ``weight``, capped at its ``supply``.

    The shortfall from capped sources is redistributed by weight among the rest, until no more sources hit their cap.
    """
    weight, supply = col("weight"), col("supply")
    is_capped, prev_n_capped = lit(False), None
    while True:
        totals = (
            count_if(is_capped),
            F.sum(when(is_capped, supply)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_supply, uncapped_weight = sources.agg(*totals).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            share = (
                (budget - (capped_supply or 0)) * weight / uncapped_weight
                if uncapped_weight
                else lit(0.0)
            )
            return sources.withColumn(
                "target", when(is_capped, supply).otherwise(share)
            )
        is_capped = is_capped | (
            (budget - (capped_supply or 0)) * weight > supply * uncapped_weight
        )
        prev_n_capped = n_capped


def apportion_blocks(sources: DataFrame, block_size: int) -> DataFrame:
    """Return one row per allocated block, with its 0-based ``seat``, its ``source_no`` and its per-source ``turn``.

    The targets determine the total number of blocks. Each seat goes to the source with the highest quotient
    ``target / (2 * blocks so far + 1)`` that still has a full block of ``supply``, with ties going to the lower
    ``source_no``. Every prefix of the seat order is therefore proportional too.
    """
    target_blocks = col("target") / block_size
    supply_blocks = expr(f"supply div {block_size}")
    sources = sources.where(col("target") > 0)
    total_target, total_supply, n_sources = sources.agg(
        F.sum(target_blocks), F.sum(supply_blocks), F.count("*")
    ).first()
    n_seats = min(round(round(total_target or 0, 3)), total_supply or 0)

    # Only quotients above a cutoff divisor need sorting. Lower the cutoff until there are enough to fill every seat.
    slack = (n_sources + 1) / (n_seats + 1)
    while True:
        n_candidates = least(supply_blocks, floor(target_blocks * (1 + slack) + 0.5))
        if (sources.agg(F.sum(n_candidates)).first()[0] or 0) >= n_seats:
            break
        slack *= 4
    quotient = (col("target") / (2 * col("turn") + 1)).alias("quotient")
    quotients = replicate_sources(sources, n_candidates, "turn").select(
        "source_no", "turn", quotient
    )
    seats = add_row_numbers(quotients, [desc("quotient"), "source_no", "turn"], "seat")
    return seats.where(col("seat") < n_seats).drop("quotient")


def replicate_sources(sources: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each source ``count`` times, with a 0-based ``index_col``. Large sources are expanded across many tasks."""
    counts = sources.withColumn("_last", count - 1).where("_last >= 0")
    chunk_starts = counts.withColumn(
        index_col, explode(sequence(lit(0), "_last", lit(_NUMBERS_AT_ONCE)))
    )
    indices = sequence(
        index_col, least(col(index_col) + (_NUMBERS_AT_ONCE - 1), "_last")
    )
    return (
        repartition_for_fan_out(chunk_starts, "source_no", index_col)
        .withColumn(index_col, explode(indices))
        .drop("_last")
    )
