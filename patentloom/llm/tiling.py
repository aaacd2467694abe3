"""Assignment of near-duplicate candidates to tiles for pairwise comparison.

An assignment maps a ``node`` and its known ``group`` to a ``tile``. Each neighbourhood is keyed by its ``centre``. Its
members (``residents``) are hash-partitioned into blocks of bounded ``load``, and each tile holds two blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from patentloom.llm.tile_links import SimilarityConfig
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize

#: Maximum number of blocks for which a ring of tiles covers every block pair.
RING_MAX_COVERED_BLOCKS = 3


def n_blocks(condition: Column, block_words: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    return least(
        ceil(F.sum(when(condition, col("load"))) / block_words), count_if(condition)
    )


def assign_ring_tiles(residents: DataFrame) -> DataFrame:
    """Assign tiles that pair each of a neighbourhood's ``n_blocks`` blocks with the previous and next block."""
    block = _block_id("n_blocks")
    tiles = array(
        *[_tile_id(block, pmod(block + step, "n_blocks")) for step in (-1, 1)]
    )
    return residents.select(
        "node", col("node").alias("group"), explode(tiles).alias("tile")
    )


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members whose ``bucket`` still spans multiple groups, flagging those ``outside`` the largest group."""
    members = materialize(members)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
    )
    unresolved = materialize(
        skew_safe_join(members, mixed_buckets, "bucket")
        .drop("bucket", "mixed")
        .distinct()
    )
    group_loads = unresolved.groupBy("centre", "group").agg(F.sum("load").alias("load"))
    with_largest_group = skew_safe_join(
        unresolved,
        group_loads.groupBy("centre").agg(max_by("group", "load").alias("largest")),
        "centre",
    )
    return materialize(
        with_largest_group.withColumn("outside", col("group") != col("largest")).drop(
            "largest"
        )
    )


def assign_remaining_tiles(residents: DataFrame, block_words: int) -> DataFrame:
    """Assign tiles for all block pairs of the ``find_unresolved_members`` output, except within the largest group."""
    is_outside = col("outside")
    block_counts = residents.groupBy("centre").agg(
        n_blocks(is_outside, block_words).alias("n_outer"),
        n_blocks(~is_outside, block_words).alias("n_inner"),
    )
    block = when(is_outside, _block_id("n_outer")).otherwise(
        col("n_outer") + _block_id("n_inner")
    )
    n_partners = col("n_outer") + when(is_outside, col("n_inner")).otherwise(0)
    paired = skew_safe_join(residents, block_counts, "centre").withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return paired.where(col("partner") != block).select(
        "node", "group", _tile_id(block, col("partner")).alias("tile")
    )


def find_oversized_neighbourhoods(
    residents: DataFrame, similarity: SimilarityConfig, block_words: int
) -> DataFrame:
    """Return the centres where ``assign_remaining_tiles`` would replicate texts more than ``rare_shingle_buckets``."""
    n_rare_shingles = 1 + avg("n_shingles") * (100 - similarity.percent) / 100
    is_oversized = n_blocks(col("outside"), block_words) > n_rare_shingles
    return (
        residents.groupBy("centre")
        .agg(is_oversized.alias("is_swarm"))
        .where("is_swarm")
        .select("centre")
    )


def rare_shingle_buckets(
    residents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split neighbourhoods by prefix filtering on their members' rarest ``shingles``, preserving all matching pairs.

    With all sets sorted rarest first, two sets can overlap only from their first common shingle onward. A set is
    therefore added to a shingle's bucket only if enough shingles remain to match the bucket's smallest set
    (Xiao et al., 2008). This separates texts that share only boilerplate.
    """
    postings = materialize(
        residents.withColumn("shingle", explode("shingles")).drop("shingles", "outside")
    )
    postings = postings.withColumn("bucket", xxhash64("centre", "shingle")).drop(
        "shingle"
    )
    frequency_window = Window.partitionBy("centre", "node").orderBy(
        desc("count"), "bucket"
    )
    with_counts = skew_safe_join(postings, postings.groupBy("bucket").count(), "bucket")
    ranked = with_counts.withColumn(
        "n_left", row_number().over(frequency_window).cast("long")
    )
    n_remaining = col("n_left")
    size = col("n_shingles")
    prefixes = materialize(
        ranked.where(
            (col("count") > 1) & similarity.reached(n_remaining, size + n_remaining)
        )
    )
    with_min_size = skew_safe_join(
        prefixes,
        prefixes.groupBy("bucket").agg(F.min(size).alias("smallest")),
        "bucket",
    )
    candidates = with_min_size.where(
        similarity.reached(n_remaining, size + col("smallest"))
    )
    return candidates.withColumn("centre", col("bucket")).select(*postings.columns)


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _tile_id(block: Column, other_block: Column) -> Column:
    return xxhash64("centre", least(block, other_block), greatest(block, other_block))
