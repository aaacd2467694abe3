"""Near-duplicate detection using locality-sensitive hashing (LSH) over banded SetSketch registers.

1. Every text is sketched, and texts with identical shingle sets are collapsed into one node.
2. Nodes whose sketches match in a band share a *bucket*. Overlapping buckets are merged into *neighbourhoods*, so
   that a text is shuffled to roughly one task instead of one per band.
3. Each neighbourhood is compared in *tiles* of bounded size, each of which returns a spanning forest of verified edges.
   A large neighbourhood is split into blocks, and a ring of tiles first connects most of its nodes. Nodes outside its
   largest group are then compared with every block, so all candidate pairs are resolved without being materialized.
   If many nodes remain, as with short texts that share boilerplate, they are first partitioned by their rarest shingles.
4. The edges are contracted into connected components.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)

from patentloom.graph.components import compose_group_mappings, connected_components
from patentloom.llm import tiling
from patentloom.llm.batches import distinct, to_list_array, window_hashes, word_hashes
from patentloom.llm.columns import (
    document_key,
    text_or_empty,
    unused_column_name,
    join_results,
)
from patentloom.llm.rare_findings import (
    partition_by_keys,
    with_sparse_findings,
    exclude_keys,
)
from patentloom.llm.setsketch import SetSketcher
from patentloom.llm.settings import configure_corpus_session, run_with_shuffle_cleanup
from patentloom.llm.tile_links import (
    SimilarityConfig,
    find_tile_links,
    pad_to_shingle_width,
)
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.persistence.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

#: Fixed per-document overhead in a tile, measured in words and added to the document's word count.
_BASE_ROW_COST = 300
#: Approximate maximum number of rows per block, since the work in a tile can be quadratic in its row count.
_BLOCK_ROWS = 400
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "load": pa.int64(),
        "digest": pa.binary(),
        "registers": pa.binary(),
    }
)


def group_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_words: int = 600_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.
    Shingles are word n-grams over the full text after ASCII lowercasing; a shorter text is a single shingle. Every match
    is verified on the full shingle sets. A task holds about twice ``block_words`` words, which does not affect the result.

    A null or wordless text has no shingles and matches nothing. Duplicate rows get the same result. A row with a null
    id matches nothing, has a null ``component_id`` and is kept. Different texts that share an id are clustered
    independently. Texts may be of any length, other columns pass through unless an output column overwrites them, and
    empty input produces empty output.
    """
    spark = configure_corpus_session(docs.sparkSession)
    key = document_key(id_col, text_col)
    texts = docs.select(key, text_or_empty(text_col).alias("text"))
    components = run_with_shuffle_cleanup(
        spark, lambda: _find_duplicate_components(texts, similarity, block_words)
    )
    return join_results(
        docs,
        key,
        components,
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["component_id"],
            "kept": result["component_id"].eqNullSafe(col(id_col)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_words: int = 600_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_copies`` keeps, with columns unchanged and duplicate rows reduced to one."""
    spark = configure_corpus_session(docs.sparkSession)
    key = document_key(id_col, text_col)
    texts = docs.select(key, text_or_empty(text_col).alias("text"))
    components = run_with_shuffle_cleanup(
        spark, lambda: _find_duplicate_components(texts, similarity, block_words)
    )
    is_canonical = col("component_id").eqNullSafe(col("doc.id"))
    is_duplicated = col("count") > 1
    unique_docs = exclude_keys(
        docs, key, components.where(~is_canonical | is_duplicated)
    )
    duplicated_keys = components.where(is_canonical & is_duplicated)
    if duplicated_keys.isEmpty():
        return unique_docs
    key_col = f"{unused_column_name(docs)}doc"
    tagged_docs = with_sparse_findings(
        docs,
        key,
        duplicated_keys.select("doc"),
        lambda result: {key_col: result["doc"]},
    )
    return unique_docs.union(
        tagged_docs.where(col(key_col).isNotNull())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig, block_words: int
) -> DataFrame:
    sketch = _compute_sketch(
        col("text"), similarity, max(_BASE_ROW_COST, block_words // _BLOCK_ROWS)
    )
    sketches = materialize(texts.select("doc", sketch.alias("s")).select("doc", "s.*"))
    is_matchable = (col("n_shingles") > 0) & col("doc.id").isNotNull()
    node_struct = struct("doc", "n_shingles", "load", "registers")
    representatives = (
        sketches.where(is_matchable)
        .groupBy("digest")
        .agg(F.min(node_struct).alias("first"))
    )
    nodes = _assign_node_ids(representatives.select("digest", "first.*"))

    groups = _cluster_similar_nodes(nodes, texts, similarity, block_words)
    group = coalesce("group", "node").alias("group")
    grouped = materialize(
        nodes.join(groups, "node", "left").select("digest", "doc.id", group)
    )
    components = skew_safe_join(
        grouped,
        grouped.groupBy("group").agg(F.min("id").alias("component_id")),
        "group",
    )

    labelled = skew_safe_join(
        sketches.where(is_matchable), components, "digest"
    ).select("doc", "n_shingles", "component_id")
    return (
        labelled.union(
            sketches.where(~is_matchable).select("doc", "n_shingles", "doc.id")
        )
        .groupBy(labelled.columns)
        .count()
    )


def _assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row. The ids are nondeterministic, so they are materialized to keep them stable."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    return distinct(window_hashes(pad_to_shingle_width(words, width), width))


def _compute_sketch(
    text: Column, similarity: SimilarityConfig, row_overhead: int
) -> Column:
    sketcher = SetSketcher(similarity.n_bands * similarity.band_size)
    width = similarity.shingle_words

    @arrow_udf(
        "struct<n_shingles: long, load: long, digest: binary, registers: binary>"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for words in word_hashes(pc.ascii_lower(texts)):
            shingles = _shingles(words, width)
            digest = hashlib.blake2b(shingles, digest_size=16).digest()
            rows.append(
                (
                    len(shingles),
                    len(words) + row_overhead,
                    digest,
                    sketcher.sketch(shingles).tobytes(),
                )
            )
        return pa.array(rows, _SKETCH_TYPE)

    return sketch(text)


def _shingle_hashes(text: Column, width: int) -> Column:
    @arrow_udf("array<long>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [_shingles(words, width) for words in word_hashes(pc.ascii_lower(texts))],
            np.int64,
        )

    return shingle_hashes(text)


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_words: int
) -> DataFrame:
    """Return the ``group`` of every ``node`` that has at least one verified match."""

    def join_texts(df: DataFrame) -> DataFrame:
        """Add ``registers`` and ``text`` to a DataFrame with one row per node. Texts are prefiltered to limit the shuffle."""
        sketched = materialize(
            nodes.select("node", "doc", "registers").join(df, "node")
        )
        candidate_texts, _ = partition_by_keys(
            texts, col("doc"), sketched.select("doc")
        )
        return candidate_texts.join(sketched, "doc").dropDuplicates(["doc"])

    def cluster_tiles(assignments: DataFrame) -> DataFrame:
        tiled_nodes = join_texts(
            assignments.groupBy("node", "group").agg(collect_set("tile").alias("tiles"))
        )
        tile_rows = repartition_for_fan_out(
            tiled_nodes.select(
                explode("tiles").alias("tile"), "group", "registers", "text"
            ),
            "tile",
        )
        edges = tile_rows.groupBy("tile").applyInArrow(
            lambda tile: find_tile_links(tile, similarity), "a long, b long"
        )
        return materialize(connected_components(edges))

    def split_oversized_neighbourhoods(member_nodes: DataFrame) -> DataFrame:
        centres, n_oversized = materialize_with_count(
            tiling.find_oversized_neighbourhoods(member_nodes, similarity, block_words)
        )
        if not n_oversized:
            return member_nodes
        oversized = member_nodes.join(centres, "centre", "left_semi")
        shingles = _shingle_hashes(col("text"), similarity.shingle_words).alias(
            "shingles"
        )
        shingle_sets = join_texts(oversized.select("node").distinct()).select(
            "node", shingles
        )
        rebucketed = tiling.find_unresolved_members(
            tiling.rare_shingle_buckets(
                oversized.join(shingle_sets, "node"), similarity
            )
        )
        return member_nodes.join(centres, "centre", "left_anti").unionByName(rebucketed)

    members = _build_neighbourhoods(nodes, similarity)
    member_nodes = members.drop("bucket").distinct()
    sizes = member_nodes.groupBy("centre").agg(
        tiling.n_blocks(lit(True), block_words).alias("n_blocks")
    )
    sizes, metrics = materialize_with_metrics(
        sizes, n_crowded=count_if(col("n_blocks") > tiling.RING_MAX_COVERED_BLOCKS)
    )
    groups = cluster_tiles(tiling.assign_ring_tiles(member_nodes.join(sizes, "centre")))
    if not metrics["n_crowded"]:
        return groups
    large_neighbourhoods = members.join(
        sizes.where(col("n_blocks") > tiling.RING_MAX_COVERED_BLOCKS),
        "centre",
        "left_semi",
    )
    unresolved = split_oversized_neighbourhoods(
        tiling.find_unresolved_members(_join_groups(large_neighbourhoods, groups))
    )
    return compose_group_mappings(
        [
            _join_groups(nodes, groups),
            cluster_tiles(tiling.assign_remaining_tiles(unresolved, block_words)),
        ]
    )


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of all non-singleton buckets, with each bucket's ``centre``: the smallest node within two hops."""
    band_bytes = 2 * similarity.band_size
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    entries = banded.select(bucket.alias("bucket"), "node", "n_shingles", "load")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    members = materialize(
        skew_safe_join(entries, buckets.where(col("n") > 1).drop("n"), "bucket")
    )
    min_leaders = members.groupBy("node").agg(F.min("leader").alias("centre"))
    centres = (
        skew_safe_join(members, min_leaders, "node")
        .groupBy("bucket")
        .agg(F.min("centre").alias("centre"))
    )
    return materialize(skew_safe_join(members.drop("leader"), centres, "bucket"))


def _join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
