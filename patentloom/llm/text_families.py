"""Deduplication weights that count each cluster of exact or near duplicates once, to avoid biasing corpus statistics.

Texts whose sketches match in an LSH band are treated as one cluster without verification. This is much cheaper than
exact clustering, and an error only omits one text from a count or counts it one extra time.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from patentloom.llm.batches import window_hashes, word_hashes
from patentloom.llm.rare_findings import partition_by_keys, with_sparse_findings
from patentloom.llm.setsketch import SetSketcher
from patentloom.llm.tile_links import pad_to_shingle_width
from patentloom.persistence.scratch import materialize

#: These settings give a false negative rate of 2 in 100,000 for texts that share 90% of their shingles.
_SHINGLE_WORDS, _N_BANDS, _BAND_SIZE = 3, 12, 5


def compute_fingerprints(text: Column) -> list[Column]:
    """Return columns for the text's hash (``wording``) and its sketch (``registers``)."""
    sketcher = SetSketcher(_N_BANDS * _BAND_SIZE)

    @arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        shingles = (
            window_hashes(pad_to_shingle_width(words, _SHINGLE_WORDS), _SHINGLE_WORDS)
            for words in word_hashes(texts)
        )
        return pa.array(
            [sketcher.sketch(doc_shingles).tobytes() for doc_shingles in shingles],
            pa.binary(),
        )

    return [xxhash64(text).alias("wording"), sketch(text).alias("registers")]


def add_dedup_weights(
    texts: DataFrame, fingerprints: DataFrame | None = None
) -> DataFrame:
    """Add a deduplication weight (``share``) for each ``text`` and drop rows with zero weight.

    A text is retained only if it has the minimum hash in all its LSH buckets, and its exact duplicates split a total
    weight of 1. Rows that differ in any other column are never clustered together. ``fingerprints`` optionally provides
    the same rows, already materialized with the columns from ``compute_fingerprints``.
    """
    group_cols = texts.drop("text").columns
    fingerprints = (
        materialize(texts.select(*group_cols, *compute_fingerprints(col("text"))))
        if fingerprints is None
        else fingerprints
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {"share": coalesce(result["share"], lit(1.0))}

    join_key = xxhash64(xxhash64("text"), *group_cols)
    return with_sparse_findings(
        texts,
        join_key,
        _compute_reduced_weights(fingerprints, group_cols),
        build_output_columns,
    ).where("share > 0")


def _compute_reduced_weights(
    fingerprints: DataFrame, group_cols: list[str]
) -> DataFrame:
    n_bytes, band = 2 * _BAND_SIZE, col("band")
    banded = fingerprints.withColumn(
        "band", explode(sequence(lit(0), lit(_N_BANDS - 1)))
    )
    bucket = xxhash64(
        band, substring("registers", band * n_bytes + 1, n_bytes), *group_cols
    ).alias("bucket")
    entries = banded.select(bucket, xxhash64("wording", *group_cols).alias("wording"))
    representatives = entries.groupBy("bucket").agg(
        F.min("wording").alias("leader"), count("*").alias("n_rows")
    )
    representatives = materialize(representatives.where("n_rows > 1").drop("n_rows"))
    members = (
        partition_by_keys(entries, col("bucket"), representatives)[0]
        .groupBy("bucket", "wording")
        .count()
    )
    weight = F.min(
        when(col("wording") == col("leader"), 1 / col("count")).otherwise(0)
    ).alias("share")
    return materialize(
        members.join(representatives, "bucket")
        .groupBy("wording")
        .agg(weight)
        .where("share < 1")
    )
