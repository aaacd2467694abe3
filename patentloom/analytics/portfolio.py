"""Portfolio-level aggregates: legal status and cited non-patent literature."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    median,
    nullif,
)

from patentloom.functions.cells import readable_count
from patentloom.functions.patents import office_code, remove_origin_markers
from patentloom.functions.text import ascii_lower, squeeze
from patentloom.operators.ordering import global_top_k
from patentloom.operators.stored import (
    get_current_records,
    filter_valid_keys,
    get_stored_keys,
)
from patentloom.schemas import PLACEHOLDER


def _drop_placeholder_references(literature: DataFrame) -> DataFrame:
    return filter_valid_keys(literature).where(~col("title").isin("", PLACEHOLDER))


def legal_status_rollup(patents: DataFrame, literature: DataFrame) -> DataFrame:
    """Roll up patent, claim and literature metrics by country and status (level 2), country (1) and overall (0).

    The median is exact. Spark stores a frequency per distinct claim count, partially aggregated before the shuffle.
    """
    records = get_current_records(
        patents,
        coalesce(nullif("status", lit("")), lit("unknown")).alias("status"),
        readable_count(col("total_number_of_claims")).alias("n_claims"),
    ).withColumn("country", office_code(col("publication_number")))
    literature_flags = get_stored_keys(
        _drop_placeholder_references(literature)
    ).withColumn("has_literature", lit(True))
    metrics = {
        "n_patents": count("*"),
        "mean_claims": avg("n_claims"),
        "median_claims": median("n_claims"),
        "n_with_literature": count("has_literature"),
    }
    level = (2 - grouping("country") - grouping("status")).alias("level")
    grouped = records.join(literature_flags, "publication_number", "left").rollup(
        "country", "status"
    )
    aggregated = grouped.agg(
        level, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return aggregated.fillna("ALL", ["country", "status"]).select(
        "level", "country", "status", *metrics
    )


def top_literature(literature: DataFrame, k: int = 100) -> DataFrame:
    """Rank non-patent references by number of citing patents, normalizing markers, whitespace and ASCII case."""
    reference = ascii_lower(squeeze(remove_origin_markers(col("title"))))
    counts = (
        _drop_placeholder_references(literature)
        .groupBy(reference.alias("reference"))
        .agg(
            count_distinct("publication_number").alias("n_patents"),
            count_distinct("title").alias("n_spellings"),
        )
    )
    return global_top_k(
        counts.where(col("reference") != ""), [desc("n_patents"), "reference"], k
    ).select("rank", *counts.columns)
