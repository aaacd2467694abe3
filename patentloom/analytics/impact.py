"""Citation impact metrics: citation counts, citation lags and early impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    year,
)

from patentloom.functions.cells import round_down
from patentloom.functions.patents import office_code
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.links import extract_dated_links
from patentloom.operators.ordering import first_per_key, top_k_per_key
from patentloom.operators.stored import get_current_records, get_recorded_keys
from patentloom.operators.worklist import get_list_years
from patentloom.persistence.scratch import materialize
from patentloom.schemas import INSERT_ORDER


def most_cited(
    edges: DataFrame, patents: DataFrame, per_office: int = 100
) -> DataFrame:
    """Return the most cited documents per patent office, flagging those that are already stored."""
    citation_counts = edges.groupBy(col("cited").alias("document")).agg(
        count("*").alias("n_citers")
    )
    top_cited = top_k_per_key(
        citation_counts.withColumn("office", office_code(col("document"))),
        ["office"],
        [desc("n_citers"), "document"],
        per_office,
    )
    records = get_current_records(patents, "patent_title").withColumnRenamed(
        "publication_number", "document"
    )
    return top_cited.join(records, "document", "left").select(
        "office",
        "rank",
        "document",
        "n_citers",
        col("id").isNotNull().alias("is_stored"),
        "patent_title",
    )


def citation_lags(forward: DataFrame, worklist_us: DataFrame) -> DataFrame:
    """Count citations by the decade of the cited US patent and the citation lag in years.

    Each document pair is deduplicated to its first dated row. ``cumulative_share`` reaches 1 within each decade.
    """
    citations = extract_dated_links(forward).select(
        "publication_number",
        "document",
        *INSERT_ORDER,
        year("published").alias("citing_year"),
        col("cited_by").eqNullSafe("examiner").alias("by_examiner"),
    )
    yearly_counts = (
        first_per_key(citations, ["publication_number", "document"], INSERT_ORDER)
        .groupBy("publication_number", "citing_year")
        .agg(
            count("*").alias("n_citations"), count_if("by_examiner").alias("n_examiner")
        )
    )
    lags = (
        yearly_counts.join(_non_null_list_years(worklist_us), "publication_number")
        .groupBy(
            round_down(col("year"), 10).alias("decade"),
            (col("citing_year") - col("year")).alias("lag_years"),
        )
        .agg(
            F.sum("n_citations").alias("n_citations"),
            F.sum("n_examiner").alias("n_examiner"),
        )
    )
    decade_window = Window.partitionBy("decade")
    running_total = F.sum("n_citations").over(decade_window.orderBy("lag_years"))
    return lags.withColumn(
        "cumulative_share", running_total / F.sum("n_citations").over(decade_window)
    )


def early_citation_impact(
    patents: DataFrame, forward: DataFrame, worklist_us: DataFrame, years: int = 5
) -> DataFrame:
    """Count each stored US patent's citing documents within ``years`` years, relative to its list-year cohort.

    A fixed citation window and yearly cohorts make older and newer patents comparable. Cohort statistics are
    computed from a histogram of the counts, which avoids sorting a whole cohort in a single task.
    """
    cohorts = materialize(
        _non_null_list_years(worklist_us).join(
            get_recorded_keys(patents), "publication_number"
        )
    )
    is_early = year("published").between(col("year"), col("year") + years)
    early_citations = (
        extract_dated_links(forward).join(cohorts, "publication_number").where(is_early)
    )
    citer_counts = early_citations.groupBy("publication_number").agg(
        count_distinct("document").alias("n_citers")
    )
    patent_counts = materialize(
        cohorts.join(citer_counts, "publication_number", "left").fillna(0)
    )

    cohort_window = Window.partitionBy("year")
    n_patents = F.sum("count").over(cohort_window)
    cohort_mean = F.sum(col("count") * col("n_citers")).over(cohort_window) / n_patents
    n_below = F.sum("count").over(cohort_window.orderBy("n_citers")) - col("count")
    cohort_stats = (
        patent_counts.groupBy("year", "n_citers")
        .count()
        .select(
            "year",
            "n_citers",
            try_divide("n_citers", cohort_mean).alias("relative_impact"),
            (n_below / n_patents).alias("share_below"),
        )
    )
    return skew_safe_join(patent_counts, cohort_stats, ["year", "n_citers"]).select(
        "publication_number", *cohort_stats.columns
    )


def _non_null_list_years(worklist_us: DataFrame) -> DataFrame:
    return (
        get_list_years(worklist_us)
        .select("publication_number", "year")
        .where(col("year").isNotNull())
    )
