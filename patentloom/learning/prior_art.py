"""Recommend prior art for a patent based on the citations of similar patents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    median,
    posexplode,
    regexp_replace,
    struct,
    when,
    year,
)

from patentloom.graph.edges import citation_edges
from patentloom.learning.holdout import Fit, is_held_out
from patentloom.learning.topics import cluster_topics
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.links import get_document_dates
from patentloom.operators.ordering import top_k_per_key
from patentloom.operators.stored import get_recorded_keys
from patentloom.persistence.scratch import materialize, materialize_with_metrics
from patentloom.session import run_concurrently

PERIOD_YEARS = 4
#: Citation weight by period offset: how many periods newer the target patent is than the citing one. Older
#: patents get a lower weight because the cited document may postdate them.
_PERIOD_WEIGHTS = {-1: 0.25, 0: 1.0, 1: 0.6, 2: 0.3, 3: 0.15}
_WILDCARD = -1


def recommend_prior_art(
    patents: DataFrame, all_links: DataFrame, k: int = 10, n_topics: int = 16
) -> Fit:
    """Recommend ``k`` documents for each held-out patent, excluding held-out patents' citations from training.

    Each patent is assigned a topic from its text and a period from its date. Documents are ranked by citations from
    that topic around that period, falling back to the topic in any period, then to all patents. Each ranking is
    computed once over the training edges and shared by its segment, which avoids pairwise patent comparisons.
    """
    keys = get_recorded_keys(patents)
    held_out = materialize(
        keys.where(is_held_out(col("publication_number"))).toDF("citing")
    )
    flagged_edges = citation_edges(all_links).join(
        held_out.withColumn("hidden", lit(True)), "citing", "left"
    )
    topics, periods, edges = run_concurrently(
        patents.sparkSession,
        lambda: cluster_topics(patents, n_topics).select("publication_number", "topic"),
        lambda: materialize(
            _assign_periods(
                keys.toDF("document"), all_links.join(held_out, "citing", "left_anti")
            )
        ),
        lambda: materialize(flagged_edges.fillna(False)),
    )
    patent_segments = topics.toDF("citing", "topic").join(
        periods.toDF("citing", "period"), "citing"
    )
    # Keep k + 1 candidates because a patent may appear in its own segment's ranking.
    rankings = materialize(
        _rank_by_segment(edges.where(~col("hidden")), patent_segments, k + 1)
    )
    recommendations = _top_k_recommendations(
        patent_segments.join(held_out, "citing"), rankings, k
    )

    holdout_edges = edges.where("hidden")
    most_cited = rankings.where(
        (col("audience.topic") == _WILDCARD) & (col("rank") <= k)
    )
    evaluated, metrics = materialize_with_metrics(
        recommendations.join(holdout_edges, ["citing", "cited"], "left"),
        n_suggestions=count("*"),
        n_hits=count("hidden"),
    )
    metrics["n_hits_of_most_cited"] = holdout_edges.join(
        broadcast(most_cited), "cited", "left_semi"
    ).count()
    return Fit(
        evaluated.select("citing", "rank", "cited").toDF(
            "publication_number", "rank", "document"
        ),
        metrics,
        None,
    )


def _top_k_recommendations(
    patents: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` documents per patent, excluding itself, taking the most specific segment first."""
    topic = col("topic")
    period = col("period")
    wildcard = lit(_WILDCARD)
    segments = array(
        _segment_key(topic, period),
        _segment_key(topic, wildcard),
        _segment_key(wildcard, wildcard),
    )
    queries = patents.select(
        "citing", posexplode(segments).alias("fallback", "audience")
    )
    # Safe to broadcast: the rankings have k + 1 rows per topic and period, regardless of the number of patents.
    candidates = queries.join(broadcast(rankings), "audience").where(
        col("citing") != col("cited")
    )
    best_rank = F.min(col("fallback") * (k + 1) + col("rank"))
    return top_k_per_key(
        candidates.groupBy("citing", "cited").agg(best_rank.alias("place")),
        ["citing"],
        ["place"],
        k,
    )


def _segment_key(topic: Column, period: Column) -> Column:
    return struct(topic.alias("topic"), period.alias("period"))


def _assign_periods(patents: DataFrame, train_links: DataFrame) -> DataFrame:
    """Assign each patent a period. Numbers are issued sequentially, so missing years are imputed from nearby ones."""
    series = regexp_replace("document", r"[0-9]{1,5}\z", "").alias("series")
    years = materialize(
        get_document_dates(train_links).select(
            "document", year("published").alias("year")
        )
    )
    median_years = years.groupBy(series).agg(median("year").alias("typical_year"))
    with_years = skew_safe_join(
        patents.join(years, "document", "left").select("*", series),
        median_years,
        "series",
        "left",
    )
    return with_years.select(
        "document",
        floor(coalesce("year", "typical_year") / PERIOD_YEARS)
        .cast("int")
        .alias("period"),
    )


def _rank_by_segment(
    train_edges: DataFrame, patent_segments: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` cited documents per segment (``audience``): by topic and period, by topic, and overall."""
    topic = col("topic")
    period = col("period")
    wildcard = lit(_WILDCARD)

    def weighted_count(segment: Column, weight: float, condition: Column) -> Column:
        return when(
            condition,
            struct(segment.alias("audience"), (col("count") * weight).alias("weight")),
        )

    weighted_counts = array(
        *[
            weighted_count(
                _segment_key(topic, period + offset), weight, period + offset >= 0
            )
            for offset, weight in _PERIOD_WEIGHTS.items()
        ],
        weighted_count(_segment_key(topic, wildcard), 1.0, topic.isNotNull()),
        weighted_count(_segment_key(wildcard, wildcard), 1.0, lit(True)),
    )
    citation_counts = (
        train_edges.join(patent_segments, "citing", "left")
        .groupBy("cited", "topic", "period")
        .count()
    )
    exploded = citation_counts.select("cited", inline(array_compact(weighted_counts)))
    scores = exploded.groupBy("audience", "cited").agg(
        F.round(F.sum("weight"), 6).alias("score")
    )
    return top_k_per_key(scores, ["audience"], [desc("score"), "cited"], k)
