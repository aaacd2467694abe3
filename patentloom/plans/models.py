"""Queries that fit a model, save it with its holdout metrics, and return its predictions.

Patents whose number ends in 0 or 5 form the holdout set. Pass a new directory as ``save_to`` to keep the artifacts.
"""

from pyspark.sql import DataFrame, SparkSession

from patentloom.learning import prior_art
from patentloom.learning.citations import fit_examiner_model, fit_impact_model
from patentloom.learning.topics import (
    cluster_topics,
    describe_topics,
    fit_industry_model,
)
from patentloom.operators.worklist import get_industry_codes
from patentloom.persistence.scratch import save
from patentloom.plans.network import load_links
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, PATENTS_TABLE
from patentloom.sources.crawl import Crawl


def predict_examiner_citations(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Predict the probability that each backward citation of the holdout patents was added by an examiner."""
    crawl = Crawl(spark, folder)
    return (
        fit_examiner_model(crawl[BACKWARD_CITATIONS_TABLE], crawl["worklist_us"])
        .save(save_to or crawl.output("model"))
        .predictions
    )


def predict_citation_impact(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Return the predicted and actual citation counts of the holdout patents, on a log scale."""
    crawl = Crawl(spark, folder)
    return (
        fit_impact_model(crawl[PATENTS_TABLE], crawl["worklist_us"])
        .save(save_to or crawl.output("model"))
        .predictions
    )


def classify_patent_industry(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Predict an industry code from the text of each unlabeled or holdout patent."""
    crawl = Crawl(spark, folder)
    fit_result = fit_industry_model(
        crawl.texts(), get_industry_codes(crawl["worklist_prepared"])
    )
    return fit_result.save(save_to or crawl.output("model")).predictions


def cluster_patent_topics(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Cluster the stored patents by text alone and return each patent's topic with its worklist industry code."""
    crawl = Crawl(spark, folder)
    topics_df = cluster_topics(crawl.texts())
    save(describe_topics(topics_df), save_to or crawl.output("topics"))
    return topics_df.drop("words").join(
        get_industry_codes(crawl["worklist_prepared"]), "publication_number", "left"
    )


def recommend_prior_art(
    spark: SparkSession, folder: str, save_to: str | None = None
) -> DataFrame:
    """Return the top ten prior art recommendations for each holdout patent, ranked best first."""
    crawl = Crawl(spark, folder)
    fit_result = prior_art.recommend_prior_art(crawl.texts(), load_links(crawl))
    return fit_result.save(save_to or crawl.output("model")).predictions
