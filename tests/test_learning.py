"""Tests for model quality on held-out patents, label leakage and prediction coverage on messy data."""

import json
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, concat, when

from patentloom.learning.citations import fit_examiner_model
from patentloom.learning.holdout import is_held_out
from patentloom.learning.prior_art import recommend_prior_art
from patentloom.plans import models, network
from patentloom.schemas import BACKWARD_CITATIONS_TABLE, PATENTS_TABLE
from patentloom.sources.crawl import Crawl
from tests.support import crawl_model, graph_model
from tests.support.samples import make_stored_rows
from tests.support.tables import CrawlData, assert_same_rows, write_crawl


@pytest.fixture(scope="module")
def large(data_dir) -> CrawlData:
    return CrawlData(data_dir / "sf0.1")


def held_out(key: str) -> bool:
    return key.endswith(("0", "5"))


def read_quality_metrics(folder) -> dict:
    return json.loads((folder / "quality.json").read_text())


def get_industry_codes(crawl) -> dict[str, str]:
    rows = crawl_model.firsts(
        row for row in crawl.rows("worklist_prepared") if crawl_model.present(row.sic)
    )
    return {key: row.sic for key, row in rows.items()}


def get_log_citation_totals(crawl) -> dict[str, float]:
    records = crawl_model.get_stored_records(crawl).items()
    return {
        key: math.log1p(int(row.total_cited_by))
        for key, row in records
        if re.fullmatch("[0-9]{1,9}", row.total_cited_by or "")
    }


def test_examiner_model_meets_auc_threshold(spark, large, tmp_path):
    scored_pdf = pd.DataFrame(
        models.predict_examiner_citations(spark, large.folder, str(tmp_path))
        .toArrow()
        .to_pydict()
    )
    n_pos = scored_pdf.is_examiner.sum()
    n_neg = (~scored_pdf.is_examiner).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.is_examiner].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.65
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_examiner_model_retains_rare_features_in_large_vocabulary(spark, tmp_path):
    offices = [first + second for first in "ABCDEFGH" for second in "ABCDEFGHI"]
    pairs = [
        {
            "publication_number": f"{citing}1",
            "patent_citation": f"{cited}2",
            "cited_by": "",
        }
        for citing in offices
        for cited in offices
    ]
    crawl = Crawl(
        spark,
        write_crawl(
            tmp_path, {BACKWARD_CITATIONS_TABLE: make_stored_rows(*pairs)}
        ).folder,
    )
    encoder, regression = fit_examiner_model(
        crawl[BACKWARD_CITATIONS_TABLE], crawl["worklist_us"]
    ).model.stages
    assert len(regression.coefficients) == len(encoder.vocabulary) > len(pairs) > 5_000


def test_held_out_labels_and_markers_do_not_leak_into_predictions(spark, messy):
    crawl = Crawl(spark, messy.folder)
    is_test_row = (
        is_held_out(col("publication_number"))
        & col("cited_by").isNotNull()
        & (col("patent_citation") != "0")
    )
    relabelled_df = crawl[BACKWARD_CITATIONS_TABLE].withColumns(
        {
            "cited_by": when(is_test_row, "examiner").otherwise(col("cited_by")),
            "patent_citation": concat(
                "patent_citation", when(is_test_row, "*").otherwise("")
            ),
        }
    )
    scored_df = fit_examiner_model(
        crawl[BACKWARD_CITATIONS_TABLE], crawl["worklist_us"]
    ).predictions
    links = [
        link
        for link in graph_model.links(messy, BACKWARD_CITATIONS_TABLE)
        if link.cited_by is not None and held_out(link.publication_number)
    ]
    assert_same_rows(
        scored_df.drop("probability"),
        [
            (link.shard, link.id, link.publication_number, link.cited_by == "examiner")
            for link in links
        ],
    )
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())
    rescored_df = fit_examiner_model(relabelled_df, crawl["worklist_us"]).predictions
    assert_same_rows(
        rescored_df.drop("is_examiner"), scored_df.drop("is_examiner").collect()
    )


def test_citation_impact_model_outperforms_mean_baseline(spark, large, tmp_path):
    train_labels = [
        total
        for key, total in get_log_citation_totals(large).items()
        if not held_out(key)
    ]
    _, actual, predicted = zip(
        *models.predict_citation_impact(spark, large.folder, str(tmp_path)).collect()
    )
    rmse_ratio = math.dist(actual, predicted) / math.dist(
        actual, [sum(train_labels) / len(train_labels)] * len(actual)
    )
    metrics = read_quality_metrics(tmp_path)
    assert rmse_ratio <= 0.92 and metrics["rmse"] / metrics[
        "rmse_of_mean"
    ] == pytest.approx(rmse_ratio)


def test_citation_impact_model_handles_messy_data(spark, messy):
    scored_df = models.predict_citation_impact(spark, messy.folder)
    assert_same_rows(
        scored_df.drop("predicted"),
        [item for item in get_log_citation_totals(messy).items() if held_out(item[0])],
    )
    assert all(0 <= row.predicted < math.inf for row in scored_df.collect())


def test_industry_classifier_meets_accuracy_threshold(spark, large, tmp_path):
    rows = [
        row
        for row in models.classify_patent_industry(
            spark, large.folder, str(tmp_path)
        ).collect()
        if row.sic
    ]
    accuracy = sum(row.sic == row.predicted_sic for row in rows) / len(rows)
    assert accuracy >= 0.7 and read_quality_metrics(tmp_path)[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_industry_classifier_predicts_only_codes_seen_in_training(spark, messy):
    codes = get_industry_codes(messy)
    patents = crawl_model.get_stored_records(messy)
    train_keys = {key for key in patents if key in codes and not held_out(key)}
    scored_df = models.classify_patent_industry(spark, messy.folder)
    assert_same_rows(
        scored_df.drop("predicted_sic"),
        [(key, codes.get(key)) for key in patents.keys() - train_keys],
    )
    assert {row.predicted_sic for row in scored_df.collect()} <= {
        codes[key] for key in train_keys
    }


def test_topic_clusters_align_with_industry_codes(spark, large, tmp_path):
    rows = models.cluster_patent_topics(
        spark, large.folder, f"{tmp_path}/topics"
    ).collect()
    sic_counts_by_topic = defaultdict(Counter)
    for row in rows:
        sic_counts_by_topic[row.topic].update(filter(None, [row.sic]))
    assert sum(
        max(counts.values(), default=0) for counts in sic_counts_by_topic.values()
    ) >= 0.5 * sum(counts.total() for counts in sic_counts_by_topic.values())
    summary = spark.read.parquet(f"{tmp_path}/topics").collect()
    assert {row.topic: row.n_patents for row in summary} == Counter(
        row.topic for row in rows
    )
    assert all(len(row.leading_words) == 10 for row in summary)


def test_topic_assignment_covers_all_patents_and_matches_for_identical_texts(
    spark, messy
):
    patents = crawl_model.get_stored_records(messy)
    codes = get_industry_codes(messy)
    topic_by_text = {}
    rows = models.cluster_patent_topics(spark, messy.folder).collect()
    assert_same_rows(
        [(row.publication_number, row.sic) for row in rows],
        [(key, codes.get(key)) for key in patents],
    )
    for key, topic, _ in rows:
        texts = tuple(
            text or ""
            for text in crawl_model.values(
                patents[key], "patent_title", "abstract", "claims"
            )
        )
        assert topic in range(12) and topic_by_text.setdefault(texts, topic) == topic


def validate_and_count_hits(crawl, recommendations) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and the most-cited baseline."""
    edges = graph_model.edges(crawl)
    held_out_keys = set(filter(held_out, crawl_model.get_stored_records(crawl)))
    train_counts = Counter(
        cited for citing, cited in edges if citing not in held_out_keys
    )
    pairs = {(row.publication_number, row.document) for row in recommendations}
    assert sorted(row[:2] for row in recommendations) == sorted(
        (key, rank) for key in held_out_keys for rank in range(1, 11)
    )
    assert len(pairs) == len(recommendations) and all(
        key != document and document in train_counts for key, document in pairs
    )
    most_cited = sorted(
        train_counts, key=lambda document: (-train_counts[document], document)
    )[:10]
    return len(pairs & edges), sum(
        (key, document) in edges for key in held_out_keys for document in most_cited
    )


def test_prior_art_recommendations_outperform_most_cited_baseline(
    spark, supplied, tmp_path
):
    n_hits, n_baseline_hits = validate_and_count_hits(
        supplied,
        models.recommend_prior_art(spark, supplied.folder, str(tmp_path)).collect(),
    )
    metrics = read_quality_metrics(tmp_path)
    assert n_hits >= 1.2 * n_baseline_hits
    assert (metrics["n_hits"], metrics["n_hits_of_most_cited"]) == (
        n_hits,
        n_baseline_hits,
    )


def test_held_out_edges_do_not_leak_into_prior_art_recommendations(spark, messy):
    crawl = Crawl(spark, messy.folder)
    links_df = network.load_links(crawl)
    recommendations = recommend_prior_art(
        crawl[PATENTS_TABLE], links_df
    ).predictions.collect()
    validate_and_count_hits(messy, recommendations)
    train_links_df = links_df.where(
        ~col("citing").isin(*filter(held_out, crawl_model.get_stored_records(messy)))
    )
    assert_same_rows(
        recommend_prior_art(crawl[PATENTS_TABLE], train_links_df).predictions,
        recommendations,
    )
