"""Exact and approximate reports on citations, assignees and patent text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patentloom.analytics import (
    fulltext,
    impact,
    neighbours,
    novelty,
    owners,
    portfolio,
    sketches,
)
from patentloom.analytics.amendments import compare_claims
from patentloom.analytics.claims import build_claim_trees
from patentloom.functions.cells import present
from patentloom.operators.joins import union_with_label
from patentloom.operators.parallel import repartition_if_small
from patentloom.operators.stored import get_recorded_keys
from patentloom.operators.worklist import (
    deduplicate_worklist,
    get_industry_codes,
    get_list_years,
)
from patentloom.persistence.scratch import save
from patentloom.plans.network import load_edges, load_links
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    FILING_TABLES,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
    PATENTS_TABLE,
)
from patentloom.sources.crawl import Crawl


def most_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most cited documents per patent office, flagging those already stored."""
    crawl = Crawl(spark, folder)
    return impact.most_cited(load_edges(crawl), crawl[PATENTS_TABLE])


def citation_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the citation lag distribution of US patents in years, by decade and examiner citation flag."""
    crawl = Crawl(spark, folder)
    return impact.citation_lags(crawl[FORWARD_CITATIONS_TABLE], crawl["worklist_us"])


def five_year_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored US patent's five-year citation count relative to patents from the same year."""
    crawl = Crawl(spark, folder)
    return impact.early_citation_impact(
        crawl[PATENTS_TABLE],
        crawl[FORWARD_CITATIONS_TABLE],
        crawl["worklist_us"],
        years=5,
    )


def firm_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate patent, claim and citation counts by firm and year for the US worklist."""
    crawl = Crawl(spark, folder)
    return owners.firm_year_panel(
        crawl["worklist_us"], crawl[PATENTS_TABLE], crawl[FORWARD_CITATIONS_TABLE]
    )


def assignee_yearly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten citing assignees per year, with their counts for the previous year."""
    return owners.yearly_assignee_ranking(Crawl(spark, folder)[FORWARD_CITATIONS_TABLE])


def assignee_citation_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute citation flows between assignees, including self-citations."""
    return owners.citation_flows(load_links(Crawl(spark, folder)))


def harmonize_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Map each assignee's spelling variants to a canonical name so that counts aggregate correctly by firm."""
    crawl = Crawl(spark, folder)
    return owners.harmonize_assignees(
        owners.assignee_mentions(
            crawl[BACKWARD_CITATIONS_TABLE], crawl[FORWARD_CITATIONS_TABLE]
        )
    )


def legal_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stored patents by country and legal status, with claim counts and reliance on non-patent literature."""
    crawl = Crawl(spark, folder)
    return portfolio.legal_status_rollup(
        crawl[PATENTS_TABLE], crawl[LITERATURE_CITATIONS_TABLE]
    )


def top_literature_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 non-patent references by number of citing patents."""
    return portfolio.top_literature(Crawl(spark, folder)[LITERATURE_CITATIONS_TABLE])


def search_patent_text(
    spark: SparkSession, folder: str, query: str = "battery separator housing"
) -> DataFrame:
    """Run a full-text search over the stored patents and return the top 100 matches."""
    return fulltext.search(Crawl(spark, folder).texts(), query)


def citation_text_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the text similarity of each pair of citing and cited patents."""
    crawl = Crawl(spark, folder)
    return fulltext.citation_text_similarity(load_edges(crawl), crawl.texts())


def title_term_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive title terms of the citing patents in each five-year period."""
    return fulltext.title_term_trends(Crawl(spark, folder)[FORWARD_CITATIONS_TABLE])


def originality_generality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the industry diversity of each stored patent's references (originality) and citers (generality).

    Both measures are 0 for a single industry, near 1 for many, and null if no document has a known industry.
    """
    crawl = Crawl(spark, folder)
    industries_df = get_industry_codes(
        crawl["worklist_prepared"].where(present(col("publication_number")).isNotNull())
    )
    return novelty.originality_and_generality(
        crawl[PATENTS_TABLE], load_edges(crawl), industries_df
    )


def patent_text_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Count the novel term pairs in each patent on the US worklist and how often later patents reuse them."""
    crawl = Crawl(spark, folder)
    return novelty.text_novelty(crawl.texts(), get_list_years(crawl["worklist_us"]))


def claim_dependency_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim of the stored patents, linked to the claims it depends on."""
    return build_claim_trees(Crawl(spark, folder)[PATENTS_TABLE])


def amended_claim_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Build the claim trees of each subsequent filing and diff each claim against the stored claims."""
    crawl = Crawl(spark, folder)
    key_columns = ["table_name", "amendment_id", "claim_no"]
    filings_df = repartition_if_small(
        union_with_label({table: crawl[table] for table in FILING_TABLES}),
        "amendment_id",
    )
    diff_df = compare_claims(filings_df, crawl.texts())
    return diff_df.select(*key_columns, *diff_df.drop(*key_columns).columns)


def firm_knowledge_search(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each firm's citations per year as self-citations, previously cited prior art or new prior art."""
    crawl = Crawl(spark, folder)
    return owners.classify_firm_citations(crawl["worklist_us"], load_edges(crawl))


def nearest_patents_by_text(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find each stored patent's ``k`` nearest neighbours by text similarity, regardless of citation links."""
    return neighbours.nearest_patents(Crawl(spark, folder).texts(), k)


def approx_distinct_citers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct citing documents and assignees, per shard and overall, from saved sketches."""
    crawl = Crawl(spark, folder)
    return sketches.estimate_distinct_citers(
        save(
            sketches.build_citer_sketches(crawl[FORWARD_CITATIONS_TABLE]),
            crawl.output("sketches"),
        )
    )


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate text length quantiles by country to detect truncated or oversized extractions."""
    return sketches.text_length_quantiles(Crawl(spark, folder)[PATENTS_TABLE])


def approx_heavy_assignees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assignees that appear in at least 0.5% of citation rows, with approximate counts."""
    crawl = Crawl(spark, folder)
    return sketches.find_frequent_assignees(
        owners.assignee_mentions(
            crawl[BACKWARD_CITATIONS_TABLE], crawl[FORWARD_CITATIONS_TABLE]
        )
    )


def approx_stored_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bloom filter of the stored patent keys and probe it to identify worklist keys that are definitely new."""
    crawl = Crawl(spark, folder)
    bloom_filter_df = save(
        sketches.build_bloom_filter(get_recorded_keys(crawl[PATENTS_TABLE])),
        crawl.output("key-filter"),
    )
    worklist_keys_df = deduplicate_worklist(
        crawl["worklist_prepared"], "publication_number"
    ).select("publication_number")
    return sketches.probe_bloom_filter(bloom_filter_df, worklist_keys_df)
