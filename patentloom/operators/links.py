"""Convert citation rows into links between two documents, with normalised join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from patentloom.functions.cells import valid_date
from patentloom.functions.patents import document_key
from patentloom.operators.joins import union_with_label
from patentloom.schemas import PLACEHOLDER


def extract_links(citations: DataFrame) -> DataFrame:
    """Return the citation rows that link two different documents, adding the linked document's key as ``document``.

    Placeholders, rows with a null or empty key, and self-citations are dropped. A link's date, assignee
    and title describe its ``document``.
    """
    patent = col("publication_number")
    valid_citations = citations.where(
        (col("patent_citation") != PLACEHOLDER) & (patent != "")
    )
    return valid_citations.withColumn(
        "document", document_key(col("patent_citation"))
    ).where(~col("document").isin(lit(""), patent))


def extract_dated_links(citations: DataFrame) -> DataFrame:
    """Return the links that have a valid publication date, adding it as ``published``."""
    return (
        extract_links(citations)
        .withColumn("published", valid_date(col("publication_date")))
        .where(col("published").isNotNull())
    )


def build_directed_links(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Union the links of both tables, keeping duplicates, and add ``citing``, ``cited`` and the source ``side``."""
    patent = col("publication_number")
    document = col("document")
    links_by_side = {
        "backward": extract_links(backward).withColumns(
            {"citing": patent, "cited": document}
        ),
        "forward": extract_links(forward).withColumns(
            {"citing": document, "cited": patent}
        ),
    }
    return union_with_label(links_by_side, "side")


def get_document_dates(links: DataFrame) -> DataFrame:
    """Return each document's earliest valid publication date across all links as ``published``."""
    dates = links.groupBy("document").agg(
        F.min(valid_date(col("publication_date"))).alias("published")
    )
    return dates.where(col("published").isNotNull())


def count_citers(forward: DataFrame) -> DataFrame:
    """Count the distinct documents in each patent's forward links as ``n_citers``."""
    return (
        extract_links(forward)
        .groupBy("publication_number")
        .agg(count_distinct("document").alias("n_citers"))
    )
