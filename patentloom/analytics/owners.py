"""Patent owner analytics: assignee name harmonization, portfolios and citation flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    min_by,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    struct,
    substr,
    translate,
    when,
    year,
    zeroifnull,
)

from patentloom.functions.cells import present, readable_count
from patentloom.functions.text import ascii_upper, squeeze
from patentloom.graph.components import connected_components
from patentloom.graph.edges import citation_edges
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.links import count_citers, extract_dated_links
from patentloom.operators.ordering import top_k_per_key
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.operators.stored import get_current_records
from patentloom.operators.worklist import get_list_years
from patentloom.persistence.scratch import materialize
from patentloom.schemas import PLACEHOLDER

#: Legal form suffixes to strip from company names.
LEGAL_FORMS = ("INC", "CORP", "LTD", "CO", "LLC", "BV", "NV", "GMBH")
#: Minimum length for fuzzy matching. Shorter names that differ by one character are usually different firms, not typos.
MIN_FUZZY_LENGTH = 10


def assignee_mentions(backward: DataFrame, forward: DataFrame) -> DataFrame:
    """Return the ``assignee`` of every citation row that has one, including duplicates."""
    citations = backward.unionByName(forward)
    return citations.where(
        ~col("patent_citation").eqNullSafe(PLACEHOLDER) & (col("assignee") != "")
    ).select("assignee")


def name_key(assignee: Column) -> Column:
    """Normalize a company name: uppercase it and remove periods, commas, extra spaces and trailing legal forms."""
    normalized = squeeze(translate(ascii_upper(assignee), ".,", ""))
    # Reversing the name turns the legal forms into a prefix, so one anchored match removes any number of them.
    reversed_forms = "|".join(form[::-1] for form in LEGAL_FORMS)
    return reverse(
        regexp_replace(reverse(normalized), rf"\A(?:(?:{reversed_forms}) )++", "")
    )


def harmonize_assignees(mentions: DataFrame) -> DataFrame:
    """Map each spelling to its ``canonical`` form, the most frequent spelling in its connected component of matches.

    Two spellings match if their name keys are equal, or have at least ``MIN_FUZZY_LENGTH`` characters and an edit
    distance of 1.
    """
    spellings = mentions.groupBy("assignee").agg(count("*").alias("n_rows"))
    spellings = materialize(spellings.withColumn("name_key", name_key(col("assignee"))))
    keys = repartition_for_fan_out(spellings.select("name_key"), "name_key").distinct()
    components = connected_components(
        link_keys_within_one_edit(keys)
    ).withColumnRenamed("node", "name_key")
    clustered = materialize(
        spellings.join(components, "name_key", "left").withColumn(
            "group", coalesce("group", "name_key")
        )
    )
    canonical_names = clustered.groupBy("group").agg(
        min_by("assignee", struct(-col("n_rows"), "assignee")).alias("canonical")
    )
    return skew_safe_join(clustered, canonical_names, "group").select(
        *spellings.columns, "canonical"
    )


def link_keys_within_one_edit(keys: DataFrame) -> DataFrame:
    """Return edges that connect exactly those long ``name_key`` values linked by a chain of single edits.

    Each key emits one blocking key per position where a character could be substituted or inserted. Two keys have
    an edit distance of 1 if and only if they share a blocking key. All keys in a block match each other, so each is
    linked only to the smallest, which avoids pairwise comparisons.
    """
    key, position = col("name_key"), col("at")
    key_positions = keys.where(length(key) >= MIN_FUZZY_LENGTH).select(
        key, explode(sequence(lit(0), length(key))).alias("at")
    )
    deletion_variant = concat(left(key, position), substr(key, position + 2))
    blocking_keys = key_positions.select(
        key,
        position,
        explode(array_distinct(array(key, deletion_variant))).alias("around"),
    )
    # Hash long variants so that shuffle size does not grow quadratically with the length of an outlier name.
    blocking_keys = blocking_keys.withColumn(
        "around",
        when(length("around") < 64, col("around")).otherwise(sha2("around", 256)),
    )
    shared_blocks = (
        blocking_keys.groupBy("at", "around")
        .agg(F.min(key).alias("smallest"), count("*").alias("n_keys"))
        .where(col("n_keys") > 1)
    )
    return (
        skew_safe_join(blocking_keys, shared_blocks, ["at", "around"])
        .where(key != col("smallest"))
        .select(key, "smallest")
    )


def firm_year_panel(
    worklist_us: DataFrame, patents: DataFrame, forward: DataFrame
) -> DataFrame:
    """Count patents, claims and citations per firm and list year. A patent listed for several firms counts for each."""
    firm_patents = worklist_us.select(
        present(col("firm")).alias("firm"),
        concat(lit("US"), present(col("patent_num"))).alias("publication_number"),
    )
    records = get_current_records(
        patents, readable_count(col("total_number_of_claims")).alias("n_claims")
    )
    patent_stats = (
        get_list_years(worklist_us)
        .drop("firm")
        .dropna()
        .join(records, "publication_number", "left")
        .join(count_citers(forward), "publication_number", "left")
        .fillna(0, ["n_claims", "n_citers"])
    )
    panel = (
        skew_safe_join(
            firm_patents.dropna().distinct(), patent_stats, "publication_number"
        )
        .groupBy("firm", "year")
        .agg(
            count("*").alias("n_patents"),
            count("id").alias("n_stored"),
            F.sum("n_claims").alias("n_claims"),
            F.sum("n_citers").alias("n_citations"),
        )
    )
    return panel.withColumn(
        "patents_to_date",
        F.sum("n_patents").over(Window.partitionBy("firm").orderBy("year")),
    )


def yearly_assignee_ranking(forward: DataFrame, per_year: int = 10) -> DataFrame:
    """Return the assignees whose patents cite the collection most in each year, with their previous year's count."""
    counts = (
        extract_dated_links(forward)
        .where(col("assignee") != "")
        .groupBy(year("published").alias("year"), "assignee")
        .agg(count_distinct("publication_number", "document").alias("n_citations"))
    )
    previous_year_window = (
        Window.partitionBy("assignee").orderBy("year").rangeBetween(-1, -1)
    )
    with_previous = counts.withColumn(
        "previous_n", coalesce(F.sum("n_citations").over(previous_year_window), lit(0))
    )
    top_assignees = top_k_per_key(
        with_previous, ["year"], [desc("n_citations"), "assignee"], per_year
    )
    return top_assignees.select("year", "rank", "assignee", "n_citations", "previous_n")


def citation_flows(all_links: DataFrame) -> DataFrame:
    """Count citation edges per citing and cited owner, with their ``share`` of the citing owner's total.

    A document's owner is the most frequent assignee among its links.
    """
    assignee_counts = (
        all_links.where(col("assignee") != "").groupBy("document", "assignee").count()
    )
    owners = materialize(
        assignee_counts.groupBy("document").agg(
            min_by("assignee", struct(-col("count"), "assignee")).alias("owner")
        )
    )
    edges_with_owners = (
        citation_edges(all_links)
        .join(owners.toDF("citing", "citing_owner"), "citing")
        .join(owners.toDF("cited", "cited_owner"), "cited")
    )
    flows = materialize(
        edges_with_owners.groupBy("citing_owner", "cited_owner").agg(
            count("*").alias("n_edges")
        )
    )
    totals = flows.groupBy("citing_owner").agg(F.sum("n_edges").alias("n_all"))
    return skew_safe_join(flows, totals, "citing_owner").select(
        *flows.columns, (col("n_edges") / col("n_all")).alias("share")
    )


def classify_firm_citations(
    worklist_us: DataFrame, edges: DataFrame, memory_years: int = 5
) -> DataFrame:
    """Count self-citations, repeated citations and new citations per firm and year.

    Prior citations are the firm's citations of the same document in the preceding ``memory_years`` years. Following
    Katila and Ahuja (2002), ``search_scope`` is the share of new citations and ``search_depth`` is the mean number of
    prior citations. Citations are pre-aggregated by year, so a window partition holds at most one row per year,
    regardless of firm size.
    """
    publication_number = concat(lit("US"), present(col("patent_num"))).alias(
        "publication_number"
    )
    firm_patents = materialize(
        worklist_us.select(present(col("firm")).alias("firm"), publication_number)
        .dropna()
        .distinct()
    )
    dated_patents = firm_patents.join(
        get_list_years(worklist_us).drop("firm").dropna(), "publication_number"
    )
    citations = materialize(
        skew_safe_join(
            edges,
            dated_patents.withColumnRenamed("publication_number", "citing"),
            "citing",
        )
    )

    n = col("count")
    is_self_citation = col("is_own").isNotNull()
    lookback_window = (
        Window.partitionBy("firm", "cited")
        .orderBy("year")
        .rangeBetween(-memory_years, -1)
    )
    yearly_counts = (
        citations.groupBy("firm", "cited", "year")
        .count()
        .withColumn("n_earlier", F.sum(n).over(lookback_window))
    )
    yearly_counts = yearly_counts.join(
        firm_patents.toDF("firm", "cited").withColumn("is_own", lit(True)),
        ["firm", "cited"],
        "left",
    )
    citation_type = (
        when(is_self_citation, "own")
        .when(col("n_earlier") > 0, "repeated")
        .otherwise("new")
    )
    totals = yearly_counts.groupBy("firm", "year").agg(
        F.sum(n).alias("n_citations"),
        *[
            F.sum(when(citation_type == name, n).otherwise(0)).alias(f"n_{name}")
            for name in ("own", "repeated", "new")
        ],
        (F.sum(when(citation_type == "new", n).otherwise(0)) / F.sum(n)).alias(
            "search_scope"
        ),
        (F.sum(n.cast("double") * zeroifnull("n_earlier")) / F.sum(n)).alias(
            "search_depth"
        ),
    )
    citing_patent_counts = citations.groupBy("firm", "year").agg(
        count_distinct("citing").alias("n_patents")
    )
    return citing_patent_counts.join(totals, ["firm", "year"])
