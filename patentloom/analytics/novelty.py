"""Patent novelty and breadth metrics, based on term co-occurrence and the industries of cited and citing patents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from patentloom.functions.text import words
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.ordering import add_row_numbers
from patentloom.operators.parallel import repartition_for_fan_out
from patentloom.operators.stored import get_current_records, get_recorded_keys
from patentloom.persistence.scratch import materialize, materialize_with_metrics
from patentloom.schemas import SUBJECT_FIELDS
from patentloom.session import parallelism

MIN_TERM_LETTERS = 4
#: A patent's pairs are generated in chunks of this many first terms, so a very long text is spread across tasks.
_TERMS_PER_PIECE = 256
#: Number of most frequent terms treated as common. They form at most 32,640 pairs, regardless of the patent count.
_COMMON_TERMS = 256
#: Target number of pairs sorted per task.
_PAIRS_PER_TASK = 1_000_000
#: A term that may have more pairs than this is split into buckets that are distributed across tasks.
_PAIRS_PER_PART = _PAIRS_PER_TASK // 4
#: A pair is much smaller as a co-occurrence list entry than as a row, so one task can build lists for several sort tasks.
_SORT_TASKS_PER_LIST_TASK = 8
_PAIR_HISTORY_COLUMNS = ["patent", "year", "first_year", "n_later"]


def originality_and_generality(
    patents: DataFrame, edges: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute one minus the Herfindahl index of each patent's cited (originality) and citing (generality) industries.

    These are the measures of Trajtenberg, Henderson and Jaffe (1997). Documents without an industry are excluded.
    """
    edges, industries = materialize(edges), materialize(industries)

    def compute_diversity(
        patent_col: str, neighbor_col: str, count_col: str, measure_col: str
    ) -> DataFrame:
        by_industry = (
            edges.join(industries.toDF(neighbor_col, "sic"), neighbor_col)
            .groupBy(patent_col, "sic")
            .count()
        )
        n = col("count").cast("double")
        return by_industry.groupBy(col(patent_col).alias("publication_number")).agg(
            F.sum("count").alias(count_col),
            (1 - F.sum(n * n) / (F.sum(n) * F.sum(n))).alias(measure_col),
        )

    return (
        get_recorded_keys(patents)
        .join(
            compute_diversity("citing", "cited", "n_references", "originality"),
            "publication_number",
            "left",
        )
        .join(
            compute_diversity("cited", "citing", "n_citers", "generality"),
            "publication_number",
            "left",
        )
        .fillna(0, ["n_references", "n_citers"])
        .select(
            "publication_number",
            "n_references",
            "n_citers",
            "originality",
            "generality",
        )
    )


def text_novelty(patents: DataFrame, years: DataFrame) -> DataFrame:
    """Count each dated patent's term pairs, the new pairs unseen in earlier years, and their reuses in later years.

    This follows Arts, Hou and Gomez (2021). A pair containing a term unique to one patent is always new and never
    reused, so only pairs of shared terms are generated. Pair occurrences are never shuffled as individual rows.
    """
    terms = array_distinct(
        F.filter(words(*SUBJECT_FIELDS), lambda word: length(word) >= MIN_TERM_LETTERS)
    )
    records = get_current_records(
        patents, array_join(terms, " ").alias("terms")
    ).select(
        "publication_number",
        monotonically_increasing_id().alias("patent"),
        array_remove(split("terms", " "), "").alias("terms"),
    )
    dated_patents = records.join(
        years.select("publication_number", "year").dropna(), "publication_number"
    )
    dated_patents = materialize(
        dated_patents.withColumn("n_pairs", _n_pairs("size(terms)"))
    )

    is_new = col("year") == col("first_year")
    pair_stats = (
        _shared_term_pairs(dated_patents)
        .where(col("n_later") > 0)
        .groupBy("patent")
        .agg(
            count_if(~is_new).alias("n_old_pairs"),
            F.sum(when(is_new, col("n_later"))).alias("n_reuses"),
        )
    )
    return dated_patents.join(pair_stats, "patent", "left").select(
        "publication_number",
        "year",
        "n_pairs",
        (col("n_pairs") - zeroifnull("n_old_pairs")).alias("n_new_pairs"),
        zeroifnull("n_reuses").alias("n_reuses"),
    )


def _n_pairs(n_terms: str) -> Column:
    return expr(f"bigint({n_terms}) * ({n_terms} - 1) div 2")


def _shared_term_pairs(dated_patents: DataFrame) -> DataFrame:
    """Return one row per patent and pair of shared terms, with the pair's ``first_year`` and ``n_later`` reuses."""
    n_rare_pairs = F.sum(_n_pairs("size(codes)") - _n_pairs("n_common"))
    term_lists, metrics = materialize_with_metrics(
        _shared_terms(dated_patents), n_rare_pairs=zeroifnull(n_rare_pairs)
    )
    return _common_term_pairs(term_lists).unionByName(
        _rare_term_pairs(term_lists, metrics["n_rare_pairs"] // _PAIRS_PER_TASK + 1)
    )


def _shared_terms(dated_patents: DataFrame) -> DataFrame:
    """Encode the terms each patent shares with others as ``codes``, most frequent first, with their ``n_parts``."""
    occurrences = dated_patents.select(
        "patent", "year", size("terms").alias("n_terms"), explode("terms").alias("term")
    )
    term_counts = occurrences.groupBy("term").agg(
        count("*").alias("n_patents"), F.sum("n_terms").alias("most_pairs")
    )
    vocabulary = add_row_numbers(
        materialize(term_counts.where(col("n_patents") > 1)),
        [desc("n_patents"), "term"],
        "code",
    )
    n_parts = ceil(col("most_pairs") / _PAIRS_PER_PART).cast("int").alias("n_parts")
    encoded = skew_safe_join(
        occurrences, vocabulary.select("term", col("code").cast("int"), n_parts), "term"
    )
    term_lists = encoded.groupBy("patent", "year").agg(
        sort_array(collect_list(struct("code", "n_parts"))).alias("terms"),
        count_if(col("code") < _COMMON_TERMS).cast("int").alias("n_common"),
    )
    return term_lists.select(
        "patent", "year", col("terms.code").alias("codes"), "terms.n_parts", "n_common"
    )


def _common_term_pairs(term_lists: DataFrame) -> DataFrame:
    """Return the pairs of two common terms, with their history.

    These pairs are a small set of hot keys, so their history is broadcast to avoid shuffling the occurrences.
    Generating them three times is cheaper than aggregating by year, which would multiply each task's shuffle output.
    """
    terms = term_lists.select(
        "*", posexplode(F.slice("codes", 1, "n_common")).alias("at", "a")
    )
    pairs = terms.select(
        "patent", "year", "a", explode(F.slice("codes", 1, "at")).alias("b")
    )
    pair_keys = ["a", "b"]
    pair_stats = pairs.groupBy(*pair_keys).agg(
        F.min("year").alias("first_year"), count("*").alias("n_uses")
    )
    first_year_pairs = pairs.join(broadcast(pair_stats), pair_keys).where(
        col("year") <= col("first_year")
    )
    history = first_year_pairs.groupBy(*pair_keys, "first_year").agg(
        (F.max("n_uses") - count("*")).alias("n_later")
    )
    return pairs.join(broadcast(history), pair_keys).select(*_PAIR_HISTORY_COLUMNS)


def _rare_term_pairs(term_lists: DataFrame, n_tasks: int) -> DataFrame:
    """Return the pairs that contain at least one rare term, with their history.

    Each pair is shuffled inside its rarer term's co-occurrence list and exploded in the task that holds all its
    occurrences. The lists are partitioned by a subset of the window keys, so the window needs no extra shuffle.
    """
    partition_keys = ["a", "part"]
    year = col("year")
    partitioned = _repartition_at_least(
        _build_cooccurrence_lists(term_lists, n_tasks // _SORT_TASKS_PER_LIST_TASK),
        n_tasks,
        *partition_keys,
    ).sortWithinPartitions(*partition_keys)
    pairs = partitioned.select("*", explode("partners").alias("b"))
    pair_window = Window.partitionBy(*partition_keys, "b")
    pairs = pairs.withColumn("first_year", F.min(year).over(pair_window))
    return pairs.withColumn(
        "n_later", count_if(year > col("first_year")).over(pair_window)
    ).select(*_PAIR_HISTORY_COLUMNS)


def _build_cooccurrence_lists(term_lists: DataFrame, n_tasks: int) -> DataFrame:
    """For each rare term ``a`` of a patent, list the preceding terms as ``partners``, one row per bucket (``part``)."""

    def get_bucket(term_code: Column) -> Column:
        return term_code % col("n_parts")

    chunk_starts = explode(
        sequence(col("n_common") + 1, size("codes"), lit(_TERMS_PER_PIECE))
    )
    chunks = term_lists.where(size("codes") > col("n_common")).withColumn(
        "start", chunk_starts
    )
    first_terms = posexplode(F.slice("codes", "start", _TERMS_PER_PIECE)).alias(
        "at", "a"
    )
    terms = _repartition_at_least(chunks, n_tasks, "patent", "start").select(
        "*", first_terms
    )
    position = col("start") + col("at")
    terms = terms.withColumns(
        {
            "partners": F.slice("codes", 1, position - 1),
            "n_parts": element_at("n_parts", position),
        }
    )
    bucketed = terms.withColumn(
        "part", explode(array_distinct(transform("partners", get_bucket)))
    )
    bucket_terms = F.filter(
        "partners", lambda term_code: get_bucket(term_code) == col("part")
    )
    return bucketed.select(
        "patent", "year", "a", "part", bucket_terms.alias("partners")
    )


def _repartition_at_least(rows: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition like ``repartition_for_fan_out``, but into ``n_tasks`` if that exceeds the session's parallelism."""
    return (
        rows.repartition(n_tasks, *keys)
        if n_tasks > parallelism(rows.sparkSession)
        else repartition_for_fan_out(rows, *keys)
    )
