"""Detection of benchmark items in documents, even when their numbers, names and units have been changed.

Documents and items are converted to templates, whose sliding windows are joined by hash. Windows that align a document
with an item at the same offset are then verified slot by slot: a re-parameterised question fills its slots consistently,
whereas a chance match does not. Only those windows are shuffled, and item values are joined in only for alignments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    forall,
    get,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from patentloom.llm.benchmark_index import (
    PREFIX_TOKENS,
    BenchmarkIndex,
    prefix_hash,
    index_benchmark,
    window_hash,
)
from patentloom.llm.columns import document_key, window_slice, let, text_or_empty
from patentloom.llm.rare_findings import (
    broadcast_if_small,
    fits_broadcast,
    partition_by_keys,
    with_sparse_findings,
    exclude_keys,
)
from patentloom.llm.settings import configure_corpus_session
from patentloom.llm.templates import (
    NAME,
    QUANTITY,
    slots_consistent,
    extract_templates,
    tokenize,
)
from patentloom.persistence.scratch import materialize_scoped


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    An item is leaked if its matching windows of ``window`` tokens contain at least ``min_shared`` of its own tokens
    unchanged. It is also leaked if they cover at least ``min_coverage`` of its own tokens and contain ``min_literals``
    unchanged tokens; an item shorter than ``min_literals`` must match verbatim. An item's own tokens exclude
    boilerplate, such as instructions, that occurs in more than ``max_owners`` items.
    """

    window: int = 8
    min_shared: int = 13
    min_coverage: float = 0.8
    min_literals: int = 4
    max_owners: int = 3

    def __post_init__(self):
        if (
            self.window < PREFIX_TOKENS
            or min(self.min_shared, self.min_literals, self.max_owners) < 1
        ):
            raise ValueError(
                f"{self} needs positive numbers and a window of at least {PREFIX_TOKENS}"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the benchmark items (``item_id``, ``text``) in each document.

    Each leak has the ``item_id``, the ``coverage`` of the item's own tokens, the number of those left unchanged
    (``n_shared``) and a ``reparameterised`` flag. If items tie because they are identical in everything the document
    retains, the smallest id is reported. Matching ignores case, whitespace and punctuation, except for operators between
    operands. ``find_short_items`` lists the items that are too short to search for within a text.

    Null and empty documents are clean, and rows with a null or duplicate id are each checked against their own text.
    Texts may be of any length, other columns pass through unless overwritten, and empty input gives empty output.
    """
    return with_sparse_findings(
        docs,
        document_key(id_col, text_col),
        _find_leaks_by_document(docs, benchmark, thresholds, id_col, text_col),
        lambda result: {
            "contaminated": result.isNotNull(),
            "leaks": coalesce(result["leaks"], array()),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    leaks = _find_leaks_by_document(docs, benchmark, thresholds, id_col, text_col)
    return exclude_keys(docs, document_key(id_col, text_col), leaks)


def find_short_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``n_tokens`` of items with fewer than three tokens, which almost any text would contain.

    Such an item only matches a document that consists of nothing else, and an item with no tokens never matches.
    """
    token_counts = benchmark.select(
        "item_id", size(tokenize(text_or_empty("text"))).alias("n_tokens")
    )
    return token_counts.where(col("n_tokens") < PREFIX_TOKENS)


def _find_leaks_by_document(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds,
    id_col: str,
    text_col: str,
) -> DataFrame:
    def build_leaks() -> DataFrame:
        index = index_benchmark(benchmark, thresholds.window, thresholds.max_owners)
        texts = docs.select(
            document_key(id_col, text_col), text_or_empty(text_col).alias("text")
        )
        overlaps = _aggregate_overlaps(
            _find_consistent_alignments(_find_matching_windows(texts, index), index)
        )
        has_literals = col("n_unchanged") >= least(
            "length", lit(thresholds.min_literals)
        )
        meets_coverage = (col("coverage") >= thresholds.min_coverage) & has_literals
        leaked = overlaps.where(
            (col("n_shared") >= thresholds.min_shared) | meets_coverage
        )
        leak = struct(
            col("item.id").alias("item_id"), "coverage", "n_shared", "reparameterised"
        )
        ranking_key = struct("coverage", ~col("reparameterised"), "n_shared")
        best_matches = leaked.groupBy("doc", "item").agg(
            max_by(leak, ranking_key).alias("leak")
        )
        return best_matches.groupBy("doc").agg(
            sort_array(collect_list("leak")).alias("leaks")
        )

    return materialize_scoped(configure_corpus_session(docs.sparkSession), build_leaks)


def _find_matching_windows(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join document windows to the index by hash, giving each match's ``doc``, values (``found``), ``family`` and ``place``.

    Windows are projected out of their document row before any shuffle. If the index is too large to broadcast, every
    width is tried at every start position, and the hashes are prefiltered with a bitmap.
    """
    starts = explode(sequence(lit(0), size("template") - 1))
    positions = extract_templates(texts, distinct=True).withColumn("start", starts)
    can_broadcast = fits_broadcast(index.windows)
    if can_broadcast:
        positions = positions.withColumn("head", prefix_hash()).join(
            broadcast(index.heads), "head"
        )
    else:
        [widths] = (
            index.heads.select(explode("widths").alias("width"))
            .agg(collect_set("width"))
            .first()
        )
        positions = positions.withColumn("widths", lit(widths))
    is_full_text = col("width") == size("template")
    windows = positions.withColumn("width", explode("widths")).where(
        (col("width") >= PREFIX_TOKENS) | is_full_text
    )
    hashed = windows.select(
        window_hash().alias("hash"),
        "doc",
        "start",
        window_slice("values").alias("found"),
    )
    if can_broadcast:
        return hashed.join(broadcast(index.windows), "hash")
    return partition_by_keys(hashed, col("hash"), index.windows)[0].join(
        index.windows.hint("merge"), "hash"
    )


def _find_consistent_alignments(matches: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the alignments whose slots are consistent, with their covered (``places``) and ``unchanged`` item positions."""
    offset = (col("start") - col("place")).alias("offset")
    tokens = matches.select(
        "doc", "family", offset, "place", posexplode("found").alias("at", "found")
    )
    aligned_token = struct((col("place") + col("at")).alias("place"), "found")
    alignments = tokens.groupBy("doc", "family", "offset").agg(
        collect_set(aligned_token).alias("cells")
    )
    token_pairs = transform(
        "cells", lambda token: token.withField("asked", get("asked", token["place"]))
    )
    compared = alignments.join(broadcast_if_small(index.families), "family").withColumn(
        "cells", token_pairs
    )
    unchanged = F.filter("cells", lambda pair: pair["asked"] == pair["found"])["place"]
    compared = compared.withColumns(
        {"places": col("cells.place"), "unchanged": unchanged}
    )

    def all_consistent(slots: Column) -> Column:
        return forall(
            slots,
            lambda left: forall(
                slots, lambda right: (left >= right) | slots_consistent(left, right)
            ),
        )

    slots = F.filter(
        "cells",
        lambda pair: pair["asked"].startswith(NAME)
        | pair["asked"].startswith(QUANTITY),
    )
    substitutions = array_distinct(
        transform(slots, lambda slot: slot.dropFields("place"))
    )
    return compared.where(
        (size("unchanged") == size("places")) | let(substitutions, all_consistent)
    )


def _aggregate_overlaps(alignments: DataFrame) -> DataFrame:
    """Aggregate overlap per document and family across all alignments, so an inserted word barely reduces coverage."""

    def count_distinct_positions(positions: Column | str) -> Column:
        return size(array_distinct(flatten(collect_set(positions))))

    with_sizes = alignments.withColumns({"length": size("asked"), "n_own": size("own")})
    return with_sizes.groupBy("doc", "family", "item", "length", "n_own").agg(
        (
            count_distinct_positions(array_intersect("places", "own")) / col("n_own")
        ).alias("coverage"),
        count_distinct_positions(array_intersect("unchanged", "own")).alias("n_shared"),
        count_distinct_positions("unchanged").alias("n_unchanged"),
        (
            count_distinct_positions("unchanged") < count_distinct_positions("places")
        ).alias("reparameterised"),
    )
