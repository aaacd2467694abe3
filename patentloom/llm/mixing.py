"""Weighted source mixing in fixed-size blocks of words.

Each source's documents are shuffled with a seed, repeated once per *epoch*, and split into blocks. Output slots (the
``seat`` column) are apportioned to sources by the highest averages method. Consecutive slots form a shard, so every
shard has an integer quota per source. Each source fills its slots with blocks sampled in seeded order, epoch by epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patentloom.llm.apportionment import (
    apportion_blocks,
    replicate_sources,
    allocate_targets,
)
from patentloom.llm.columns import WORD_PATTERN, document_key, find_all, text_or_empty
from patentloom.llm.settings import configure_corpus_session
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.ordering import add_row_numbers, add_running_totals
from patentloom.persistence.scratch import materialize

_MAX_BLOCK_WORDS = 2_048
_BLOCKS_PER_SOURCE = 256


@dataclass(frozen=True)
class MixPlan:
    block_words: int
    #: Per input row: id, ``source``, ``size``, the source's ``source_size`` and ``target``, and the words ``taken``.
    documents: DataFrame
    #: The block count (``quota``) per ``shard`` and ``source``. Zero quotas are omitted.
    quotas: DataFrame
    #: Document slices: ``n_words`` words of ``doc`` starting at ``first_word``, placed at word ``offset`` of ``seat``.
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 4_096,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, using each word at most ``max_epochs`` times.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the zero-based source index in code
    point order with nulls last. Each source's word count is within about one block of its target. Blocks default to
    2,048 words, or fewer if the average source would get under 256 blocks. The mix is deterministic for a given input
    and seed.

    Text that is null or has no words has size 0 and contributes nothing, a null source is treated as its own source,
    and null or negative weights count as 0. Duplicate rows are counted separately, apportionment ties go to the
    earlier source, and long texts span multiple blocks. No other columns are read, so names cannot collide. Empty
    input gives an empty mix.
    """
    if (
        share < 0
        or min(max_epochs, blocks_per_shard, 1 if block_words is None else block_words)
        < 1
    ):
        raise ValueError(
            "share must not be negative, and max_epochs, block_words and blocks_per_shard be positive"
        )
    configure_corpus_session(docs.sparkSession)
    size = regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        F.col(source_col),
        document_key(id_col, text_col),
        size,
        monotonically_increasing_id(),
    )
    doc_sizes = materialize(doc_sizes.toDF("source", "doc", "size", "row"))

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(
        source_sizes, [asc_nulls_last("source")], "source_no"
    ).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "supply": F.col("source_size") * max_epochs,
        }
    )
    n_words, n_sources = sources.agg(
        zeroifnull(F.sum("source_size")), count("*")
    ).first()
    auto_block_words = int(share * n_words) // (max(n_sources, 1) * _BLOCKS_PER_SOURCE)
    block_words = block_words or max(1, min(auto_block_words, _MAX_BLOCK_WORDS))
    sources = allocate_targets(sources, share * n_words)

    slots = apportion_blocks(sources, block_words).withColumn(
        "shard", expr(f"seat div {blocks_per_shard}")
    )
    quotas = slots.groupBy("shard", "source_no").agg(count("*").alias("quota"))
    sources = materialize(_with_pool_sizes(sources, quotas, block_words))
    assignments = slots.join(
        _sample_blocks(sources, block_words, seed), ["source_no", "turn"]
    )

    sort_keys = [xxhash64(lit(seed), "doc"), "row"]
    doc_offsets = _join_sources(
        add_running_totals(doc_sizes, ["source"], sort_keys, {"end": F.col("size")}),
        sources,
    )
    pieces = materialize(
        _split_into_blocks(doc_offsets, block_words).join(
            assignments, ["source_no", "block"]
        )
    )
    documents = doc_offsets.join(
        pieces.groupBy("row").agg(F.sum("n_words").alias("taken")), "row", "left"
    ).select(
        F.col("doc.id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
    )
    return MixPlan(
        block_words,
        documents,
        quotas.join(sources, "source_no").select("shard", "source", "quota"),
        pieces.select(
            "shard", "seat", "source", "offset", "doc", "first_word", "n_words", "row"
        ),
    )


def render_blocks(
    plan: MixPlan, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each planned block's ``shard``, ``seat``, ``source`` and ``text``, with words joined by single spaces."""
    piece = struct("shard", "seat", "source", "offset", "first_word", "n_words")
    pieces_by_row = plan.pieces.groupBy("row", "doc").agg(
        collect_list(piece).alias("pieces")
    )
    texts = docs.select(
        document_key(id_col, text_col), text_or_empty(text_col).alias("text")
    ).dropDuplicates(["doc"])
    exploded = (
        skew_safe_join(pieces_by_row, texts, "doc")
        .withColumn("words", find_all(F.col("text")))
        .select("words", inline("pieces"))
    )
    piece_text = array_join(
        F.slice("words", F.col("first_word") + 1, "n_words"), " "
    ).alias("words")
    sorted_pieces = sort_array(collect_list(struct("offset", "words")))
    blocks = exploded.select("shard", "seat", "source", "offset", piece_text).groupBy(
        "shard", "seat", "source"
    )
    return blocks.agg(array_join(sorted_pieces["words"], " ").alias("text"))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(
        sources.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )


def _with_pool_sizes(
    sources: DataFrame, quotas: DataFrame, block_words: int
) -> DataFrame:
    """Add ``pool``, the number of candidate blocks that start within the epochs a source needs to fill its quotas."""
    totals = quotas.groupBy("source_no").agg(F.sum("quota").alias("n_blocks"))
    n_epochs = f"(n_blocks - 1) * {block_words} div nullif(source_size, 0) + 1"
    pool_size = expr(
        f"least((({n_epochs}) * source_size - 1) div {block_words} + 1, supply div {block_words})"
    )
    pool_size = when(F.col("n_blocks") > 0, pool_size).otherwise(0)
    return sources.join(totals, "source_no", "left").withColumn("pool", pool_size)


def _sample_blocks(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return every ``block`` in each source's pool with its zero-based position in the sampling order (``turn``)."""
    blocks = replicate_sources(sources, F.col("pool"), "block").select(
        "source_no",
        "block",
        expr(f"block * {block_words} div source_size").alias("epoch"),
        xxhash64(lit(seed), "source", "block").alias("lot"),
    )
    ranked = add_running_totals(
        blocks, ["source_no"], ["epoch", "lot", "block"], {"rank": lit(1)}
    )
    return ranked.select("source_no", "block", (F.col("rank") - 1).alias("turn"))


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one slice per ``block`` that it overlaps in its source's pool."""
    first_start = F.col("end") - F.col("size")
    last_word = F.col("pool") * block_words - 1
    docs_in_pool = doc_offsets.where((F.col("size") > 0) & (first_start <= last_word))
    occurrences = docs_in_pool.withColumn(
        "start", explode(sequence(first_start, last_word, "source_size"))
    )
    block_ids = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    start = F.col("start")
    block_start = F.col("block") * block_words
    low = greatest(start, block_start)
    high = least(start + F.col("size"), block_start + block_words)
    slice_cols = {
        "offset": low - block_start,
        "first_word": low - start,
        "n_words": high - low,
    }
    return occurrences.withColumn("block", explode(block_ids)).select(
        "source_no",
        "block",
        "source",
        "row",
        "doc",
        *[col.cast("int").alias(name) for name, col in slice_cols.items()],
    )
