"""Prepare raw worklists: key cleaning, ordering, range selection, sharding and worker assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    when,
)

from patentloom.functions.cells import integer_value, parse_decimal, present, round_down
from patentloom.functions.patents import DEFAULT_SITE, page_url
from patentloom.operators.joins import skew_safe_join, union_with_label
from patentloom.operators.ordering import first_per_key, add_row_numbers
from patentloom.operators.stored import get_settled_keys
from patentloom.schemas import get_worklist_layout

SHARD_SIZE = 10_000
#: Ranges ending at or before this position use a top-k instead of a full sort.
_SHORT_PREFIX = 100_000


def deduplicate_worklist(worklist: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``src_order``, the key and ``columns`` from the first row per key. Missing keys are dropped."""
    valid_rows = worklist.select("src_order", key, *columns).where(
        present(col(key)).isNotNull()
    )
    return first_per_key(valid_rows, [key], ["src_order"])


def clean_worklist(
    worklist: DataFrame, country: str, *columns: str, numeric: bool = False
) -> DataFrame:
    """Deduplicate a country's worklist, keeping ``columns`` and adding ``original_number`` and ``publication_number``.

    Dutch keys, and US keys when ``numeric`` is set, must be numeric and are normalized to their integer value.
    Deduplication runs before normalization, so ``007`` and ``7`` both keep a position and map to the same patent.
    """
    key = get_worklist_layout(country).key
    number = (
        integer_value(col(key)).cast("string")
        if numeric or country == "NL"
        else col(key)
    )
    deduplicated = deduplicate_worklist(
        worklist.where(number.isNotNull()), key, *columns
    ).withColumn("original_number", number)
    return deduplicated.withColumn(
        "publication_number", concat(lit(country), "original_number")
    )


def validate_range(from_index: int, to_index: int | None) -> None:
    if from_index < 0 or (to_index is not None and to_index < 0):
        raise ValueError(
            f"list positions cannot be negative: from {from_index} to {to_index}"
        )


def filter_index_range(
    df: DataFrame, from_index: int = 0, to_index: int | None = None
) -> DataFrame:
    """Keep rows with ``row_idx`` in ``[from_index, to_index)``. There is no upper bound if ``to_index`` is None."""
    validate_range(from_index, to_index)
    filtered = df.where(col("row_idx") >= from_index)
    return filtered if to_index is None else filtered.where(col("row_idx") < to_index)


def assign_list_positions(
    worklist: DataFrame,
    country: str,
    newest_first: bool = False,
    to_index: int | None = None,
) -> DataFrame:
    """Clean the worklist and assign each patent a zero-based ``row_idx``, up to but excluding ``to_index``.

    Rows follow file order by default. ``newest_first`` keeps only numeric keys and sorts by ``year`` descending,
    nulls last, breaking ties by file order. Positions depend only on the worklist, never on stored data, so
    a range selects the same patents in every run.
    """
    validate_range(0, to_index)
    if newest_first:
        cleaned = clean_worklist(
            worklist.withColumn("year", parse_decimal(col("year"))),
            country,
            "year",
            numeric=True,
        )
        sort_cols = [desc_nulls_last("year"), "src_order"]
    else:
        cleaned = clean_worklist(worklist, country)
        sort_cols = ["src_order"]
    cleaned = cleaned.drop(get_worklist_layout(country).key)
    if to_index is not None and to_index <= _SHORT_PREFIX:
        cleaned = cleaned.orderBy(*sort_cols).limit(to_index)
    return filter_index_range(add_row_numbers(cleaned, sort_cols), 0, to_index)


def range_shard_name(
    country: str, row_idx: Column, shard_size: int = SHARD_SIZE
) -> Column:
    """Return the name of the shard containing ``row_idx``, such as ``US_10000_20000``."""
    if shard_size < 1:
        raise ValueError("a shard holds at least one position")
    start = round_down(row_idx, shard_size)
    return concat_ws("_", lit(country), start, start + shard_size)


def get_list_years(worklist_us: DataFrame) -> DataFrame:
    """Return ``year`` and ``firm`` from each patent's first row in the US worklist. Unknown values are null."""
    year = integer_value(col("year"))
    typed = worklist_us.withColumns(
        {
            "year": when(year.between(1, 9999), year).cast("int"),
            "firm": present(col("firm")),
        }
    )
    return clean_worklist(typed, "US", "year", "firm").select(
        "publication_number", "year", "firm"
    )


def get_industry_codes(worklist_prepared: DataFrame) -> DataFrame:
    """Return the first non-missing ``sic`` code for each patent in the prepared worklist."""
    with_sic = worklist_prepared.where(
        present(col("sic")).isNotNull() & col("publication_number").isNotNull()
    )
    sic_codes = with_sic.select("publication_number", "sic", "src_order")
    return first_per_key(sic_codes, ["publication_number"], ["src_order"]).drop(
        "src_order"
    )


def build_worker_queue(
    worklist_prepared: DataFrame,
    patents: DataFrame,
    n_workers: int,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Assign the prepared worklist's new and previously not-found patents to workers round-robin.

    All assignments come from one snapshot of the store, so they are disjoint and complete. Rows with
    duplicate or missing keys are kept.
    """
    if n_workers < 1:
        raise ValueError("at least one worker is needed")
    worklist_keys = worklist_prepared.select(
        "src_order", present(col("publication_number")).alias("publication_number")
    )
    queued = add_row_numbers(
        skew_safe_join(
            worklist_keys, get_settled_keys(patents), "publication_number", "left_anti"
        ),
        ["src_order"],
    )
    return queued.select(
        "src_order",
        "row_idx",
        pmod("row_idx", lit(n_workers)).cast("int").alias("worker"),
        "publication_number",
        page_url(col("publication_number"), site).alias("url"),
    )


def assign_chunks(worklist: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Add ``row_idx`` and group consecutive rows into chunks, numbered from 1 in ``file_no``."""
    if rows_per_chunk < 1:
        raise ValueError("a chunk holds at least one row")
    return add_row_numbers(worklist, ["src_order"]).withColumn(
        "file_no", expr(f"row_idx div {rows_per_chunk:d} + 1")
    )


def classify_worklist_rows(worklists: dict[str, DataFrame]) -> DataFrame:
    """Classify each row of the given countries' worklists by the outcome of numeric cleaning.

    ``verdict`` is the first match among ``missing``, ``repeat`` (duplicate raw key), ``not_numeric``,
    ``alias`` (duplicate numeric value, such as ``007`` after ``7``) and ``kept``. First occurrences are joined
    back on their unique list position, so a hot key causes no skew.
    """
    keys_by_country = {
        country: df.select(
            "src_order", col(get_worklist_layout(country).key).alias("raw_key")
        )
        for country, df in worklists.items()
    }
    rows = union_with_label(keys_by_country, "country").withColumn(
        "number", integer_value(col("raw_key"))
    )

    def get_first_occurrences(column: str) -> DataFrame:
        first_positions = rows.groupBy("country", column).agg(
            F.min("src_order").alias("src_order")
        )
        return first_positions.select(
            "country", "src_order", lit(True).alias(f"first_{column}")
        )

    verdict = (
        when(present(col("raw_key")).isNull(), "missing")
        .when(col("first_raw_key").isNull(), "repeat")
        .when(col("number").isNull(), "not_numeric")
        .when(col("first_number").isNull(), "alias")
        .otherwise("kept")
    )
    join_keys = ["country", "src_order"]
    flagged = rows.join(get_first_occurrences("raw_key"), join_keys, "left").join(
        get_first_occurrences("number"), join_keys, "left"
    )
    return flagged.select(*join_keys, "raw_key", verdict.alias("verdict"))
