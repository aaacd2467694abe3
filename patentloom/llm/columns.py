"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from patentloom.functions import text as text_functions

#: A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Regex character class ranges for scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def find_all(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, with a fast path for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(text_functions.ascii_lower(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in an array function, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def explode_sliding_windows(
    df: DataFrame, tokens_col: str, widths: Sequence[int]
) -> DataFrame:
    """Return one row per sliding window over the ``tokens_col`` array, with its 0-based ``start`` and its ``width``."""
    with_width = df.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    last_start = size(tokens_col) - col("width")
    return with_width.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def window_slice(tokens_col: str) -> Column:
    """Slice an array to the window given by the ``start`` and ``width`` columns of ``explode_sliding_windows``."""
    return F.slice(tokens_col, col("start") + 1, col("width"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the ``doc`` key from the id and a text hash, so ids may be null or non-unique. Duplicate rows share a key."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("wording")
    ).alias("doc")


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns returned by ``derive_columns(value)``, evaluating ``value`` once per row."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    join_hint: str = "merge",
) -> DataFrame:
    """Left-join ``results`` and add the columns that ``derive_columns`` builds from the result struct (null if unmatched).

    The first column of ``results`` must be unique and is joined to ``join_key``. ``results`` should be materialized so
    that Spark can split skewed keys. By default it is never broadcast: it grows with the corpus, and its compressed
    file size is a poor estimate of its size in memory.
    """
    key_col = unused_column_name(df)
    # Project the key into its own column so that the text it is derived from does not have to be shuffled.
    keyed = df.withColumn(key_col, join_key)
    result_col = unused_column_name(keyed)
    result_structs = results.select(struct("*").alias(result_col)).hint(join_hint)
    result = col(result_col)
    joined = keyed.join(
        result_structs, col(key_col) == result[results.columns[0]], "left"
    )
    return joined.withColumns(dict(derive_columns(result))).drop(key_col, result_col)


def unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns), default=0))
