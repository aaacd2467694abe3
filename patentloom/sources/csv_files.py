"""Record-level reading of CSV files, including very large or malformed ones.

Spark's CSV source can either split a file across tasks or allow multiline fields, and it auto-detects line endings.
This module reads files as lines, in input splits. A line terminates a record unless it ends inside quotes, which
depends only on the line and its starting quote state. Each split is scanned for both starting states, and a prefix scan
over the per-split results then resolves the actual one. The records match those of ``split_csv_records``.

An unclosed quote turns the rest of its file into one record. If that record spans several lines, they are not joined.
Each becomes a row with the record number and a line index, ``open_line``, which is null for all other records.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    last,
    lead,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from patentloom.functions.csv_text import has_unclosed_quote
from patentloom.operators.joins import skew_safe_join
from patentloom.persistence.scratch import materialize
from patentloom.sources.files import FileSet, split_batch_by_keys

_SPLIT_KEY = ["file", "split"]
#: The possible starting states of a line or split: outside or inside quotes.
_QUOTE_STATES = {"outside": False, "inside": True}
_SPLIT_SUMMARY_SCHEMA = """file string, split long, text_size long, line_no long, is_return boolean, n_bytes long,
    n_begun_outside long, ends_outside boolean, n_begun_inside long, ends_inside boolean"""
_SPLIT_SCAN_SCHEMA = "begins_outside boolean, n_begun_outside long, begins_inside boolean, n_begun_inside long"


def read_csv_records(
    spark: SparkSession, paths: str | Sequence[str], separator: str
) -> DataFrame:
    """Read plain or compressed files as ``file``, ``record_no``, ``record`` and ``open_line``. A header is record 0."""
    return split_records(FileSet(spark, paths).lines(), separator)


def count_records(
    lines: DataFrame, separator: str, with_sizes: bool = False
) -> DataFrame:
    """Return ``n_records``, including the header, for each ``file`` in the output of ``FileSet.lines``.

    Each task summarizes its splits for both starting quote states, and only the summaries are shuffled. No text is
    materialized and no record is assembled, so an unclosed quote costs no memory.
    ``with_sizes`` adds ``text_size`` for uncompressed files, and ``n_bytes``, the total size of lines and terminators.
    """
    line_flags = (
        _classify_lines(lines, lit(separator))
        .withColumn("is_return", col("line") == "\r")
        .drop("line")
    )
    file_window = Window.partitionBy("file").orderBy("split", "line_no")
    begins_inside = col("begins_inside")
    summaries = _with_start_quote_state(
        line_flags.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA), file_window
    )
    has_trailing_cr = (
        col("is_return")
        & ~_select_by_quote_state("ends", begins_inside)
        & _lacks_final_newline(file_window)
    )
    n_record_starts = _select_by_quote_state("n_begun", begins_inside) + when(
        has_trailing_cr, 1
    ).otherwise(0)
    size_aggs = (
        [F.max("text_size").alias("text_size"), F.sum("n_bytes").alias("n_bytes")]
        if with_sizes
        else []
    )
    return (
        summaries.withColumn("n_begun", n_record_starts)
        .groupBy("file")
        .agg(F.sum("n_begun").alias("n_records"), *size_aggs)
    )


def stream_records(lines: DataFrame, separator: str) -> DataFrame:
    """Like ``split_records``, for small gzip files. One task reads each file in order, so nothing is materialized.

    The task buffers a record's lines until the record ends, which in the worst case is the entire file.
    """
    line_flags = _classify_lines(lines, lit(separator)).select(
        "file", "line", "ends_outside", "ends_inside"
    )
    return line_flags.mapInArrow(
        _assemble_records, "file string, record_no long, record string, open_line long"
    )


def split_records(lines: DataFrame, separator: str) -> DataFrame:
    """Group ``FileSet.lines`` into CSV records, returning ``file``, ``record_no``, ``record`` and ``open_line``.

    Each split is scanned by the task that reads it. The split offsets are materialized so that Spark can broadcast them
    if they are small enough, in which case only the text of multiline records is shuffled.
    """
    line_flags = _classify_lines(lines, lit(separator))
    scanned = materialize(
        line_flags.mapInArrow(
            _scan_splits,
            StructType([*line_flags.schema, *StructType.fromDDL(_SPLIT_SCAN_SCHEMA)]),
        )
    )
    with_offsets = skew_safe_join(scanned, _compute_split_offsets(scanned), _SPLIT_KEY)

    begins_inside = _select_by_quote_state("begins", col("split_begins_inside"))
    is_unterminated = col("line_no").eqNullSafe(col("unterminated_line"))
    # A CR is part of a line ending only when followed by LF. A lone CR at the end of a file counts as a record.
    is_trailing_cr = is_unterminated & ~begins_inside & (col("line") == "\r")
    n_record_starts = (
        col("n_earlier")
        + _select_by_quote_state("n_begun", col("split_begins_inside"))
        + is_trailing_cr.cast("int")
    )
    ends_inside = _select_by_quote_state("ends", begins_inside)
    text = (
        when(is_unterminated, col("line"))
        .when(ends_inside, concat("line", lit("\n")))
        .otherwise(regexp_replace("line", r"\r\z", ""))
    )
    open_line = when(
        col("line_no") >= col("open_from"), col("line_no") - col("open_from")
    )
    is_standalone = open_line.isNotNull() | (~begins_inside & ~ends_inside)
    fragments = with_offsets.withColumns(
        {
            "record_no": n_record_starts - 1,
            "record": text,
            "open_line": open_line,
            "is_row": is_standalone,
        }
    )

    joined_text = array_join(
        sort_array(collect_list(struct("split", "line_no", "record")))["record"], ""
    )
    multiline_records = (
        fragments.where("NOT is_row")
        .groupBy("file", "record_no")
        .agg(joined_text.alias("record"))
    )
    standalone_rows = fragments.where("is_row AND record != ''").select(
        "file", "record_no", "record", "open_line"
    )
    return standalone_rows.unionByName(multiline_records, allowMissingColumns=True)


def _select_by_quote_state(prefix: str, is_inside: Column) -> Column:
    return when(is_inside, col(f"{prefix}_inside")).otherwise(col(f"{prefix}_outside"))


def _with_start_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins_inside`` to each step (a run of lines), given every step's end state for both starting states.

    A step sets, toggles or preserves the quote state, so the state is the last value set XOR the toggles since then.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("ends_outside")
    from_inside = col("ends_inside")
    toggle_parity = col("flipped")
    with_parity = steps.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(preceding_rows) % 2 == 1
    )
    last_set_state = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(preceding_rows)
    return with_parity.withColumn(
        "begins_inside", coalesce(last_set_state, lit(False)) != toggle_parity
    ).drop("flipped")


def _classify_lines(lines: DataFrame, separator: Column) -> DataFrame:
    """Flag whether each line can start a record, and whether it ends inside quotes for each starting state."""
    line = make_valid_utf8("line")
    return lines.select(
        *_SPLIT_KEY,
        when(~col("file").endswith(".gz"), col("size")).alias("text_size"),
        "line_no",
        (octet_length("line") + 1).alias("n_bytes"),
        line.alias("line"),
        (~line.isin("", "\r")).alias("has_text"),
        (line.contains('"') & has_unclosed_quote(line, separator)).alias(
            "ends_outside"
        ),
        (
            ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line), separator)
        ).alias("ends_inside"),
    )


def _compute_end_quote_states(lines: pa.RecordBatch, begins_inside: bool) -> np.ndarray:
    """Return whether each consecutive line ends inside quotes, using the same rule as ``_with_start_quote_state``."""
    from_outside, from_inside = (
        np.asarray(lines[f"ends_{state}"]) for state in _QUOTE_STATES
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_set_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_set_idx < 0,
            begins_inside,
            (from_outside ^ toggle_parity)[last_set_idx],
        )
        ^ toggle_parity
    )


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per batch and split, including the position of its last line."""
    for lines in (
        lines for batch in batches for lines in split_batch_by_keys(batch, *_SPLIT_KEY)
    ):
        summary = {
            name: lines[name][-1:]
            for name in (*_SPLIT_KEY, "text_size", "line_no", "is_return")
        }
        summary["n_bytes"] = [pc.sum(lines["n_bytes"])]
        for state, begins_inside in _QUOTE_STATES.items():
            end_states = _compute_end_quote_states(lines, begins_inside)
            starts_record = np.asarray(lines["has_text"]) & ~np.append(
                begins_inside, end_states[:-1]
            )
            summary |= {
                f"n_begun_{state}": [np.count_nonzero(starts_record)],
                f"ends_{state}": end_states[-1:],
            }
        yield pa.record_batch(summary)


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        lines for batch in batches for lines in split_batch_by_keys(batch, "file")
    )
    for file, file_slices in groupby(slices, lambda lines: lines["file"][0].as_py()):
        record_offset = 0
        for records, is_unclosed in _iter_records(file_slices):
            indices = np.arange(len(records))
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(records)),
                    "record_no": (
                        np.full_like(indices, record_offset)
                        if is_unclosed
                        else record_offset + indices
                    ),
                    "record": records,
                    "open_line": (
                        indices if is_unclosed else pa.nulls(len(records), pa.int64())
                    ),
                }
            )
            record_offset += len(records)


def _iter_records(
    file_slices: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield the records completed in each slice of a file, then any unclosed record's lines, flagged if multiline."""
    buffered_lines = []
    for lines in file_slices:
        end_offsets = (
            np.flatnonzero(~_compute_end_quote_states(lines, bool(buffered_lines)))
            + 1
            + sum(map(len, buffered_lines))
        )
        buffered_lines.append(lines["line"])
        if len(end_offsets):
            texts = pa.concat_arrays(buffered_lines)
            records = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, end_offsets), texts),
                pa.scalar("\n", texts.type),
            )
            records = pc.if_else(
                pc.ends_with(records, "\r"),
                pc.utf8_slice_codeunits(records, 0, -1),
                records,
            )
            yield records.filter(pc.not_equal(records, "")), False
            buffered_lines = (
                [texts[end_offsets[-1] :]] if end_offsets[-1] < len(texts) else []
            )
    if buffered_lines:
        unclosed_lines = pa.array(
            [f"{line}\n" for chunk in buffered_lines for line in chunk.to_pylist()]
        )
        yield unclosed_lines, len(unclosed_lines) > 1


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's starting quote state and running count of record starts, for both start states of its split."""
    slices = (
        lines for batch in batches for lines in split_batch_by_keys(batch, *_SPLIT_KEY)
    )
    for _, split_slices in groupby(
        slices, lambda lines: [lines[name][0] for name in _SPLIT_KEY]
    ):
        is_inside = dict(_QUOTE_STATES)
        record_offsets = dict.fromkeys(_QUOTE_STATES, 0)
        for lines in split_slices:
            for state in _QUOTE_STATES:
                end_states = _compute_end_quote_states(lines, is_inside[state])
                start_states = np.append(is_inside[state], end_states[:-1])
                n_record_starts = record_offsets[state] + np.cumsum(
                    np.asarray(lines["has_text"]) & ~start_states
                )
                is_inside[state], record_offsets[state] = (
                    end_states[-1],
                    n_record_starts[-1],
                )
                lines = lines.append_column(
                    f"begins_{state}", start_states
                ).append_column(f"n_begun_{state}", n_record_starts)
            yield lines


def _lacks_final_newline(file_window: WindowSpec) -> Column:
    """Return whether a run of lines is the last one in a file that has no trailing newline."""
    # In such a file, the line lengths sum to the file size plus one byte, minus three if a BOM was skipped.
    return (F.sum("n_bytes").over(file_window) - col("text_size")).isin(1, -2) & lead(
        "split"
    ).over(file_window).isNull()


def _compute_split_offsets(scanned: DataFrame) -> DataFrame:
    """Compute each split's starting quote state, its record offset, and which line, if any, lacks a newline.

    If the file ends in an unclosed multiline record, ``open_from`` is its first line, in this split's line numbering.
    """
    splits = scanned.groupBy(*_SPLIT_KEY, "text_size").agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_lines"),
        F.max("line_no").alias("last_line"),
        *[
            F.max(f"n_begun_{state}").alias(f"n_begun_{state}")
            for state in _QUOTE_STATES
        ],
        *[
            F.max(when(~col(f"begins_{state}"), col("line_no"))).alias(
                f"last_start_{state}"
            )
            for state in _QUOTE_STATES
        ],
        *[
            max_by(
                _select_by_quote_state("ends", col(f"begins_{state}")), "line_no"
            ).alias(f"ends_{state}")
            for state in _QUOTE_STATES
        ],
    )
    file_window = Window.partitionBy("file").orderBy("split")
    begins_inside = col("begins_inside")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_record_starts = _select_by_quote_state("n_begun", begins_inside)
    file_end = col("file_end")
    n_following_lines = F.sum("n_lines").over(full_file_window) - F.sum("n_lines").over(
        file_window
    )
    n_continuation_lines = F.min(
        file_end - _select_by_quote_state("last_start", begins_inside)
    ).over(full_file_window)
    has_unclosed_record = last(_select_by_quote_state("ends", begins_inside)).over(
        full_file_window
    ) & (n_continuation_lines > 0)
    return (
        _with_start_quote_state(splits, file_window)
        .withColumn("file_end", col("last_line") + n_following_lines)
        .select(
            *_SPLIT_KEY,
            begins_inside.alias("split_begins_inside"),
            (F.sum(n_record_starts).over(file_window) - n_record_starts).alias(
                "n_earlier"
            ),
            when(_lacks_final_newline(file_window), col("last_line")).alias(
                "unterminated_line"
            ),
            when(has_unclosed_record, file_end - n_continuation_lines).alias(
                "open_from"
            ),
        )
    )
