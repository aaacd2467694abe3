"""Split CSV text stored in a column, tolerating malformed input.

``from_csv`` parses a single record with a known field count and hides parse errors. Validating a delivery
requires every record of a file, its actual field count, and whether it was truncated inside quotes.

A field that starts with a quote may contain separators, line breaks and doubled quotes, and extends to the
end of the text if it is never closed. All quantifiers are possessive, so matching takes linear time
and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^<sep>\r\n]++|\r(?!\n))*+'


def _build_pattern(template: str, separator: Column) -> Column:
    return replace(lit(template), lit("<sep>"), concat(lit("\\"), separator))


def split_csv_records(text: Column, separator: Column) -> Column:
    """Split CSV text into raw records, header first. Empty lines are skipped; null text yields an empty array."""
    record_pattern = _build_pattern(
        rf"({_FIELD_PATTERN}(?:<sep>{_FIELD_PATTERN})*+)(?:\r?\n|\z)", separator
    )
    return array_remove(
        regexp_extract_all(coalesce(text, lit("")), record_pattern, 1), ""
    )


def split_csv_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(separator, record),
        _build_pattern(f"<sep>({_FIELD_PATTERN})", separator),
        1,
    )
    return transform(raw_fields, _unquote)


def has_unclosed_quote(record: Column, separator: Column) -> Column:
    """Check whether a record ends inside a quoted field, as the last record of a truncated file may."""
    return regexp_like(
        record,
        _build_pattern(
            rf'\A(?:{_FIELD_PATTERN}<sep>)*+"{_QUOTED_CONTENT_PATTERN}\z', separator
        ),
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
