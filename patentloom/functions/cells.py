"""Parse numbers and dates from raw text cells. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when

#: The missing-value tokens that spreadsheets and pandas write to CSV cells.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's cast also accepts Java literals such as 12d and 0x1p3, which are not valid numbers in an input list.
_DECIMAL_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"
_EXACT_VALUE_LIMIT = 1e15


def present(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is a missing-value token."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal number as a double, if it is small enough for its integer part to be exact."""
    value = cell.try_cast("double")
    return when(
        cell.rlike(_DECIMAL_PATTERN) & (F.abs(value) < _EXACT_VALUE_LIMIT), value
    )


def integer_value(cell: Column) -> Column:
    """Truncate the result of ``parse_decimal`` to a long: ``007`` is 7, ``1e3`` is 1000 and ``-3.9`` is -3."""
    return parse_decimal(cell).cast("long")


def readable_count(cell: Column) -> Column:
    """Parse a stored total as an integer, if it consists solely of one to nine digits."""
    return when(cell.rlike(r"\A[0-9]{1,9}\z"), cell.try_cast("int"))


def parse_row_id(cell: Column) -> Column:
    """Parse an exported row id as a long, if it consists solely of one to eighteen digits."""
    return when(cell.rlike(r"\A[0-9]{1,18}\z"), cell.try_cast("long"))


def valid_date(cell: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(
        cell.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), cell.try_cast("date")
    )


def round_down(value: Column, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))
