"""Clean and tokenize free text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    try_url_decode,
)

#: Unicode whitespace, including the no-break space, plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
#: The same characters as a regex character class.
ANY_WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE))


def scrub(text: Column) -> Column:
    """Replace each ``;``, line feed and tab with a space, so that the text is safe for delimited output."""
    for delimiter in ";\n\t":
        text = replace(text, lit(delimiter), lit(" "))
    return text


def squeeze(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{ANY_WHITESPACE}+", " "))


def fold_fragments(fragments: Column) -> Column:
    """Concatenate an array of fragments as if ``scrub`` and ``strip`` were applied to the result after each append.

    Each fragment loses its trailing whitespace but keeps its leading whitespace: ``A pump; `` and
    ``A valve.`` become ``A pumpA valve.``. Processing each fragment only once keeps the cost linear.
    """
    return strip(
        array_join(transform(fragments, lambda fragment: _rstrip(scrub(fragment))), "")
    )


def _rstrip(text: Column) -> Column:
    # Prepend a sentinel "." to preserve leading whitespace. Spark has deprecated rtrim with a set of characters.
    return substr(strip(concat(lit("."), text)), lit(2))


def percent_decode(text: Column) -> Column:
    """Decode the ``%xx`` escapes in a path. Plus signs are kept; text with an invalid escape is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def words(*texts: Column | str) -> Column:
    """Tokenize the texts into lowercase runs of ASCII letters. Tokens never span two texts; nulls yield no tokens."""
    # Replace other characters before lowercasing, because some of them lowercase to ASCII letters.
    letters = regexp_replace(concat_ws(" ", *texts), "[^A-Za-z ]+", " ")
    return array_remove(split(lower(letters), " "), "")
