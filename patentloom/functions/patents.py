"""Column expressions for patent numbers, citation markers and the counts declared on a page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from patentloom.functions.text import strip
from patentloom.schemas import TOMBSTONE_STATUS

DEFAULT_SITE = "https://patents.example"

#: Maps each footnote marker on a cited number to the citation's origin. Earlier entries take precedence.
ORIGIN_MARKERS = {"*": "examiner", "†": "third_party", "‡": "family_to_family"}


def page_url(publication_number: Column, site: str = DEFAULT_SITE) -> Column:
    """Build the URL of a patent's English page, or null if the publication number is null."""
    return concat(
        lit(f"{site}/patent/"), publication_number, lit("/en?oq="), publication_number
    )


def office_code(document: Column) -> Column:
    """Extract the two-character code of the issuing country or patent office."""
    return substring(document, 1, 2)


def is_dutch(publication_number: Column) -> Column:
    """Check whether a page uses the Dutch layout. All others, including those with a null number, use the US layout."""
    return office_code(publication_number).eqNullSafe("NL")


def is_tombstone(status: Column) -> Column:
    """Check whether a stored row marks a page that was not found. A null status is not a tombstone."""
    return status.eqNullSafe(TOMBSTONE_STATUS)


def compact_citation_number(cell: Column) -> Column:
    """Normalize a cited number for storage: remove spaces and line feeds, but keep the kind code and markers."""
    return strip(replace(replace(cell, lit(" ")), lit("\n")))


def citation_origin(number: Column) -> Column:
    """Return a citation's origin based on its marker, or an empty string if it has no marker."""
    origin_cases = [
        when(number.contains(marker), origin)
        for marker, origin in ORIGIN_MARKERS.items()
    ]
    return coalesce(*origin_cases, lit(""))


def remove_origin_markers(text: Column) -> Column:
    for marker in ORIGIN_MARKERS:
        text = replace(text, lit(marker))
    return text


def document_key(number: Column) -> Column:
    """Normalize a cited number into a join key for publication numbers: ``US3320675B2*`` becomes ``US3320675``."""
    return regexp_replace(
        remove_origin_markers(number), r"[A-Z](?<=[0-9].)[0-9]?\z", ""
    )


def literature_title(entry: Column) -> Column:
    """Remove examiner asterisks and surrounding whitespace from a literature entry. Dagger markers are kept."""
    return strip(replace(entry, lit("*")))


def parenthesised_count(label: Column) -> Column:
    """Parse the 32-bit integer after the first ``(`` of a label such as ``Cited By (7)``, or return null."""
    count_text = strip(regexp_extract(label, r"\(([^()]*)", 1))
    return regexp_extract(count_text, r"\A[+-]?[0-9]+\z", 0).try_cast("int")


def claims_heading_count(heading: Column) -> Column:
    """Parse n from ``Claims (n)``, or return 0 if the heading is missing or has no count."""
    return coalesce(
        regexp_extract(heading, r"Claims \(([0-9]{1,9})\)", 1).try_cast("int"), lit(0)
    )
