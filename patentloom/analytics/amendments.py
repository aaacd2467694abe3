"""Detect how later filings amend a patent's claims.

A single join pairs each filing's claim array with the stored claim array of its patent. The rest of the comparison is
row-local, so filings are independent of each other, and a patent with many filings only causes join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from patentloom.analytics.claims import parse_claim_arrays
from patentloom.functions.text import squeeze
from patentloom.operators.joins import skew_safe_join
from patentloom.operators.stored import (
    get_current_records,
    filter_by_patents,
    get_stored_keys,
)

_CANCELLED_PATTERN = r"(?i)\A\(cancell?ed\)\W*\z"


def compare_claims(filings: DataFrame, patents: DataFrame) -> DataFrame:
    """Return one row per filing and ``claim_no`` found in the filing's ``claims`` or its patent's current record.

    A range such as ``1-3. (canceled)`` counts as one claim ending at ``last_no``. ``change`` is the first match among
    ``cancelled``, ``dropped``, ``unchanged``, ``renumbered``, ``added`` and ``reworded``, after collapsing whitespace.
    ``ancestor_changed`` flags claims that depend, directly or transitively, on an added or reworded claim.
    A null or blank filing produces no rows, and a filing without a stored patent only adds or cancels claims.
    """
    keys = filings.drop("claims").columns
    records = get_current_records(
        filter_by_patents(patents, get_stored_keys(filings)), "claims"
    )
    stored = parse_claim_arrays(records, "publication_number").select(
        "publication_number", _claims_with_normalized_text().alias("stored")
    )
    filed = parse_claim_arrays(filings, *keys).select(
        *keys, _claims_with_normalized_text().alias("filed")
    )
    joined = skew_safe_join(filed, stored, "publication_number", "left").withColumn(
        "stored", coalesce("stored", array())
    )

    classified = joined.withColumn(
        "filed",
        transform(
            "filed", lambda claim: claim.withField("change", _classify_change(claim))
        ),
    )
    claim_numbers = array_union("filed.first_no", "stored.first_no")
    comparisons = classified.withColumn("affected", _affected_claim_numbers()).select(
        *keys, inline(transform(claim_numbers, _build_claim_comparison))
    )
    return comparisons.select(
        *keys,
        "claim_no",
        "new.last_no",
        "new.claim_text",
        col("new.depends_on").alias("parents"),
        "new.depth",
        col("new.root_claim").alias("root_no"),
        col("old.depends_on").alias("stored_parents"),
        coalesce(
            when(col("is_cancelled"), "cancelled"), "new.change", lit("dropped")
        ).alias("change"),
        "ancestor_changed",
    )


def _claims_with_normalized_text() -> Column:
    return transform(
        "claims", lambda claim: claim.withField("wording", squeeze(claim["claim_text"]))
    )


def _get_claim_by_number(claims_col: str, number: Column) -> Column:
    return get(F.filter(claims_col, lambda claim: claim["first_no"] == number), 0)


def _classify_change(claim: Column) -> Column:
    stored_claim = _get_claim_by_number("stored", claim["first_no"])
    return (
        when(claim["wording"].rlike(_CANCELLED_PATTERN), "cancelled")
        .when(stored_claim["wording"] == claim["wording"], "unchanged")
        .when(array_contains("stored.wording", claim["wording"]), "renumbered")
        .when(stored_claim.isNull(), "added")
        .otherwise("reworded")
    )


def _affected_claim_numbers() -> Column:
    """Return the numbers of added or reworded claims and their descendants.

    Parents precede their children, so a single pass is enough.
    """

    def append_if_affected(affected: Column, claim: Column) -> Column:
        is_affected = claim["change"].isin("added", "reworded") | arrays_overlap(
            claim["depends_on"], affected
        )
        return when(is_affected, array_append(affected, claim["claim_no"])).otherwise(
            affected
        )

    return aggregate("filed", array().cast("array<int>"), append_if_affected)


def _build_claim_comparison(number: Column) -> Column:
    filed_claim = _get_claim_by_number("filed", number)
    is_cancelled = exists(
        "filed",
        lambda claim: (claim["claim_no"] == number) & (claim["change"] == "cancelled"),
    )
    return struct(
        number.alias("claim_no"),
        filed_claim.alias("new"),
        _get_claim_by_number("stored", number).alias("old"),
        is_cancelled.alias("is_cancelled"),
        coalesce(
            arrays_overlap(filed_claim["depends_on"], "affected"), lit(False)
        ).alias("ancestor_changed"),
    )
