"""Parse claim text into individual claims and their dependency trees.

A patent's claims are stored as one string and only reference each other, so the whole tree is built with
array expressions within the patent's row, without joins or iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    exists,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from patentloom.functions.text import ANY_WHITESPACE, strip
from patentloom.operators.stored import get_current_records

_OPTIONAL_WHITESPACE = f"{ANY_WHITESPACE}*+"
# "2. The" and "1-3. (canceled)" are labels, even with no whitespace after the previous claim, as on Dutch pages.
# "claim 2. The" and "FIG. 2. The" are not.
_LABEL_PATTERN = rf"([0-9]{{1,9}})(?:-([0-9]{{1,9}}))?\.{ANY_WHITESPACE}++(?=[A-Z(])"
_LABEL_SPLIT_PATTERN = (
    rf"(?={_LABEL_PATTERN})(?<![0-9-]|(?i:claim |claims |fig\. |figure ))"
)
#: A claim boundary is the start of the text, the end of a sentence, or the repeated whitespace left by a line break.
_CLAIM_BOUNDARY_PATTERN = rf"(?:\A|[.:)]|{ANY_WHITESPACE}{{2}}){_OPTIONAL_WHITESPACE}\z"
#: Wider ranges are treated as quantities or serial numbers and remain part of the enclosing claim's text.
_MAX_LABEL_RANGE = 10_000

_RANGE_SEPARATOR = rf"{_OPTIONAL_WHITESPACE}(?:to|through|-|–){_OPTIONAL_WHITESPACE}"
_NUMBER_RANGE_PATTERN = rf"([0-9]++)(?:{_RANGE_SEPARATOR}([0-9]++))?+"
_LIST_SEPARATOR = (
    rf"(?:{_OPTIONAL_WHITESPACE}(?:[,/]|(?:and|or)(?![a-z])))++{_OPTIONAL_WHITESPACE}"
)
_NUMBERED_REFERENCE_PATTERN = rf"claims?{_OPTIONAL_WHITESPACE}{_NUMBER_RANGE_PATTERN}(?:{_LIST_SEPARATOR}{_NUMBER_RANGE_PATTERN})*+"
_PRECEDING_CLAIM_PATTERN = rf"(?:preceding|previous|foregoing){ANY_WHITESPACE}++claim"
_REFERENCE_PATTERN = rf"(?i)(?<![a-z])(?:{_NUMBERED_REFERENCE_PATTERN}|(?:the{ANY_WHITESPACE}++)?{_PRECEDING_CLAIM_PATTERN}s?+(?![a-z]|{_OPTIONAL_WHITESPACE}[0-9]))"


def build_claim_trees(patents: DataFrame) -> DataFrame:
    """Apply ``split_claims`` to each patent's current record."""
    return split_claims(get_current_records(patents, "claims"), "publication_number")


def split_claims(texts: DataFrame, *keys: str) -> DataFrame:
    """Split the ``claims`` column into one row per claim, keeping the given key columns.

    ``depends_on`` lists the earlier claims that a claim references, and ``parent_claim`` is the first of them.
    Following parents reaches the independent ``root_claim`` in ``depth`` steps. References to later or missing
    claims are ignored, so there are no cycles. A range label such as ``1-3. (canceled)`` expands to one claim per
    number, all with the same text. Text without labels is treated as a single claim.
    """
    return (
        parse_claim_arrays(texts, *keys)
        .select(*keys, inline_outer("claims"))
        .select(
            *keys,
            "claim_no",
            (size("depends_on") == 0).alias("is_independent"),
            get("depends_on", 0).alias("parent_claim"),
            "depends_on",
            "root_claim",
            "depth",
            "claim_text",
        )
    )


def parse_claim_arrays(texts: DataFrame, *keys: str) -> DataFrame:
    """Parse each text into a ``claims`` array, the nested form of the ``split_claims`` output.

    Each claim's label covers the range ``first_no`` to ``last_no``.
    """

    def add_dependency_fields(claim: Column, index: Column) -> Column:
        tree_position = get("place", index)
        with_dependencies = claim.withField("depends_on", get("depends_on", index))
        return with_dependencies.withField(
            "root_claim", tree_position["root_claim"]
        ).withField("depth", tree_position["depth"])

    claims = col("claims")
    return (
        texts.where(strip(claims) != "")
        .select(*keys, split(claims, _LABEL_SPLIT_PATTERN).alias("pieces"))
        .withColumn("labels", _find_candidate_labels(col("pieces")))
        .withColumn("starts", _select_claim_starts(col("labels")))
        .select(*keys, _assemble_claims(col("pieces"), col("starts")).alias("claims"))
        .withColumn("numbers", claims["claim_no"])
        .withColumn(
            "depends_on",
            transform(
                claims, lambda claim: _extract_claim_references(claim, col("numbers"))
            ),
        )
        .withColumn(
            "place", _compute_roots_and_depths(col("numbers"), col("depends_on"))
        )
        .select(*keys, transform(claims, add_dependency_fields).alias("claims"))
    )


def _find_candidate_labels(segments: Column) -> Column:
    """Return each candidate label's number range, segment index, and whether it follows a claim boundary."""

    def parse_label(segment: Column, index: Column) -> Column:
        first, last = (
            regexp_extract(segment, rf"\A{_LABEL_PATTERN}", group).try_cast("int")
            for group in (1, 2)
        )
        previous_suffix = right(coalesce(get(segments, index - 1), lit("")), lit(2))
        return struct(
            first.alias("first"),
            coalesce(last, first).alias("last"),
            index.alias("at"),
            previous_suffix.rlike(_CLAIM_BOUNDARY_PATTERN).alias("stands_apart"),
        )

    candidates = transform(segments, parse_label)
    return F.filter(
        candidates,
        lambda label: (label["last"] - label["first"]).between(0, _MAX_LABEL_RANGE),
    )


def _select_claim_starts(labels: Column) -> Column:
    """Select the labels that start a claim, discarding numbers that merely end a sentence.

    The expected next number is accepted unless it is not at a claim boundary and recurs later at one. A higher number
    is accepted if the expected number never follows, and it is either at a boundary or the numbering continues from it.
    """

    def append_if_start(starts: Column, label: Column) -> Column:
        def appears_later(number: Column, require_boundary: bool) -> Column:
            def is_match(other: Column) -> Column:
                return (
                    (other["first"] == number)
                    & (other["at"] > label["at"])
                    & (other["stands_apart"] | (not require_boundary))
                )

            return exists(labels, is_match)

        expected = coalesce(try_element_at(starts, lit(-1))["last"], lit(0)) + 1
        is_next = (label["first"] == expected) & (
            label["stands_apart"] | ~appears_later(expected, True)
        )
        is_plausible = label["stands_apart"] | appears_later(label["last"] + 1, False)
        is_valid_skip = (
            (label["first"] > expected) & is_plausible & ~appears_later(expected, False)
        )
        return when(is_next | is_valid_skip, array_append(starts, label)).otherwise(
            starts
        )

    return aggregate(labels, F.slice(labels, 1, 0), append_if_start)


def _assemble_claims(segments: Column, starts: Column) -> Column:
    def build_claim(
        number: Column, first: Column, last: Column, text: Column
    ) -> Column:
        label_fields = first.alias("first_no"), last.alias("last_no")
        return struct(
            number.alias("claim_no"), *label_fields, strip(text).alias("claim_text")
        )

    def expand_label(start: Column, index: Column) -> Column:
        end = coalesce(get(starts, index + 1)["at"], size(segments))
        raw_text = array_join(F.slice(segments, start["at"] + 1, end - start["at"]), "")
        text = regexp_replace(raw_text, rf"\A{_LABEL_PATTERN}", "")
        label_range = start["first"], start["last"]
        return transform(
            sequence(*label_range),
            lambda number: build_claim(number, *label_range, text),
        )

    single_claim = array(build_claim(*[lit(1)] * 3, array_join(segments, "")))
    return when(size(starts) > 0, flatten(transform(starts, expand_label))).otherwise(
        single_claim
    )


def _extract_claim_references(claim: Column, claim_numbers: Column) -> Column:
    """Return the numbers of the earlier claims that a claim references, in order of first mention."""
    claim_no = claim["claim_no"]

    def build_range(first: Column, last: Column) -> Column:
        return struct(
            first.cast("double").alias("first"),
            least(last, claim_no - 1).cast("double").alias("last"),
        )

    def parse_range(range_text: Column) -> Column:
        first, last = (
            regexp_extract(range_text, f"(?i){_NUMBER_RANGE_PATTERN}", group).try_cast(
                "double"
            )
            for group in (1, 2)
        )
        return build_range(first, coalesce(last, first))

    def extract_ranges(reference: Column) -> Column:
        explicit_ranges = transform(
            regexp_extract_all(reference, lit(f"(?i){_NUMBER_RANGE_PATTERN}"), 0),
            parse_range,
        )
        first = when(reference.rlike(r"(?is)\Athe.*claim\z"), claim_no - 1).otherwise(0)
        return when(reference.rlike("[0-9]"), explicit_ranges).otherwise(
            array(build_range(first, claim_no))
        )

    def expand_range(claim_range: Column) -> Column:
        return F.filter(
            claim_numbers,
            lambda number: number.between(claim_range["first"], claim_range["last"]),
        )

    references = regexp_extract_all(claim["claim_text"], lit(_REFERENCE_PATTERN), 0)
    return array_distinct(
        flatten(transform(flatten(transform(references, extract_ranges)), expand_range))
    )


def _compute_roots_and_depths(claim_numbers: Column, depends_on: Column) -> Column:
    """Compute each claim's root and depth. Parents precede their children, so a single pass is enough."""

    def append_root_and_depth(acc: Column, references: Column) -> Column:
        parent = get(
            acc, array_position(claim_numbers, get(references, 0)).cast("int") - 1
        )
        root = coalesce(parent["root_claim"], get(claim_numbers, size(acc)))
        return array_append(
            acc,
            struct(
                root.alias("root_claim"),
                coalesce(parent["depth"] + 1, lit(0)).alias("depth"),
            ),
        )

    return aggregate(
        depends_on,
        array().cast("array<struct<root_claim: int, depth: int>>"),
        append_root_and_depth,
    )
