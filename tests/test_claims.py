"""Tests for claim splitting and dependency resolution. The claim texts are synthetic."""

import re

from patentloom.analytics.claims import split_claims
from patentloom.plans.reports import amended_claim_trees, claim_dependency_trees
from patentloom.schemas import PATENTS_TABLE
from tests.support import crawl_model
from tests.support.samples import make_stored_rows
from tests.support.tables import assert_same_rows, write_crawl

# Maps each input text to its expected claims as (number, referenced claims, root, depth, text).
CASES = {
    "1. A pump 2. The pump of claim 1. 3. The pump of Claim 2, at 0.5 bar.4. A valve.": [
        (1, [], 1, 0, "A pump"),
        (2, [1], 1, 1, "The pump of claim 1."),
        (3, [2], 1, 2, "The pump of Claim 2, at 0.5 bar."),
        (4, [], 4, 0, "A valve."),
    ],
    "Claimed: 1. A as in FIG. 2. No 9. B 2. C 3. D of claims 2, or 1 4. E of claims 1-3 5. F of any preceding claim": [
        (1, [], 1, 0, "A as in FIG. 2. No 9. B"),
        (2, [], 2, 0, "C"),
        (3, [2, 1], 2, 1, "D of claims 2, or 1"),
        (4, [1, 2, 3], 1, 1, "E of claims 1-3"),
        (5, [1, 2, 3, 4], 1, 1, "F of any preceding claim"),
    ],
    "21. A of claim 23 23. B of claim 22 24. C of claim 24 or claim 23": [
        (21, [], 21, 0, "A of claim 23"),
        (23, [], 23, 0, "B of claim 22"),
        (24, [23], 23, 1, "C of claim 24 or claim 23"),
    ],
    "1. A. 2. B. 3. C. 4. D of the preceding claim. 5. E of any preceding claim 2 to 3. 6. F of the previous claims.": [
        (1, [], 1, 0, "A."),
        (2, [], 2, 0, "B."),
        (3, [], 3, 0, "C."),
        (4, [3], 3, 1, "D of the preceding claim."),
        (5, [2, 3], 2, 1, "E of any preceding claim 2 to 3."),
        (6, [1, 2, 3, 4, 5], 1, 1, "F of the previous claims."),
    ],
    "1. A pump sold since 1999. It is red.": [
        (1, [], 1, 0, "A pump sold since 1999. It is red.")
    ],
    "1. A ratio of 2. 2. The pump of size 3. It is red. 3. A disclaimer 1 of claims 2 to 1 and/or 99999999999.": [
        (1, [], 1, 0, "A ratio of 2."),
        (2, [], 2, 0, "The pump of size 3. It is red."),
        (3, [], 3, 0, "A disclaimer 1 of claims 2 to 1 and/or 99999999999."),
    ],
    "1-3. (canceled) 4. A pump. 12345. The pump of claim 4.": [
        *((number, [], number, 0, "(canceled)") for number in (1, 2, 3)),
        (4, [], 4, 0, "A pump."),
        (12345, [4], 4, 1, "The pump of claim 4."),
    ],
    "The ornamental design as shown.": [
        (1, [], 1, 0, "The ornamental design as shown.")
    ],
    " \n": [],
    None: [],
}


def test_builds_dependency_trees_for_handwritten_claims(spark, tmp_path):
    patents = make_stored_rows(
        *(
            {"publication_number": f"US{n}", "claims": text}
            for n, text in enumerate(CASES)
        )
    )
    expected = [
        (
            f"US{n}",
            claim_no,
            not references,
            next(iter(references), None),
            references,
            *rest,
        )
        for n, claims in enumerate(CASES.values())
        for claim_no, references, *rest in claims
    ]
    assert_same_rows(
        claim_dependency_trees(
            spark, write_crawl(tmp_path, {PATENTS_TABLE: patents}).folder
        ),
        expected,
    )


def test_split_claims_reconstruct_original_text(spark, supplied):
    claims_by_patent = crawl_model.group_rows_by(
        sorted(claim_dependency_trees(spark, supplied.folder).collect())
    )
    texts = {
        key: row.claims
        for key, row in crawl_model.get_stored_records(supplied).items()
        if (row.claims or "").strip()
    }
    assert claims_by_patent.keys() == texts.keys()
    for key, claims in claims_by_patent.items():
        assert re.sub(
            r"\s",
            "",
            "".join(f"{claim.claim_no}.{claim.claim_text}" for claim in claims),
        ) == re.sub(r"\s", "", texts[key])
        depths = {claim.claim_no: claim.depth for claim in claims}
        assert all(
            claim.depth == depths.get(claim.parent_claim, -1) + 1 for claim in claims
        )


def test_splits_amended_claims_at_every_label_except_years(spark, supplied):
    filings_df = spark.read.parquet(supplied.path("amended_claims"))
    label_pattern = re.compile(
        r"(?<![0-9-])(?<!since )([0-9]+)(?:-([0-9]+))?\.\s+[A-Z(]"
    )
    expected = [
        (filing.amendment_id, claim_no)
        for filing in filings_df.collect()
        if (filing.claims or "").strip()
        for first, last in label_pattern.findall(filing.claims) or [(1, 1)]
        for claim_no in range(int(first), int(last or first) + 1)
    ]
    assert_same_rows(
        split_claims(filings_df, "amendment_id").select("amendment_id", "claim_no"),
        expected,
    )


def test_diffs_each_amended_claim_against_stored_claims(spark, tmp_path):
    original_text = (
        "1. A 2. B of claim 1 3. C 4. D of claim 3 5. E of claim 4 6. F 7. G."
    )
    amended_text = "1-2. (Canceled) 3. C, narrowed 4. D  of claim 3 5. E of claim 4 6. G. 8. H of claims 6 or 5"
    filings = [
        (1, "US1", amended_text),
        (2, None, "1. A"),
        (3, "US1", " "),
        (4, "US1", None),
    ]
    rows = [
        dict(zip(["amendment_id", "publication_number", "claims"], filing))
        for filing in filings
    ]
    tables = {
        PATENTS_TABLE: make_stored_rows(
            {"publication_number": "US1", "claims": original_text}
        ),
        "revised_claims": rows,
    }
    result_df = amended_claim_trees(spark, write_crawl(tmp_path, tables).folder)
    assert_same_rows(
        result_df.drop("table_name", "publication_number"),
        [
            (1, 1, 2, "(Canceled)", [], 0, 1, [], "cancelled", False),
            (1, 2, None, None, None, None, None, [1], "cancelled", False),
            (1, 3, 3, "C, narrowed", [], 0, 3, [], "reworded", False),
            (1, 4, 4, "D  of claim 3", [3], 1, 3, [3], "unchanged", True),
            (1, 5, 5, "E of claim 4", [4], 2, 3, [4], "unchanged", True),
            (1, 6, 6, "G.", [], 0, 6, [], "renumbered", False),
            (1, 7, None, None, None, None, None, [], "dropped", False),
            (1, 8, 8, "H of claims 6 or 5", [6, 5], 1, 6, None, "added", True),
            (2, 1, 1, "A", [], 0, 1, None, "added", False),
        ],
    )


def test_revision_changes_match_python_reference(spark, supplied):
    filings_df = spark.read.parquet(supplied.path("revised_claims"))
    stored_claims = crawl_model.group_rows_by(
        claim_dependency_trees(spark, supplied.folder).collect()
    )
    expected = {}
    for claim in sorted(
        split_claims(filings_df, "amendment_id", "publication_number").collect()
    ):
        stored_words = {
            stored.claim_no: stored.claim_text.split()
            for stored in stored_claims.get(claim.publication_number, [])
        }
        words = claim.claim_text.split()
        if not claim.claim_text.lower().startswith("(cancel"):
            change = (
                "renumbered"
                if words in stored_words.values()
                else "reworded" if claim.claim_no in stored_words else "added"
            )
            parents = [
                expected.get((claim.amendment_id, parent), ("", False))
                for parent in claim.depends_on
            ]
            ancestor_changed = any(
                parent_change in ("added", "reworded") or inherited
                for parent_change, inherited in parents
            )
            change = (
                "unchanged" if words == stored_words.get(claim.claim_no) else change
            )
            expected[claim.amendment_id, claim.claim_no] = change, ancestor_changed
    revised_df = amended_claim_trees(spark, supplied.folder).where(
        "table_name = 'revised_claims'"
    )
    active_claims = revised_df.where("change NOT IN ('cancelled', 'dropped')").collect()
    assert {
        (row.amendment_id, row.claim_no): (row.change, row.ancestor_changed)
        for row in active_claims
    } == expected
