"""Tests for the atomicity and idempotency of compaction and merges, using synthetic rows."""

import pytest

from patentloom.jobs import maintenance
from patentloom.schemas import FORWARD_CITATIONS_TABLE, PATENTS_TABLE
from patentloom.sources.store import MOVES_TABLE, PatentStore
from tests.support.samples import (
    NOT_FOUND_HTML,
    captures,
    citation_row,
    make_page,
    status_block,
    make_stored_rows,
    table,
)
from tests.support.tables import (
    assert_same_rows,
    stopped_before_publishing,
    read_store_contents,
    write_crawl,
    write_rows,
)

CITED_BY_HTML = table(
    "citedBy", *map(citation_row, ["US7B2 *", "US8A", "US8B1", "US1A", "*"])
)


@pytest.fixture
def pages_and_store(spark, tmp_path) -> tuple[str, str]:
    patents = [
        ("US1", "404"),
        ("US1", "Active"),
        ("US1", "Lapsed"),
        ("US2", "404"),
        ("US3", "Active"),
        (None, "Active"),
    ]
    forward_citations = [
        ("US1", "US7A"),
        ("US1", "US7A"),
        ("US1", "US6A"),
        ("US2", "US7A"),
    ]
    tables = {
        PATENTS_TABLE: make_stored_rows(
            *({"publication_number": key, "status": status} for key, status in patents)
        ),
        FORWARD_CITATIONS_TABLE: make_stored_rows(
            *(
                {"publication_number": key, "patent_citation": citation}
                for key, citation in forward_citations
            )
        ),
        "captures": captures(
            ("US1", 1, make_page(forward=CITED_BY_HTML)),
            ("US1", 2, make_page(status=status_block("Expired"))),
            ("US2", 1, make_page(forward=CITED_BY_HTML)),
            ("US3", 3, NOT_FOUND_HTML),
            ("US4", 1, make_page()),
        ),
    }
    crawl = write_crawl(tmp_path / "crawl", tables)
    maintenance.adopt_tables(spark, crawl.folder, f"{tmp_path}/store")
    return crawl.path("captures"), f"{tmp_path}/store"


def test_compaction_is_atomic_and_idempotent(spark, pages_and_store):
    _, store = pages_and_store
    before = read_store_contents(spark, store)
    with stopped_before_publishing():
        maintenance.compact_store(spark, store)
    assert read_store_contents(spark, store) == before

    maintenance.compact_store(spark, store)
    after = read_store_contents(spark, store)
    assert after[PATENTS_TABLE] == [before[PATENTS_TABLE][i] for i in (1, 3, 4)]
    assert after[FORWARD_CITATIONS_TABLE] == [
        before[FORWARD_CITATIONS_TABLE][i] for i in (0, 2)
    ]
    maintenance.compact_store(spark, store)
    assert read_store_contents(spark, store) == after


def test_patent_upsert_is_idempotent(spark, pages_and_store, tmp_path):
    (captures_path, store), output_path = pages_and_store, f"{tmp_path}/latest"
    changes_df = maintenance.upsert_patents(spark, store, captures_path, output_path)
    assert_same_rows(
        changes_df,
        [
            ("US1", "updated", "Active"),
            ("US2", "recovered", "404"),
            ("US4", "inserted", None),
        ],
    )
    merged = maintenance.latest_patents_table(spark, output_path).read().collect()
    assert [row.status for row in sorted(merged)] == [
        "Expired",
        "Active",
        "Active",
        "Active",
    ]
    assert {
        row.action
        for row in maintenance.upsert_patents(
            spark, store, captures_path, output_path
        ).collect()
    } == {"unchanged"}
    assert_same_rows(
        maintenance.latest_patents_table(spark, output_path).read(), merged
    )


def test_forward_citation_merge_deduplicates_across_kind_codes(spark, pages_and_store):
    captures_path, store = pages_and_store
    assert_same_rows(
        maintenance.merge_forward_citations(spark, store, captures_path),
        [("US1", 2, 1, 1)],
    )
    merged = read_store_contents(spark, store)
    assert merged[FORWARD_CITATIONS_TABLE][4:] == [
        (5, "US1", "US8A", "1999-02-03", "Acme", "Seal", "", "main")
    ]
    assert_same_rows(
        maintenance.merge_forward_citations(spark, store, captures_path),
        [("US1", 3, 0, 1)],
    )
    assert read_store_contents(spark, store) == merged


def test_repair_is_retryable_and_idempotent_and_reports_missing_pages(
    spark, pages_and_store, tmp_path
):
    captures_path, store = pages_and_store
    recaptures_path = write_rows(
        tmp_path / "later.parquet",
        "recaptures",
        captures(("US1", 1, make_page(forward=CITED_BY_HTML))),
    )
    before = read_store_contents(spark, store)
    with stopped_before_publishing():
        maintenance.repair_partial_writes(
            spark, store, [captures_path, recaptures_path]
        )
    unrepaired_df = maintenance.repair_partial_writes(
        spark, store, [captures_path, recaptures_path]
    )
    assert [row.publication_number for row in unrepaired_df.collect()] == ["US3"] * 3
    after = read_store_contents(spark, store)
    assert after[FORWARD_CITATIONS_TABLE][:4] == before[FORWARD_CITATIONS_TABLE]
    inserted = [
        (row.id, row.patent_citation) for row in after[FORWARD_CITATIONS_TABLE][4:]
    ]
    assert inserted == [(5, "US8A"), (6, "US8B1"), (7, "US1A"), (8, "*")]
    maintenance.repair_partial_writes(spark, store, [captures_path, recaptures_path])
    assert read_store_contents(spark, store) == after


def test_resharding_is_atomic_and_idempotent(spark, pages_and_store, tmp_path):
    (_, store), worklist_path = pages_and_store, tmp_path / "us.csv"
    worklist_path.write_text(
        ",patent_num,year,year\n0,3,1990,2020\n1,2,2000,0\n2,1,2010,0\n"
    )
    before = read_store_contents(spark, store)
    with stopped_before_publishing():
        maintenance.reshard_store(spark, str(worklist_path), store, 2)
    assert read_store_contents(spark, store) == before

    maintenance.reshard_store(spark, str(worklist_path), store, 2)
    after = read_store_contents(spark, store)
    assert [
        (row.shard, row.id, row.publication_number) for row in after[PATENTS_TABLE]
    ] == [
        *[("US_0_2", 1, "US1"), ("US_0_2", 2, "US1"), ("US_2_4", 1, "US3")],
        *[("main", 1, "US1"), ("main", 2, "US2"), ("main", 3, None)],
    ]
    assert (PATENTS_TABLE, "US_2_4", 1, "main", 5) in PatentStore(spark, store).table(
        MOVES_TABLE
    ).collect()
    maintenance.reshard_store(spark, str(worklist_path), store, 2)
    assert read_store_contents(spark, store) == after
    with pytest.raises(ValueError, match="at least one position"):
        maintenance.reshard_store(spark, str(worklist_path), store, 0)
