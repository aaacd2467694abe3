"""Tests for initial, repeated, recovery and interrupted runs of the ingest jobs, using synthetic pages."""

from types import SimpleNamespace

import pytest

from patentloom.jobs.ingest import ingest_prepared, ingest_range, ingest_shards
from patentloom.operators.attempts import filter_captures_by_patents
from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
    PATENTS_TABLE,
    STORED_TABLES,
)
from patentloom.session import create_small_df
from patentloom.sources.crawl import read_captures
from patentloom.sources.store import FAILURES_TABLE, REJECTS_TABLE, PatentStore
from tests.support.samples import NOT_FOUND_HTML, captures, make_page, make_stored_rows
from tests.support.tables import (
    stopped_before_publishing,
    read_store_contents,
    write_rows,
)

FIRST_RUN_CAPTURES = captures(
    ("US1", 1, None),
    ("US1", 2, make_page()),
    *[("US2", attempt, NOT_FOUND_HTML) for attempt in (1, 2, 3)],
    ("US3", 1, NOT_FOUND_HTML),
    ("US3", 2, NOT_FOUND_HTML),
    ("US3", 3, None),
    ("US4", 1, make_page(title="")),
    ("US99", 1, make_page()),
    ("US98", 1, make_page(title="")),
)


@pytest.fixture
def paths(tmp_path) -> SimpleNamespace:
    (tmp_path / "list.csv").write_text(
        "patent_num,publication_number\n2,US2\n001,US1\n1,US1\n3,US3\n4,US4\n5,US5\n6,NA\n"
    )
    write_rows(tmp_path / "captures" / "first.parquet", "captures", FIRST_RUN_CAPTURES)
    return SimpleNamespace(
        worklist=f"{tmp_path}/list.csv",
        captures=f"{tmp_path}/captures",
        store=f"{tmp_path}/store",
    )


def read_stored_patents(spark, store: str) -> list[tuple]:
    patents_df = (
        PatentStore(spark, store)
        .table(PATENTS_TABLE)
        .select("shard", "id", "publication_number", "original_number", "status")
    )
    return sorted(map(tuple, patents_df.collect()))


def test_initial_ingest_idempotent_rerun_and_tombstone_recovery(spark, paths, tmp_path):
    report = ingest_prepared(spark, **vars(paths))
    assert +report.outcomes == {
        "ok": 1,
        "not_found": 1,
        "fetch_error": 1,
        "rejected": 1,
        "no_page": 1,
    }
    assert read_stored_patents(spark, paths.store) == [
        ("main", 1, "US2", "2", "404"),
        ("main", 2, "US1", "001", "Active"),
    ]
    initial_contents = read_store_contents(spark, paths.store)
    assert [row[:3] for row in initial_contents[BACKWARD_CITATIONS_TABLE]] == [
        (1, "US1", "US900A*"),
        (2, "US1", "NL800C"),
    ]
    assert initial_contents[FORWARD_CITATIONS_TABLE] == [
        (1, "US1", "0", "0", "0", "0", "", "main")
    ]
    assert initial_contents[LITERATURE_CITATIONS_TABLE] == [
        (1, "US1", "0", "0", "0", 'Doe, "Pumps"', "main")
    ]
    assert initial_contents[REJECTS_TABLE] == [(9, "US4", "missing_title")]
    assert sorted(PatentStore(spark, paths.store).table(FAILURES_TABLE).collect()) == [
        (1, "US2", 3, 5, "not_found", None),
        (1, "US3", 3, 8, "fetch_error", "timed out"),
        (1, "US4", 1, 9, "rejected", "missing_title"),
    ]

    version = PatentStore(spark, paths.store).version
    rerun_report = ingest_prepared(spark, **vars(paths))
    assert (
        rerun_report.outcomes["skipped"],
        rerun_report.n_tombstoned,
        sum(rerun_report.rows.values()),
    ) == (1, 0, 0)
    assert PatentStore(spark, paths.store).version == version

    write_rows(
        tmp_path / "captures" / "second.parquet",
        "captures",
        captures(
            ("US2", 1, make_page()), ("US1", 1, make_page()), first_id=20, run_no=2
        ),
    )
    assert ingest_prepared(spark, **vars(paths)).n_recovered == 1
    assert read_stored_patents(spark, paths.store)[2:] == [
        ("main", 3, "US2", "2", "Active")
    ]

    write_rows(
        tmp_path / "captures" / "third.parquet",
        "captures",
        captures(("US5", 1, make_page()), first_id=30, run_no=3),
    )
    assert ingest_prepared(spark, **vars(paths)).outcomes["skipped"] == 2
    final_contents = read_store_contents(spark, paths.store)
    assert [row[:2] for row in final_contents[BACKWARD_CITATIONS_TABLE]] == list(
        enumerate(["US1", "US1", "US2", "US2", "US5", "US5"], 1)
    )
    assert final_contents[REJECTS_TABLE] == initial_contents[REJECTS_TABLE]


def test_interrupted_run_publishes_no_rows_and_retry_matches_uninterrupted_run(
    spark, paths, tmp_path
):
    with stopped_before_publishing():
        ingest_prepared(spark, **vars(paths))
    assert (
        set(STORED_TABLES)
        <= PatentStore.existing(spark, paths.store).version.folders.keys()
    )
    assert not any(read_store_contents(spark, paths.store).values())

    ingest_prepared(spark, **vars(paths))
    ingest_prepared(spark, paths.worklist, paths.captures, f"{tmp_path}/undisturbed")
    assert read_store_contents(spark, paths.store) == read_store_contents(
        spark, f"{tmp_path}/undisturbed"
    )
    assert len(PatentStore(spark, paths.store).tables.unused_batches()) == 1


def test_incremental_range_ingest_matches_full_ingest(spark, tmp_path):
    (tmp_path / "nl.csv").write_text(
        "firm.name;appln_nr_original\na;007\nb;7\nc;7\nd;\ne;12.7\nf;D1\ng;1e3\n"
    )
    captures_path = write_rows(
        tmp_path / "captures.parquet",
        "captures",
        captures(*[(n, 1, make_page()) for n in ("NL7", "NL12", "NL1000")]),
    )
    ingested_counts = [
        ingest_range(
            spark,
            f"{tmp_path}/nl.csv",
            captures_path,
            f"{tmp_path}/ranges",
            "NL",
            *bounds,
        ).outcomes["ok"]
        for bounds in ((1, 2), (0, 3), (2, 100))
    ]
    ingest_range(spark, f"{tmp_path}/nl.csv", captures_path, f"{tmp_path}/whole", "NL")
    assert ingested_counts == [0, 2, 1]
    assert read_store_contents(spark, f"{tmp_path}/ranges") == read_store_contents(
        spark, f"{tmp_path}/whole"
    )


def test_shards_resume_independently_with_separate_id_sequences(spark, tmp_path):
    (tmp_path / "us.csv").write_text(
        "patent_num,year\n1,1999\n2,\n3,2005\nD4,2020\n03,1990\n"
    )
    captures_path = write_rows(
        tmp_path / "captures.parquet",
        "captures",
        captures(*[(f"US{n}", 1, make_page()) for n in (1, 2, 3)]),
    )
    existing_rows = make_stored_rows(
        {"publication_number": "US1", "status": "404"},
        {"publication_number": "US2"},
        shard="US_0_2",
    )
    PatentStore(spark, f"{tmp_path}/store").adopt(
        {
            PATENTS_TABLE: write_rows(
                tmp_path / "earlier.parquet", PATENTS_TABLE, existing_rows
            )
        }
    )
    ingest_shards(
        spark, f"{tmp_path}/us.csv", captures_path, f"{tmp_path}/store", shard_size=2
    )
    assert [row[:3] for row in read_stored_patents(spark, f"{tmp_path}/store")][2:] == [
        ("US_0_2", 3, "US3"),
        ("US_2_4", 1, "US3"),
        ("US_2_4", 2, "US2"),
    ]


def test_dutch_patents_are_written_to_main_shard_without_duplicates(spark, tmp_path):
    (tmp_path / "nl.csv").write_text("appln_nr_original\n7\n8\n")
    captures_path = write_rows(
        tmp_path / "captures.parquet",
        "captures",
        captures(("NL7", 1, make_page()), ("NL8", 1, make_page())),
    )
    existing_path = write_rows(
        tmp_path / "earlier.parquet",
        PATENTS_TABLE,
        make_stored_rows({"publication_number": "NL7"}),
    )
    PatentStore(spark, f"{tmp_path}/store").adopt({PATENTS_TABLE: existing_path})
    ingest_shards(
        spark, f"{tmp_path}/nl.csv", captures_path, f"{tmp_path}/store", "NL", 0, 10_000
    )
    assert [row[:3] for row in read_stored_patents(spark, f"{tmp_path}/store")] == [
        ("main", 1, "NL7"),
        ("main", 2, "NL8"),
    ]


@pytest.mark.parametrize("job", [ingest_range, ingest_shards])
@pytest.mark.parametrize(
    "arguments", [("DE", 0, 5), ("us", 0, 5), ("US", -1, 5), ("NL", 0, -5)]
)
def test_invalid_arguments_are_rejected_before_writing(spark, paths, job, arguments):
    with pytest.raises(ValueError, match="unknown country|negative"):
        job(spark, paths.worklist, paths.captures, paths.store, *arguments)
    assert not PatentStore(spark, paths.store).tables.root.exists()


@pytest.mark.parametrize(
    ("wanted", "broadcast_bytes", "kept"),
    [
        (["US1", "US2", "US3"], 1000, {"US1", "US2", "US3"}),
        (["US1", *(f"NL{n}" for n in range(50))], 100, {"US1"}),
        (["US1", "US4"], 0, {"US1", "US4"}),
        (["US1", "US2", "US3"], 0, {"US1", "US2", "US3"}),
    ],
    ids=["few keys", "few captured keys", "few captures", "most captures"],
)
def test_capture_filtering_is_consistent_across_join_strategies(
    spark, paths, wanted, broadcast_bytes, kept
):
    patents_df = create_small_df(
        spark, [(key,) for key in wanted], "publication_number string"
    )
    filtered_df = filter_captures_by_patents(
        read_captures(spark, paths.captures), patents_df, broadcast_bytes
    )
    assert sorted(row.capture_id for row in filtered_df.collect()) == [
        capture["capture_id"]
        for capture in FIRST_RUN_CAPTURES
        if capture["publication_number"] in kept
    ]
