"""Plain Python reference implementations of the queries over pages and CSV text.

Functions named after a query take the crawl and return that query's expected rows.
"""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

from patentloom.functions.cells import MISSING_TOKENS
from patentloom.schemas import (
    CITATION_LISTS,
    FORWARD_CITATIONS_TABLE,
    PAGE_FIELDS,
    PATENTS_TABLE,
    STORED_COLUMNS,
    STORED_TABLES,
)
from tests.support.csv_model import read_records
from tests.support.graph_model import document_key, links

TOMBSTONE_VALUES = ("", "", "", "", 0, 0, 0, "404")
CITATION_LIST_NAMES = tuple(CITATION_LISTS.values())


def present(cell):
    return None if cell in MISSING_TOKENS else cell


def number(cell):
    is_decimal = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", cell or "", re.ASCII
    )
    return Decimal(cell) if is_decimal and abs(Decimal(cell)) < 10**15 else None


def values(row, *columns) -> tuple:
    return tuple(getattr(row, column, None) for column in columns)


def group_rows_by(rows, key_column="publication_number") -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        if getattr(row, key_column) is not None:
            groups[getattr(row, key_column)].append(row)
    return dict(groups)


def firsts(rows, key_column="publication_number") -> dict:
    return {key: group[0] for key, group in group_rows_by(rows, key_column).items()}


def good(pages) -> list:
    return [page for page in pages if page.outcome == "good"]


def filter_final_not_found(pages) -> list:
    return [page for page in pages if page.outcome == "not_found" and page.attempt == 3]


def get_stored_records(crawl) -> dict:
    return firsts(row for row in crawl.rows(PATENTS_TABLE) if row.status != "404")


def get_tombstones(crawl) -> dict:
    return firsts(row for row in crawl.rows(PATENTS_TABLE) if row.status == "404")


def get_prepared_worklist(crawl) -> dict:
    return {
        key: row
        for key, row in firsts(crawl.rows("worklist_prepared")).items()
        if present(key)
    }


def get_us_worklist(crawl) -> list:
    return [
        row
        for key, row in firsts(crawl.rows("worklist_us"), "patent_num").items()
        if present(key)
    ]


def get_nl_numbers(crawl) -> list[str]:
    return [
        str(int(number(key)))
        for key in firsts(crawl.rows("worklist_nl"), "appln_nr_original")
        if number(key) is not None
    ]


def appended(page) -> tuple:
    return *values(page, *PAGE_FIELDS), *map(len, values(page, *CITATION_LIST_NAMES))


def select_from_good_pages(crawl, *columns, dutch=None):
    pages = [
        p
        for p in good(crawl.pages)
        if dutch in (None, (p.publication_number or "").startswith("NL"))
    ]
    return [
        values(page, "capture_id", "publication_number", *columns) for page in pages
    ]


def entries(page, list_name) -> list[tuple]:
    return [
        ("0", "0", "0", entry) if list_name == "literature" else entry
        for entry in getattr(page, list_name)
    ]


def explode_citation_entries(crawl, list_name):
    return [
        (p.capture_id, pos, p.publication_number, *entry)
        for p in good(crawl.pages)
        for pos, entry in enumerate(entries(p, list_name))
    ]


def classify_captures(crawl):
    return [
        values(
            page,
            "capture_id",
            "publication_number",
            "is_not_found",
            "has_footer",
            "state",
        )
        for page in crawl.pages
    ]


def reject_pages(crawl):
    return [
        values(page, "capture_id", "publication_number", "reason")
        for page in crawl.pages
        if page.reason
    ]


def resolve_attempts(crawl):
    for key, pages in group_rows_by(crawl.pages).items():
        results = [("record", p.capture_id) for p in good(pages)] + [
            ("tombstone", p.capture_id) for p in filter_final_not_found(pages)
        ]
        yield key, *[*results, ("nothing", None)][0], len(pages), pages[-1].outcome


def extract_front_matter(crawl):
    return select_from_good_pages(
        crawl,
        "patent_title",
        "abstract",
        "status",
        "total_cited_by",
        "total_patent_citations",
    )


def extract_us_text(crawl):
    return select_from_good_pages(
        crawl, "claims", "description", "total_number_of_claims", dutch=False
    )


def extract_nl_text(crawl):
    return select_from_good_pages(
        crawl, "claims", "description", "total_number_of_claims", dutch=True
    )


def extract_backward_citations(crawl):
    return explode_citation_entries(crawl, "backward")


def extract_forward_citations(crawl):
    return explode_citation_entries(crawl, "forward")


def extract_literature_citations(crawl):
    return explode_citation_entries(crawl, "literature")


def extract_patent_records(crawl):
    return [
        values(
            page, "publication_number", "capture_id", *PAGE_FIELDS, *CITATION_LIST_NAMES
        )
        for page in firsts(good(crawl.pages)).values()
    ]


def retry_yield(crawl):
    success_flags = defaultdict(list)
    for pages in group_rows_by(crawl.pages).values():
        for run_pages in group_rows_by(pages, "run_no").values():
            success_flags[run_pages[0].outcome].append(bool(good(run_pages)))
    return [
        (first_outcome, len(flags), sum(flags), sum(flags) / len(flags))
        for first_outcome, flags in success_flags.items()
        if first_outcome != "good"
    ]


def legal_status_history(crawl):
    for key, pages in group_rows_by(good(crawl.pages)).items():
        latest_per_run = [
            run_pages[-1] for run_pages in group_rows_by(pages, "run_no").values()
        ]
        changes = [
            next(group)
            for _, group in groupby(latest_per_run, lambda page: page.status)
        ]
        for change, next_change in zip(changes, [*changes[1:], None]):
            yield key, change.status, change.run_no, next_change and next_change.run_no


def page_records(crawl):
    return [
        values(
            page,
            "capture_id",
            "publication_number",
            "outcome",
            "reason",
            *PAGE_FIELDS,
            *CITATION_LIST_NAMES,
        )
        for page in crawl.pages
    ]


def page_claim_counts(crawl):
    return select_from_good_pages(crawl, "total_number_of_claims")


def page_placeholders(crawl):
    return [
        (page.capture_id, name)
        for page in good(crawl.pages)
        for name in page.absent_lists
    ]


def failed_patents_by_run(crawl):
    for key, pages in group_rows_by(crawl.pages).items():
        failed_runs = [
            run_pages
            for run_pages in group_rows_by(pages, "run_no").values()
            if not good(run_pages)
        ]
        for n_failed, (*earlier, last) in enumerate(failed_runs, 1):
            recovery_run = min(
                (page.run_no for page in good(pages) if page.run_no > last.run_no),
                default=None,
            )
            n_attempts = len({page.attempt for page in (*earlier, last)})
            detail = {"fetch_error": last.error, "rejected": last.reason}.get(
                last.outcome
            )
            yield last.run_no, key, n_attempts, last.capture_id, last.outcome, detail, n_failed, recovery_run


def repair_partial_writes(crawl):
    pages = {
        page.publication_number: page
        for page in good(crawl.pages + crawl.pages_of("recaptures"))
    }
    tables = {
        name: group_rows_by(crawl.rows(table)) for table, name in CITATION_LISTS.items()
    }
    for key, record in get_stored_records(crawl).items():
        stored_lists = [
            [row for row in tables[name].get(key, []) if row.shard == record.shard]
            for name in CITATION_LIST_NAMES
        ]
        totals = record.total_patent_citations, None, record.total_cited_by
        for index, ((table, name), rows, total) in enumerate(
            zip(CITATION_LISTS.items(), stored_lists, totals)
        ):
            key_index, normalize_key = (
                (3, str) if name == "literature" else (0, document_key)
            )
            stored_values = [
                row.title if name == "literature" else row.patent_citation
                for row in rows
            ]
            is_complete = (
                rows
                and re.fullmatch("[0-9]{1,9}", total or "")
                and len(rows) >= int(total)
            )
            if key in pages and not (
                "0" in stored_values or any(stored_lists[index + 1 :]) or is_complete
            ):
                existing_keys = {
                    normalize_key(value) for value in stored_values if value is not None
                }
                candidates = [
                    entry
                    for entry in entries(pages[key], name)
                    if not rows or entry[key_index] != "0"
                ]
                missing = [
                    entry
                    for entry in candidates
                    if normalize_key(entry[key_index]) not in existing_keys
                ]
                yield from (
                    (table, key, pos, record.shard, *entry, None)[:9]
                    for pos, entry in enumerate(missing)
                )


def tombstone_rows(crawl):
    return [
        (key, *TOMBSTONE_VALUES)
        for key, result, *_ in resolve_attempts(crawl)
        if result == "tombstone"
    ]


def listed_page_outcomes(crawl):
    outcomes = {
        key: ("ok" if result == "record" else last_outcome, capture_id)
        for key, result, capture_id, _, last_outcome in resolve_attempts(crawl)
    }
    return [
        (key, *outcomes.get(key, ("no_page", None)))
        for key in get_prepared_worklist(crawl)
    ]


def ingest_prepared_worklist(crawl):
    pages = firsts(good(crawl.pages))
    new_tombstone_keys = firsts(
        filter_final_not_found(crawl.pages)
    ).keys() - get_tombstones(crawl)
    stored_records = get_stored_records(crawl)
    for key, row in get_prepared_worklist(crawl).items():
        if key not in stored_records and (key in pages or key in new_tombstone_keys):
            yield key, present(row.patent_num), *(
                appended(pages[key]) if key in pages else (*TOMBSTONE_VALUES, 0, 0, 0)
            )


def ingest_positions(crawl, country, patent_numbers, get_shard=None):
    pages = firsts(good(crawl.pages))
    ingested_keys = {
        (row.publication_number, get_shard and row.shard)
        for row in crawl.rows(PATENTS_TABLE)
    }
    for position, patent_number in enumerate(patent_numbers):
        key = country + patent_number
        shard = get_shard and get_shard(position)
        if key in pages and (key, shard) not in ingested_keys:
            ingested_keys.add((key, shard))
            yield *([shard] if shard else []), position, key, patent_number, *appended(
                pages[key]
            )


def ingest_nl_ranges(crawl):
    return ingest_positions(crawl, "NL", get_nl_numbers(crawl))


def ingest_us_ranges(crawl):
    return ingest_positions(
        crawl, "US", [row.patent_num for row in get_us_worklist(crawl)]
    )


def ingest_us_shards(crawl):
    rows = [row for row in get_us_worklist(crawl) if number(row.patent_num) is not None]
    rows.sort(key=lambda row: (number(row.year) is None, -(number(row.year) or 0)))
    numbers = [str(int(number(row.patent_num))) for row in rows]
    return ingest_positions(
        crawl,
        "US",
        numbers,
        lambda pos: f"US_{pos - pos % 10000}_{pos - pos % 10000 + 10000}",
    )


def ingest_successive_runs(crawl):
    pending = set(get_prepared_worklist(crawl))
    tombstones = set()
    for run_no, pages in sorted(group_rows_by(crawl.pages, "run_no").items()):
        stored = pending & firsts(good(pages)).keys()
        new_tombstones = (
            pending & firsts(filter_final_not_found(pages)).keys() - stored - tombstones
        )
        unseen = pending - firsts(pages).keys()
        yield run_no, *map(
            len,
            (
                pending,
                stored,
                stored & tombstones,
                new_tombstones,
                unseen,
                pending - stored - new_tombstones - unseen,
            ),
        )
        pending = pending - stored
        tombstones = tombstones | new_tombstones


def stream_ingest_captures(crawl):
    pages = firsts(good(sorted(crawl.pages, key=lambda page: page.capture_id)))
    for key, *_ in ingest_prepared_worklist(crawl):
        if key in pages:
            yield key, *values(
                pages[key],
                "capture_id",
                "patent_title",
                "status",
                "total_number_of_claims",
            ), *appended(pages[key])[-3:]
        else:
            yield key, None, "", "404", 0, 0, 0, 0


def appended_patent_rows(crawl):
    fields = dict.fromkeys(
        firsts(filter_final_not_found(crawl.pages)), TOMBSTONE_VALUES
    )
    fields |= {
        key: values(page, *PAGE_FIELDS)
        for key, page in firsts(good(crawl.pages)).items()
    }
    return [
        (row_id, key, key[2:], *map(str, fields[key]))
        for row_id, key in enumerate(sorted(fields), 1)
    ]


def appended_citation_rows(crawl):
    pages = firsts(good(crawl.pages))
    for table, name in CITATION_LISTS.items():
        rows = [
            (key, *entry, None)[:6]
            for key in sorted(pages)
            for entry in entries(pages[key], name)
        ]
        yield from ((table, row_id, *row) for row_id, row in enumerate(rows, 1))


def rebuild_and_deliver(crawl):
    ids_by_group = defaultdict(list)
    for table, row_id, key, *_ in [
        *((PATENTS_TABLE, *row) for row in appended_patent_rows(crawl)),
        *appended_citation_rows(crawl),
    ]:
        ids_by_group[table, key].append(row_id)
    return [
        (*group_key, len(row_ids), min(row_ids))
        for group_key, row_ids in ids_by_group.items()
    ]


def run_summary(crawl):
    stored_records = get_stored_records(crawl)
    tombstones = get_tombstones(crawl)
    outcomes = {key: outcome for key, outcome, _ in listed_page_outcomes(crawl)}
    counts, n_queued = Counter(), 0
    for key in (
        present(row.publication_number) for row in crawl.rows("worklist_prepared")
    ):
        if key in stored_records and key not in tombstones:
            counts[-1, "skipped"] += 1
        else:
            counts[
                n_queued % 4,
                (
                    "no_page"
                    if key is None
                    else (
                        "skipped"
                        if key in stored_records
                        else outcomes.pop(key, "skipped")
                    )
                ),
            ] += 1
            n_queued += 1
    return [(*group_key, n) for group_key, n in counts.items()]


def crawl_coverage_by_year(crawl):
    not_found = firsts(
        page for page in crawl.pages if page.outcome == "not_found"
    ) | get_tombstones(crawl)
    categories = [
        get_stored_records(crawl),
        firsts(good(crawl.pages)),
        not_found,
        firsts(crawl.pages),
    ]
    counts_by_year = defaultdict(lambda: [0] * 5)
    for row in get_us_worklist(crawl):
        year = int(number(row.year) or 0)
        counts_by_year[year if 1 <= year <= 9999 else 0][
            [*(f"US{row.patent_num}" in keys for keys in categories), True].index(True)
        ] += 1
    return [
        (year, sum(counts), *counts, counts[0] / sum(counts))
        for year, counts in counts_by_year.items()
    ]


def citation_origin_by_country(crawl):
    worklist_keys = {f"NL{num}" for num in get_nl_numbers(crawl)} | {
        f"US{row.patent_num}" for row in get_us_worklist(crawl)
    }
    pages = firsts(good(crawl.pages))
    citing_keys = defaultdict(list)
    for key in worklist_keys & pages.keys() - firsts(crawl.rows(PATENTS_TABLE)).keys():
        for entry in pages[key].backward:
            if entry[0] != "0":
                citing_keys[key[:2], entry[4]].append(key)
    return [
        (*group_key, len(keys), len(set(keys)))
        for group_key, keys in citing_keys.items()
    ]


def upsert_recaptured_patents(crawl):
    source = {
        key: values(pages[-1], "patent_title", "status", "total_cited_by")
        for key, pages in group_rows_by(good(crawl.pages)).items()
    }
    target = {
        key: (
            row.patent_title,
            row.status,
            (
                int(row.total_cited_by)
                if re.fullmatch("[0-9]{1,9}", row.total_cited_by or "")
                else None
            ),
        )
        for key, row in (get_tombstones(crawl) | get_stored_records(crawl)).items()
    }
    for key in source.keys() | target.keys():
        new, old = source.get(key), target.get(key)
        conditions = {
            "inserted": not old,
            "kept": not new,
            "recovered": old and old[1] == "404",
            "updated": new != old,
            "unchanged": True,
        }
        yield key, next(action for action, applies in conditions.items() if applies), *(
            new or old
        ), old and old[1]


def merge_forward_citations(crawl):
    stored_records = get_stored_records(crawl)
    forward_links = group_rows_by(links(crawl, FORWARD_CITATIONS_TABLE))
    for key, pages in group_rows_by(good(crawl.pages)).items():
        if key in stored_records:
            old = {link.document for link in forward_links.get(key, [])}
            # A patent with an empty publication number cannot have stored or new citation links.
            captured_numbers = [
                entry[0]
                for page in pages
                for entry in page.forward
                if key and entry[0] != "0"
            ]
            new = set(map(document_key, captured_numbers)) - {"", key}
            yield key, len(old), len(new - old), len(old - new), len(old | new)


def stream_hourly_outcomes(crawl):
    unique_fetches = {}
    counts_by_hour = defaultdict(Counter)
    for page in sorted(crawl.pages, key=lambda page: page.capture_id):
        unique_fetches.setdefault(
            values(page, "publication_number", "run_no", "attempt", "fetched_at"), page
        )
    for page in unique_fetches.values():
        counts_by_hour[page.fetched_at.replace(minute=0, second=0, microsecond=0)][
            page.state
        ] += 1
    states = ("fetch_error", "not_found", "incomplete", "ready")
    return [
        (
            hour,
            counts.total(),
            *(counts[state] for state in states),
            4 * counts["fetch_error"] > counts.total(),
        )
        for hour, counts in counts_by_hour.items()
    ]


def read_worklist_files(crawl):
    layouts = {"NL": (";", "appln_nr_original"), "US": (",", "patent_num")}
    for file in firsts(crawl.rows("worklist_files"), "file_name").values():
        separator, key_column = layouts.get(file.country, (",", None))
        header, *records = [
            fields
            for fields, _ in read_records(
                file.content.removeprefix("\ufeff"), separator
            )
        ] or [[]]
        for record_no, fields in enumerate(records, 1):
            if key_column in header and len(fields) <= len(header):
                cells = dict(reversed(list(zip(header, fields))))
                yield file.file_name, record_no, file.country, *(
                    present(cells.get(column))
                    for column in (key_column, "year", "firm")
                )


def csv_record_counts(crawl):
    counts = defaultdict(int)
    for file in crawl.rows("export_files"):
        if file.table_name is not None:
            counts[file.shard, file.table_name] += len(read_records(file.content)[1:])
    return [(*group_key, n) for group_key, n in counts.items()]


def verify_exports(crawl):
    stored = Counter(
        (row.shard, table) for table in STORED_TABLES for row in crawl.rows(table)
    )
    exported = {(shard, table): n for shard, table, n in csv_record_counts(crawl)}
    for key in {(shard, table) for shard, _ in stored for table in STORED_TABLES}:
        n = exported.get(key)
        yield *key, stored[key], n, (
            "missing_csv" if n is None else "ok" if n == stored[key] else "mismatch"
        )


def get_valid_export_records(crawl, table) -> dict[tuple, list]:
    records_by_key = defaultdict(list)
    for file in group_rows_by(crawl.rows("export_files"), "table_name").get(table, []):
        for (row_id, *fields), is_truncated in read_records(file.content)[1:]:
            if (
                not is_truncated
                and len(fields) == len(STORED_COLUMNS[table])
                and re.fullmatch("[0-9]{1,18}", row_id)
            ):
                records_by_key[file.shard, int(row_id)].append(fields)
    return records_by_key


def restore_cited_by_exports(crawl):
    return [
        (*key, *(field or None for field in records[0]))
        for key, records in get_valid_export_records(
            crawl, FORWARD_CITATIONS_TABLE
        ).items()
    ]


def diff_exported_patents(crawl):
    shards = {
        file.shard
        for file in crawl.rows("export_files")
        if file.table_name == PATENTS_TABLE
    }
    rows = [row for row in crawl.rows(PATENTS_TABLE) if row.shard in shards]
    stored = {
        (row.shard, row.id): [
            field or "" for field in values(row, *STORED_COLUMNS[PATENTS_TABLE])
        ]
        for row in rows
    }
    exported = get_valid_export_records(crawl, PATENTS_TABLE)
    for key in stored.keys() | exported.keys():
        exported_rows, stored_row = exported.get(key, []), stored.get(key)
        conditions = {
            "not_exported": not exported_rows,
            "not_stored": not stored_row,
            "changed": exported_rows.count(stored_row) < len(exported_rows),
            "repeated": exported_rows[1:],
        }
        yield from [
            (*key, finding, len(exported_rows))
            for finding, applies in conditions.items()
            if applies
        ][:1]
