"""Generate a small synthetic crawl with edge cases and deliberately malformed data."""

import csv
import io
import random
from datetime import datetime, timedelta

from patentloom.schemas import (
    BACKWARD_CITATIONS_TABLE,
    FORWARD_CITATIONS_TABLE,
    LITERATURE_CITATIONS_TABLE,
    PATENTS_TABLE,
    export_schema,
)
from tests.support import samples

EDGE_CASE_KEYS = [
    None,
    "",
    "NA",
    "nan",
    "007",
    "7",
    "7.0",
    "12.7",
    "-3.9",
    "1e1",
    " 8",
    "9 ",
    "\t5\n",
    "+4",
    ".5",
    "D12",
    "RE3",
    "12d",
    "0x1",
    "1_0",
    "inf",
    "1e15",
    "999999999999999",
    "\u0663",
    "a/b%20+c",
    "\U0001f600",
    "\uff21",
    "1e999",
    "#7",
    '"q"',
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    " edge ",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "cr\rlf\r\n",
    "end\r",
    "tab\there; too",
    "é😀K\u0130",
    "#hash",
    " ",
    "0",
]
WORDS = (
    "Battery separator housing rotor PUMP valve anode lens cell of a the x2y".split()
)
FIRMS = [
    None,
    "",
    "NA",
    "Acme",
    "ACME Inc.",
    "Acme, Co., Ltd.",
    "Acne",
    "Inc",
    "Co Ltd",
    " ",
    "..",
    "Borealis Works B.V.",
    "Borealis  Works",
    "Borealis Work",
    "Borealis Worms GmbH",
    "Boreali Worms",
    "Borealis1",
    "Borealis12",
    "Borealis13",
    "Électronique 😀 SA",
    "électronique 😀 SA",
    "Électronique 😁 SA",
    *("Long" * 15 + suffix for suffix in ("abc", "abcd", "abcde", "abXde", "vwxyz")),
]
EDGE_CASE_DATES = [
    None,
    "",
    "1998",
    "2003-02-30",
    "2009-6-1",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2001-01-01\n",
]
COUNT_STRINGS = [
    None,
    "",
    "0",
    "1",
    "2",
    "3",
    "007",
    "1,204",
    "12.0",
    " 4",
    "5\n",
    "-1",
    "1234567890",
]
SHARDS = [
    "main",
    "main",
    "main",
    "US_0_10000",
    "US_0_10000",
    "US_10000_20000",
    "US_100000_110000",
    "007",
    "a b=c/d%",
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        **_generate_worklists(rng),
        **_generate_stored_tables(rng),
        "captures": _generate_captures(rng),
        "worklist_files": _generate_worklist_files(rng),
    }
    return {
        **tables,
        "export_files": _generate_export_files(rng, tables),
        "recaptures": _generate_captures(rng)[::4],
    }


def _random_key(rng: random.Random, max_value: int = 70) -> str | None:
    return (
        rng.choice(EDGE_CASE_KEYS)
        if rng.random() < 0.2
        else str(rng.randint(1, max_value))
    )


def _random_publication_number(
    rng: random.Random, hot_share: float = 0.0
) -> str | None:
    if rng.random() < hot_share:
        return "US1"
    key = _random_key(rng)
    return key and rng.choice(["US", "US", "US", "US", "NL", "NL", "us", ""]) + key


def _random_text(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.3
        else " ".join(rng.choices(WORDS, k=rng.randint(1, 8)))
    )


def _generate_worklists(rng: random.Random) -> dict[str, list[dict]]:
    years = [
        "1990",
        "1991",
        "1999.0",
        "2001",
        "2001.5",
        "2e3",
        " 2005",
        "0",
        "-4",
        "10000",
        "n/a",
        "soon",
        None,
    ]
    us_keys = [*EDGE_CASE_KEYS, *(_random_key(rng, 260) for _ in range(500))]
    nl_keys = [*EDGE_CASE_KEYS, *(_random_key(rng) for _ in range(120))]
    return {
        "worklist_nl": [
            {"src_order": 3 * n - 9, "appln_nr_original": key}
            for n, key in enumerate(nl_keys)
        ],
        "worklist_us": [
            {
                "src_order": 2 * n,
                "patent_num": key,
                "year": rng.choice(years),
                "firm": rng.choice(FIRMS),
            }
            for n, key in enumerate(us_keys)
        ],
        "worklist_prepared": [
            {
                "src_order": n << 33,
                "publication_number": _random_publication_number(rng, hot_share=0.33),
                "patent_num": _random_key(rng),
                "sic": rng.choice(
                    ["3691", "3621", "3674", "NA", None, 'odd "code",\r\n']
                ),
            }
            for n in range(400)
        ],
    }


def _random_cited_number(rng: random.Random) -> str:
    return (_random_publication_number(rng, hot_share=0.1) or "") + rng.choice(
        ["", "A", "B2", "A1*", "C†", "B1‡*", "A12", "*"]
    )


def _random_page(rng: random.Random) -> str | None:
    if rng.random() < 0.35:
        return rng.choice(
            [samples.NOT_FOUND_HTML] * 5
            + [None, "", "plain text", samples.make_page()[:400]]
        )
    translated = samples.translation(
        "Een pomp;", rng.choice(["A pump; ", " A <b>big</b> valve.<!--sic-->", "\n"])
    )
    short_row = '<div class="tr"><span class="td">US5</span></div>'
    variants = {
        "title": ["", '<h1 id="title"></h1>', "<H1 ID=title>Other 😀</H1>"],
        "links": [
            f'<a href="#citedBy">Cited By {count}</a>'
            for count in ("( 7 )", "(3) (4)", "(-2", "(1,234)", "")
        ],
        "abstract": [
            "",
            '<div class="style-scope abstract patent-text">Wrong order</div>',
        ],
        "status": ["", samples.STATUS_LABEL, samples.status_block("Expired")],
        "description": [
            "",
            f'<patent-text name="description"><description><p>{translated}<p>{translated}</patent-text>',
        ],
        "claims": [
            '<patent-text name="claims">Loose</patent-text>',
            f'<section id="claims"><patent-text name="claims"><claim>{translated}</claim><claim>Niet</claim></section>',
        ],
        "backward": [
            "",
            '<h3 id="patentCitations">None</h3>',
            samples.table("patentCitations"),
            samples.table("patentCitations", short_row),
        ],
        "literature": [
            "",
            samples.table("nplCitations"),
            '<h3 id="nplCitations">None</h3>',
        ],
        "footer": [
            '<p class="a footer">',
            '<!-- <div class="footer"> --><div class="footer-hint">',
        ],
    }
    parts = {
        name: rng.choice(choices)
        for name, choices in variants.items()
        if rng.random() < 0.15
    }
    if rng.random() < 0.7:
        parts["forward"] = samples.table(
            "citedBy",
            *[
                samples.citation_row(_random_cited_number(rng))
                for _ in range(rng.randint(0, 6))
            ],
        )
    return samples.make_page(**parts)


def _generate_captures(rng: random.Random) -> list[dict]:
    # Timestamps span the daylight saving time transition in New York (02:00 to 03:00).
    start = datetime(2025, 3, 9)
    rows = [
        {
            "publication_number": _random_publication_number(rng, hot_share=0.33),
            "run_no": rng.choice([1, 2, 7]),
            "attempt": rng.randint(1, 3),
            "fetched_at": start
            + timedelta(
                minutes=5 * rng.randrange(120), microseconds=rng.choice([0, 0, 1])
            ),
            "html": _random_page(rng),
            "error": rng.choice([None] * 9 + ["", "timed out"]),
        }
        for _ in range(500)
    ]
    cited_by_html = samples.table("citedBy", samples.citation_row("US2A"))
    rows.append(
        rows[0]
        | {
            "publication_number": "",
            "html": samples.make_page(forward=cited_by_html),
            "error": None,
        }
    )
    redelivered = [row | {"html": _random_page(rng)} for row in rng.sample(rows, 40)]
    return [row | {"capture_id": 5 * n} for n, row in enumerate(rows + redelivered)]


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_patent_row() -> dict:
        texts = {
            name: _random_text(rng)
            for name in (
                "original_number",
                "patent_title",
                "abstract",
                "description",
                "claims",
            )
        }
        totals = {
            name: rng.choice(COUNT_STRINGS)
            for name in (
                "total_number_of_claims",
                "total_cited_by",
                "total_patent_citations",
            )
        }
        status = rng.choice(
            ["Active", "Expired", "404", "404", "404 ", "", None, "unknown", "ALL"]
        )
        return {
            "publication_number": _random_publication_number(rng, hot_share=0.2),
            "status": status,
            **texts,
            **totals,
        }

    def make_citation_row() -> dict:
        number = (
            _random_cited_number(rng)
            if rng.random() < 0.9
            else rng.choice(["0", "0", "0*", "", "†", None])
        )
        year = 1990 + sum(map(ord, (number or "")[:4])) % 20
        return {
            "publication_number": _random_publication_number(rng, hot_share=0.33),
            "patent_citation": number,
            "publication_date": (
                rng.choice(EDGE_CASE_DATES)
                if rng.random() < 0.05
                else f"{year}-03-{rng.randint(10, 12)}"
            ),
            "assignee": rng.choice(FIRMS),
            "title": _random_text(rng),
            "cited_by": rng.choice(["examiner", "third_party", "", None]),
        }

    def make_literature_row() -> dict:
        titles = [
            "0",
            "0",
            " 0",
            "",
            "* †",
            None,
            "Doe,  Pumps*",
            "doe, pumps",
            " DOE, Pumps\x1c",
            "École",
            "école",
            _random_text(rng),
        ]
        return {
            "publication_number": _random_publication_number(rng),
            "patent_citation": "0",
            "title": rng.choice(titles),
        }

    def simulate_inserts(rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
        return [
            row | {"id": 2 * n, "shard": rng.choice(SHARDS)}
            for n, row in enumerate(rows_with_duplicates)
        ]

    continuations = [
        make_citation_row()
        | {"publication_number": f"US{citing}", "patent_citation": f"US{cited}A"}
        for citing in range(100, 106)
        for cited in rng.sample(range(1, 9), rng.randint(3, 7))
    ]
    edge_cases = [
        {"description": 'long "text",\n' * 25_000},
        {"publication_number": "", "status": "Active"},
    ]
    return {
        PATENTS_TABLE: simulate_inserts(
            [make_patent_row() for _ in range(110)]
            + [make_patent_row() | overrides for overrides in edge_cases]
        ),
        BACKWARD_CITATIONS_TABLE: simulate_inserts(
            [make_citation_row() for _ in range(700)] + continuations
        ),
        LITERATURE_CITATIONS_TABLE: [
            *simulate_inserts([make_literature_row() for _ in range(120)]),
            {"id": 1, "shard": "US_20000_30000"},
        ],
        FORWARD_CITATIONS_TABLE: simulate_inserts(
            [make_citation_row() for _ in range(700)]
        ),
    }


def _to_csv_text(
    records: list[list], separator: str = ",", line_end: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def _randomly_corrupt(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return rng.choice(
        [
            text,
            text,
            text[:pos],
            text[:pos] + rng.choice('"\n,;\rx') + text[pos:],
            f"\n{text}\r\n",
            text + text,
        ]
    )


def _generate_worklist_files(rng: random.Random) -> list[dict]:
    files = [
        {"file_name": "empty", "country": "US", "content": ""},
        {"file_name": "mark", "country": "NL", "content": "\ufeff"},
    ]
    for file_index in range(60):
        country, separator, key_column = rng.choice(
            [("NL", ";", "appln_nr_original"), ("US", ",", "patent_num")]
        )
        header = rng.sample(
            [key_column, key_column, "year", "firm", "remark", " firm"],
            rng.randint(1, 6),
        )
        field_counts = [
            len(header) + rng.choice([0, 0, 0, -1, 1]) for _ in range(rng.randint(0, 8))
        ]
        records = [
            [rng.choice(EDGE_CASE_KEYS + EDGE_CASE_TEXTS) for _ in range(n_fields)]
            for n_fields in field_counts
        ]
        content = rng.choice(["", "\ufeff"]) + _randomly_corrupt(
            rng, _to_csv_text([header, *records], separator, rng.choice(["\n", "\r\n"]))
        )
        files.append(
            {
                "file_name": f"list_{file_index}.csv",
                "country": rng.choice([country] * 8 + ["us", None]),
                "content": content,
            }
        )
    return files + files[::7]


def _generate_export_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    files = [
        {"file_name": f"{shard}.zip", "shard": shard}
        for shard in ("US_0_10000", "US_10000_20000", "US_50000_60000")
    ]
    files.append(
        {
            "file_name": "stray",
            "shard": "US_60000_70000",
            "table_name": "notes",
            "content": "a\nb\n",
        }
    )
    files.append(
        {
            "file_name": "blank",
            "shard": "US_100000_110000",
            "table_name": PATENTS_TABLE,
            "content": None,
        }
    )
    for shard in ("main", "US_0_10000", "007"):
        for table in (
            PATENTS_TABLE,
            FORWARD_CITATIONS_TABLE,
            LITERATURE_CITATIONS_TABLE,
        ):
            header = export_schema(table).names
            records = [
                [row.get(name) for name in header]
                for row in tables[table]
                if row["shard"] == shard
            ]
            for start in range(0, len(records), 9):
                content = _to_csv_text(
                    [header, *records[start : start + 9]],
                    line_end=rng.choice(["\n", "\r\n"]),
                )
                content = (
                    content
                    if table == LITERATURE_CITATIONS_TABLE
                    else _randomly_corrupt(rng, content)
                )
                files.append(
                    {
                        "file_name": f"{shard}/{table}/{start}.csv",
                        "shard": shard,
                        "table_name": table,
                        "content": content,
                    }
                )
    return files
