"""Test data builders for pages, captures and stored rows. All patents, firms and text are synthetic."""

from datetime import datetime

NOT_FOUND_HTML = (
    "<html><head><title>Error 404 (Not Found)</title></head><body></body></html>"
)
STATUS_LABEL = '<div class="legal-status style-scope application-timeline">Status</div>'


def status_block(status: str) -> str:
    return f'{STATUS_LABEL}<span class="title-text style-scope application-timeline"> {status} </span>'


def citation_row(
    number: str, date: str = "1999-02-03", assignee: str = "Acme", title: str = "Seal"
) -> str:
    cells = "".join(
        f'<span class="td">{cell}</span>'
        for cell in (number, "unused", date, assignee, title)
    )
    return f'<div class="tr odd">{cells}</div>'


def table(heading_id: str, *rows: str) -> str:
    header = '<div class="tr">Publication number</div>'
    return f'<h3 id="{heading_id}">List</h3><div class="responsive-table wide">{header}{"".join(rows)}</div>'


def translation(dutch: str, english: str) -> str:
    return f'<span class="notranslate style-scope patent-text"><span>{dutch}</span>{english}</span>'


def make_page(**parts: str) -> str:
    """Build an HTML page that is valid for both US and NL patents. Keyword arguments override the default parts."""
    default_parts = {
        "head": "<html><head><title>A pump</title></head><body>",
        "title": '<h1 id="title"> Pump &amp; valve; compact </h1>',
        "links": '<a href="#patentCitations">Patent Citations (7)</a>',
        "abstract": '<div class="abstract style-scope patent-text"> Moves water;</div>',
        "status": status_block("Active"),
        "description": '<patent-text name="description"><p>First.</p><p>Second;</p></patent-text>',
        "claims": (
            '<section id="claims"><h3>Claims (2)</h3>'
            '<patent-text name="claims">1. A pump;2. A valve.</patent-text></section>'
        ),
        "backward": table(
            "patentCitations",
            citation_row("<a>US 900 A</a> *"),
            citation_row("NL800C", assignee=""),
        ),
        "forward": "",
        "literature": table("nplCitations", '<div class="tr">Doe, "Pumps" *</div>'),
        "footer": '<div class="footer">End</div></body></html>',
    }
    return "\n".join((default_parts | parts).values())


def captures(*fetches: tuple, first_id: int = 1, run_no: int = 1) -> list[dict]:
    """Build capture rows from (publication number, attempt, html) tuples. Null or empty HTML marks a failed fetch."""
    return [
        {
            "capture_id": capture_id,
            "publication_number": number,
            "run_no": run_no,
            "attempt": attempt,
            "fetched_at": datetime(2025, 3, 1),
            "html": html,
            "error": None if html else "timed out",
        }
        for capture_id, (number, attempt, html) in enumerate(fetches, first_id)
    ]


def make_prepared_worklist(*numbers: str, first_order: int = 1) -> list[dict]:
    return [
        {"src_order": src_order, "publication_number": number, "patent_num": number[2:]}
        for src_order, number in enumerate(numbers, first_order)
    ]


def make_stored_rows(*rows: dict, shard: str = "main") -> list[dict]:
    """Build stored rows in the given shard, with sequential IDs starting at 1."""
    return [{"id": row_id, "shard": shard, **row} for row_id, row in enumerate(rows, 1)]
