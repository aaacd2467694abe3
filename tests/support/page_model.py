"""Slow reference page parser that builds a full element tree with the standard library's HTML parser."""

import re
from html.parser import HTMLParser

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class Comment(str):
    pass


class Element:
    def __init__(self, name: str, attributes: dict):
        self.name = name
        self.attributes = attributes
        self.children = []
        self.classes = (attributes.get("class") or "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    @property
    def text(self) -> str:
        if self.name in ("script", "style"):
            return ""
        content_nodes = [
            child for child in self.children if not isinstance(child, Comment)
        ]
        return "".join(
            child.text if isinstance(child, Element) else child
            for child in content_nodes
        )


class TreeBuilder(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("", {})
        self.open, self.pending = [self.root], ""
        self.feed(html)
        self.close()
        self.flush()

    def add_text(self, text: str, node_type=str):
        is_blank = not text.strip(" \t\n\f\r")
        self.open[-1].children.append(
            node_type(("\n" if "\n" in text else " ") if is_blank else text)
        )

    def flush(self):
        if self.pending:
            self.add_text(self.pending)
        self.pending = ""

    def handle_data(self, data):
        self.pending += data

    def handle_comment(self, data):
        self.flush()
        self.add_text(data, Comment)

    def handle_starttag(self, tag, attrs):
        self.flush()
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.flush()
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]


def select(
    elements, name=None, token=None, classes=None, **attributes
) -> list[Element]:
    return [
        element
        for element in elements
        if name in (None, element.name)
        and token in (None, *element.classes)
        and classes in (None, " ".join(element.classes))
        and all(
            element.attributes.get(key.rstrip("_")) == value
            for key, value in attributes.items()
        )
    ]


def scrub(text: str) -> str:
    return re.sub("[;\n\t]", " ", text)


class PageParseError(Exception):
    pass


def require_first(matches: list, reject_reason: str):
    if not matches:
        raise PageParseError(reject_reason)
    return matches[0]


def parse_declared_total(links: list[Element]) -> int:
    if not links:
        return 0
    count_text = require_first(
        re.findall(r"\(([^()]*)", links[0].text), "bad_count"
    ).strip()
    return require_first(
        [
            int(n)
            for n in re.findall(r"\A[+-]?[0-9]+\Z", count_text)
            if -(2**31) <= int(n) < 2**31
        ],
        "bad_count",
    )


def extract_translated_text(elements: list[Element]) -> str:
    text = ""
    for element in elements:
        for wrapper in select(
            element.descendants(), classes="notranslate style-scope patent-text"
        )[:1]:
            text = scrub(
                text
                + "".join(
                    child
                    for child in wrapper.children
                    if not isinstance(child, Element)
                )
            ).strip()
    return text


def find_table_rows(elements: list[Element], heading_id: str) -> list[Element] | None:
    headings = select(elements, "h3", id=heading_id)
    if not headings:
        return None
    table = require_first(
        select(elements[elements.index(headings[0]) :], "div", "responsive-table"),
        "bad_table",
    )
    return select(table.descendants(), "div", "tr")


def parse_citation(row: Element) -> tuple:
    cells = [cell.text for cell in select(row.descendants(), "span", "td")]
    require_first(cells[4:], "bad_table")
    origins = [
        origin
        for marker, origin in zip(
            "*†‡", ["examiner", "third_party", "family_to_family"]
        )
        if marker in cells[0]
    ]
    return (
        re.sub("[ \n]", "", cells[0]).strip(),
        *map(str.strip, cells[2:5]),
        [*origins, ""][0],
    )


def parse_citations(rows: list[Element] | None) -> list[tuple]:
    if rows is None:
        return [("0", "0", "0", "0", "")]
    return [
        parse_citation(row)
        for row in rows
        if not re.match("Publication|Family", row.text.strip())
    ]


def record(elements: list[Element], is_dutch: bool) -> dict:
    fields = {
        "patent_title": require_first(
            select(elements, "h1", id="title"), "missing_title"
        ).text.strip()
    }
    for name, href in (
        ("total_cited_by", "#citedBy"),
        ("total_patent_citations", "#patentCitations"),
    ):
        fields[name] = parse_declared_total(select(elements, "a", href=href))
    abstracts = select(elements, "div", classes="abstract style-scope patent-text")
    fields["abstract"] = "".join(
        scrub(element.text.strip()) for element in abstracts[:1]
    )

    labels = select(
        elements, "div", classes="legal-status style-scope application-timeline"
    )
    label_indices = [
        elements.index(label) for label in labels if label.text == "Status"
    ][:1]
    status_matches = [
        select(
            elements[index:],
            "span",
            classes="title-text style-scope application-timeline",
        )
        for index in label_indices
    ]
    fields["status"] = "".join(
        require_first(spans, "missing_status_value").text.strip()
        for spans in status_matches
    )

    for name in () if is_dutch else ("claims", "description"):
        fields[name] = scrub(
            require_first(
                select(elements, "patent-text", name_=name), "missing_text"
            ).text
        ).strip()
    claims_section = list(
        require_first(
            select(elements, "section", id="claims"), "missing_claims_section"
        ).descendants()
    )
    if is_dutch:
        paragraphs = [
            p
            for element in select(elements, "description")[:1]
            for p in select(element.descendants(), "p")
        ]
        claims = select(claims_section, "claim")
        fields |= {
            "claims": extract_translated_text(claims),
            "description": extract_translated_text(paragraphs),
            "total_number_of_claims": len(claims),
        }
    else:
        counts = [
            n
            for heading in select(claims_section, "h3")[:1]
            for n in re.findall(r"Claims \(([0-9]{1,9})\)", heading.text)
        ]
        fields["total_number_of_claims"] = int([*counts, 0][0])

    literature_rows = find_table_rows(elements, "nplCitations")
    fields["literature"] = (
        ["0"]
        if literature_rows is None
        else [re.sub(r"\*", "", row.text).strip() for row in literature_rows[1:]]
    )
    fields["backward"] = parse_citations(find_table_rows(elements, "patentCitations"))
    fields["forward"] = parse_citations(find_table_rows(elements, "citedBy"))
    headings = {
        "backward": "patentCitations",
        "literature": "nplCitations",
        "forward": "citedBy",
    }
    fields["absent_lists"] = [
        name
        for name, heading in headings.items()
        if find_table_rows(elements, heading) is None
    ]
    return fields


def parse_page(
    html: str | None, publication_number: str | None, error: str | None = None
) -> dict:
    elements = list(TreeBuilder(html or "").root.descendants())
    is_not_found = any(
        "Error 404" in title.text for title in select(elements, "title")[:1]
    )
    has_footer = bool(select(elements, token="footer"))
    failures = {
        "fetch_error": error is not None,
        "not_found": is_not_found,
        "incomplete": not has_footer,
    }
    state = next((name for name, applies in failures.items() if applies), "ready")
    page = {
        "is_not_found": is_not_found,
        "has_footer": has_footer,
        "state": state,
        "outcome": state,
        "reason": None,
    }
    if state != "ready":
        return page
    try:
        return (
            page
            | record(elements, (publication_number or "").startswith("NL"))
            | {"outcome": "good"}
        )
    except PageParseError as exc:
        return page | {"outcome": "rejected", "reason": str(exc)}
