"""Extract raw text fragments from a single HTML page.

Spark regular expressions cannot match nested elements, so this step runs in Python. It only locates
elements and returns their raw text; all cleaning and validation is done with Spark expressions.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape

# Selectors for the data elements of a patent page. ``.x`` matches one class token; ``[class=x y]`` matches
# the full token list in order.
HEAD_TITLE = "title"
FOOTER = ".footer"
TITLE = "h1[id=title]"
CITED_BY_LINK = "a[href=#citedBy]"
CITATIONS_LINK = "a[href=#patentCitations]"
ABSTRACT = "div[class=abstract style-scope patent-text]"
STATUS_LABEL = "div[class=legal-status style-scope application-timeline]"
STATUS_VALUE = "span[class=title-text style-scope application-timeline]"
CLAIMS_SECTION = "section[id=claims]"
CLAIMS_HEADING = "h3"
US_CLAIMS = "patent-text[name=claims]"
US_DESCRIPTION = "patent-text[name=description]"
NL_CLAIM = "claim"
NL_DESCRIPTION = "description"
NL_PARAGRAPH = "p"
TRANSLATION = "[class=notranslate style-scope patent-text]"
BACKWARD_HEADING = "h3[id=patentCitations]"
FORWARD_HEADING = "h3[id=citedBy]"
LITERATURE_HEADING = "h3[id=nplCitations]"
TABLE = "div.responsive-table"
ROW = "div.tr"
CELL = "span.td"
#: The heading selector for each citation list.
LIST_HEADINGS = {
    "backward": BACKWARD_HEADING,
    "literature": LITERATURE_HEADING,
    "forward": FORWARD_HEADING,
}
#: The cells of a citation row are number, priority date, publication date, assignee and title.
CITATION_CELLS = 5

_INDEXED_SELECTORS = frozenset(
    {
        HEAD_TITLE,
        FOOTER,
        TITLE,
        CITED_BY_LINK,
        CITATIONS_LINK,
        ABSTRACT,
        STATUS_LABEL,
        STATUS_VALUE,
        CLAIMS_SECTION,
        CLAIMS_HEADING,
        US_CLAIMS,
        US_DESCRIPTION,
        NL_CLAIM,
        NL_DESCRIPTION,
        NL_PARAGRAPH,
        TRANSLATION,
        BACKWARD_HEADING,
        FORWARD_HEADING,
        LITERATURE_HEADING,
        TABLE,
        ROW,
        CELL,
    }
)

# The HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ASCII_SPACE = " \t\n\f\r"
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# A comment, script or style is matched as a single token, so its content is never parsed as text or tags.
# The second alternative is only a fast path for simple start tags, which make up most of a page.
_MARKUP_PATTERN = re.compile(
    rf"""(<(?: /[A-Za-z][^>]*+>?
             | (?!script|style)[a-z]++(?:>|[ ][a-z]++="[^"]*+">)
             | (?i:script)(?=[\s/>]).*?(?:</(?i:script)(?:[\s/][^>]*+)?>|\Z)
             | (?i:style)(?=[\s/>]).*?(?:</(?i:style)(?:[\s/][^>]*+)?>|\Z)
             | [A-Za-z]{_TAG_BODY_PATTERN}>?
             | !--.*?(?:-->|\Z)
             | [!?/][^>]*+>? ))""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
# Python's int() rejects thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?|(/>)""", re.ASCII
)
_OPENS, _CLOSES, _STANDS_ALONE = range(3)


class _TagCache(dict):
    """Cache each tag's type, element name and matching selectors, since pages repeat the same few tags."""

    capacity = 50_000

    def __missing__(self, markup: str) -> tuple[int, str, tuple[str, ...]]:
        tag_match = _TAG_NAME.match(markup)
        name = tag_match[2].lower() if tag_match else ""
        # A truncated page may end inside a tag, which must not open an element.
        if name in ("", "script", "style") or not markup.endswith(">"):
            return _STANDS_ALONE, name, ()
        if len(self) >= self.capacity:
            self.clear()
        parsed_tag = (
            (_CLOSES, name, ())
            if tag_match[1]
            else _parse_start_tag(name, markup[tag_match.end() :])
        )
        if len(markup) <= 500:
            self[markup] = parsed_tag
        return parsed_tag


def _parse_start_tag(
    name: str, attribute_text: str
) -> tuple[int, str, tuple[str, ...]]:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {
        key.lower(): _decode_entities(double or single or unquoted)
        for key, double, single, unquoted, _ in matches
    }
    classes = attributes.get("class", "").split()
    attributes["class"] = " ".join(classes)
    qualifiers = [f".{token}" for token in classes] + [
        f"[{key}={value}]" for key, value in attributes.items()
    ]
    is_self_closing = name in _VOID_ELEMENTS or any(slash for *_, slash in matches)
    selectors = _INDEXED_SELECTORS & {
        name,
        *qualifiers,
        *(name + qualifier for qualifier in qualifiers),
    }
    return _STANDS_ALONE if is_self_closing else _OPENS, name, tuple(selectors)


_TAG_CACHE = _TagCache()


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _normalize_text_node(text: str) -> str:
    if text.strip(_ASCII_SPACE):
        return text
    return "\n" if "\n" in text else " "


def _index(tags: list[str]) -> tuple[dict[str, list[int]], list[int]]:
    """Return the start positions for each selector and the end position of each tag's element.

    An end tag closes the nearest open element with the same name, along with everything opened after it.
    Unmatched end tags are recorded so that later ones never rescan the same open elements.
    """
    starts = defaultdict(list)
    ends = list(range(len(tags)))
    open_names = [None]
    open_starts = [-1]
    last_unmatched = {}
    for pos, (tag_type, name, selectors) in enumerate(
        map(_TAG_CACHE.__getitem__, tags)
    ):
        if tag_type != _CLOSES:
            if tag_type == _OPENS:
                open_names.append(name)
                open_starts.append(pos)
            for selector in selectors:
                starts[selector].append(pos)
        elif open_names[-1] == name:
            open_names.pop()
            ends[open_starts.pop()] = pos
        else:
            depth = len(open_names) - 1
            while open_names[depth] != name and open_starts[depth] > last_unmatched.get(
                name, -1
            ):
                depth -= 1
            if open_names[depth] != name:
                last_unmatched[name] = pos
                continue
            for start in open_starts[depth:]:
                ends[start] = pos
            del open_names[depth:], open_starts[depth:]
    for start in open_starts[1:]:
        ends[start] = len(tags)
    return starts, ends


class Page:
    """An HTML page indexed by selector. An element is represented by its start tag position, or None if absent.

    ``_texts[i]`` is the text that follows ``_tags[i]``, so an element's text is one slice of that list.
    """

    def __init__(self, html: str, is_dutch: bool):
        self.is_dutch = is_dutch
        tokens = _MARKUP_PATTERN.split(html)
        self._tags = tokens[1::2]
        self._texts = [
            (
                _normalize_text_node(_decode_entities(text))
                if "&" in text or text.isspace()
                else text
            )
            for text in tokens[2::2]
        ]
        self._starts, self._ends = _index(self._tags)

    def has(self, selector: str) -> bool:
        return bool(self._starts[selector])

    def first(self, selector: str, after: int = -1) -> int | None:
        """Return the first matching element, in document order, that starts after the given position."""
        starts = self._starts[selector]
        index = bisect_right(starts, after)
        return starts[index] if index < len(starts) else None

    def inside(self, parent: int | None, selector: str) -> list[int]:
        """Return all descendants of ``parent`` that match the selector."""
        if parent is None:
            return []
        starts = self._starts[selector]
        return starts[
            bisect_right(starts, parent) : bisect_left(starts, self._ends[parent])
        ]

    def text(self, element: int | None) -> str | None:
        """Return the text of an element and its descendants, concatenated without a separator."""
        return (
            None
            if element is None
            else "".join(self._texts[element : self._ends[element]])
        )

    def own_text(self, element: int) -> str:
        """Concatenate an element's direct text and comment nodes, excluding its child elements."""
        parts, pos = [], element
        while pos < self._ends[element]:
            if self._tags[pos].startswith("<!--"):
                parts.append(
                    _normalize_text_node(self._tags[pos][4:].removesuffix("-->"))
                )
            parts.append(self._texts[pos])
            pos = self._ends[pos + 1] if pos + 1 < len(self._tags) else pos + 1
        return "".join(parts)

    def status_label(self) -> int | None:
        return next(
            (
                label
                for label in self._starts[STATUS_LABEL]
                if self.text(label) == "Status"
            ),
            None,
        )

    def status(self) -> str | None:
        """Return the legal status text: empty if there is no label, None if the label has no value."""
        label = self.status_label()
        return "" if label is None else self.text(self.first(STATUS_VALUE, after=label))

    def body(
        self, us_selector: str, nl_container_selector: str, nl_part_selector: str
    ) -> list[str]:
        """Return the claims or description: one fragment for a US page, one per claim or paragraph for a Dutch page."""
        if not self.is_dutch:
            return [self.text(self.first(us_selector)) or ""]
        parts = self.inside(self.first(nl_container_selector), nl_part_selector)
        return [
            "".join(map(self.own_text, self.inside(part, TRANSLATION)[:1]))
            for part in parts
        ]

    def table(self, heading: str) -> int | None:
        """Return the first table after a heading."""
        return (
            self.first(TABLE, after=self.first(heading)) if self.has(heading) else None
        )

    def lacks_table(self) -> bool:
        return any(
            self.has(heading) and self.table(heading) is None
            for heading in LIST_HEADINGS.values()
        )

    def short_rows(self) -> list[str]:
        """Return the text of each backward or forward citation row that has too few cells to be an entry."""
        rows = [
            row
            for heading in (BACKWARD_HEADING, FORWARD_HEADING)
            for row in self.inside(self.table(heading), ROW)
        ]
        return [
            self.text(row)
            for row in rows
            if len(self.inside(row, CELL)) < CITATION_CELLS
        ]

    def row_texts(self, heading: str) -> list[str] | None:
        return (
            list(map(self.text, self.inside(self.table(heading), ROW)))
            if self.has(heading)
            else None
        )

    def rows_with_cells(self, heading: str) -> list[tuple] | None:
        if not self.has(heading):
            return None
        rows = self.inside(self.table(heading), ROW)
        return [
            (self.text(row), list(map(self.text, self.inside(row, CELL))))
            for row in rows
        ]


_ROWS_TYPE = "array<struct<text: string, cells: array<string>>>"

#: Maps each fragment name to its Spark type and extractor function.
FRAGMENTS = {
    "head_title": ("string", lambda page: page.text(page.first(HEAD_TITLE))),
    "has_footer": ("boolean", lambda page: page.has(FOOTER)),
    "title": ("string", lambda page: page.text(page.first(TITLE))),
    "cited_by_label": ("string", lambda page: page.text(page.first(CITED_BY_LINK))),
    "citations_label": ("string", lambda page: page.text(page.first(CITATIONS_LINK))),
    "abstract_text": ("string", lambda page: page.text(page.first(ABSTRACT)) or ""),
    "status_text": ("string", lambda page: page.status()),
    "has_us_text": (
        "boolean",
        lambda page: page.has(US_CLAIMS) and page.has(US_DESCRIPTION),
    ),
    "has_claims_section": ("boolean", lambda page: page.has(CLAIMS_SECTION)),
    "claims_heading": (
        "string",
        lambda page: "".join(
            map(page.text, page.inside(page.first(CLAIMS_SECTION), CLAIMS_HEADING)[:1])
        ),
    ),
    "n_claim_elements": (
        "int",
        lambda page: len(page.inside(page.first(CLAIMS_SECTION), NL_CLAIM)),
    ),
    "claim_fragments": (
        "array<string>",
        lambda page: page.body(US_CLAIMS, CLAIMS_SECTION, NL_CLAIM),
    ),
    "description_fragments": (
        "array<string>",
        lambda page: page.body(US_DESCRIPTION, NL_DESCRIPTION, NL_PARAGRAPH),
    ),
    "lacks_table": ("boolean", lambda page: page.lacks_table()),
    "short_rows": ("array<string>", lambda page: page.short_rows()),
    "absent_headings": (
        "array<string>",
        lambda page: [
            name for name, selector in LIST_HEADINGS.items() if not page.has(selector)
        ],
    ),
    "backward_rows": (_ROWS_TYPE, lambda page: page.rows_with_cells(BACKWARD_HEADING)),
    "forward_rows": (_ROWS_TYPE, lambda page: page.rows_with_cells(FORWARD_HEADING)),
    "literature_rows": (
        "array<string>",
        lambda page: page.row_texts(LITERATURE_HEADING),
    ),
}
