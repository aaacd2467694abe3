"""Reference graph algorithms over the citation tables. Functions named after a query return its expected rows."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from types import SimpleNamespace

from patentloom.schemas import BACKWARD_CITATIONS_TABLE, FORWARD_CITATIONS_TABLE


def document_key(number: str) -> str:
    return re.sub(r"([0-9])[A-Z][0-9]?\Z", r"\1", re.sub("[*†‡]", "", number))


def links(crawl, *tables: str) -> list[SimpleNamespace]:
    valid_links = []
    for table in tables or (BACKWARD_CITATIONS_TABLE, FORWARD_CITATIONS_TABLE):
        for row in crawl.rows(table):
            patent = row.publication_number
            document = document_key(row.patent_citation or "")
            if (
                row.patent_citation != "0"
                and patent
                and document
                and patent != document
            ):
                pair = (
                    (patent, document)
                    if table == BACKWARD_CITATIONS_TABLE
                    else (document, patent)
                )
                valid_links.append(
                    SimpleNamespace(**vars(row), document=document, pair=pair)
                )
    return valid_links


def edges(crawl) -> set[tuple[str, str]]:
    return {link.pair for link in links(crawl)}


def build_adjacency(pairs) -> tuple[dict, dict]:
    references = defaultdict(set)
    citers = defaultdict(set)
    for citing, cited in pairs:
        references[citing].add(cited)
        citers[cited].add(citing)
    return references, citers


def bfs_layers(start: str, get_neighbours) -> list[set[str]]:
    """Return the nodes reachable from ``start``, grouped by distance starting at 0."""
    layers, visited = [{start}], {start}
    while (
        frontier := {
            neighbour for node in layers[-1] for neighbour in get_neighbours(node)
        }
        - visited
    ):
        layers.append(frontier)
        visited |= frontier
    return layers


def find_connected_components(pairs) -> list[set[str]]:
    references, citers = build_adjacency(pairs)
    unvisited = {node for pair in pairs for node in pair}
    components = []
    while unvisited:
        components.append(
            set().union(
                *bfs_layers(
                    next(iter(unvisited)), lambda node: references[node] | citers[node]
                )
            )
        )
        unvisited -= components[-1]
    return components


def citation_components(crawl):
    for component in find_connected_components(edges(crawl)):
        component_id = min(component)
        yield from ((document, component_id, len(component)) for document in component)


def citation_pagerank(crawl):
    references, citers = build_adjacency(edges(crawl))
    documents = {*references, *citers}
    scores = {document: 1 / len(documents) for document in documents}
    for _ in range(20):
        dangling_share = sum(
            score / len(documents)
            for document, score in scores.items()
            if not references[document]
        )
        contribs = {
            d: dangling_share
            + sum(scores[citer] / len(references[citer]) for citer in citers[d])
            for d in documents
        }
        scores = {
            document: 0.15 / len(documents) + 0.85 * contrib
            for document, contrib in contribs.items()
        }
    return [
        (document, len(citers[document]), score) for document, score in scores.items()
    ]


def citation_generations(crawl):
    references, citers = build_adjacency(edges(crawl))
    roots = sorted(citers, key=lambda document: (-len(citers[document]), document))
    layers = bfs_layers(roots[0], citers.__getitem__) if roots else []
    return [
        (
            document,
            depth,
            min(references[document] & layers[depth - 1]) if depth else None,
        )
        for depth, generation in enumerate(layers)
        for document in generation
    ]


def get_dated_edges(crawl) -> tuple[list[tuple[str, str]], dict[str, date]]:
    """Return the edges that cite an older document, sorted by ascending citing date, and all publication dates."""
    dates = {}
    for link in links(crawl):
        try:
            parsed_date = date.fromisoformat(link.publication_date or "")
        except ValueError:
            continue
        if parsed_date.isoformat() == link.publication_date:
            dates[link.document] = min(
                parsed_date, dates.get(link.document, parsed_date)
            )
    dated_edges = [
        (citing, cited)
        for citing, cited in edges(crawl)
        if dates.get(citing, date.min) > dates.get(cited, date.max)
    ]
    return sorted(dated_edges, key=lambda edge: dates[edge[0]]), dates


def citation_chain_depth(crawl):
    (dated_edges, dates), depths = get_dated_edges(crawl), defaultdict(int)
    for citing, cited in dated_edges:
        depths[citing] = max(depths[citing], depths[cited] + 1)
    return [(document, dates[document], depth) for document, depth in depths.items()]


def citation_main_path(crawl):
    (dated_edges, _), n_paths_out, n_paths_in = (
        get_dated_edges(crawl),
        Counter(),
        Counter(),
    )
    for citing, cited in dated_edges:
        n_paths_out[citing] += n_paths_out[cited] or 1
    for citing, cited in reversed(dated_edges):
        n_paths_in[cited] += n_paths_in[citing] or 1
    n_paths = sum(n for document, n in n_paths_out.items() if not n_paths_in[document])
    return [
        (citing, cited, (n_paths_in[citing] or 1) * (n_paths_out[cited] or 1) / n_paths)
        for citing, cited in dated_edges
    ]


def count_assignees(crawl) -> Counter:
    return Counter(
        row.assignee
        for row in crawl.rows(BACKWARD_CITATIONS_TABLE)
        + crawl.rows(FORWARD_CITATIONS_TABLE)
        if row.assignee and row.patent_citation != "0"
    )


def name_key(assignee: str) -> str:
    words = re.sub(
        "[a-z]", lambda match: match[0].upper(), re.sub("[.,]", "", assignee)
    ).split()
    while len(words) > 1 and words[-1] in (
        "INC",
        "CORP",
        "LTD",
        "CO",
        "LLC",
        "BV",
        "NV",
        "GMBH",
    ):
        words.pop()
    return " ".join(words)


def is_one_edit_apart(short: str, long: str) -> bool:
    if len(long) - len(short) > 1:
        return False
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return long[mismatch_index + 1 :] in (
        short[mismatch_index:],
        short[mismatch_index + 1 :],
    )


def harmonize_assignees(crawl):
    counts = count_assignees(crawl)
    keys = {assignee: name_key(assignee) for assignee in counts}
    long_keys = sorted({key for key in keys.values() if len(key) >= 10}, key=len)
    clusters = find_connected_components(
        [pair for pair in combinations(long_keys, 2) if is_one_edit_apart(*pair)]
    )
    cluster_ids = {key: min(cluster) for cluster in clusters for key in cluster}
    canonical_names = {}
    for assignee in sorted(counts, key=lambda assignee: (-counts[assignee], assignee)):
        key = keys[assignee]
        yield assignee, counts[assignee], key, canonical_names.setdefault(
            cluster_ids.get(key, key), assignee
        )
