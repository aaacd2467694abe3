"""URL filtering with allowlists and blocklists of any size.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is a prefix of its subpaths.
One range join matches each address to rule hosts, and a second matches the rule paths under each of those hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    when,
)

from patentloom.llm.columns import ascii_lower, text_or_empty, join_results
from patentloom.llm.prefix_join import prefix_join
from patentloom.llm.settings import configure_corpus_session
from patentloom.persistence.scratch import materialize_scoped

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_ADDRESS_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_address(url: Column) -> Column:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` without query or fragment."""
    host, path = (regexp_extract(url, _ADDRESS_PATTERN, group) for group in (1, 2))
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def canonicalize_address(address: Column) -> Column:
    """Strip the user info, port and trailing dot from the host, and replace an empty path with ``/``."""
    host = regexp_replace(
        substring_index(address["host"], "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )
    return struct(
        host.alias("host"),
        when(address["path"] == "", "/").otherwise(address["path"]).alias("path"),
    )


def reverse_host_key(host: Column) -> Column:
    """Reverse the host's labels, so that ``www.example.net`` becomes ``net.example.www.``.

    The trailing dot prevents ``example.net`` from prefix-matching ``examples.net``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` must follow ``RULES_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties going to the longer host and then to block rules. If no
    rule matches the original address, a match on its canonical form (see ``canonicalize_address``) is used and
    ``canonicalised`` is true, so adding a port cannot bypass a block. If neither form matches, ``rule`` is null and the
    verdict is ``default``.

    URLs that are null or lack ``://`` get an empty host and path. A null rule path matches every path, and rules
    without a host or verdict are ignored. Duplicate rows get the same verdict. There is no limit on URL length. Other
    columns pass through unless overwritten by an output column, and empty input gives empty output.
    """
    spark = configure_corpus_session(pages.sparkSession)
    address = parse_address(text_or_empty(url_col))
    addresses = pages.select(address.alias("address")).distinct()
    return join_results(
        pages,
        address,
        materialize_scoped(
            spark,
            lambda: _select_best_rules(
                _expand_address_variants(addresses), _deduplicate_rules(rules)
            ),
        ),
        lambda best_match: {
            "host": address["host"],
            "path": address["path"],
            "canonicalised": best_match["as_written"].eqNullSafe(False),
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        },
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where((col("host") != "") & col("verdict").isNotNull())
    by_address = valid_rules.groupBy(
        ascii_lower(col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    return by_address.agg(max_by("verdict", col("verdict") == BLOCK).alias("verdict"))


def _expand_address_variants(addresses: DataFrame) -> DataFrame:
    """Return one ``point`` row for each original address, plus one for its canonical form if it differs."""
    address = col("address")
    variants = addresses.withColumn(
        "reading",
        explode(array_distinct(array(address, canonicalize_address(address)))),
    )
    is_original = (col("reading") == address).alias("as_written")
    return variants.select(
        struct("address", "reading.host", "reading.path", is_original).alias("point")
    )


def _select_best_rules(variants: DataFrame, rules: DataFrame) -> DataFrame:
    def build_path_key(host_key: Column, path_col: str) -> Column:
        return concat(host_key, lit("?"), path_col).alias("key")

    rule_host_key = reverse_host_key(col("host"))
    host_matches = prefix_join(
        variants.select(reverse_host_key(col("point.host")).alias("key"), "point"),
        rules.select(
            rule_host_key.alias("key"), rule_host_key.alias("prefix")
        ).distinct(),
    )
    path_matches = prefix_join(
        host_matches.select(build_path_key(col("prefix"), "point.path"), "point"),
        rules.select(
            build_path_key(rule_host_key, "path"),
            struct("host", "path", "verdict").alias("prefix"),
        ),
    )
    rule = concat("prefix.host", "prefix.path")
    precedence = struct(
        "point.as_written",
        length(rule),
        length("prefix.host"),
        rule.alias("rule"),
        "prefix.verdict",
    )
    best_matches = path_matches.groupBy("point.address").agg(
        F.max(precedence).alias("best")
    )
    return best_matches.select(
        "address", "best.as_written", "best.rule", "best.verdict"
    )
