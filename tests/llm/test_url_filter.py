import random
import re

from pyspark.sql.functions import col, spark_partition_id, when

from patentloom.llm.prefix_join import prefix_join
from patentloom.llm.url_filter import RULES_SCHEMA, apply_url_rules
from patentloom.session import create_small_df
from tests.llm.samples import collect_sorted, lower_ascii

PAGES_SCHEMA = "page_id long, url string"


def expected_url_decision(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    canonical_host = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).removesuffix(".")
    matches = [
        (
            not canonicalised,
            len(rule_host + path_prefix),
            len(rule_host),
            verdict == "block",
            canonicalised,
            rule_host + path_prefix,
            verdict,
        )
        for canonicalised, url_host, url_path in [
            (False, host, path),
            (True, canonical_host, path or "/"),
        ]
        for rule_host, path_prefix, verdict in rules
        if f".{url_host}".endswith(f".{rule_host}") and url_path.startswith(path_prefix)
    ]
    return host, path, *max(matches, default=(False, None, "allow"))[-3:]


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return "/" + "".join(
            rng.choices(["x", "y", "/", "😀", "\uffff"], k=rng.randint(0, max_chars))
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ] + [("b.b", "", "block")]
    edge_case_urls = [
        None,
        "",
        "a.b/x",
        "://",
        "x://A.B",
        "x://b.b?/x",
        "x://É.a#/x",
        "x://a:80/x",
        "x://a./x",
    ]
    edge_case_urls += ["u://b/x://a/\n?y"]
    urls = [
        *edge_case_urls,
        *(f"https://{generate_host(5)}{generate_path(5)}" for _ in range(2_000)),
        "https://a/" + "x" * 200_000,
    ]
    result = apply_url_rules(
        create_small_df(spark, list(enumerate(urls)), PAGES_SCHEMA),
        create_small_df(spark, rules, RULES_SCHEMA),
    )
    assert [row[2:] for row in collect_sorted(result)] == [
        expected_url_decision(url, rules) for url in urls
    ]


def test_non_canonical_urls_do_not_bypass_block_rules(spark):
    rules = [
        ("bad.example", "/", "block"),
        ("bad.example", "/open/", "allow"),
        ("bad.example:81", "/", "allow"),
    ]
    # The username and password are dummy credentials.
    non_canonical_urls = [
        "x://bad.example:443/a",
        "x://www.BAD.example./",
        "x://jo:pw@bad.example.:80/",
        "x://bad.example?q",
    ]
    expected = {
        **dict.fromkeys(non_canonical_urls, (True, "bad.example/", "block")),
        "x://bad.example:443/open/a": (True, "bad.example/open/", "allow"),
        "x://bad.example:81/a": (False, "bad.example:81/", "allow"),
        "x://bad.example@good.example/": (False, None, "allow"),
    }
    result = apply_url_rules(
        create_small_df(spark, list(enumerate(expected)), PAGES_SCHEMA),
        create_small_df(spark, rules, RULES_SCHEMA),
    )
    assert [row[-3:] for row in collect_sorted(result)] == list(expected.values())


def test_incomplete_and_conflicting_rules(spark):
    rules = [
        (None, "/", "allow"),
        ("c", "/", None),
        ("A", None, "allow"),
        ("b", "/", "allow"),
        ("b", "/", "block"),
    ]
    pages = create_small_df(
        spark, list(enumerate(["x://a", "x://b/", "x://c/", None])), PAGES_SCHEMA
    )
    rows = collect_sorted(
        apply_url_rules(
            pages, create_small_df(spark, rules, RULES_SCHEMA), default="block"
        )
    )
    assert [row[-2:] for row in rows] == [
        ("a", "allow"),
        ("b/", "block"),
        (None, "block"),
        (None, "block"),
    ]


def test_prefix_join_spreads_hot_key_across_partitions_without_losing_matches(spark):
    key = when(col("id") % 3 > 0, "hot").otherwise(col("id").cast("string"))
    skewed_df = spark.range(9_000).select(key.alias("key"), col("id").alias("point"))
    prefixes = create_small_df(
        spark, [("", 0), ("ho", 1), ("hot", 2), ("hotter", 3)], "key string, prefix int"
    )
    counts = (
        prefix_join(skewed_df, prefixes)
        .groupBy("prefix", spark_partition_id())
        .count()
        .collect()
    )
    assert [
        sum(n for matched_prefix, _, n in counts if matched_prefix == prefix)
        for prefix in range(4)
    ] == [9_000, 6_000, 6_000, 0]
    assert max(n for _, _, n in counts) < 2_500
