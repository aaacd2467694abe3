"""Check that approximate queries stay within their documented error bounds."""

from collections import defaultdict

from pyspark.sql.functions import avg, col, concat, lit, when

from patentloom.analytics import sketches
from patentloom.persistence.scratch import save
from patentloom.plans import network, reports
from patentloom.schemas import FORWARD_CITATIONS_TABLE, PATENTS_TABLE, TEXT_FIELDS
from tests.support import crawl_model, graph_model


def is_within_tolerance(estimate: int, exact: int, rel_tolerance: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tolerance * exact)


def test_distinct_citers(spark, crawl):
    links = graph_model.links(crawl, FORWARD_CITATIONS_TABLE)
    groups = {
        (1, shard): rows
        for shard, rows in crawl_model.group_rows_by(links, "shard").items()
    } | {(0, "ALL"): links}
    actual = reports.approx_distinct_citers(spark, crawl.folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for level, shard, n_links, n_citers, n_assignees in actual:
        rows = groups[level, shard]
        assert n_links == len(rows)
        assert is_within_tolerance(n_citers, len({row.document for row in rows}), 0.05)
        assert is_within_tolerance(
            n_assignees, len({row.assignee for row in rows if row.assignee}), 0.05
        )


def test_text_length_quantiles(spark, crawl):
    lengths = defaultdict(list)
    for row in crawl.rows(PATENTS_TABLE):
        for field in TEXT_FIELDS:
            if (
                row.publication_number is not None
                and row.status != "404"
                and getattr(row, field) is not None
            ):
                lengths[row.publication_number[:2], field].append(
                    len(getattr(row, field))
                )
    actual = reports.approx_text_length_quantiles(spark, crawl.folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, percentile) for group in lengths for percentile in (1, 25, 50, 75, 99)
    )
    for country, field, percentile, n_values, max_length, length in actual:
        exact_lengths = lengths[country, field]
        assert (n_values, max_length) == (
            len(exact_lengths),
            max(exact_lengths),
        ) and length in exact_lengths
        assert sum(n < length for n in exact_lengths) <= (percentile + 0.5) / 100 * len(
            exact_lengths
        )
        assert sum(n <= length for n in exact_lengths) >= (
            percentile - 0.5
        ) / 100 * len(exact_lengths)


def test_frequent_assignees(spark, crawl):
    exact_counts = graph_model.count_assignees(crawl)
    total = exact_counts.total()
    actual = reports.approx_heavy_assignees(spark, crawl.folder).collect()
    assert {name for name, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.assignee for row in actual
    }
    for assignee, n_rows, n_total in actual:
        assert (
            n_total == total
            and exact_counts[assignee] >= 0.004 * total
            and abs(n_rows - exact_counts[assignee]) <= 0.001 * total
        )


def test_frequent_assignees_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    assignee = (
        when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .when(bucket < 340, "hot")
        .otherwise(col("id").cast("string"))
    )
    estimated_counts = {
        row.assignee: row.n_rows
        for row in sketches.find_frequent_assignees(
            spark.range(10**6).select(assignee.alias("assignee"))
        ).collect()
    }
    assert (
        estimated_counts.keys() == {"heavy", "hot"}
        and abs(estimated_counts["heavy"] - 5000) <= 1000
    )


def test_stored_key_bloom_filter(spark, crawl):
    stored_records = crawl_model.get_stored_records(crawl)
    actual = reports.approx_stored_key_filter(spark, crawl.folder).collect()
    assert sorted(key for key, _ in actual) == sorted(
        crawl_model.get_prepared_worklist(crawl)
    )
    assert all(maybe_stored for key, maybe_stored in actual if key in stored_records)
    absent_key_results = [
        maybe_stored for key, maybe_stored in actual if key not in stored_records
    ]
    assert sum(absent_key_results) <= max(10, 0.01 * len(absent_key_results))


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    keys_df = spark.range(300_000).select(
        "id", concat(lit("US"), "id").alias("publication_number")
    )
    bloom_filter_df = save(
        sketches.build_bloom_filter(keys_df.where("id < 100000")), f"{tmp_path}/filter"
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*.parquet"))
        < 3 * 100_000
    )
    positive_rates_df = (
        sketches.probe_bloom_filter(bloom_filter_df, keys_df)
        .groupBy(col("id") < 100_000)
        .agg(avg(col("maybe_stored").cast("int")))
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates[True] == 1 and positive_rates[False] < 0.007


def test_indirect_citers(spark, crawl):
    _, citers = graph_model.build_adjacency(graph_model.edges(crawl))
    actual = network.approx_indirect_citers(spark, crawl.folder).collect()
    assert sorted(row.document for row in actual) == sorted(citers)
    n_within_tolerance = 0
    for document, n_direct, n_within_three_hops in actual:
        reachable = {document}
        for _ in range(3):
            reachable = reachable.union(*(citers.get(node, ()) for node in reachable))
        assert n_within_three_hops >= n_direct == len(citers[document])
        n_within_tolerance += is_within_tolerance(
            n_within_three_hops, len(reachable) - 1, 0.1
        )
    assert n_within_tolerance >= 0.95 * len(actual)
