import pytest
from pyspark.sql.functions import col

from patentloom.llm import rare_findings
from patentloom.llm.rare_findings import (
    partition_by_keys,
    with_sparse_findings,
    exclude_keys,
)
from patentloom.session import create_small_df
from tests.support.tables import assert_same_rows

KEYS = [*range(500), 7, None]
NOTES = {key: f"note {key}" for key in range(0, 700, 7)}


@pytest.fixture
def tables(spark):
    df = create_small_df(spark, [(key, "own") for key in KEYS], "key long, note string")
    return (
        df,
        col("key"),
        create_small_df(spark, list(NOTES.items()), "key long, note string"),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_joins_findings_via_broadcast_or_saturated_bitmap(
    tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(rare_findings, "_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(rare_findings, "_WORD_INDEX_BITS", 1)
    joined_df = with_sparse_findings(*tables, lambda finding: {"note": finding["note"]})
    assert_same_rows(joined_df, [(key, NOTES.get(key)) for key in KEYS])
    assert_same_rows(
        exclude_keys(*tables), [(key, "own") for key in KEYS if key not in NOTES]
    )


def test_sparse_bitmap_lets_unmatched_rows_bypass_join(tables):
    candidate_df, unmatched_df = partition_by_keys(*tables)
    assert_same_rows(candidate_df, [(key, "own") for key in KEYS if key in NOTES])
    assert unmatched_df.count() == len(KEYS) - candidate_df.count()
