"""Tests for the key filter, which may return false positives but never false negatives."""

import pytest

from tests.support.compare import tuples
from tripweave.operators import key_filter


@pytest.mark.parametrize(
    "blocks, most", [(key_filter.BLOCKS, 1_010), (1, 9_000)], ids=["roomy", "crowded"]
)
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(key_filter, "BLOCKS", blocks)
    df = spark.range(10_000).selectExpr("id", "nullif(id div 2, 0) AS key")
    candidate_rows, unmatched_rows = map(
        tuples, key_filter.split_by_keys(df, df.filter("id < 1000"), ["key"])
    )
    assert sorted(candidate_rows + unmatched_rows) == tuples(df)
    assert [row_id for row_id, _ in candidate_rows[:1000]] == list(range(1000)) and len(
        candidate_rows
    ) < most
