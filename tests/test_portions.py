"""High-cardinality aggregations scale their shuffle partitions with the row count without changing results."""

import re

import pytest

from tests.support.compare import configured, tuples
from tripweave.operators import audits, shares
from tripweave.operators.skew import SLICE_ROWS_SETTING
from tripweave.schemas import PERSON_KEY

SLICE_ROWS, PORTION_ROWS = 30, 240


@pytest.fixture
def size(spark):
    """Yield a row count that produces twice as many partitions as there are cores."""
    with configured(
        spark,
        {SLICE_ROWS_SETTING: str(SLICE_ROWS), "spark.sql.shuffle.partitions": "1"},
    ):
        yield 2 * PORTION_ROWS * spark.sparkContext.defaultParallelism


def get_shuffle_partition_counts(df, key_pattern: str) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\({key_pattern}#.*?, (\d+)\)", plan
        )
    ]


@pytest.mark.parametrize("pooled", [0, 120])
def test_mode_totals_scale_partitions_with_row_count(spark, size, pooled):
    mode_cols = (
        f"if(id % 4 = 0, 'car', 'walk') AS {name}" for name in shares.CLASSIFICATIONS
    )
    key_cols = (
        f"if(id < {pooled}, -1, {expr}) AS {name}"
        for name, expr in zip(PERSON_KEY, ("id div 8", "id & 4"))
    )
    totals = shares.mode_totals(
        spark.range(size).selectExpr(
            *key_cols, *mode_cols, "nullif(id % 4, 1) / 2 AS trip_weight"
        )
    )
    car_trips = size // 4
    num_persons = (size - pooled) // 4 + bool(pooled)
    expected = [
        ("car", car_trips, car_trips, num_persons, 0.0),
        ("walk", 3 * car_trips, 2 * car_trips, num_persons, 2.5 * car_trips),
    ]
    assert (
        get_shuffle_partition_counts(totals, PERSON_KEY[0])[0] == size // PORTION_ROWS
    )
    assert tuples(totals) == [
        (name, *row) for name in sorted(shares.CLASSIFICATIONS) for row in expected
    ]


def test_key_audit_scales_partitions_with_row_count(spark, size):
    def build_table(name: str):
        """Build a table with 40 null keys, 40 conflicting rows for one key, a duplicate pair and a final orphan row."""
        (first_key, *other_keys), _ = audits.TABLE_KEYS[name]
        key_expr = f"""CASE WHEN id < 40 THEN NULL WHEN id < 80 THEN 40 WHEN id < 82 THEN 80
                       WHEN id = {size - 1} THEN id + {len(other_keys)} ELSE id END"""
        other_key_exprs = (f"int(id < 82) AS {key}" for key in other_keys)
        return spark.range(size).selectExpr(
            f"{key_expr} AS {first_key}", *other_key_exprs, "id div 2 AS value"
        )

    audit = audits.key_audit(build_table)
    assert (
        sum(
            count >= size // PORTION_ROWS
            for count in get_shuffle_partition_counts(audit, "(?:ident|nquest)")
        )
        == 5
    )
    expected = [
        (name, size, 40, 2, 1, int(parent is not None))
        for name, (_, parent) in audits.TABLE_KEYS.items()
    ]
    assert tuples(audit) == sorted(expected)
