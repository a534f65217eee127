"""Skew handling changes how hot keys are partitioned without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support.compare import assert_same_rows, configured, tuples
from tests.support.tables import create_df
from tripweave.operators import ordered_groups as groups
from tripweave.operators.lookups import BROADCAST_ROWS_SETTING, Lookup
from tripweave.operators.numbering import number_by_position, number_by_value
from tripweave.operators.ordered_groups import OrderedGroups, concatenate
from tripweave.operators.skew import SLICE_ROWS_SETTING, HotKeys, skew_join

SCHEMA = "key int, step double, id bigint, value bigint"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot keys, many ties in the first sort column, and a run of nulls longer than a slice."""
    rng = random.Random(1)
    steps = [float("-inf"), 0.5, 0.5, 0.5, 2.0, float("inf")]
    keys = [rng.choice([0, 0, 1, rng.randrange(2, 150)]) for _ in range(900)]
    return [
        (key, rng.choice(steps), n, None if 300 < n < 700 else rng.randint(-9, 9))
        for n, key in enumerate(keys)
    ]


@pytest.fixture(
    params=["7", "100", "50000"], ids=["tiny slices", "sampled slices", "no slices"]
)
def sliced(spark, request):
    with configured(spark, {SLICE_ROWS_SETTING: request.param}):
        yield spark


def test_window_functions_match_reference_implementation(sliced, rows):
    expected = []
    for row in rows:
        group = sorted(
            other for other in rows if other[0] == row[0] and other[3] is not None
        )
        preceding = [other[3] for other in group if other[:3] < row[:3]]
        following = [other[3] for other in group if other[:3] > row[:3]]
        values = [other[3] for other in group]
        lag_lead = (preceding or [None])[-1], (following or [None])[0]
        aggregates = (sum(values), max(values)) if values else (None, None)
        expected.append(
            (
                row[2],
                sum(preceding),
                max(preceding, default=None),
                *lag_lead,
                *aggregates,
            )
        )

    df = create_df(sliced, rows, SCHEMA)
    ordered = OrderedGroups.of(df, ["key"], ["step", "id"])
    first_pass = {
        name: getattr(groups, name)("value")
        for name in ("sum_before", "max_before", "previous")
    }
    second_pass = {
        name: getattr(groups, name)("value")
        for name in ("following", "group_sum", "group_max")
    }
    assert (
        tuples(
            ordered.annotate(ordered.annotate(df, **first_pass), **second_pass),
            "id",
            *first_pass,
            *second_pass,
        )
        == expected
    )


def test_slices_stay_below_twice_the_target_size(spark):
    df = spark.range(300_000).select("id", expr("if(id % 3 = 0, -1, id div 4) AS key"))
    with configured(spark, {SLICE_ROWS_SETTING: "5000"}):
        ordered = OrderedGroups.of(df, ["key"], ["id"])
    sizes = (
        ordered.with_slices(df)
        .groupBy("key", col(ordered.slice_column).alias("slice"))
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 10_000
    assert sizes.filter("key >= 0 AND slice != 0").isEmpty()


def test_slice_count_is_capped_at_max_slices(spark, rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_SLICES", 5)
    df = create_df(spark, rows, SCHEMA)
    with configured(spark, {SLICE_ROWS_SETTING: "10"}):
        ordered = OrderedGroups.of(df, [], ["id"])
    assert (
        1 < ordered.with_slices(df).select(ordered.slice_column).distinct().count() <= 5
    )
    assert tuples(ordered.annotate(df, n=groups.sum_before(lit(1))), "id", "n") == [
        (n, n) for n in range(900)
    ]


def test_concatenation_preserves_order_and_skips_nulls(sliced, rows):
    df = create_df(sliced, rows, SCHEMA)
    ordered = OrderedGroups.of(df, ["key"], ["id"])
    text_cols = {"text": col("value").cast("string")}
    concatenated = concatenate(
        ordered.with_slices(df),
        ["key"],
        "id",
        text_cols,
        ">",
        col(ordered.slice_column),
    )
    assert dict(tuples(concatenated)) == {
        key: ">".join(
            str(row[3]) for row in rows if row[0] == key and row[3] is not None
        )
        for key, *_ in rows
    }


def test_numbering_by_position_supports_full_64_bit_range(sliced):
    rng = random.Random(2)
    positions = [-(2**63), 2**63 - 1, -1, 0, 65_535, 65_536, 2**40 - 1, 2**40]
    positions += [rng.getrandbits(62) for _ in range(50)]
    records = [(position, 0) for position in positions] + [
        (77, tie) for tie in range(300)
    ]
    df = create_df(
        sliced, rng.sample(records, len(records)), "position bigint, tie int"
    )
    numbered = number_by_position(
        df, ["position", "tie"], "id", start=1, many_ties=True
    )
    assert tuples(numbered, "id", "position", "tie") == [
        (n, *record) for n, record in enumerate(sorted(records), start=1)
    ]


def test_numbering_by_value_sorts_by_code_point(sliced):
    names = [
        "",
        "Z",
        "a",
        "é",
        "\uffff",
        "🚲",
        'quo"te',
        *(f"lot_{number}" for number in range(200)),
    ]
    numbered = number_by_value(
        create_df(sliced, [(name,) for name in names], "name string"), ["name"], "id"
    )
    assert tuples(numbered, "id", "name") == list(enumerate(sorted(names)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    df = create_df(spark, [*rows, (None, 0.0, -1, 0)], SCHEMA)
    lookup = create_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key int, label string"
    )
    with configured(spark, {SLICE_ROWS_SETTING: "20", **NO_BROADCAST_CONF}):
        hot_keys = HotKeys.of(df, ["key"])
        assert len(hot_keys.salts) == 2
        assert_same_rows(
            hot_keys.join(df, lookup, how, "id"), df.join(lookup, "key", how)
        )


def get_max_partition_share(df) -> float:
    sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(sizes.values()) / sizes.total()


def test_salted_join_to_aggregate_spreads_hot_key_across_partitions(spark):
    df = spark.range(240_000, numPartitions=16).select(
        "id", expr("if(id % 2 = 0, 0, id) AS key")
    )
    lookup = df.groupBy("key").count()
    small_cluster_conf = {
        **NO_BROADCAST_CONF,
        SLICE_ROWS_SETTING: "2000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_cluster_conf):
        assert get_max_partition_share(df.join(lookup, "key")) > 0.5
        assert (
            get_max_partition_share(
                HotKeys.of(df, ["key"]).join(df, lookup, "inner", "id")
            )
            < 0.15
        )


def test_adaptive_execution_can_split_a_skew_join(spark):
    df = spark.range(240_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS noise", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = df.groupBy("key").count()
    low_threshold_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    def uses_aqe_skew_join(joined) -> bool:
        aggregated = (
            joined.groupBy("key")
            .agg(F.max(col("noise") % col("count")).alias("x"))
            .agg(F.max("x"))
        )
        aggregated.collect()
        return "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()

    with configured(spark, low_threshold_conf):
        assert not uses_aqe_skew_join(df.join(lookup, "key"))
        assert uses_aqe_skew_join(skew_join(df, lookup, ["key"]))


@pytest.mark.parametrize(("limit", "is_broadcast"), [("3", True), ("2", False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, rows, limit, is_broadcast):
    df = create_df(spark, rows, SCHEMA)
    labels = create_df(spark, [(0, "a"), (1, "b"), (5, "c")], "key int, label string")
    with configured(spark, {BROADCAST_ROWS_SETTING: limit, SLICE_ROWS_SETTING: "20"}):
        joined = Lookup(labels, ["key"]).join_to(df, "left", "id")
    assert (
        "broadcast" in joined._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
    assert_same_rows(joined, df.join(labels, "key", "left"))
