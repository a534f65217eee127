from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support.compare import assert_same_rows, configured
from tripweave.llm import jobs
from tripweave.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_targets,
    with_copies,
    with_sampling_keys,
)
from tripweave.operators.lookups import BROADCAST_ROWS_SETTING
from tripweave.operators.skew import SLICE_ROWS_SETTING


def compute_reference_targets(
    sizes: list[int], weights: list[float], budget_share: float, max_epochs: int
) -> list[float]:
    """Allocate the budget by weight, redistributing any excess until no source exceeds `max_epochs`."""
    capped = set()
    while True:
        remaining_budget = budget_share * sum(sizes) - sum(
            max_epochs * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            max_epochs * size if i in capped else budget_per_weight * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                i for i, size in enumerate(sizes) if targets[i] > max_epochs * size
            }
        ):
            return targets
        capped |= over_cap


def make_corpus(spark, n_docs: int):
    source_expr = (
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 > 0 THEN 'small' END AS source"
    )
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", source_expr
    )


def test_job_meets_source_targets(spark, any_corpus):
    mixed_pdf = jobs.source_mix(spark, any_corpus).toPandas()
    source_groups = [group for _, group in mixed_pdf.groupby("source", dropna=False)]
    sizes = [group["size"].sum() for group in source_groups]
    targets = compute_reference_targets(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2
    )
    for group, size, target in zip(source_groups, sizes, targets):
        assert set(group.source_size) == {
            size
        } and group.target.to_numpy() == pytest.approx(target)
        assert (
            abs(group.taken.sum() - target)
            <= group.groupby("doc_id", dropna=False)["size"].sum().max() / 2
        )
        assert group.copies.max() <= min(2, group.copies.min() + 1)


def test_targets_handle_named_weights_and_infeasible_budget(spark):
    sizes_df = spark.createDataFrame(
        [("a", 10), ("b", 100), ("c", 50), ("d", 0)], "source string, size bigint"
    )
    weights = {"a": 3, "b": 1, "d": 9}
    for budget_share, expected in [(0.5, [20, 60, 0, 0]), (9, [20, 200, 0, 0])]:
        assert [
            row.target
            for row in compute_source_targets(sizes_df, weights, budget_share, 2)
            .orderBy("source")
            .collect()
        ] == expected


def test_sample_is_sorted_key_prefix_closest_to_target(spark):
    keyed_df = with_sampling_keys(
        make_corpus(spark, 3000), F.pow(10, col("doc_id") % 5)
    )
    mixed_pdf = with_copies(keyed_df, plan_mix(keyed_df, [4, 1, 2], 1.2, 3)).toPandas()
    for _, group in (
        mixed_pdf[mixed_pdf["size"] > 0]
        .sort_values("sampling_key")
        .groupby("source", dropna=False)
    ):
        full_epochs, remainder = divmod(group.target.iloc[0], group.source_size.iloc[0])
        assert (
            group.copies
            == full_epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        ).all()


def test_sampling_is_weighted_by_quality_with_invalid_values_last(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
    quality = expr("array(3D, 1D, NULL, double('NaN'))[int(doc_id % 4)]")
    sample_counts = Counter(
        row.doc_id % 4
        for row in mix_sources(docs, [1], quality, budget_share=0.05).collect()
    )
    assert (
        sample_counts.total() == 400
        and set(sample_counts) == {0, 1}
        and 2.2 < sample_counts[0] / sample_counts[1] < 3.6
    )


def test_partitioning_and_salting_do_not_change_result(spark):
    docs = make_corpus(spark, 600)
    expected = mix_sources(docs, [2, 1], lit(1), 1.5).toArrow()
    assert set(expected["epoch"].to_pylist()) == {1, 2, 3, 4}
    with configured(spark, {BROADCAST_ROWS_SETTING: "0", SLICE_ROWS_SETTING: "50"}):
        assert_same_rows(
            mix_sources(docs.repartition(7), [2, 1], lit(1), 1.5), expected
        )
