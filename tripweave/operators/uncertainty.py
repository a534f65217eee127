"""Sampling error of modal shares. Households are sampled as clusters, so their trips are not independent."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripweave.functions.aggregates import row_count, total
from tripweave.functions.columns import fill_null
from tripweave.session import checkpointed

# A Poisson variable of mean 1 exceeds this less than once in 2**32 draws, the resolution of the hash.
MAX_POISSON_COUNT = 12


def _aggregate_household_weights(
    trips: DataFrame, mode_column: str, modes: Sequence[str]
) -> DataFrame:
    """Sum trip weights by department and household: `weight` overall and `y<i>` per mode (null if the mode is unused)."""
    weight = fill_null("trip_weight", 0.0)
    mode_weights = (
        F.sum(when(col(mode_column) == name, weight)).alias(f"y{i}")
        for i, name in enumerate(modes)
    )
    return checkpointed(
        trips.groupBy("departement_id", "survey_household_id").agg(
            F.sum(weight).alias("weight"), *mode_weights
        )
    )


def _aggregate_per_mode(
    df: DataFrame,
    group_by: Sequence[str],
    modes: Sequence[str],
    build_metrics: Callable[[int], list[Column]],
) -> DataFrame:
    """Aggregate the metrics of each mode, then unpivot to one row per group and mode."""
    mode_structs = (
        struct(lit(name).alias("mode"), *build_metrics(i))
        for i, name in enumerate(modes)
    )
    return (
        df.groupBy(*group_by)
        .agg(array(*mode_structs).alias("entries"))
        .select(*group_by, inline("entries"))
    )


def _share(numerator: Column, denominator: Column) -> Column:
    return when(F.sum(denominator) > 0, total(numerator) / F.sum(denominator))


def _share_estimate_columns(i: int) -> list[Column]:
    return [
        F.count(f"y{i}").alias("households"),
        (_share(col(f"y{i}"), col("weight")) * 100).alias("percentage"),
    ]


def compute_standard_errors(
    trips: DataFrame, mode_column: str, modes: Sequence[str]
) -> DataFrame:
    """Compute modal shares per department, with the linearised standard error of a ratio under cluster sampling.

    `modes` must list every value of `mode_column`, and `trips` must contain only published trips.
    """
    households = _aggregate_household_weights(trips, mode_column, modes)
    weight, sample_size = col("weight"), row_count()
    shares = households.groupBy("departement_id").agg(
        *(_share(col(f"y{i}"), weight).alias(f"p{i}") for i in range(len(modes)))
    )

    def build_metrics(i: int) -> list[Column]:
        sum_of_squares = F.sum(
            F.pow(fill_null(f"y{i}", 0.0) - col(f"p{i}") * weight, 2)
        )
        error = try_divide(
            sqrt(try_divide(sample_size, sample_size - 1) * sum_of_squares) * 100,
            F.sum(weight),
        )
        return [*_share_estimate_columns(i), error.alias("standard_error")]

    # Safe to broadcast: one row per department, and the study area's size is validated when it is built.
    households_with_shares = households.join(broadcast(shares), "departement_id")
    return _aggregate_per_mode(
        households_with_shares, ["departement_id"], modes, build_metrics
    ).filter("households > 0")


def _uniform_to_poisson(uniform: Column) -> Column:
    """Convert a uniform 32-bit integer to a Poisson count of mean 1 by inverse transform sampling."""
    cdf = math.exp(-1)
    count = when(uniform < round(cdf * 2**32), 0)
    for k in range(1, MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(uniform < round(cdf * 2**32), k)
    return count.otherwise(MAX_POISSON_COUNT)


def compute_bootstrap_intervals(
    trips: DataFrame,
    mode_column: str,
    modes: Sequence[str],
    *,
    seed: int,
    replicates: int = 200,
) -> DataFrame:
    """Compute modal shares per department, with a standard error and 95% confidence interval from resampling households.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): a household's count in a replicate depends only on a
    hash of the household, replicate and seed. Replicates are therefore partially aggregated within each partition,
    and only their totals are shuffled.
    """
    households = _aggregate_household_weights(trips, mode_column, modes)
    draws = (
        households.withColumn(
            "_identity", xxhash64(lit(seed), "departement_id", "survey_household_id")
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn(
            "_uniform", shiftrightunsigned(xxhash64("_identity", "replicate"), 32)
        )
        .withColumn("times", _uniform_to_poisson(col("_uniform")))
    )

    def build_replicate_metrics(i: int) -> list[Column]:
        return [
            (_share(expr(f"times * y{i}"), expr("times * weight")) * 100).alias(
                "resampled"
            )
        ]

    intervals = (
        _aggregate_per_mode(
            draws, ["departement_id", "replicate"], modes, build_replicate_metrics
        )
        .groupBy("departement_id", "mode")
        .agg(
            stddev("resampled").alias("bootstrap_error"),
            percentile("resampled", 0.025).alias("lower_bound"),
            percentile("resampled", 0.975).alias("upper_bound"),
        )
    )
    estimates = _aggregate_per_mode(
        households, ["departement_id"], modes, _share_estimate_columns
    ).filter("households > 0")
    has_estimate = isnotnull("percentage")
    bounds = {
        name: when(has_estimate, col(name))
        for name in ("bootstrap_error", "lower_bound", "upper_bound")
    }
    return estimates.join(intervals, ["departement_id", "mode"]).withColumns(bounds)
