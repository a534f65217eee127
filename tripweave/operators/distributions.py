"""Trip distributions by distance, duration and time of day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, when

from tripweave.functions import codes, units
from tripweave.functions.aggregates import explode_with_total, row_count
from tripweave.functions.columns import nan_to_null
from tripweave.operators.ordered_groups import OrderedGroups, group_sum, sum_before
from tripweave.operators.shares import sum_cells, aggregate_weighted_trips
from tripweave.session import checkpointed

DISTANCE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DURATION_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Floating-point tolerance, as a fraction of the total, when comparing a cumulative sum with a quantile threshold.
ROUNDING_TOLERANCE = 1e-9


def compute_weighted_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    slack: float = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Compute weighted quantiles and total `trips` per group.

    Each quantile is the smallest value whose cumulative `weight` reaches the threshold, without interpolation.
    `histogram` must have one row per group and value. Groups may be of any size.
    """
    histogram = checkpointed(histogram)
    groups = OrderedGroups.of(histogram, by, [value_col])
    cumulative = groups.annotate(
        histogram, below=sum_before("weight"), whole=group_sum("weight")
    )
    cumulative_weight = col("below") + col("weight")
    total_weight = col("whole")
    quantile_cols = (
        F.min(
            when(
                cumulative_weight >= total_weight * (probability - slack),
                col(value_col),
            )
        ).alias(name)
        for name, probability in quantiles.items()
    )
    return cumulative.groupBy(*by).agg(F.sum("trips").alias("trips"), *quantile_cols)


def distance_quantiles(trips: DataFrame, mode_col: str) -> DataFrame:
    """Compute exact weighted distance quantiles per mode, by home department and overall."""
    histogram = (
        trips.filter("euclidean_distance IS NOT NULL AND trip_weight > 0")
        .withColumn("departement_id", explode_with_total("departement_id"))
        .groupBy("departement_id", mode_col, "euclidean_distance")
        .agg(row_count().alias("trips"), F.sum("trip_weight").alias("weight"))
    )
    return compute_weighted_quantiles(
        histogram,
        ["departement_id", mode_col],
        "euclidean_distance",
        DISTANCE_QUANTILES,
    )


def estimate_raw_duration_quantiles(
    raw_trips: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate duration quantiles, in minutes, for raw 2018 trips by mode."""
    minutes = nan_to_null("desthor") - nan_to_null("orhor")
    quantiles = percentile_approx(
        "minutes", list(DURATION_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        raw_trips.select(
            codes.trip_mode_7("modp_h7").alias("mode_7"), minutes.alias("minutes")
        )
        .filter("minutes IS NOT NULL")
        .groupBy("mode_7")
        .agg(
            row_count().alias("trips"),
            *(quantiles[i].alias(name) for i, name in enumerate(DURATION_QUANTILES))
        )
    )


def explode_ticks(intervals: DataFrame, tick_col: str) -> DataFrame:
    """Explode each row into one row per tick in [`first_tick`, `end_tick`). Aggregate identical intervals first."""
    return intervals.filter("first_tick < end_tick").withColumn(
        tick_col, expr("explode(sequence(first_tick, end_tick - 1))")
    )


def trips_under_way(
    trips: DataFrame,
    mode_col: str,
    step: int = 15 * units.MINUTE,
    horizon: int = 2 * units.DAY,
) -> DataFrame:
    """Count trips in progress by mode at each multiple of `step` seconds up to `horizon`."""
    num_ticks = horizon // step + 1
    intervals = aggregate_weighted_trips(
        trips.filter(~units.lacks_time()),
        mode_col,
        units.next_tick_index("departure_time", step, num_ticks).alias("first_tick"),
        units.next_tick_index("arrival_time", step, num_ticks).alias("end_tick"),
    )
    return sum_cells(
        explode_ticks(intervals, "tick"),
        (col("tick") * step).alias("at_seconds"),
        mode_col,
    )
