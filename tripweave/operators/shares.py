"""Weighted modal shares.

Duplicate trips are counted, null weights are skipped, an empty sum is 0, and a percentage of a zero total is null.
Reports with several groupings pre-aggregate the trips into cells at the finest grain, and expand only those cells.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tripweave.functions import demographics, units
from tripweave.functions.aggregates import (
    explode_with_total,
    or_all,
    percent_within,
    row_count,
    total,
)
from tripweave.functions.columns import (
    bucketize,
    array_literal,
    alias_columns,
    fill_null,
)
from tripweave.operators.portions import summarise_in_buckets
from tripweave.operators.skew import SampleSource
from tripweave.operators.survey_2018 import is_disqualifying_trip
from tripweave.operators.zones import StudyArea
from tripweave.schemas import PERSON_KEY

# Listed in report order.
CLASSIFICATIONS = ["mode_5", "intermode_5", "mode_7", "intermode_7"]

DISTANCE_BANDS = {"under_1km": 1_000, "1_5km": 5_000, "5_20km": 20_000}
LONGEST_BAND = "20km_plus"
DISTANCE_BAND_NAMES = (*DISTANCE_BANDS, LONGEST_BAND, "unknown")

PEAK_HOURS = {"am_peak": (7, 9), "pm_peak": (16, 19)}
OFF_PEAK = "off_peak"
DAY_PERIODS = (*PEAK_HOURS, OFF_PEAK)


def get_distinct_modes(trips: DataFrame, *mode_cols: str) -> DataFrame:
    """Return the distinct modes, so that a report can still list those whose trips were all filtered out."""
    return trips.select(*mode_cols).distinct()


def aggregate_weighted_trips(trips: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute the unweighted (`trips`) and weighted (`nb_trips_W`) trip counts per group."""
    return trips.groupBy(*group_cols).agg(
        row_count().alias("trips"), total("trip_weight").alias("nb_trips_W")
    )


def sum_cells(cells: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Roll up the output of `aggregate_weighted_trips` into coarser groups."""
    return cells.groupBy(*group_cols).agg(
        total("trips").alias("trips"), total("nb_trips_W").alias("nb_trips_W")
    )


def compute_shares_from_cells(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up `aggregate_weighted_trips` output by group and `mode`, adding each mode's percentage of its group."""
    return sum_cells(cells, *group_cols, "mode").withColumn(
        "percentage", percent_within("nb_trips_W", *group_cols)
    )


def modal_share(trips: DataFrame, mode_col: str, *group_cols: str) -> DataFrame:
    """Compute the weighted share of each value of `mode_col`, overall or within groups."""
    totals = aggregate_weighted_trips(trips, *group_cols, col(mode_col).alias("mode"))
    return totals.withColumn("percentage", percent_within("nb_trips_W", *group_cols))


def modal_share_report(
    classified_trips: DataFrame, distinct_modes: DataFrame | None = None
) -> DataFrame:
    """Compute modal shares for all four classifications, in long format and ranked in report order.

    Modes in `distinct_modes` (see `get_distinct_modes`) are listed even if they have no trips, under each
    classification that it has a column for.
    """
    cells = aggregate_weighted_trips(classified_trips, *CLASSIFICATIONS)
    if distinct_modes is not None:
        cells = cells.unionByName(distinct_modes, allowMissingColumns=True)
    report_order = array_position(
        array_literal(CLASSIFICATIONS, "array<string>"), col("classification")
    )
    return (
        cells.unpivot("nb_trips_W", CLASSIFICATIONS, "classification", "mode")
        .filter("mode IS NOT NULL")
        .groupBy("classification", "mode")
        .agg(total("nb_trips_W").alias("nb_trips_W"))
        .withColumn(
            "report_rank", row_number().over(Window.orderBy(report_order, "mode"))
        )
        .select(
            expr("concat('MS_', classification) AS modal_share_id"),
            "mode",
            "nb_trips_W",
            percent_within("nb_trips_W", "classification").alias("percentage"),
            "report_rank",
        )
        .orderBy("report_rank")
    )


def mode_totals(
    classified_trips: DataFrame, origin: SampleSource | None = None
) -> DataFrame:
    """Compute trip counts, total weight and distinct person counts per classification and mode.

    See `summarise_in_buckets` for the meaning of `origin`.
    """
    metrics = {
        "trips": row_count(),
        "weighted_rows": count("trip_weight"),
        "total_weight": total("trip_weight"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    stack_args = ", ".join(f"'{name}', {name}" for name in CLASSIFICATIONS)

    def aggregate_by_mode(trips: DataFrame) -> DataFrame:
        return (
            trips.groupBy(*PERSON_KEY, *CLASSIFICATIONS)
            .agg(*alias_columns(metrics))
            .selectExpr(
                *PERSON_KEY,
                *metrics,
                f"stack({len(CLASSIFICATIONS)}, {stack_args}) AS (classification, mode)",
            )
            .groupBy("classification", "mode")
            .agg(count_distinct(*PERSON_KEY).alias("persons"), *sum_exprs)
        )

    return (
        summarise_in_buckets(classified_trips, PERSON_KEY, aggregate_by_mode, origin)
        .groupBy("classification", "mode")
        .agg(total("persons").alias("persons"), *sum_exprs)
        .select(
            "classification",
            "mode",
            "trips",
            "weighted_rows",
            "persons",
            "total_weight",
        )
    )


def distance_band() -> Column:
    return bucketize("euclidean_distance", DISTANCE_BANDS, LONGEST_BAND)


def day_period() -> Column:
    departure = col("departure_time")
    peak_labels = (
        when((departure >= start * units.HOUR) & (departure < end * units.HOUR), name)
        for name, (start, end) in PEAK_HOURS.items()
    )
    return coalesce(*peak_labels, lit(OFF_PEAK))


def modal_share_cube(trips: DataFrame, mode_col: str) -> DataFrame:
    """Compute modal shares of trips and kilometres over a cube of home department, distance band and time of day."""
    dimensions = ["departement_id", "distance_band", "day_period"]
    metrics = {
        "trips": row_count(),
        "nb_trips_W": total("trip_weight"),
        "weighted_km": total(expr("trip_weight * euclidean_distance / 1000")),
    }
    cells = trips.groupBy(
        "departement_id",
        distance_band().alias("distance_band"),
        day_period().alias("day_period"),
        col(mode_col).alias("mode"),
    ).agg(*alias_columns(metrics))
    return (
        cells.cube(*dimensions, "mode")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter("mode IS NOT NULL")
        .select(
            *map(or_all, dimensions),
            "mode",
            *metrics,
            percent_within("nb_trips_W", *dimensions).alias("percentage"),
            percent_within("weighted_km", *dimensions).alias("km_percentage"),
        )
    )


def _aggregate_cells_per_sample(
    trips: DataFrame,
    mode_col: str,
    exclusion_rules: Mapping[str, Column],
    sample_col: str,
) -> DataFrame:
    """Return one row per person, mode and sample, with an `is_kept` flag.

    `is_kept` is false if any of the person's trips matches the sample's exclusion rule. Trips are aggregated by
    person and mode before the window, so a person with many trips doesn't create a large partition.
    """
    cells = trips.groupBy(*PERSON_KEY, col(mode_col).alias("mode")).agg(
        row_count().alias("trips"),
        total("trip_weight").alias("nb_trips_W"),
        *(
            bool_or(rule).alias(f"_dropped_{index}")
            for index, rule in enumerate(exclusion_rules.values())
        ),
    )
    window = Window.partitionBy(*PERSON_KEY)
    flags = (
        struct(
            lit(sample).alias(sample_col),
            (~bool_or(f"_dropped_{index}").over(window)).alias("is_kept"),
        )
        for index, sample in enumerate(exclusion_rules)
    )
    return cells.withColumn("verdicts", array(*flags)).select(
        "mode", "trips", "nb_trips_W", inline("verdicts")
    )


def modal_share_by_area(
    trips: DataFrame, mode_col: str, areas: Mapping[str, StudyArea]
) -> DataFrame:
    """Compute modal shares under each study area's exclusion rule, in one pass over unfiltered 2018 trips."""
    cells = _aggregate_cells_per_sample(
        trips,
        mode_col,
        {name: is_disqualifying_trip(area) for name, area in areas.items()},
        "area",
    )
    return compute_shares_from_cells(cells.filter("is_kept"), "area")


def exclusion_bias(trips: DataFrame, mode_col: str, area: StudyArea) -> DataFrame:
    """Compute sample sizes and shares before and after each step that excludes persons from unfiltered 2018 trips."""
    stages = {
        "raw": lit(False),
        "cleaned": units.lacks_time(),
        "filtered": is_disqualifying_trip(area),
    }
    is_kept = col("is_kept")
    return (
        _aggregate_cells_per_sample(trips, mode_col, stages, "stage")
        .groupBy("stage", "mode")
        .agg(
            total(when(is_kept, col("trips"))).alias("trips"),
            count_if(is_kept).alias("persons"),
            total(when(is_kept, col("nb_trips_W"))).alias("nb_trips_W"),
        )
        .withColumn("percentage", percent_within("nb_trips_W", "stage"))
    )


def traveller_groups() -> dict[str, Column]:
    """Return the standard grouping dimensions for 2010 trips enriched with person and household attributes."""
    return {
        "sex": fill_null("sex", "unknown"),
        "age_band": demographics.age_band("age"),
        "has_license": col("has_license"),
        "has_pt_subscription": col("has_pt_subscription"),
        "income_class": col("income_class"),
        "purpose": col("following_purpose"),
    }


def modal_share_by_group(
    trips: DataFrame, mode_col: str, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute modal shares grouped by each dimension separately."""
    dimension_cols = (
        column.cast("string").alias(name) for name, column in dimensions.items()
    )
    cells = aggregate_weighted_trips(
        trips, col(mode_col).alias("mode"), *dimension_cols
    )
    unpivoted = cells.unpivot(
        ["mode", "trips", "nb_trips_W"], list(dimensions), "dimension", "group_value"
    )
    return compute_shares_from_cells(unpivoted, "dimension", "group_value")


def modal_shift(trips_2010: DataFrame, trips_2018: DataFrame) -> DataFrame:
    """Compute the five-class modal shares for 2010 and 2018 and their difference, per home department and overall."""
    weights_2010 = trips_2010.selectExpr(
        "departement_id", "mode", "trip_weight AS weight_2010"
    )
    weights_2018 = trips_2018.selectExpr(
        "departement_id", "mode_5 AS mode", "trip_weight AS weight_2018"
    )
    sum_exprs = [total(name).alias(name) for name in ("weight_2010", "weight_2018")]
    cells = (
        weights_2010.unionByName(weights_2018, allowMissingColumns=True)
        .groupBy("departement_id", "mode")
        .agg(*sum_exprs)
    )
    return (
        cells.withColumn("departement_id", explode_with_total("departement_id"))
        .groupBy("departement_id", "mode")
        .agg(*sum_exprs)
        .withColumns(
            {
                f"percentage_{year}": percent_within(f"weight_{year}", "departement_id")
                for year in (2010, 2018)
            }
        )
        .withColumn("shift_points", expr("percentage_2018 - percentage_2010"))
    )
