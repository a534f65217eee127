"""Late-arriving upserts and deletes for raw 2018 trips.

Corrections to the same trip are resolved by last-write-wins, ordered by `changed_at` and then `change_id`. The
result is independent of arrival order and batching, so late and duplicate deliveries are safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lead,
    nvl,
    row_number,
    sort_array,
    trunc,
    when,
)

from tripweave.functions import units
from tripweave.functions.columns import array_literal, is_true
from tripweave.operators.checks import (
    filter_complete_rows,
    any_null,
    replace_nan_with_null,
)
from tripweave.operators.shares import (
    compute_shares_from_cells,
    aggregate_weighted_trips,
)
from tripweave.operators.skew import HotKeys
from tripweave.operators.survey_2018 import (
    RAW_TRIP_KEY,
    decode_trips,
    is_disqualifying_trip,
)
from tripweave.operators.zones import StudyArea
from tripweave.schemas import PERSON_KEY, TRIPS_2018

CHANGE_KINDS = ("upsert", "delete")


def _rejection_reason() -> Column:
    is_known_kind = col("change_kind").isin(*CHANGE_KINDS)
    return (
        when(any_null(RAW_TRIP_KEY), "incomplete key")
        .when(is_known_kind, None)
        .otherwise("unknown change_kind")
    )


def _change_month() -> Column:
    return trunc(units.utc_date("changed_at"), "month")


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    return replace_nan_with_null(
        filter_complete_rows(corrections, RAW_TRIP_KEY).filter(
            col("change_kind").isin(*CHANGE_KINDS)
        )
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def get_correctable_trips(raw_trips: DataFrame) -> DataFrame:
    """Return raw trips with a complete key, selecting `src_row` and the columns that a correction replaces."""
    return replace_nan_with_null(
        filter_complete_rows(raw_trips, RAW_TRIP_KEY).select(
            "src_row", *TRIPS_2018.types
        )
    )


def get_latest_corrections(valid_corrections: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest correction per trip and `extra_keys`. Spark deduplicates within each task before shuffling."""
    window = Window.partitionBy(*RAW_TRIP_KEY, *extra_keys).orderBy(
        desc("changed_at"), desc("change_id")
    )
    return (
        valid_corrections.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def apply_corrections(trips: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Apply upserts and deletes to trips. Unchanged rows keep their `src_row`; upserted rows have a `change_id`."""
    latest = get_latest_corrections(valid_corrections)
    unchanged = HotKeys.of(trips, RAW_TRIP_KEY).join(
        trips, latest.select(*RAW_TRIP_KEY), "left_anti", "src_row"
    )
    corrected = unchanged.unionByName(
        latest.filter("change_kind = 'upsert'"), allowMissingColumns=True
    )
    return corrected.select("src_row", "change_id", *TRIPS_2018.types)


def collect_correction_months(valid_corrections: DataFrame) -> list[date]:
    """Return the sorted start dates of UTC months with corrections. One row per month is small enough to collect."""
    return sorted(
        month
        for (month,) in valid_corrections.select(_change_month()).distinct().collect()
    )


def build_trip_history(trips: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Build a monthly SCD Type 2 history of trips.

    A version is current at the end of each month from `valid_from` (inclusive) to `valid_until` (exclusive).
    Null bounds are open-ended.
    """
    changes = get_latest_corrections(
        valid_corrections.withColumn("valid_from", _change_month()), "valid_from"
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*RAW_TRIP_KEY).orderBy("valid_from")
    )
    upserts = changes.withColumn("valid_until", next_valid_from).filter(
        "change_kind = 'upsert'"
    )
    first_changes = valid_corrections.groupBy(*RAW_TRIP_KEY).agg(
        F.min(_change_month()).alias("valid_until")
    )
    originals = HotKeys.of(trips, RAW_TRIP_KEY).join(
        trips, first_changes, "left", "src_row"
    )
    return originals.unionByName(upserts, allowMissingColumns=True).select(
        coalesce("src_row", "change_id").alias("version_id"),
        *TRIPS_2018.types,
        "valid_from",
        "valid_until"
    )


def compute_monthly_modal_shares(
    history: DataFrame,
    area: StudyArea,
    months: Sequence[date],
    mode_col: str = "mode_5",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Compute modal shares as of each month end in one pass over the output of `build_trip_history`.

    A version counts in the months when it is valid, except those when any valid trip version disqualifies its
    traveller. Versions with the same validity range and excluded months are pre-aggregated, so only the totals
    are exploded by month. Hot person keys are detected in `history`, or in `origin` (the raw trips, which are
    cheaper to scan) if provided.
    """
    report_months = array_literal(
        [month.isoformat() for month in sorted(set(months))], "array<date>"
    )
    valid_from = col("valid_from")
    valid_until = col("valid_until")
    valid_months = F.filter(
        report_months,
        lambda month: ~is_true((month < valid_from) | (month >= valid_until)),
    )
    versions = decode_trips(history)
    exclusions = (
        versions.filter(is_disqualifying_trip(area))
        .select(*PERSON_KEY, explode(valid_months).alias("month"))
        .groupBy(*PERSON_KEY)
        .agg(sort_array(collect_set("month")).alias("absent"))
    )
    hot_keys = HotKeys.of(
        versions if origin is None else decode_trips(origin), PERSON_KEY
    )
    joined = hot_keys.join(versions, exclusions, "left", "version_id")
    cells = aggregate_weighted_trips(
        joined, col(mode_col).alias("mode"), "valid_from", "valid_until", "absent"
    )
    as_of_month = explode(array_except(valid_months, nvl("absent", array())))
    return compute_shares_from_cells(
        cells.withColumn("as_of_month", as_of_month), "as_of_month"
    )
