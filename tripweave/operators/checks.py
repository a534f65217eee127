"""Data quality checks for survey tables. Row-level checks return their violations so callers can persist them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, count_if, expr, isnull, lit, when

from tripweave.errors import DataQualityError
from tripweave.functions.aggregates import row_count
from tripweave.functions.columns import nan_to_null
from tripweave.operators.skew import skew_join

DISTANCE_COLUMNS = ("euclidean_distance", "routed_distance")
MAX_REPORTED_VIOLATIONS = 20


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def filter_complete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in the required columns. Unlike `dropna`, this filter is pushed down to Parquet."""
    return df.filter(~any_null(required))


def get_rejected_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return full rows with a null in any required column, adding a `reason` that lists those columns."""
    missing = concat_ws(", ", *(when(isnull(name), name) for name in required))
    return df.filter(any_null(required)).withColumn(
        "reason", concat(lit("missing "), missing)
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select the required columns, or raise `DataQualityError` listing all that are missing."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise DataQualityError(f"Missing columns: {', '.join(missing)}")
    return df.select(*required)


def missing_distances(trips: DataFrame) -> DataFrame:
    """The trips that lack a value in any distance column that the table has. It must have one."""
    present = [name for name in DISTANCE_COLUMNS if name in trips.columns]
    if not present:
        raise DataQualityError(
            f"Trips need a distance column: {' or '.join(DISTANCE_COLUMNS)}"
        )
    return trips.filter(
        " OR ".join(f"{name} IS NULL OR isnan({name})" for name in present)
    )


def dropped_persons(persons: DataFrame, year: int) -> DataFrame:
    """Return a single row counting a survey's persons, both flagged `is_incomplete` and in total."""
    dropped_count = count_if("is_incomplete").alias("dropped_persons")
    return persons.agg(
        lit(year).alias("survey"), dropped_count, row_count().alias("total_persons")
    )


def find_household_size_mismatches(
    households: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return households whose reported size differs from the person count for their `survey_household_id`."""
    person_counts = persons.groupBy("survey_household_id").agg(
        row_count().alias("linked_persons")
    )
    return (
        skew_join(households, person_counts, ["survey_household_id"], "left")
        .fillna(0, "linked_persons")
        .filter("household_size != linked_persons")
        .select(
            "household_id", "survey_household_id", "household_size", "linked_persons"
        )
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataQualityError` if there are violations, listing up to `MAX_REPORTED_VIOLATIONS` of them."""
    rows = violations.orderBy(*violations.columns).take(MAX_REPORTED_VIOLATIONS + 1)
    if rows:
        details = "; ".join(
            " ".join(map(str, row)) for row in rows[:MAX_REPORTED_VIOLATIONS]
        )
        raise DataQualityError(
            f"{message}: {details}{'; and more' if len(rows) > MAX_REPORTED_VIOLATIONS else ''}"
        )
