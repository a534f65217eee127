"""Weighted sums, means and percentages."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit, try_divide, when

from tripweave.functions.columns import ColumnOrName, as_column, fill_null

ALL = "all"


def row_count() -> Column:
    return count(lit(1))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean over rows with a non-null value and a positive weight, or null if there are none."""
    value = as_column(value)
    weight = as_column(weight)
    valid_weight = when((weight > 0) & value.isNotNull(), weight)
    return try_divide(F.sum(valid_weight * value), F.sum(valid_weight))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def percent_within(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's percentage of its group total. Uses a window, so it is intended for small report tables."""
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def or_all(dimension: str) -> Column:
    """Label cube or rollup subtotal rows as 'all'. The dimension must not contain nulls in the source data."""
    return fill_null(dimension, ALL).alias(dimension)


def explode_with_total(dimension: str) -> Column:
    """Explode each row into two: one with its dimension value and one with 'all'."""
    return explode(array(dimension, lit(ALL)))
