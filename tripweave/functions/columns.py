"""General helpers for building column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, map_from_arrays, nanvl, nvl, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a `withColumns`-style mapping to aliased columns for `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def array_literal(values: list, data_type: str) -> Column:
    """Build an array from a single JSON literal to avoid sending each element to Spark separately."""
    return from_json(lit(json.dumps(values)), data_type)


def map_lookup(key: ColumnOrName, mapping: dict, value_type: str) -> Column:
    """Look up a string or integer key in a small map literal, returning null if the key is missing."""
    key_type = (
        "bigint" if any(isinstance(map_key, int) for map_key in mapping) else "string"
    )
    keys = array_literal(list(mapping), f"array<{key_type}>")
    values = array_literal(list(mapping.values()), f"array<{value_type}>")
    return map_from_arrays(keys, values)[as_column(key)]


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def nan_to_null(number: ColumnOrName) -> Column:
    """Normalize NaN to null, because Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(number, lit(None))


def is_positive_and_finite(number: ColumnOrName) -> Column:
    """Check that a number is positive and finite. False for NaN, which Spark sorts above infinity."""
    return (as_column(number) > 0) & (as_column(number) < float("inf"))


def fill_null(column: ColumnOrName, default: object) -> Column:
    return nvl(column, lit(default))


def bucketize(
    number: ColumnOrName, upper_bounds: dict[str, float], overflow_label: str
) -> Column:
    """Return the first label whose exclusive upper bound exceeds the number, or 'unknown' for null."""
    number = as_column(number)
    bucket = when(number.isNull(), "unknown")
    for label, upper_bound in upper_bounds.items():
        bucket = bucket.when(number < upper_bound, label)
    return bucket.otherwise(overflow_label)
