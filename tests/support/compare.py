"""Helpers for running DuckDB reference queries and comparing tables regardless of row order."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from tripweave.plans.statements import build_statement


def query(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name: str) -> pa.Table:
    """Run the named reference query against the Parquet tables in `data_dir`."""
    return query(data_dir, build_statement(name))


def tuples(rows, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps cast to integers."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    table = table.select(columns) if columns else table
    values = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table
    ]
    floats_last = sorted(
        range(len(values)),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        zip(*values),
        key=lambda row: [(row[index] is not None, row[index]) for index in floats_last],
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield spark
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
