"""Helpers for building and writing raw tables from plain Python rows."""

import csv
import io
from datetime import UTC, datetime
from pathlib import Path
from textwrap import dedent

import pyarrow as pa
import pyarrow.parquet as pq

from tripweave.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIMESTAMP = datetime(2018, 1, 1, tzinfo=UTC)


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema, filling missing columns with null."""
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields})
    )


def create_df(spark, rows: list[tuple], schema: str):
    columns = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(
        create_arrow_table(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        schema,
    )


def create_raw_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(
        create_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def parse_rows(text: str) -> list[dict]:
    """Parse CSV text into sequentially numbered rows. Empty fields become null and zone codes remain strings."""

    def parse_value(name: str, field: str) -> object:
        if (
            not field
            or name.endswith(("dep", "comm", "com", "iris"))
            or not field[0].isdigit()
        ):
            return field or None
        return float(field) if "." in field else int(field)

    records = csv.DictReader(io.StringIO(dedent(text).strip()))
    return [
        {
            "src_row": number,
            "entered_at": BASE_TIMESTAMP,
            **{name: parse_value(name, field) for name, field in record.items()},
        }
        for number, record in enumerate(records)
    ]


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], part: str = "part-0"
) -> str:
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            data_dir / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(data_dir)
