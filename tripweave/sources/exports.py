"""Exports for external tools that read a whole folder and don't support table versioning."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripweave.sources.filesystem import Folder, escape_glob

# Semicolon-separated UTF-8 text that preserves leading and trailing whitespace, quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def replace_export(
    spark: SparkSession, base_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Replace `<base_dir>/exports/<name>` with the output of `write`, and return its glob-escaped path for reading.

    The files are written to a staging path and moved into place when complete. The previous export is archived
    under `<base_dir>/earlier_exports` rather than deleted.
    """
    folder = Folder(spark, base_dir)
    export_path = f"exports/{name}"
    archive_path = f"earlier_exports/{name}-{uuid.uuid4().hex[:12]}"
    write(f"{base_dir}/{archive_path}.draft")
    if folder.has(export_path):
        folder.move(export_path, archive_path)
    folder.move(f"{archive_path}.draft", export_path)
    return escape_glob(f"{base_dir}/{export_path}")


def export_csv(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Replace an export with `df` as CSV, and return the rows read back from it."""
    path = replace_export(
        df.sparkSession, base_dir, name, df.write.options(**CSV_OPTIONS).csv
    )
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
