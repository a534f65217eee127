"""Read the raw Parquet tables with their declared schemas. A table may be a single file or a folder of files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripweave.schemas import TABLE_SCHEMAS
from tripweave.sources.filesystem import Folder, escape_glob

# Approximate micro-batch size when a stream processes a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return Folder(spark, folder).has(f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint that changes when any input file of `df` does. Uses file metadata, not contents."""
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    if not paths:
        return ""
    listing = df.sparkSession.read.format("binaryFile").load(paths)
    return str(
        listing.selectExpr(
            "sum(cast(xxhash64(path, length, modificationTime) AS decimal(20)))"
        ).first()[0]
    )


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files more than a week older than the latest file.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
    return file_stream_reader(spark, TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{{{name}}}.parquet"
    )
