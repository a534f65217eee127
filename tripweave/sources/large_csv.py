"""Split CSV files of any size at record boundaries, in parallel.

Spark splits files at line breaks, but a line break may fall inside a quoted field. Each chunk of lines is therefore
parsed twice, once starting outside quotes and once inside (Ge et al., 2019). Chaining these results in order gives
the actual record boundaries and the number of preceding records. Each split is then decoded like a small file.
"""

import codecs
from collections.abc import Iterator, Sequence
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    expr,
    length,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from tripweave.operators.lookups import Lookup
from tripweave.session import checkpointed
from tripweave.sources.file_formats import csv_header, scan_csv_lines
from tripweave.sources.filesystem import escape_glob

CHUNK_KEY = ["uri", "offset"]


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as chunks of consecutive `lines`, each no larger than one Arrow batch.

    `offset` orders the chunks within a file, and `progress` holds the scan result for each possible start state.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = {}
        for batch in batches:
            for split, rows in groupby(
                zip(*batch.to_pydict().values()), key=lambda row: row[:2]
            ):
                lines = b"".join(row[2] + b"\n" for row in rows)
                # An input split of n bytes has at most n + 1 lines, so offsets from different splits never collide.
                offsets[split] = offsets.get(split, 2 * split[1] - 1) + 1
                # A file's first chunk can't start inside quotes, but Spark may have stripped a byte order mark (BOM).
                alt_prefix = b'"' if offsets[split] else codecs.BOM_UTF8
                scan_results = [
                    list(map(int, scan_csv_lines(prefix + lines)))
                    for prefix in (b"", alt_prefix)
                ]
                chunk = {
                    "uri": split[0],
                    "offset": offsets[split],
                    "lines": lines,
                    "progress": scan_results,
                }
                yield pa.RecordBatch.from_pylist([chunk])

    lines = spark.read.text(list(map(escape_glob, paths)), lineSep="\n")
    tagged = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    return tagged.mapInArrow(
        build_chunks,
        "uri string, offset bigint, lines binary, progress array<array<bigint>>",
    )


def _compute_chunk_placements(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each chunk to a record-aligned split, identified by `records_before`.

    Also computes the `prefix` and `length` needed to restore the file's original bytes.
    """

    def assign_splits(pdf: pd.DataFrame) -> pd.DataFrame:
        # The file size shows whether the original had a BOM and a trailing newline.
        pdf, size_diff = (
            pdf.sort_values("offset"),
            pdf.size_bytes.iloc[0] - pdf.length.sum(),
        )
        total_records = 0
        use_alt_prefix = int(size_diff > 0)
        records_before = [0]
        for scan_results in pdf.progress:
            records_before.append(
                records_before[-1] if use_alt_prefix else max(total_records - 1, 0)
            )
            record_count, use_alt_prefix = scan_results[use_alt_prefix]
            total_records += record_count
        pdf.iloc[-1, pdf.columns.get_loc("length")] -= int(
            size_diff % len(codecs.BOM_UTF8) != 0
        )
        prefixes = [codecs.BOM_UTF8 * int(size_diff > 0)] + [b""] * (len(pdf) - 1)
        return pdf[[*CHUNK_KEY, "length"]].assign(
            prefix=prefixes, records_before=records_before[1:]
        )

    summaries = chunks.select(*CHUNK_KEY, "progress", length("lines").alias("length"))
    by_file = summaries.join(files.select("uri", "size_bytes"), "uri").groupBy("uri")
    return by_file.applyInPandas(
        assign_splits,
        "uri string, offset bigint, length int, prefix binary, records_before bigint",
    )


def read_file_splits(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read the listed `files` at `paths` as record-aligned splits, each with the header and its `records_before`."""
    chunks = checkpointed(_read_chunks(files.sparkSession, paths))
    assigned_chunks = Lookup(
        _compute_chunk_placements(chunks, files), CHUNK_KEY
    ).join_to(chunks, "inner", "offset")
    original_bytes = expr("concat(prefix, substring(lines, 1, length))").alias("bytes")
    sorted_chunks = sort_array(collect_list(struct("offset", original_bytes)))["bytes"]
    concatenated = aggregate(
        sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    splits = checkpointed(
        assigned_chunks.groupBy("uri", "records_before").agg(
            concatenated.alias("records")
        )
    )

    @pandas_udf("binary")
    def extract_header(records: pd.Series) -> pd.Series:
        return records.map(csv_header)

    headers = splits.where("records_before = 0").select(
        "uri", extract_header("records").alias("header")
    )
    joined = Lookup(files.drop("file_bytes").join(headers, "uri"), ["uri"]).join_to(
        splits, "inner", "records_before"
    )
    content = expr("if(records_before = 0, records, concat(header, records))")
    return joined.withColumn("file_bytes", content).select(
        *files.columns, "records_before"
    )
