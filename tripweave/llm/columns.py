"""Helpers for adding computed columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripweave.functions.columns import get_unused_column_name

CORE_COLUMNS = ("doc_id", "text", "source")

# In Spark regexes, whitespace is the space and the five ASCII control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# NumPy uses tens of bytes per byte of text, so Arrow batches are processed in slices of this size to limit memory.
SLICE_BYTES = 1 << 20

BatchResults = Mapping[str, pa.Array | np.ndarray | list]


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with one top-level column per field."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def apply_with_passthrough(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply a transform to `CORE_COLUMNS` only, and return the columns of `docs` plus those named in `also`.

    Passthrough columns are packed into a struct so that columns added by the transform cannot overwrite them.
    """
    core_cols = [name for name in docs.columns if name in CORE_COLUMNS]
    passthrough_cols = {
        name: col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name not in (*core_cols, *also)
    }
    transformed = transform(
        docs.select(*core_cols, struct(*passthrough_cols.values()).alias("others"))
    )
    output_cols = dict.fromkeys([*docs.columns, *also])
    return transformed.select(
        *(
            col("others")[name].alias(name) if name in passthrough_cols else name
            for name in output_cols
        )
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous row slices, each exceeding `max_bytes` by at most one text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // max_bytes
    )
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def make_text_udf(
    schema: str,
    make_batch_fn: Callable[[], Callable[..., BatchResults]],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes size-limited batches and returns a struct matching `schema`.

    Each task calls `make_batch_fn` once. The resulting function takes one array per UDF argument, with the texts
    first, and returns a mapping from field names to values.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            arrays = batch.flatten()
            for row_slice in iter_batch_slices(arrays[0], slice_bytes):
                results = batch_fn(*(array[row_slice] for array in arrays))
                yield pa.StructArray.from_arrays(
                    [pa.array(results[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    text_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return lambda *cols: text_udf(struct(*cols))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = get_unused_column_name(df, "fields")
    return flatten_struct(df.withColumn(temp_col, struct_expr), temp_col)
