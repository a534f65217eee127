"""Discover and validate the files delivered by field offices, and load them as typed rows.

A delivery is one folder. Files are represented as rows with `delivery`, `file_name`, `file_path` and `file_bytes`.
Their contents are read twice: once by `build_file_catalogue`, for the metadata behind all checks, and once to `load`
them. Each workbook is parsed by a single task, bounded by the format's limit of 1,048,576 rows per sheet. Large CSV
files are split first, unless they are stored in a table.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    explode,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tripweave.errors import SourceError
from tripweave.functions.aggregates import total
from tripweave.functions.columns import map_lookup
from tripweave.operators.lookups import fits_broadcast
from tripweave.operators.numbering import number_by_value
from tripweave.operators.skew import skew_join
from tripweave.schemas import SURVEY_LAYOUTS, WORKBOOK_NAME, Layout
from tripweave.session import checkpointed, repartition_across_cores
from tripweave.sources import file_formats, large_csv
from tripweave.sources.filesystem import escape_glob
from tripweave.sources.tables import (
    file_stream_reader,
    has_table,
    read_table,
    stream_table,
)

cloudpickle.register_pickle_by_value(file_formats)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
POSITION_BITS = 31
LARGE_CSV_BYTES = 32 * 1024**2
REGISTRY_FOLDER_PATTERN = r"\Acodes_\d+\z"

# Up to this many unusable sources are excluded with an `isin` filter; above that, with an anti join.
MAX_LISTED_ERRORS = 10_000


def all_layouts(workbook_name: str = WORKBOOK_NAME) -> list[Layout]:
    """Return the layouts of both surveys, using `workbook_name` as the workbook file name."""
    return [
        replace(layout, file_name=workbook_name) if layout.sheet else layout
        for layout in SURVEY_LAYOUTS
    ]


def survey_layouts(year: int, workbook_name: str = WORKBOOK_NAME) -> list[Layout]:
    """Return the layouts of one survey. A delivery must contain all of them to be loaded."""
    return [layout for layout in all_layouts(workbook_name) if layout.year == year]


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `survey_files` table if it exists, otherwise the files in all subfolders except the zone registry's."""
    if has_table(spark, folder, "survey_files"):
        return read_table(spark, folder, "survey_files")
    try:
        return read_files(spark, f"{escape_glob(folder)}/*/*").filter(
            ~F.col("delivery").rlike(REGISTRY_FOLDER_PATTERN)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceError(
                f"{folder} has neither survey_files.parquet nor any delivery"
            ) from error
        raise


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered files as they arrive. Add each file with an atomic rename to avoid partial reads."""
    if has_table(spark, folder, "survey_files"):
        return stream_table(spark, folder, "survey_files")
    return _select_file_columns(
        file_stream_reader(spark, BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(f"{escape_glob(folder)}/*/*")
    )


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching `pattern`, one row per file. Spark skips empty files."""
    return _select_file_columns(spark.read.format("binaryFile").load(pattern))


def _select_file_columns(binary_files: DataFrame) -> DataFrame:
    return binary_files.selectExpr(
        "substring_index(path, '/', -2) AS file_path",
        "split_part(path, '/', -2) AS delivery",
        # Filtering on `_metadata`, unlike on `path`, lets Spark prune files without opening them.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "modificationTime AS modified_at",
        "content AS file_bytes",
        "_metadata.file_size AS size_bytes",
        "_metadata.file_path AS uri",
        "path",
    )


def _file_size(files: DataFrame) -> Column:
    """Return the file size, using listing metadata when available to avoid reading the contents."""
    return (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else length("file_bytes").cast("bigint")
    )


def _matches_layout_file_name(layouts: Sequence[Layout]) -> Column:
    return F.col("file_name").isin({layout.file_name for layout in layouts})


def filter_layout_files(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Keep the non-empty files whose name matches one of the layouts."""
    return files.filter(_matches_layout_file_name(layouts) & (_file_size(files) > 0))


def split_large_files(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Split the layouts' large CSV files in a folder for parallel parsing. The parsed records are unaffected."""
    csv_layouts = [layout for layout in layouts if not layout.sheet]
    if "path" not in files.columns or not csv_layouts:
        return files
    is_large = _matches_layout_file_name(csv_layouts) & (
        F.col("size_bytes") > LARGE_CSV_BYTES
    )
    # Safe to collect: these paths are a subset of the file listing that the driver already holds.
    paths = [path for (path,) in files.filter(is_large).select("path").collect()]
    if not paths:
        return files
    splits = large_csv.read_file_splits(files.filter(is_large), paths)
    return (
        files.filter(~is_large).withColumn("records_before", lit(0)).unionByName(splits)
    )


def _read_headers(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    sheets_by_file = {}
    for layout in layouts:
        sheets_by_file.setdefault(layout.file_name, []).append(layout.sheet)
    reader = partial(
        file_formats.read_headers,
        sheets=sheets_by_file,
        header_row=layouts[0].header_row,
    )
    file_info = repartition_across_cores(
        files.filter(_matches_layout_file_name(layouts)), "file_path"
    ).select(
        "delivery",
        "file_path",
        "file_name",
        _file_size(files).alias("size_bytes"),
        _column_or_zero(files, "records_before").alias("records_before"),
        xxhash64(
            "file_path", _column_or_zero(files, "records_before"), "file_bytes"
        ).alias("digest"),
        "file_bytes",
    )
    return file_info.mapInArrow(
        reader,
        f"{file_info.drop('file_bytes').schema.toDDL()}, headers array<array<string>>",
    )


def _column_or_zero(files: DataFrame, column_name: str) -> Column:
    """Return a column that only split or numbered files have, defaulting to 0 if it is absent."""
    return (F.col(column_name) if column_name in files.columns else lit(0)).cast(
        "bigint"
    )


def build_file_catalogue(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Checkpoint one row per file or split. Files matching a layout are read for their size, `digest` and `headers`."""
    other_files = files.filter(~_matches_layout_file_name(layouts)).select(
        "delivery", "file_path", "file_name"
    )
    return checkpointed(
        _read_headers(files, layouts).unionByName(other_files, allowMissingColumns=True)
    )


def _filter_layout_entries(
    catalogue: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Keep one catalogue row per non-empty file that matches a layout."""
    return filter_layout_files(catalogue, layouts).filter("records_before = 0")


class Fingerprint(NamedTuple):
    """`listing` changes when any file is added or removed; `contents` only when the files that are read change."""

    listing: str
    contents: str


def fingerprint(catalogue: DataFrame) -> Fingerprint:
    """Sum a catalogue's hashes. The result ignores file order and modification times, which copying would change."""
    hashes = xxhash64("file_path"), when(F.col("size_bytes") > 0, F.col("digest"))
    return Fingerprint._make(
        catalogue.agg(
            *(total(col.cast("decimal(20)")).cast("string") for col in hashes)
        ).first()
    )


def build_manifest(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per delivery and required file, with its size. An empty file counts as missing."""
    year_by_file = {layout.file_name: layout.year for layout in layouts}
    size = nullif(_file_size(files), lit(0))
    sizes = {
        name: F.max(when(F.col("file_name") == name, size)) for name in year_by_file
    }

    def build_entry(name: str) -> Column:
        presence_flags = [
            sizes[other].isNotNull()
            for other in year_by_file
            if year_by_file[other] == year_by_file[name]
        ]
        return struct(
            lit(name).alias("file_name"),
            lit(year_by_file[name]).alias("survey"),
            sizes[name].isNotNull().alias("is_present"),
            sizes[name].alias("size_bytes"),
            array_min(array(*presence_flags)).alias("survey_complete"),
        )

    entries = files.groupBy("delivery").agg(
        array(*map(build_entry, year_by_file)).alias("entries")
    )
    return entries.select("delivery", inline("entries"))


def resent_files(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Find byte-identical duplicates of a file earlier in path order. Digests are shuffled, not file contents."""
    digests = filter_layout_files(files, layouts).selectExpr(
        "file_path",
        "sha2(file_bytes, 256) AS digest",
        "bigint(length(file_bytes)) AS size_bytes",
    )
    digests = checkpointed(digests)
    originals = digests.groupBy("digest").agg(F.min("file_path").alias("original_path"))
    duplicates = skew_join(digests, originals, ["digest"]).filter(
        "file_path != original_path"
    )
    return duplicates.select("file_path", "original_path", "size_bytes")


def _inspect(catalogue: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the `required` and `missing` headers per file and dataset. `fault` gives the cause if any are missing."""
    datasets = {}
    for layout in layouts:
        datasets.setdefault(layout.file_name, []).append(layout.dataset)
    required_headers = {layout.dataset: layout.headers for layout in layouts}
    return (
        _filter_layout_entries(catalogue, layouts)
        .select(
            "*",
            posexplode(map_lookup("file_name", datasets, "array<string>")).alias(
                "place", "dataset"
            ),
        )
        .withColumn(
            "required", map_lookup("dataset", required_headers, "array<string>")
        )
        .selectExpr(
            "delivery",
            "file_path",
            "dataset",
            "required",
            "coalesce(array_except(required, headers[place]), required) AS missing",
            """CASE WHEN headers IS NULL THEN 'unreadable'
                    WHEN headers[place] IS NULL THEN 'missing_sheet'
                    ELSE 'missing_column' END AS fault""",
        )
    )


def check_required_columns(
    catalogue: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return a status per file, dataset and required column: ok, missing_column, missing_sheet or unreadable."""
    columns = _inspect(catalogue, layouts).withColumn(
        "column_name", explode("required")
    )
    return columns.selectExpr(
        "file_path",
        "dataset",
        "column_name",
        "if(array_contains(missing, column_name), fault, 'ok') AS status",
    )


def find_damaged_files(catalogue: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per file and expected dataset that can't be loaded, with the `reason`."""
    details_expr = "if(fault = 'missing_column', array_join(missing, ', '), NULL)"
    invalid = _inspect(catalogue, layouts).filter("size(missing) > 0")
    return invalid.selectExpr(
        "delivery",
        "file_path",
        f"concat_ws(': ', dataset, fault, {details_expr}) AS reason",
    )


def unusable_sources(catalogue: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the damaged and missing files that prevent a delivery from being loaded for one survey."""
    missing_entries = build_manifest(catalogue, layouts).filter("NOT is_present")
    missing = missing_entries.selectExpr(
        "delivery",
        "concat(delivery, '/', file_name) AS file_path",
        "'missing_file' AS reason",
    )
    return find_damaged_files(catalogue, layouts).unionByName(missing)


def filter_usable_files(
    files: DataFrame, layout: Layout, unusable: DataFrame
) -> DataFrame:
    """Exclude unusable workbooks per file, as each holds a whole survey, and interdependent CSV files per delivery."""
    key = "file_path" if layout.sheet else "delivery"
    excluded_keys = [
        value for (value,) in unusable.select(key).take(MAX_LISTED_ERRORS + 1)
    ]
    if len(excluded_keys) <= MAX_LISTED_ERRORS:
        return files.filter(~F.col(key).isin(set(excluded_keys) - {None}))
    return skew_join(files, unusable.select(key).distinct(), [key], "left_anti")


def build_cast_expressions(layout: Layout) -> list[str]:
    """Build SQL expressions that cast a file's string columns, named by their headers, to the layout's schema."""

    def build_cast(header: str, data_type: str) -> str:
        if data_type == "string":
            return header
        numeric_expr = f"if({header} RLIKE r'{DECIMAL_NUMBER_PATTERN}', {header}, NULL)"
        # Casting via decimal truncates the fraction and, unlike double, preserves every digit of a long ID.
        cast_input = (
            numeric_expr
            if data_type == "double"
            else f"try_cast({numeric_expr} AS decimal(38, 18))"
        )
        return f"try_cast({cast_input} AS {data_type})"

    return [
        f"{build_cast(name.upper(), data_type)} AS {name}"
        for name, data_type in layout.types.items()
    ]


def build_file_order(catalogue: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Number the files of a catalogue by path, in code point order."""
    return number_by_value(
        _filter_layout_entries(catalogue, layouts).select("file_path"),
        ["file_path"],
        "file_number",
    )


def with_file_numbers(files: DataFrame, file_order: DataFrame) -> DataFrame:
    """Inner join files to their numbers from `build_file_order`, before parsing expands them into records."""
    if fits_broadcast(files.sparkSession, file_order.count()):
        return files.join(broadcast(file_order), "file_path")
    return skew_join(files, file_order, ["file_path"])


def decode(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse a survey's usable files into typed rows in a single pass. Use `extract_dataset_rows` to select a dataset.

    Empty cells, error cells and non-numeric values in numeric columns become null. If the files come from
    `with_file_numbers`, each row has a `src_row` that increases with the file number and the position in the file.
    """
    datasets, cast_exprs = {}, {}
    for layout in layouts:
        datasets.setdefault(layout.file_name, []).append(
            (layout.table, layout.sheet, layout.headers)
        )
        cast_exprs.update(zip(layout.headers, build_cast_expressions(layout)))
    reader = partial(
        file_formats.read_records,
        datasets=datasets,
        header_row=layouts[0].header_row,
        names=list(cast_exprs),
    )
    position_cols = (
        _column_or_zero(files, name).alias(name)
        for name in ("file_number", "records_before")
    )
    contents = filter_layout_files(files, layouts).select(
        "file_path", "file_name", "file_bytes", *position_cols
    )
    metadata_schema = (
        "table string, file_path string, file_number bigint, position bigint"
    )
    raw_records = contents.mapInArrow(
        reader, ", ".join([metadata_schema, *(f"{name} string" for name in cast_exprs)])
    )
    src_row_expr = f"shiftleft(file_number, {POSITION_BITS}) + position AS src_row"
    return raw_records.selectExpr(
        "`table`", "file_path", "position", src_row_expr, *cast_exprs.values()
    )


def extract_dataset_rows(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Return one dataset's rows with their path, position and `src_row`, dropping all-null sheet rows."""
    position_expr = (
        f"cast(position AS {'int' if layout.sheet else 'bigint'}) AS {layout.position}"
    )
    df = decoded.filter(F.col("table") == layout.table).selectExpr(
        "file_path", position_expr, *layout.types, "src_row"
    )
    return (
        df.filter(" OR ".join(f"{name} IS NOT NULL" for name in layout.types))
        if layout.sheet
        else df
    )


def load(files: DataFrame, layout: Layout) -> DataFrame:
    """Load one dataset from usable files as typed rows, with their path and position."""
    repartitioned = repartition_across_cores(
        filter_layout_files(files, [layout]), "file_path"
    )
    return extract_dataset_rows(decode(repartitioned, [layout]), layout).drop("src_row")
