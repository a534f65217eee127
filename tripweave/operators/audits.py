"""Data quality audits for raw records that cleaning would otherwise silently drop, duplicate or fill with defaults."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tripweave import codebooks
from tripweave.functions.aggregates import row_count, total
from tripweave.functions.codes import department_of, leg_code, without_decimals
from tripweave.functions.columns import is_true, alias_columns
from tripweave.operators.checks import any_null, replace_nan_with_null
from tripweave.operators.portions import summarise_in_buckets

TableReader = Callable[[str], DataFrame]

# Raw table -> (natural key, parent table). The key without its last column is the foreign key to the parent.
TABLE_KEYS = {
    "raw18_trips": (("ident", "np", "nd"), None),
    "raw18_legs": (("ident", "np", "nd", "nt"), "raw18_trips"),
    "raw10_households": (("nquest",), None),
    "raw10_persons": (("nquest", "np"), "raw10_households"),
    "raw10_trips": (("nquest", "np", "nd"), "raw10_persons"),
}
METADATA_COLUMNS = ("src_row", "entered_at")

# Raw table -> [(zone column, normalisation applied during cleaning, matching zone registry column)].
ZONE_COLUMNS = {
    "raw18_trips": [
        ("resdep", department_of, "dep"),
        ("ordep", without_decimals, "dep"),
        ("destdep", without_decimals, "dep"),
    ],
    "raw10_households": [("resdep", col, "dep"), ("rescomm", col, "depcom")],
    "raw10_persons": [("resdep", col, "dep")],
    "raw10_trips": [
        ("ordep", col, "dep"),
        ("destdep", col, "dep"),
        ("orcomm", col, "depcom"),
        ("destcomm", col, "depcom"),
    ],
}


def _content_hash(df: DataFrame) -> Column:
    """Return a 64-bit row hash. Null flags are included because xxhash64 skips nulls."""
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
    )


def _audit_table(table_name: str, read_table: TableReader) -> DataFrame:
    """Count a raw table's null-key rows, duplicate keys, conflicting keys and orphan rows.

    Duplicates are compared by content hash to avoid shuffling full rows. Parent keys are unioned in as rows
    with null `content`.
    """
    key, parent = TABLE_KEYS[table_name]
    df = replace_nan_with_null(read_table(table_name).drop(*METADATA_COLUMNS))
    key_hashes = df.select(*key, _content_hash(df).alias("content"))
    bucket_key = key if parent is None else key[:-1]
    if parent is not None:
        key_hashes = key_hashes.unionByName(
            read_table(parent).select(*bucket_key), allowMissingColumns=True
        )
    has_complete_key = ~any_null(key)
    rows_per_key = count("content")
    counts = {
        "total_rows": rows_per_key,
        "null_key_rows": when(~has_complete_key, rows_per_key).otherwise(0),
        "repeated_keys": (has_complete_key & (rows_per_key > 1)).cast("int"),
        "conflicting_keys": (
            has_complete_key & (F.min("content") != F.max("content"))
        ).cast("int"),
    }
    sums = [total(name).alias(name) for name in counts]
    has_parent = lit(True) if parent is None else bool_or(isnull("content"))

    def audit_bucket(bucket: DataFrame) -> DataFrame:
        groups = bucket.groupBy(*key).agg(
            *alias_columns(counts), has_parent.alias("has_parent")
        )
        if parent is not None:
            groups = groups.groupBy(*bucket_key).agg(
                *sums, bool_or("has_parent").alias("has_parent")
            )
        return groups.agg(
            *sums,
            total(expr("if(has_parent, 0, total_rows - null_key_rows)")).alias(
                "orphan_rows"
            ),
        )

    bucket_counts = summarise_in_buckets(key_hashes, bucket_key, audit_bucket)
    return bucket_counts.agg(
        lit(table_name).alias("table_name"),
        *sums,
        total("orphan_rows").alias("orphan_rows"),
    )


def key_audit(read_table: TableReader) -> DataFrame:
    """Count null-key rows, duplicate keys, conflicting keys and orphan rows for each raw table."""
    return reduce(
        DataFrame.union, (_audit_table(name, read_table) for name in TABLE_KEYS)
    )


def unknown_codes(read_table: TableReader) -> DataFrame:
    """Return raw mode and purpose codes missing from the codebooks, with their row count and first source row."""
    purposes = codebooks.invert_codebook(codebooks.PURPOSE_CODES)
    code_columns = [
        ("raw18_trips", "modp_h7", col, codebooks.TRIP_MODES_2018),
        (
            "raw18_legs",
            "moyen",
            leg_code,
            codebooks.invert_codebook(codebooks.LEG_CODES),
        ),
        ("raw10_trips", "modp_h7", col, codebooks.TRIP_MODES_2010),
        ("raw10_trips", "ormot_h9", col, purposes),
        ("raw10_trips", "destmot_h9", col, purposes),
    ]
    unmatched_dfs = (
        read_table(table)
        .filter(~is_true(parse(column).isin(*codebook)))
        .select(
            lit(f"{table}.{column}").alias("source_column"),
            parse(column).cast("string").alias("code"),
            "src_row",
        )
        for table, column, parse, codebook in code_columns
    )
    grouped = reduce(DataFrame.union, unmatched_dfs).groupBy("source_column", "code")
    return grouped.agg(
        row_count().alias("row_count"), F.min("src_row").alias("first_src_row")
    )


def unknown_zones(read_table: TableReader) -> DataFrame:
    """Return raw zone codes, including null, that are missing from the full zone registry, with their row count.

    The study area filter drops travellers with these codes as if they had left the area.
    """

    def extract_zone_codes(table: str) -> DataFrame:
        entries = (
            struct(
                *alias_columns(
                    {
                        "source_column": lit(f"{table}.{column}"),
                        "level": lit(level),
                        "code": parse(column),
                    }
                )
            )
            for column, parse, level in ZONE_COLUMNS[table]
        )
        return read_table(table).select(inline(array(*entries)))

    observed_codes = reduce(DataFrame.union, map(extract_zone_codes, ZONE_COLUMNS))
    counts = observed_codes.groupBy("source_column", "level", "code").agg(
        row_count().alias("row_count")
    )
    known_codes = read_table("raw_zones").unpivot(
        [], ["dep", "depcom"], "level", "code"
    )
    return counts.join(known_codes, ["level", "code"], "left_anti").select(
        "source_column", "code", "row_count"
    )
