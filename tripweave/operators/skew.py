"""Hot key detection and skew-tolerant joins.

Hot keys, which have too many rows for one task, are detected by sampling. The sample only affects partitioning:
every row is still processed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from tripweave.functions.columns import map_lookup, fill_null, get_unused_column_name

SLICE_ROWS_SETTING = "spark.tripweave.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLE_ROWS_PER_SLICE = 32

# Bounds the data that is collected or broadcast. Slices exceed their configured size if needed to stay within it.
MAX_SLICES = 16_384

# Any remaining key has less than 1/64 of the rows and is left to adaptive query execution (AQE) to split.
MAX_SALTED_KEYS = 64


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _get_sample_and_slice_sizes(spark: SparkSession) -> tuple[int, int]:
    slice_size = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    return min(SAMPLE_ROWS_PER_SLICE, slice_size), slice_size


def is_sampled(spark: SparkSession, row_id_col: str) -> Column:
    """Return a predicate that selects rows for a `RowSample` by hashing a unique row id."""
    sample_size, slice_size = _get_sample_and_slice_sizes(spark)
    return pmod(xxhash64(row_id_col), slice_size) < sample_size


@dataclass(frozen=True)
class RowSample:
    """Rows sampled during an existing table scan, so that hot key detection needs no extra pass."""

    rows: DataFrame


# Input for hot key detection.
SampleSource = DataFrame | RowSample


class KeySample:
    """A small sample of a table's key hashes (`_key`), in which `per_slice` rows represent one slice."""

    def __init__(self, origin: SampleSource, keys: Sequence[str], *extra_cols: str):
        df = origin.rows if isinstance(origin, RowSample) else origin
        self.per_slice, slice_size = _get_sample_and_slice_sizes(df.sparkSession)
        sampled_df = (
            df.sample(self.per_slice / slice_size, seed=0) if df is origin else df
        )
        self.rows = sampled_df.select(key_hash(keys).alias("_key"), *extra_cols)

    def oversized(self) -> DataFrame:
        """Return the keys estimated to exceed one slice, with their sampled `count`."""
        return self.rows.groupBy("_key").count().filter(col("count") > self.per_slice)


def with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side when both tables grow with the number of trips.

    Spark's size estimates are unreliable here: too low for compressed Parquet and too high for join results.
    """
    return lookup.hint("merge")


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` and `lookup` in a way that lets AQE split skewed partitions.

    AQE does so only if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. A lookup that was just aggregated on the same keys violates the first condition, and a later
    aggregation on them violates the second. Adding the keys' hash as a join key forces dedicated shuffles. Spark
    can still broadcast a small enough lookup.
    """
    hash_col = get_unused_column_name(df, "_route")
    hash_expr = F.hash(*keys)
    return (
        df.withColumn(hash_col, hash_expr)
        .join(lookup.withColumn(hash_col, hash_expr), [hash_col, *keys], how)
        .drop(hash_col)
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys, with the number of salt values for each."""

    keys: Sequence[str]
    salts: dict[int, int]

    @classmethod
    def of(cls, source: SampleSource, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys. This triggers a Spark job over the key columns, so `source` should be cheap to read."""
        sample = KeySample(source, keys)
        top_keys = sample.oversized().orderBy(desc("count")).take(MAX_SALTED_KEYS)
        return cls(
            keys,
            {
                key: min(math.ceil(count / sample.per_slice), MAX_SLICES)
                for key, count in top_keys
            },
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, row_id_col: str
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting hot keys by `row_id_col` and replicating their lookup rows."""
        if not self.salts:
            return skew_join(df, lookup, self.keys, how)
        salt_col = get_unused_column_name(df, "_salt")
        num_salts = fill_null(map_lookup(key_hash(self.keys), self.salts, "int"), 1)
        salted_df = df.withColumn(salt_col, pmod(F.hash(row_id_col), num_salts))
        replicated_lookup = lookup.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self.keys, salt_col], how).drop(
            salt_col
        )
