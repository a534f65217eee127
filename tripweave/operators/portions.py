"""Aggregation over high-cardinality keys, using hash tables whose size doesn't grow with the input.

By default, one Spark task would hold every key of a file split, and then every key in a core's share of the data.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripweave.operators.skew import HotKeys, KeySample, SampleSource, key_hash

SLICES_PER_BUCKET = 8


def summarise_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    origin: SampleSource | None = None,
) -> DataFrame:
    """Apply `agg_func` to subsets of `df` with disjoint keys and union the partial results for the caller to sum.

    Rows are hash-partitioned by key into buckets of about `SLICES_PER_BUCKET` slices, so grouping by these keys, with
    or without extra columns, needs no further shuffle. Hot-key rows are repartitioned round-robin separately and rely
    on partial aggregation. Input size and hot keys are estimated by sampling `df`, or a cheaper `origin` if given.
    """
    origin = df if origin is None else origin
    sample = KeySample(origin, keys)
    num_buckets = math.ceil(
        sample.rows.count() / (sample.per_slice * SLICES_PER_BUCKET)
    )
    if num_buckets <= 1:
        return agg_func(df)
    num_buckets = max(num_buckets, df.sparkSession.sparkContext.defaultParallelism)
    hot_keys = list(HotKeys.of(origin, keys).salts)
    if not hot_keys:
        return agg_func(df.repartition(num_buckets, *keys))
    is_hot = key_hash(keys).isin(hot_keys)
    regular_df = df.filter(~is_hot).repartition(num_buckets, *keys)
    hot_df = df.filter(is_hot).repartition(num_buckets)
    return agg_func(regular_df).union(agg_func(hot_df))
