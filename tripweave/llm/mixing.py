"""Source mixing to target weights, using only built-in Spark functions.

Each source contributes as many full epochs as fit within its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key divided by
its quality, and documents are selected in key order until the budget is reached.

Planning needs only sources, sizes and keys, and produces one row per source, so texts are never sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripweave.functions.columns import (
    array_literal,
    is_true,
    map_lookup,
    fill_null,
    get_unused_column_name,
)
from tripweave.llm.columns import flatten_struct, word_count
from tripweave.operators.lookups import Lookup
from tripweave.session import checkpointed

MIN_QUALITY, MAX_QUALITY = 1e-6, 1e6


def plain_text_quality() -> Column:
    """Return a fallback quality score: 1 for text without symbols, dropping to 0.5 at one symbol per 100 bytes."""
    symbol_count = regexp_count("text", lit(r"[#*$%&|<>!]"))
    return 1 / (1 + 100 * try_divide(symbol_count, octet_length("text")))


def with_sampling_keys(
    docs: DataFrame, quality: Column, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add each document's `size` (word count by default) and `sampling_key`, the log of its exponential key.

    The key is derived from a hash of the seed, ID and text, so it is deterministic across runs and retries. Null or
    negative sizes become 0. A quality that is null, NaN or below `MIN_QUALITY` is treated as `MIN_QUALITY`.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weight = least(
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)),
        lit(MAX_QUALITY),
    )
    size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
    return docs.withColumns({"size": size, "sampling_key": log(-log(uniform) / weight)})


def _exclusive_prefix_sum(column: Column | str, window: WindowSpec) -> Column:
    return fill_null(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), 0
    )


def _source_weight(weights: Mapping[str, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        return fill_null(map_lookup("source", dict(weights), "double"), 0.0)
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array_literal(list(weights), "array<double>")[position % len(weights)]


def compute_source_targets(
    keyed_docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Allocate a budget of `budget_share` times the corpus size across sources, giving each a `target` size.

    Each target is capped at `max_epochs` times its `source_size`, and the excess is redistributed to the other sources
    by weight. The unpartitioned windows here process only one row per source.

    Args:
        weights: A mapping from source to weight (0 for unlisted sources), or a sequence of weights assigned
            round-robin to the sources in code point order, nulls last.
    """
    totals = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted = totals.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    # Water-filling: sources reach their caps in this order. Assuming all preceding sources are capped gives an
    # allocation per unit of weight that never overestimates and is exact for the first uncapped source.
    cap_order = Window.orderBy(asc_nulls_last(try_divide("cap", "weight")), "source")
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget_left = F.sum("source_size").over(all_rows) * float(
        budget_share
    ) - _exclusive_prefix_sum("cap", cap_order)
    weight_left = F.sum("weight").over(all_rows) - _exclusive_prefix_sum(
        "weight", cap_order
    )
    levels = weighted.withColumn(
        "level", when(col("weight") > 0, try_divide(budget_left, weight_left))
    )
    target = least("cap", fill_null(F.max("level").over(all_rows), 0.0) * col("weight"))
    return levels.select(
        "source", "documents", "source_size", "weight", target.alias("target")
    )


def _with_source_fields(
    df: DataFrame, sources: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add `fields` with a null-safe join on `source`. Hot keys are salted unless the lookup can be broadcast."""
    key_col = get_unused_column_name(df, "source_key")
    fields_col = get_unused_column_name(df, "source_fields")
    lookup = Lookup(
        sources.select(
            struct("source").alias(key_col), struct(*fields).alias(fields_col)
        ),
        [key_col],
    )
    joined = lookup.join_to(
        df.withColumn(key_col, struct("source")), "left", "sampling_key"
    )
    return flatten_struct(joined, fields_col).drop(key_col)


def _find_cutoff_keys(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's cutoff `last_key`, where the cumulative document size is closest to its `remainder`.

    A two-level prefix sum avoids sorting an entire source in one task. Keys are binned into equal-width slices, and
    the running total over slices identifies the one where the budget runs out. For n documents, regardless of their
    qualities, a source has O(sqrt(n)) slices, each with at most about sqrt(n) keys.
    """
    n_docs = targets.agg(F.sum("documents")).first()[0] or 0
    key_slice = floor(col("sampling_key") * math.sqrt(n_docs))
    by_source = Window.partitionBy("source")
    cutoff_slices = (
        keyed_docs.groupBy(
            col("source").alias("sliced_source"), key_slice.alias("slice")
        )
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "offset",
            _exclusive_prefix_sum(
                "size", Window.partitionBy("sliced_source").orderBy("slice")
            ),
        )
        .join(targets, equal_null("sliced_source", "source"))
        .filter("offset < remainder AND remainder <= offset + size")
    )
    return (
        _with_source_fields(keyed_docs, cutoff_slices, ["slice", "offset", "remainder"])
        .filter(key_slice == col("slice"))
        .groupBy("source", "offset", "remainder", "sampling_key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before",
            col("offset")
            + _exclusive_prefix_sum("size", by_source.orderBy("sampling_key")),
        )
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr(
            "source",
            "sampling_key AS last_key",
            "before + size / 2 <= remainder AS takes_last_key",
        )
    )


def plan_mix(
    keyed_docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Return the result of `compute_source_targets` with each source's full `epochs` and cutoff `last_key`.

    `keyed_docs` is the output of `with_sampling_keys`. It is scanned three times, so persist it without the text.
    """
    keyed_docs = keyed_docs.select("source", "size", "sampling_key")
    epochs = fill_null(floor(try_divide("target", "source_size")), 0)
    remainder = col("target") - epochs * col("source_size")
    targets = compute_source_targets(keyed_docs, weights, budget_share, max_epochs)
    targets = checkpointed(
        targets.withColumns({"epochs": epochs, "remainder": remainder})
    )
    cutoff_keys = _find_cutoff_keys(keyed_docs, targets).withColumnRenamed(
        "source", "sampled_source"
    )
    return targets.join(
        cutoff_keys, equal_null("source", "sampled_source"), "left"
    ).drop("sampled_source")


def with_copies(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the number of `copies` of each document in the mix, plus its source's `source_size` and `target`.

    Documents are never split, so a source can miss its target by up to half the size of the document at the cutoff.
    Null is treated as a separate source, and null or empty texts have size 0. Duplicate rows share a sampling key and
    are included or excluded together, as one document. Empty input produces empty output.
    """
    plan_col = get_unused_column_name(keyed_docs, "plan")
    planned = col(plan_col)
    key = col("sampling_key")
    joined = _with_source_fields(
        keyed_docs, plan.withColumn(plan_col, struct(*plan.columns)), [plan_col]
    )
    is_sampled = is_true(
        (key < planned["last_key"])
        | ((key == planned["last_key"]) & planned["takes_last_key"])
    )
    copies = planned["epochs"] + is_sampled.cast("int")
    columns = {
        "source_size": planned["source_size"],
        "target": planned["target"],
        "copies": copies,
    }
    return joined.withColumns(columns).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per document copy (see `with_copies`) and a 1-based `epoch`."""
    keyed = with_sampling_keys(docs, quality, size, seed)
    plan = plan_mix(
        checkpointed(keyed.select("source", "size", "sampling_key")),
        weights,
        budget_share,
        max_epochs,
    )
    selected = with_copies(keyed, plan).filter("copies > 0")
    return selected.withColumn("epoch", explode(sequence(lit(1), "copies")))
