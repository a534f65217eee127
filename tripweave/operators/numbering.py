"""Assign consecutive ids in a given order without moving the data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from tripweave.functions.aggregates import row_count
from tripweave.operators.ordered_groups import OrderedGroups, sum_before

# Bit layout of a 64-bit position: section (24 bits), block within the section (24), offset within the block (16).
BLOCK_BITS = 16
SECTION_BITS = 24


def position_block_id(position_col: str) -> Column:
    """Return the block id of a file position. Each block spans 65,536 consecutive positions."""
    return shiftright(col(position_col).cast("bigint"), BLOCK_BITS)


def number_by_position(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    *,
    start: int = 0,
    many_ties: bool = False
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_cols`: an integer file position, then any tie-breakers.

    Rows are ranked within blocks of positions, then offset by the total row count of the preceding blocks.
    This reads `df` twice. The result is lazy and deterministic, and Spark prunes the whole computation if
    `output_col` is unused.

    Args:
        many_ties: Whether duplicate positions may make a block too large for one task.
    """
    df = df.withColumn("_block", position_block_id(order_cols[0]))
    blocks = (
        OrderedGroups.of(df, ["_block"], order_cols)
        if many_ties
        else OrderedGroups(["_block"], order_cols)
    )
    return (
        blocks.annotate(df, _place=sum_before(lit(1)))
        .join(_compute_block_offsets(df), "_block", "left")
        .withColumn(output_col, col("_offset") + col("_place") + start)
        .drop("_block", "_place", "_offset")
    )


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    """Count the rows before each block, using a two-level prefix sum so that no window exceeds 2**24 rows."""

    def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    block_sizes = df.groupBy("_block").agg(
        row_count().alias("size"), shiftright("_block", SECTION_BITS).alias("section")
    )
    section_sizes = block_sizes.groupBy("section").agg(F.sum("size").alias("size"))
    section_offsets = section_sizes.select(
        "section", sum_preceding_sizes("section").alias("start")
    )
    block_offset = col("start") + sum_preceding_sizes("_block", "section")
    return block_sizes.join(section_offsets, "section", "left").select(
        "_block", block_offset.alias("_offset")
    )


def number_by_value(
    df: DataFrame, order_cols: Sequence[str], output_col: str, *, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_cols`, which must form a unique key. Reads `df` several times."""
    numbered = OrderedGroups.of(df, [], order_cols).annotate(
        df, _place=sum_before(lit(1))
    )
    return numbered.select(*df.columns, (col("_place") + start).alias(output_col))
