"""Bounding boxes over a batch's key columns, used for data skipping when reading stored tables.

Household IDs and entry timestamps increase as fieldwork progresses, so a batch fits in a few small bounding boxes:
the current IDs, some late rows, and the latest trips of the pooled diary. Tables write each box to separate files,
and Parquet statistics let a later batch skip all data that doesn't overlap its own boxes.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, struct

# Maps each column to its inclusive (min, max) range.
BoundingBox = dict[str, tuple[int, int]]

MAX_BOUNDING_BOXES = 32

# Each grid cell covers about 2,000 trips, from consecutive households or within one pooled diary.
TRIP_CELL_BITS = {"ident": 8, "nd": 11}

# Each grid cell covers about ten hours of microsecond timestamps.
TIME_CELL_BITS = 35

# The grid is coarsened until a batch occupies at most this many cells, which limits the rows collected to the driver.
MAX_CELLS = 50_000


def compute_bounding_boxes(
    rows: DataFrame, cell_bits: Mapping[str, int]
) -> list[BoundingBox]:
    """Compute bounding boxes covering all rows by merging occupied grid cells across all but the widest gaps.

    Args:
        cell_bits: Maps each non-null integer column to the number of low-order bits that one cell spans.
    """
    indices = [
        shiftright(name, bits).alias(f"_cell_{name}")
        for name, bits in cell_bits.items()
    ]
    bounds = [struct(F.min(name), F.max(name)).alias(name) for name in cell_bits]
    cells = rows.groupBy(*indices).agg(*bounds).take(MAX_CELLS + 1)
    if len(cells) > MAX_CELLS:
        return compute_bounding_boxes(
            rows, {name: bits + 4 for name, bits in cell_bits.items()}
        )

    cells.sort()
    gaps = [
        next(high - low for low, high in zip(*pair) if high != low)
        for pair in pairwise(cells)
    ]
    split_points = sorted(
        (i for i, gap in enumerate(gaps, 1) if gap > 1), key=lambda i: -gaps[i - 1]
    )[: MAX_BOUNDING_BOXES - 1]
    groups = (
        cells[start:end]
        for start, end in pairwise([0, *sorted(split_points), len(cells)])
        if cells
    )
    return [
        {
            name: (
                min(cell[name][0] for cell in group),
                max(cell[name][1] for cell in group),
            )
            for name in cell_bits
        }
        for group in groups
    ]


def inside(*boxes: BoundingBox) -> str:
    """Build a SQL predicate that matches rows inside any of the bounding boxes."""
    predicates = (
        [f"{name} >= {low} AND {name} <= {high}" for name, (low, high) in box.items()]
        for box in boxes
    )
    return " OR ".join(map(" AND ".join, predicates)) or "false"
