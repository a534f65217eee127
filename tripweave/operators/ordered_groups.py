"""Skew-tolerant window functions over ordered groups.

A plain window processes each group in a single task, and diaries recorded under a catch-all respondent can give
one person key a large share of a table. `OrderedGroups` splits such groups into consecutive slices, evaluates the
window within each slice, and combines the result with partial aggregates from the other slices. Other groups are
not split, and a table without oversized groups uses a plain window. Slice boundaries are chosen by sampling, but
the results are exact for any choice of boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    last,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)

from tripweave.functions.columns import (
    ColumnOrName,
    as_column,
    array_literal,
    is_true,
    alias_columns,
    fill_null,
)
from tripweave.operators.skew import MAX_SLICES, KeySample, key_hash, skew_join
from tripweave.session import checkpointed

# Any value is a valid slice boundary, so long strings can safely be truncated.
BOUNDARY_TEXT_LENGTH = 256


@dataclass(frozen=True)
class Scan:
    """A window function, its per-slice partial aggregate, and a function that combines their results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _build_aggregate_scan(
    value: ColumnOrName, agg_func: Callable, frame_func: Callable, combine: Callable
) -> Scan:
    return Scan(
        as_column(value),
        over=lambda column, window: agg_func(column).over(frame_func(window)),
        summarise=lambda column, _: agg_func(column),
        combine=combine,
    )


def _carried_if_split(own: Column, carried: Column) -> Column:
    """Prefer the group-wide aggregate `carried`, which already includes the current slice, and fall back to `own`."""
    return coalesce(carried, own)


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over the group's preceding rows; 0 on the first row."""
    return Scan(
        as_column(value),
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_frame(window)), lit(0)
        ),
        summarise=lambda column, _: F.sum(column),
        combine=lambda own, carried: own + fill_null(carried, 0),
    )


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum over the group's preceding rows; null on the first row."""
    return _build_aggregate_scan(value, F.max, _preceding_frame, greatest)


def group_sum(value: ColumnOrName) -> Scan:
    return _build_aggregate_scan(value, F.sum, _unbounded_frame, _carried_if_split)


def group_max(value: ColumnOrName) -> Scan:
    return _build_aggregate_scan(value, F.max, _unbounded_frame, _carried_if_split)


def previous(value: ColumnOrName) -> Scan:
    """Build a scan for the previous non-null value. Wrap `value` in a struct to avoid skipping nulls."""
    return Scan(
        as_column(value),
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def following(value: ColumnOrName) -> Scan:
    """Build a scan for the next non-null value."""
    return Scan(
        as_column(value),
        over=lambda column, window: _lead_ignoring_nulls(column).over(window),
        summarise=lambda column, sort_key: min_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def _lead_ignoring_nulls(column: Column) -> Column:
    # `first` over the following rows is equivalent, but Spark rescans that frame for every row.
    return call_function("lead", column, lit(1), lit(None), lit(True))


def _choose_slice_boundaries(sample: KeySample) -> list[dict]:
    """Select fewer than `MAX_SLICES` evenly spaced sample rows from oversized groups. Selection runs on executors."""
    oversized_keys = sample.oversized()
    (sample_count,) = oversized_keys.agg(F.sum("count")).first()
    if not sample_count:
        return []
    stride = max(sample.per_slice, sample_count // MAX_SLICES + 1)
    columns = sample.rows.columns
    truncated = {
        name: left(name, lit(BOUNDARY_TEXT_LENGTH))
        for name, dtype in sample.rows.dtypes
        if dtype == "string"
    }
    candidates = (
        skew_join(sample.rows, oversized_keys, ["_key"], "left_semi")
        .withColumns(truncated)
        .orderBy(*columns)
    )
    selected = candidates.withColumn(
        "_place", monotonically_increasing_id() + 1
    ).filter(col("_place") % stride == 0)
    boundaries = (
        selected.orderBy(*columns)
        .select(to_json(struct(*columns)))
        .take(MAX_SLICES - 1)
    )
    return [json.loads(boundary) for (boundary,) in boundaries]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, which must not be null, and ordered by `order`, which must be unique in a group."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        may_be_skewed: bool = True,
    ) -> "OrderedGroups":
        """Detect the oversized groups in `rows` and choose their slice boundaries.

        This triggers Spark jobs unless `may_be_skewed` is false, so `rows` should be cheap to compute.
        """
        return cls(
            keys,
            order,
            (
                _choose_slice_boundaries(KeySample(rows, keys, *order))
                if may_be_skewed
                else []
            ),
        )

    @property
    def slice_column(self) -> str:
        return "_".join(["_slice", *self.keys, *self.order])

    @property
    def _cut_flag(self) -> str:
        return f"{self.slice_column}_is_cut"

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `slice_column`: the number of slice boundaries at or before the row, or 0 in an unsplit group."""
        if self.slice_column in rows.columns:
            return rows
        sort_key = when(
            self._is_cut(rows), struct(key_hash(self.keys).alias("_key"), *self.order)
        )
        rows = rows.withColumns({"_sort_key": sort_key, self.slice_column: lit(0)})
        boundary_type = rows.schema["_sort_key"].dataType.simpleString()
        pivot_index = col(self.slice_column)
        # Unroll the binary search into one projection per level so that it stays in generated code.
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = array_literal(
                self.cuts[2**level - 1 :: 2 ** (level + 1)], f"array<{boundary_type}>"
            )
            is_at_or_after_pivot = is_true(get(pivots, pivot_index) <= col("_sort_key"))
            rows = rows.withColumn(
                self.slice_column, pivot_index * 2 + is_at_or_after_pivot.cast("int")
            )
        return rows.drop("_sort_key")

    def set_apart(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the split groups with their slice ids, so that aggregating them doesn't rescan the other rows."""
        if not self.cuts:
            return rows
        is_split = self._is_cut(rows)
        flag = self._cut_flag
        unsplit = rows.filter(~is_split).withColumns(
            {self.slice_column: lit(0), flag: lit(False)}
        )
        return unsplit.unionByName(
            checkpointed(self.with_slices(rows.filter(is_split))).withColumn(
                flag, lit(True)
            )
        )

    def annotate(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. Successive calls share one shuffle and one sort."""
        if not self.cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: scan.over(scan.value, window) for name, scan in scans.items()}
            )

        rows = self.with_slices(rows)
        slice_keys = [*self.keys, self.slice_column]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        results = {
            name: scan.combine(
                scan.over(scan.value, slice_window), col(f"_carried_{name}")
            )
            for name, scan in scans.items()
        }
        # Every split group has at least one boundary, so there are at most 2 * MAX_SLICES slices to broadcast.
        carried = broadcast(self._carried(rows, scans))
        return (
            rows.join(carried, slice_keys, "left")
            .withColumns(results)
            .drop(*(f"_carried_{name}" for name in scans))
        )

    def _is_cut(self, rows: DataFrame) -> Column:
        if self._cut_flag in rows.columns:
            return col(self._cut_flag)
        return key_hash(self.keys).isin({boundary["_key"] for boundary in self.cuts})

    def _carried(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a split group, evaluate every scan over the group's per-slice partial aggregates."""
        sort_key = struct(*self.order)
        partial_aggregates = (
            rows.filter(self._is_cut(rows))
            .groupBy(*self.keys, self.slice_column)
            .agg(
                *(
                    scan.summarise(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(self.slice_column)
        carried = (
            scan.over(col(name), group_window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        return checkpointed(
            partial_aggregates.select(*self.keys, self.slice_column, *carried)
        )


def concatenate(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    string_cols: dict[str, Column],
    separator: str,
    slice_id: Column | None = None,
    squeeze: Callable[[Column], Column] = as_column,
) -> DataFrame:
    """Concatenate each group's non-null strings in `position` order, returning one row per group.

    If given, `slice_id` must increase with the position. Slices are then concatenated first and in parallel, so
    that the final task for a large group receives a few strings instead of all its rows. `squeeze` shortens
    the concatenated string of each slice, and then that of the group.
    """
    entry = when(coalesce(*string_cols).isNotNull(), struct(position, *string_cols))
    sorted_entries = sort_array(collect_list(entry))
    concat_exprs = {
        name: squeeze(array_join(sorted_entries[name], separator))
        for name in string_cols
    }
    df = rows.withColumns(string_cols)
    if slice_id is not None:
        slice_exprs = (
            when(count(name) > 0, expr).alias(name)
            for name, expr in concat_exprs.items()
        )
        df = df.groupBy(*keys, slice_id.alias("_piece")).agg(
            F.min(position).alias(position), *slice_exprs
        )
    return df.groupBy(*keys).agg(*alias_columns(concat_exprs))
