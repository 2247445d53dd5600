"""Skew-resistant ordered window functions.

A standard window sorts each group in one task, which becomes a straggler when one visitor or
property holds a third of the table. This module range-partitions large groups into slices. The
window runs within each slice, and one row of partial aggregates per slice propagates sums and
last values across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, as_column, compute_once
from channelmill.skew.sizes import fits_one_task, get_shuffle_partitions

# Bounds both broadcasts: at most this many boundaries, and twice as many partial aggregate rows.
MAX_BOUNDARIES = 65_535
BOUNDARIES_PER_SHUFFLE_PARTITION = 8

# Only one row in this many is a boundary candidate, so sampling costs little more than a scan.
_MIN_SLICE_ROWS = 32

_GROUP_COLUMN = "_group"
_POSITION_COLUMN = "_position"
_BOUNDARIES_COLUMN = "_cuts"
_IS_BOUNDARY_COLUMN = "_is_cut"
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running sum or nearest non-null value, computed forward or backward over a group."""

    value: Column
    adds: bool = False
    backward: bool = False
    includes_own_row: bool = True

    def within(self, window: WindowSpec, order_cols: Sequence[Column]) -> Column:
        """Compute the running aggregate within the given window."""
        return self._walk(self.value, window, order_cols, self.includes_own_row)

    def summary(self, sort_key: Column) -> Column:
        """Compute a slice's partial aggregate, to propagate to later slices in scan order."""
        if self.adds:
            return F.sum(self.value)
        last_value_fn = F.min_by if self.backward else F.max_by
        return last_value_fn(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Combine the partial aggregates of all preceding slices in scan order."""
        return self._walk(
            partial_agg, window, [F.col(_SLICE_COLUMN)], includes_own_row=False
        )

    def combined(self, slice_agg: Column, prefix_agg: Column) -> Column:
        """Merge the in-slice and preceding-slice aggregates into the result for the full group."""
        if self.adds:
            return slice_agg + F.zeroifnull(prefix_agg)
        return F.coalesce(slice_agg, prefix_agg)

    def _walk(
        self,
        value: Column,
        window: WindowSpec,
        order_cols: Sequence[Column],
        includes_own_row: bool,
    ) -> Column:
        ordered_window = window.orderBy(
            *(key.desc() if self.backward else key for key in order_cols)
        )
        frame = ordered_window.rowsBetween(
            Window.unboundedPreceding, 0 if includes_own_row else -1
        )
        if self.adds:
            return F.zeroifnull(F.sum(value).over(frame))
        return F.last(value, ignorenulls=True).over(frame)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the current and all preceding rows of the group, returning 0 if all are null."""
    return RunningAggregate(as_column(value), adds=True)


def row_number(backward: bool = False) -> RunningAggregate:
    """Number the rows of each group from 1, starting at the end if `backward`."""
    return RunningAggregate(F.lit(1), adds=True, backward=backward)


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null value at or before the current row."""
    return RunningAggregate(as_column(value))


def lag_non_null(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null value before the current row."""
    return RunningAggregate(as_column(value), includes_own_row=False)


def backward_fill(value: ColumnOrName) -> RunningAggregate:
    """Take the first non-null value at or after the current row."""
    return RunningAggregate(as_column(value), backward=True)


def lead_non_null(value: ColumnOrName) -> RunningAggregate:
    """Take the first non-null value after the current row."""
    return RunningAggregate(as_column(value), backward=True, includes_own_row=False)


def sliced_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, shuffling `rows` once regardless of the number of steps.

    Each step maps new column names to aggregates and may reference columns from earlier steps.
    An empty `partition_by` treats the table as one group. `order_by` sorts ascending with nulls
    first and must be unique within a group; negate a numeric column to sort descending.

    `rows` is read more than once, so it must be deterministic and should be staged if it is
    expensive to compute.
    """
    order_cols = [as_column(key) for key in order_by]
    if fits_one_task(rows):
        return plain_window(rows, [_build_group_key(partition_by)], order_cols, *steps)

    sliced_df = _assign_slices(rows, partition_by, order_cols)
    for step in steps:
        sliced_df = _add_running_columns(sliced_df, partition_by, order_cols, step)
    return sliced_df.drop(_IS_BOUNDARY_COLUMN, _SLICE_COLUMN)


def plain_window(
    rows: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like `sliced_window`, for groups known to fit in a single task. `rows` is read once."""
    group_window = Window.partitionBy(*partition_by)
    order_cols = [as_column(key) for key in order_by]
    for step in steps:
        rows = rows.withColumns(
            {name: agg.within(group_window, order_cols) for name, agg in step.items()}
        )
    return rows


def take_leading_slices(
    rows: DataFrame, order_by: Sequence[ColumnOrName], num_rows: int
) -> DataFrame:
    """Return the complete slices that contain the first `num_rows` rows, without a global sort."""
    if fits_one_task(rows):
        return rows
    sliced_df = _assign_slices(rows, [], [as_column(key) for key in order_by])
    rows_before = F.sum("count").over(Window.orderBy(_SLICE_COLUMN)) - F.col("count")
    slice_sizes_df = (
        sliced_df.groupBy(_SLICE_COLUMN).count().withColumn("rows_before", rows_before)
    )
    last_slice_id = (
        slice_sizes_df.filter(F.col("rows_before") < num_rows)
        .agg(F.max(_SLICE_COLUMN))
        .first()[0]
    )
    return sliced_df.filter(F.col(_SLICE_COLUMN) <= last_slice_id).drop(
        _IS_BOUNDARY_COLUMN, _SLICE_COLUMN
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Assign each row a slice ID: the number of its group's boundaries at or before it."""
    num_boundaries = min(
        BOUNDARIES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows) - 1,
        MAX_BOUNDARIES,
    )
    rows = rows.withColumn(_POSITION_COLUMN, _build_sort_key(order_cols))
    boundaries_df = _sample_boundaries(rows, keys, num_boundaries)
    if keys:
        rows = rows.join(
            F.broadcast(boundaries_df),
            _build_group_key(keys) == F.col(_GROUP_COLUMN),
            "left",
        ).drop(_GROUP_COLUMN)
    else:
        rows = rows.withColumn(
            _BOUNDARIES_COLUMN, boundaries_df.select(_BOUNDARIES_COLUMN).scalar()
        )

    # Binary search over the boundaries, determining one bit of the slice ID per iteration.
    rows = rows.withColumns(
        {
            _IS_BOUNDARY_COLUMN: F.col(_BOUNDARIES_COLUMN).isNotNull(),
            _SLICE_COLUMN: F.lit(0),
        }
    )
    slice_id = F.col(_SLICE_COLUMN)
    sort_key = F.col(_POSITION_COLUMN)
    for bit in reversed(range(num_boundaries.bit_length())):
        boundary_reached = (
            F.get(_BOUNDARIES_COLUMN, slice_id + (2**bit - 1)) <= sort_key
        )
        rows = rows.withColumn(
            _SLICE_COLUMN,
            F.when(boundary_reached, slice_id + 2**bit).otherwise(slice_id),
        )
    return compute_once(
        rows.drop(_BOUNDARIES_COLUMN, _POSITION_COLUMN), _SLICE_COLUMN, slice_id
    )


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], num_boundaries: int
) -> DataFrame:
    """Sample up to `num_boundaries` slice boundaries by hash, in proportion to group size.

    A group sampled only once is no larger than a typical slice and is not split.
    """
    candidate = F.struct(_build_group_key(keys).alias(_GROUP_COLUMN), _POSITION_COLUMN)
    return (
        rows.select(F.xxhash64(candidate).alias("draw"), candidate.alias("row"))
        .filter(F.hash("draw") % _MIN_SLICE_ROWS == 0)
        .groupBy(F.pmod("draw", F.lit(num_boundaries)))
        .agg(F.min(F.struct("draw", "row"))["row"].alias("row"))
        .select("row.*")
        .groupBy(_GROUP_COLUMN)
        .agg(F.sort_array(F.collect_list(_POSITION_COLUMN)).alias(_BOUNDARIES_COLUMN))
        .filter(F.size(_BOUNDARIES_COLUMN) > 1)
    )


def _add_running_columns(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    sort_key = _build_sort_key(order_cols)
    partials_df = (
        sliced_df.filter(_IS_BOUNDARY_COLUMN)
        .groupBy(_build_group_key(keys).alias(_GROUP_COLUMN), _SLICE_COLUMN)
        .agg(*(agg.summary(sort_key).alias(name) for name, agg in step.items()))
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    prefix_aggs_df = partials_df.select(
        _GROUP_COLUMN,
        F.col(_SLICE_COLUMN).alias("_into_slice"),
        *(
            agg.carried(F.col(name), group_window).alias(f"_{name}")
            for name, agg in step.items()
        ),
    )

    # Including the flag in the partition columns lets a later step's partial aggregation filter
    # out unsplit groups before the shuffle.
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN, _IS_BOUNDARY_COLUMN)
    join_condition = (_build_group_key(keys) == F.col(_GROUP_COLUMN)) & (
        F.col(_SLICE_COLUMN) == F.col("_into_slice")
    )
    return (
        sliced_df.withColumns(
            {name: agg.within(slice_window, order_cols) for name, agg in step.items()}
        )
        .join(F.broadcast(prefix_aggs_df), join_condition, "left")
        .withColumns(
            {
                name: agg.combined(F.col(name), F.col(f"_{name}"))
                for name, agg in step.items()
            }
        )
        .drop(*prefix_aggs_df.columns)
    )


def _build_group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct for null-safe equality."""
    return F.struct(*keys) if keys else F.lit(0)


def _build_sort_key(order_cols: Sequence[Column]) -> Column:
    """Combine the ordering columns into a struct with the same sort order."""
    return F.struct(*(key.alias(f"key_{n}") for n, key in enumerate(order_cols)))
