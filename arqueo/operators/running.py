"""Running totals and forward-filled values over ordered groups of any size.

A regular window processes each group in a single task. Here a skewed group is split into slices: the window
runs within each slice, and the carry-over from earlier slices is joined in from one summary row per slice.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from arqueo.functions.numbers import null_to_zero
from arqueo.operators.joins import null_safe_join
from arqueo.operators.slicing import SLICE_COLUMN, hot_key_slice_id, with_slices


class WindowMeasure(NamedTuple):
    """A sum or last non-null value over the window frame from a group's first row to ``frame_end``."""

    kind: Literal["sum", "last"]
    value: Column
    frame_end: int


def cumulative_sum(value: Column) -> WindowMeasure:
    """Sum up to and including the current row, treating nulls as zero."""
    return WindowMeasure("sum", null_to_zero(value), Window.currentRow)


def row_number() -> WindowMeasure:
    """Number the rows of each group from 1, using 64-bit integers."""
    return WindowMeasure("sum", lit(1), Window.currentRow)


def group_size() -> WindowMeasure:
    """Count the rows in the whole group."""
    return WindowMeasure("sum", lit(1), Window.unboundedFollowing)


def group_sum(value: Column) -> WindowMeasure:
    """Sum over the whole group, treating nulls as zero."""
    return WindowMeasure("sum", null_to_zero(value), Window.unboundedFollowing)


def latest(value: Column) -> WindowMeasure:
    """Take the last non-null value up to and including the current row."""
    return WindowMeasure("last", value, Window.currentRow)


def previous_non_null(value: Column) -> WindowMeasure:
    """Take the last non-null value before the current row."""
    return WindowMeasure("last", value, -1)


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each of ``measures`` as a column, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within a group. The input is scanned more than once, so stage it first
    if it is expensive to compute.
    """
    sliced_df = with_slices(df, hot_key_slice_id(df, keys, order_by))
    return with_sliced_running_measures(
        sliced_df, keys, order_by, descending, **measures
    ).drop(SLICE_COLUMN)


def with_sliced_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``with_running_measures``, but takes the output of ``with_slices`` so slice boundaries can be reused."""
    is_sliced = SLICE_COLUMN in df.columns
    window = _build_window(
        [*keys, SLICE_COLUMN] if is_sliced else keys, order_by, descending
    )
    windowed_df = df.withColumns(
        {
            name: _aggregate_over_window(measure, window)
            for name, measure in measures.items()
        }
    )
    if not is_sliced:
        return windowed_df
    # Safe to broadcast: there is one row per slice of a hot key, and the number of slices is capped.
    carries_df = broadcast(
        _compute_slice_carries(df, keys, order_by, descending, measures)
    )
    return (
        null_safe_join(windowed_df, carries_df, [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: _combine_with_carry(name, measure)
                for name, measure in measures.items()
            }
        )
        .drop(*map(_carry_column_name, measures))
    )


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, order_by)
    )


def _aggregate_over_window(measure: WindowMeasure, window: WindowSpec) -> Column:
    aggregate = (
        F.sum(measure.value)
        if measure.kind == "sum"
        else last(measure.value, ignorenulls=True)
    )
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, measure.frame_end)
    )


def _compute_slice_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_window = _build_window(keys, [SLICE_COLUMN], descending)
    last_by = min_by if descending else max_by
    slice_aggregates, carry_columns = [], []
    for name, measure in measures.items():
        if measure.kind == "sum":
            aggregate = F.sum(measure.value)
        else:
            aggregate = last_by(
                measure.value, when(measure.value.isNotNull(), struct(*order_by))
            )
        slice_aggregates.append(aggregate.alias(name))
        if measure.frame_end == Window.unboundedFollowing:
            carry = _aggregate_over_window(
                measure._replace(value=col(name)), slice_window
            ) - col(name)
        else:
            carry = _aggregate_over_window(
                WindowMeasure(measure.kind, col(name), -1), slice_window
            )
        carry_columns.append(carry.alias(_carry_column_name(name)))
    hot_key_df = df.filter(isnotnull(SLICE_COLUMN))
    return (
        hot_key_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*slice_aggregates)
        .select(*keys, SLICE_COLUMN, *carry_columns)
    )


def _combine_with_carry(name: str, measure: WindowMeasure) -> Column:
    if measure.kind == "sum":
        return col(name) + null_to_zero(_carry_column_name(name))
    return coalesce(name, _carry_column_name(name))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
