"""Running aggregates over ordered groups of any size.

Large groups are split into slices. The window runs per slice, and its results are combined with a
one-row summary of the preceding slices: a parallel prefix scan (Blelloch, 1990).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, all_of, as_column
from tillframe.functions.numbers import add_present
from tillframe.operators.joins import join_null_safe
from tillframe.operators.slicing import IS_SLICED, SLICE, find_slice_boundaries


@dataclass(frozen=True)
class RunningMeasure:
    """Specification of an output column that is computed slice by slice.

    ``within_slice`` is the window function over one slice's rows. ``slice_summary`` aggregates a
    slice, given each row's position, and ``across_slices`` is the window function over those
    summaries. ``combine`` merges the two window results into the final value.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the sum of non-null values up to and including the current row."""
    return _cumulative_measure(value, F.sum, add_present)


def running_min(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the minimum non-null value up to and including the current row."""
    return _cumulative_measure(value, F.min, F.least)


def preceding_max(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the maximum non-null value before the current row."""
    return _cumulative_measure(value, F.max, F.greatest, last_row=-1)


def lag_value(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the previous row's value, or null on a group's first row.

    ``value`` must not contain nulls.
    """
    return RunningMeasure(
        within_slice=lambda window: F.lag(value).over(window),
        slice_summary=lambda position: F.max_by(as_column(value), position),
        across_slices=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def group_sum(value: ColumnOrName) -> RunningMeasure:
    """Return a measure for the group total, repeated on every row of the group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningMeasure(
        within_slice=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        slice_summary=lambda _: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*full_frame)
        ),
        combine=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def _cumulative_measure(
    value: ColumnOrName,
    agg_func: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> RunningMeasure:
    start = Window.unboundedPreceding
    return RunningMeasure(
        within_slice=lambda w: agg_func(value).over(w.rowsBetween(start, last_row)),
        slice_summary=lambda _: agg_func(value),
        across_slices=lambda summary, w: agg_func(summary).over(
            w.rowsBetween(start, -1)
        ),
        combine=combine,
    )


def add_running_measures(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    distinct: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per measure, computed over each ``by`` group in ascending ``order``.

    ``order`` must name numeric columns without nulls or NaN, and only duplicate rows may tie.
    With ``distinct``, rows are deduplicated as each slice is sorted. This needs no extra shuffle
    unless one row has so many duplicates that they must be removed beforehand.
    See :func:`find_slice_boundaries` for ``row_count``.
    """
    boundaries = find_slice_boundaries(df, by, order, row_count)
    if not boundaries:
        group_window = Window.partitionBy(*by).orderBy(*order)
        input_df = _deduplicate_rows(df, group_window, order) if distinct else df
        return input_df.withColumns(
            {n: m.within_slice(group_window) for n, m in measures.items()}
        )

    sliced_df = boundaries.apply(
        df.distinct() if distinct and boundaries.has_pile else df
    )
    slice_window = Window.partitionBy(*by, IS_SLICED, SLICE).orderBy(*order)
    if distinct:
        sliced_df = _deduplicate_rows(sliced_df, slice_window, order)
    summaries = (
        sliced_df.filter(IS_SLICED)
        .groupBy(*by, SLICE)
        .agg(*(m.slice_summary(F.struct(*order)).alias(n) for n, m in measures.items()))
    )
    summary_window = Window.partitionBy(*by).orderBy(SLICE)
    carry_df = summaries.select(
        *by,
        SLICE,
        *(
            m.across_slices(F.col(n), summary_window).alias(f"_carried_{n}")
            for n, m in measures.items()
        ),
    )

    partial_df = sliced_df.withColumns(
        {n: m.within_slice(slice_window) for n, m in measures.items()}
    )
    return join_null_safe(
        partial_df, F.broadcast(carry_df), [*by, SLICE], "left"
    ).select(
        *df.columns,
        *(
            m.combine(F.col(n), F.col(f"_carried_{n}")).alias(n)
            for n, m in measures.items()
        ),
    )


def _deduplicate_rows(
    df: DataFrame, window: WindowSpec, order: Sequence[str]
) -> DataFrame:
    is_duplicate = all_of(
        F.lag(column).over(window).eqNullSafe(F.col(column)) for column in order
    )
    return (
        df.withColumn("_is_copy", is_duplicate)
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )
