"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, any_of
from tillframe.operators.joins import join_null_safe
from tillframe.operators.slicing import (
    IS_SLICED,
    SLICE,
    SliceBoundaries,
    find_slice_boundaries,
)

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def approx_quantiles(
    value: ColumnOrName, fractions: Mapping[str, float]
) -> list[Column]:
    """Return a named approximate quantile aggregate per fraction, from one bounded-size sketch."""
    estimates = F.percentile_approx(value, list(fractions.values()), SKETCH_ACCURACY)
    return [estimates[position].alias(name) for position, name in enumerate(fractions)]


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, float],
    row_count: int | None = None,
) -> DataFrame:
    """Compute the count, min, max and exact quantiles of the ``value`` column per group.

    Values must be finite or null. For a group of n sorted values, the quantile for fraction p is
    linearly interpolated at zero-based position p * (n - 1). All-null groups get a count of 0.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. Here, large
    groups are counted per slice, and only the slices that contain a requested position are
    shuffled and sorted. See :func:`find_slice_boundaries` for ``row_count``.
    """
    all_fractions = {"min_value": 0.0, **fractions, "max_value": 1.0}
    keyed_df = df.withColumn("sort_key", F.coalesce("value", F.lit(0.0)))
    if boundaries := find_slice_boundaries(keyed_df, by, ["sort_key"], row_count):
        cumulative_counts = _count_quantile_slices(
            keyed_df, boundaries, all_fractions.values()
        )
    else:
        cumulative_counts = _compute_cumulative_counts(df, by, "value")
    return cumulative_counts.groupBy(*by).agg(
        F.max("total").alias("value_count"),
        *(
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in all_fractions.items()
        ),
    )


def _compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Count non-null values per group and ``order_col``.

    Returns the count as ``size``, the running count as ``so_far`` and the group count as ``total``.
    """
    counts = df.groupBy(*by, order_col).agg(F.count("value").alias("size"))
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_sum = F.sum("size")
    return counts.withColumns(
        {"so_far": size_sum.over(running_window), "total": size_sum.over(group_window)}
    )


def _count_quantile_slices(
    df: DataFrame, boundaries: SliceBoundaries, fractions: Iterable[float]
) -> DataFrame:
    """Compute cumulative counts by value for unsliced groups and slices that contain a quantile."""
    sliced_df = boundaries.apply(df)
    slice_start = F.col("so_far") - F.col("size")
    contains_quantile = any_of(
        (slice_start <= F.ceil(position)) & (F.floor(position) < F.col("so_far"))
        for position in map(_quantile_position, fractions)
    )
    join_keys = [*boundaries.by, SLICE]
    target_slices = (
        _compute_cumulative_counts(sliced_df.filter(IS_SLICED), boundaries.by, SLICE)
        .filter(contains_quantile)
        .select(
            *join_keys,
            slice_start.alias("skipped"),
            F.col("total").alias("group_total"),
        )
    )
    candidates = join_null_safe(
        sliced_df, F.broadcast(target_slices), join_keys, "left"
    ).filter(~F.col(IS_SLICED) | F.col("skipped").isNotNull())
    return _compute_cumulative_counts(
        candidates, [*join_keys, "skipped", "group_total"], "value"
    ).withColumns(
        {
            "so_far": F.col("so_far") + F.coalesce("skipped", F.lit(0)),
            "total": F.coalesce("group_total", "total"),
        }
    )


def _quantile_position(fraction: float) -> Column:
    return fraction * (F.col("total") - 1)


def _interpolate_quantile(fraction: float) -> Column:
    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("so_far") > position, F.col("value")))

    position = _quantile_position(fraction)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = F.max(position % 1)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
