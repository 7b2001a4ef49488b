"""Summary statistics and distributions of numeric columns.

Null, NaN and infinite values are excluded independently for each column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, as_column
from tillframe.functions.numbers import (
    all_finite,
    clamp,
    explode_steps,
    finite,
    has_variation,
)
from tillframe.operators.joins import union_with_labels
from tillframe.operators.quantiles import approx_quantiles, exact_quantiles
from tillframe.sources.tables import create_small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
BINS = 18


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    moments_df = _aggregate_per_column(
        rows,
        columns,
        lambda v: [F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("std_value")],
    )
    unpivoted_df = _unpivot_columns(rows, columns, "column_name")
    quartiles_df = exact_quantiles(
        unpivoted_df, ["column_name"], QUARTILES, rows.count() * len(columns)
    )
    stat_columns = (
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return moments_df.join(quartiles_df, "column_name").select(
        "column_name", *stat_columns
    )


def approx_describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, min, max and approximate quartiles in a single scan."""
    return _aggregate_per_column(
        rows,
        columns,
        lambda value: [
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            *approx_quantiles(value, QUARTILES),
            F.max(value).alias("max_value"),
        ],
    )


def feature_profile(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, exact median, min and max of each feature per group."""
    unpivoted_df = _unpivot_columns(rows, features, "feature", by)
    profile_df = exact_quantiles(unpivoted_df, [*by, "feature"], {"median_value": 0.5})
    return profile_df.select(
        *by, "feature", "value_count", "median_value", "min_value", "max_value"
    )


def typical_conditions(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each feature's median and its ``_min`` and ``_max`` columns."""
    suffixes = {"median_value": "", "min_value": "_min", "max_value": "_max"}
    pivot_exprs = [
        F.max(F.when(F.col("feature") == feature, F.col(statistic))).alias(
            feature + suffix
        )
        for feature in features
        for statistic, suffix in suffixes.items()
    ]
    return feature_profile(rows, features, by).groupBy(*by).agg(*pivot_exprs)


def overall_and_by_farm(measure: Callable[[Sequence[str]], DataFrame]) -> DataFrame:
    """Union the overall and per-farm results of ``measure(by)``, labelled by a ``scope`` column."""
    return union_with_labels(
        {"farm": measure(["farm_id"]), "all": measure([])}, "scope"
    )


@dataclass(frozen=True)
class Bins:
    """Equal-width bins from ``low`` to ``high``. The last bin includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, low: float, high: float, num_bins: int) -> Self:
        """Create bins over a range, padding a zero-width range by 0.5 on each side."""
        return (
            cls(low, high, num_bins)
            if low < high
            else cls(low - 0.5, high + 0.5, num_bins)
        )

    def of(self, value: ColumnOrName) -> Column:
        """Return the zero-based index of the bin containing the value."""
        position = self.count * (as_column(value) - self.low) / (self.high - self.low)
        return F.least(F.floor(position), F.lit(self.count - 1)).cast("int")

    def lower_edge(self, bin_index: ColumnOrName) -> Column:
        """Return the lower edge of the bin."""
        return self.low + as_column(bin_index) * (self.high - self.low) / self.count


def _compute_bins(rows: DataFrame, columns: Sequence[str], num_bins: int) -> list[Bins]:
    """Compute equal-width bins over each column's range."""
    ranges = rows.agg(
        *(F.array(F.min(column), F.max(column)) for column in columns)
    ).first()
    return [Bins.spanning(low or 0.0, high or 0.0, num_bins) for low, high in ranges]


def histogram(rows: DataFrame, column: str, bins: int = BINS) -> DataFrame:
    """Compute an equal-width histogram, including empty bins. Return no rows if no value is finite."""
    valid_df = rows.filter(all_finite([column]))
    (axis,) = _compute_bins(valid_df, [column], bins)
    bin_counts_df = valid_df.groupBy(axis.of(column).alias("bin_no")).count()
    count_map_df = bin_counts_df.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("counts")
    )
    bin_index = F.col("bin_no")
    return (
        count_map_df.filter(F.size("counts") > 0)
        .withColumn("bin_no", explode_steps(bins))
        .select(
            bin_index,
            axis.lower_edge(bin_index).alias("bin_low"),
            axis.lower_edge(bin_index + 1).alias("bin_high"),
            F.coalesce(F.col("counts")[bin_index], F.lit(0)).alias("plot_count"),
        )
    )


def feature_target_density(
    rows: DataFrame, x: str, y: str, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of two columns, omitting empty cells."""
    valid_df = rows.filter(all_finite([x, y]))
    axes = dict(zip((x, y), _compute_bins(valid_df, [x, y], bins)))
    grouped = valid_df.groupBy(
        *(axis.of(name).alias(f"{name}_bin") for name, axis in axes.items())
    )
    return grouped.agg(F.count("*").alias("plot_count")).select(
        *(f"{name}_bin" for name in axes),
        *(
            axis.lower_edge(f"{name}_bin").alias(f"{name}_low")
            for name, axis in axes.items()
        ),
        "plot_count",
    )


def feature_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using rows where both are finite."""
    pairs = list(combinations(columns, 2))
    pair_structs = F.array(
        *(
            F.struct(
                F.lit(pair_index).alias("pair_no"),
                F.col(a).alias("a"),
                F.col(b).alias("b"),
            )
            for pair_index, (a, b) in enumerate(pairs)
        )
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.when(
        has_variation("a") & has_variation("b"), clamp(pearson, -1.0, 1.0)
    )
    correlations_df = (
        rows.select(F.inline(pair_structs))
        .filter(all_finite(["a", "b"]))
        .groupBy("pair_no")
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
    )
    pair_names_df = create_small_table(
        rows.sparkSession,
        [(pair_index, a, b) for pair_index, (a, b) in enumerate(pairs)],
        "pair_no int, column_a string, column_b string",
    )
    return (
        pair_names_df.join(correlations_df, "pair_no", "left")
        .fillna({"pair_count": 0})
        .drop("pair_no")
    )


def _aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], list[Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single scan."""
    stat_structs = [
        F.struct(F.lit(column).alias("column_name"), *build_aggregates(finite(column)))
        for column in columns
    ]
    return rows.agg(F.array(*stat_structs).alias("described")).select(
        F.inline("described")
    )


def _unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to ``variable_column`` and ``value``, replacing non-finite values with null."""
    cleaned_df = rows.select(*by, *(finite(c).cast("double").alias(c) for c in columns))
    if not by:
        # An all-null row keeps every column in the output for empty input, without affecting stats.
        null_row_df = create_small_table(
            rows.sparkSession, [[None] * len(columns)], cleaned_df.schema
        )
        cleaned_df = cleaned_df.union(null_row_df)
    return cleaned_df.unpivot(list(by), list(columns), variable_column, "value")
