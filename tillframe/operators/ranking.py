"""Ranking and top-k selection without moving a whole table or a large group to a single task.

Every ``order`` must break all ties, so that ranks are deterministic when a task is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.columns import nested_literal
from tillframe.operators.joins import join_null_safe
from tillframe.workspace import checkpoint


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order of ``measure`` descending, then tie breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def add_global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank_no"
) -> DataFrame:
    """Sort a DataFrame of any size and add a global rank starting at 1.

    After a distributed sort, rows are numbered within each partition and offset by the row counts
    of the preceding partitions. Only per-partition statistics are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.select((F.col("_place") + 1).alias(rank_col), *df.columns)
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_rank = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    rank = F.col("_place") + F.get(
        nested_literal(offsets, "array<bigint>"), "_partition"
    )
    return sorted_df.select(rank.alias(rank_col), *df.columns)


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.select((F.monotonically_increasing_id() + 1).alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    if not by:
        return top_k(df, order, k, rank_col).withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def update_top_k(
    previous_top_df: DataFrame,
    updates_df: DataFrame,
    key_col: str,
    count_col: str,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update each group's top ``k`` keys by ``count_col`` after counts increase.

    ``updates_df`` must hold the new counts for at least the top ``k`` changed keys per group.
    Counts never decrease, so no other key can enter the top ``k`` and none needs to be read.
    """
    unchanged_df = join_null_safe(
        previous_top_df, updates_df, [*by, key_col], "left_anti"
    )
    candidates = updates_df.union(unchanged_df.select(*updates_df.columns))
    return top_k_per_group(candidates, by, descending_order(count_col, key_col), k)
