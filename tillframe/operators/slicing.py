"""Detect skewed groups and range-partition them into slices that can be processed in parallel.

A window function sorts each group in one task, which becomes a straggler when one user or farm holds
a third of the table. As in a distributed sort, boundaries are chosen by sampling. The sample affects
only load balancing: every row is processed, and results do not depend on the boundaries.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, nested_literal
from tillframe.session import get_parallelism

SLICE = "_slice"
IS_SLICED = "_is_cut"

# Session config for the minimum slice size; smaller slices do not justify a second pass.
MIN_SLICE_ROWS_KEY = "spark.tillframe.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 5_000_000
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 8
# Limits the size of the collected sample and of any broadcast table with one row per slice.
MAX_SLICE_BOUNDARIES = 64_000

_GROUP_HASH = "_group_hash"
_POSITION = "_position"


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for large ``by`` groups, as sorted (group hash, *order) positions.

    Falsy if no group needs slicing. ``has_pile`` indicates that a large number of rows share one
    position, so no boundary can separate them.
    """

    by: Sequence[str]
    order: Sequence[str]
    positions: Sequence[tuple]
    has_pile: bool

    def __bool__(self) -> bool:
        return bool(self.positions)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``IS_SLICED`` flag and the ``SLICE`` index.

        The index increases in sort order within a sliced group and is constant in other groups.
        """
        fields = [_GROUP_HASH, *self.order]
        sliced_hashes_sql = ", ".join(
            sorted({str(position[0]) for position in self.positions})
        )
        sliced_df = _with_group_hash(df, self.by).withColumns(
            {
                IS_SLICED: F.expr(f"{_GROUP_HASH} IN ({sliced_hashes_sql})"),
                _POSITION: F.struct(*fields),
                SLICE: F.lit(0),
            }
        )
        array_type = f"array<{sliced_df.schema[_POSITION].dataType.simpleString()}>"
        # Binary search, unrolled to one projection per step so that it stays within codegen.
        for power in reversed(range(len(self.positions).bit_length())):
            midpoints = self.positions[2**power - 1 :: 2 ** (power + 1)]
            midpoint = F.get(
                nested_literal([dict(zip(fields, m)) for m in midpoints], array_type),
                SLICE,
            )
            in_upper_half = F.when(midpoint <= F.col(_POSITION), 1).otherwise(0)
            sliced_df = sliced_df.withColumn(SLICE, 2 * F.col(SLICE) + in_upper_half)
        return sliced_df.drop(_GROUP_HASH, _POSITION)


def find_slice_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str], row_count: int | None = None
) -> SliceBoundaries:
    """Find slice boundaries for large groups. ``order`` must name numeric columns without nulls or NaN.

    Passing an approximate ``row_count``, e.g. from an unfiltered table's Parquet footers, avoids a scan.
    """
    key_counts = _sample_key_counts(df, by, order, row_count)
    positions = set()
    for _, group_keys in groupby(sorted(key_counts.elements()), key=itemgetter(0)):
        samples = list(group_keys)
        num_slices = len(samples) // SAMPLES_PER_SLICE
        positions.update(
            samples[len(samples) * slice_no // num_slices]
            for slice_no in range(1, num_slices)
        )
    return SliceBoundaries(
        by,
        order,
        sorted(positions),
        has_pile=_max_count(key_counts) > SAMPLES_PER_SLICE,
    )


def has_hot_group(
    df: DataFrame, by: Sequence[ColumnOrName], row_count: int | None = None
) -> bool:
    """Return whether any group is estimated to exceed one task's even share of the rows."""
    return (
        _max_count(_sample_key_counts(df, by, [], row_count))
        > SAMPLES_PER_SLICE * SLICES_PER_TASK
    )


def _sample_key_counts(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order: Sequence[str],
    row_count: int | None,
) -> Counter[tuple]:
    """Sample a few rows per slice and count by (group hash, *order); empty if the table is too small."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    target_slice_rows = row_count / (SLICES_PER_TASK * get_parallelism(spark))
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(
        min(target_slice_rows, MAX_SLICE_ROWS),
        row_count / MAX_SLICE_BOUNDARIES,
        min_slice_rows,
        SAMPLES_PER_SLICE,
    )
    if row_count < 3 * slice_rows:
        return Counter()
    sample_df = _with_group_hash(
        df.sample(fraction=SAMPLES_PER_SLICE / slice_rows, seed=0), by
    )
    return Counter(
        {
            row[:-1]: row[-1]
            for row in sample_df.groupBy(_GROUP_HASH, *order).count().collect()
        }
    )


def _max_count(key_counts: Counter[tuple]) -> int:
    return max(key_counts.values(), default=0)


def _with_group_hash(df: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a hash of the group key to keep boundaries compact. Collisions only add extra boundaries."""
    return df.withColumn(_GROUP_HASH, F.xxhash64(F.lit(0), *by))
