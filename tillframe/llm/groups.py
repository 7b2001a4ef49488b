"""Skew-resistant aggregations and joins that avoid loading a whole group into one task."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.kernels.hashing import BLOOM_BIT_SHIFTS

# One bucket per bit of a long, so a single bitmask can record which salts a group uses.
SALT_BUCKETS = 64
# 8 MB, which gives a 1% false positive rate at five million hashes.
MAX_BLOOM_BLOCKS = 2**20


def compute_salt(*spread_by: str) -> Column:
    """Compute a row's salt by hashing columns that vary within its group."""
    return F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS))


def collect_salts(salt: Column) -> Column:
    """Aggregate a group's salt values into a ``salts`` bitmask."""
    return F.bit_or(_bit_mask(salt)).alias("salts")


def explode_salts() -> Column:
    """Explode the ``salts`` bitmask into one row per ``salt``."""
    all_salts = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    return F.explode(
        F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    ).alias("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, and drop the groups that fail ``having``.

    This is a skew-resistant equivalent of a window over ``keys``. Aggregates are partially computed
    before the shuffle and joined back with a salt derived from the ``spread_by`` columns. They are
    replicated only for the salts present in their group. ``rows`` is read twice, and keys must not
    be null.
    """
    salted = rows.withColumn("salt", compute_salt(*spread_by))
    groups = salted.groupBy(*keys).agg(
        collect_salts(F.col("salt")),
        (F.lit(True) if having is None else having).alias("wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated = groups.filter("wanted").select(*keys, *aggregates, explode_salts())
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a lookup table of any size to ``rows``, salting the keys to handle skew.

    Each ``lookup`` row is replicated only for the salts that its key has in ``rows``, so rare keys
    add no overhead. ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", compute_salt(*spread_by))
    salts_by_key = salted.groupBy(*keys).agg(collect_salts(F.col("salt")))
    replicated = lookup.join(salts_by_key, list(keys)).select(
        *lookup.columns, explode_salts()
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def build_bloom_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Build a blocked Bloom filter of up to ``MAX_BLOOM_BLOCKS`` from a column of 64-bit hashes.

    Tasks use it to skip most values that a later join would drop. A saturated filter has more
    false positives, which affects performance but not correctness.
    """
    n_blocks = min(MAX_BLOOM_BLOCKS, 2 << rows.count().bit_length())
    hash_col = F.col(column)
    bits = [
        _bit_mask(F.shiftright(hash_col, shift).bitwiseAND(63))
        for shift in BLOOM_BIT_SHIFTS
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    blocks = (
        rows.groupBy(hash_col.bitwiseAND(n_blocks - 1)).agg(F.bit_or(mask)).toArrow()
    )
    bloom = np.zeros(n_blocks, np.int64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
