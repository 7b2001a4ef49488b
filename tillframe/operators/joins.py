"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import all_of

MAX_BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: Sequence[str] = (),
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join a large table with skewed keys to a lookup table with one row per key.

    Estimating the size of ``lookup`` triggers an action, so checkpoint it if it is expensive. A
    small lookup is broadcast to avoid shuffling ``rows``. Otherwise the join key is salted using
    the ``spread_by`` columns, so that no task receives a whole hot key; if there are none, keys
    are assumed to be evenly distributed. Lookup rows are replicated only for the salts present for
    their key, so replicas never outnumber ``rows``, at the cost of scanning ``rows`` twice.
    """
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), on, how)
    if not spread_by:
        return rows.join(lookup, on, how)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS))
    )
    salted_lookup = lookup.join(salted_df.select(on, "_salt").distinct(), on)
    return salted_df.join(salted_lookup, [on, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
