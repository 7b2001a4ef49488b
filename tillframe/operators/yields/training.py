"""Training data selection, train/test splitting and the common yield model interface."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import all_finite
from tillframe.sources.schemas import FEATURES, LABEL, SchemaError

KEYS = ("plot_id", "farm_id")
PREDICTION = "tch_pred"
TEST_FRACTION = 0.3
SEED = 42


class YieldModel(Protocol):
    """Interface for fitted yield models."""

    features: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``tch_pred``, which is null where a feature is null, NaN or infinite."""


@dataclass(frozen=True)
class NullModel:
    """Null object used when no model can be fitted. It is falsy and returns no predictions.

    Downstream results are therefore empty but keep their usual schema.
    """

    features: tuple[str, ...]

    def __bool__(self) -> bool:
        return False

    def predict(self, df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the input columns plus ``tch_pred``."""
        return df.withColumn(PREDICTION, F.lit(None).cast("double")).filter(
            F.lit(False)
        )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise :class:`SchemaError` if any of the model's feature columns are missing."""
    missing = [feature for feature in features if feature not in df.columns]
    if missing:
        raise SchemaError(f"The rows lack the model's features: {', '.join(missing)}")


def select_features(
    plots_df: DataFrame, label: str = LABEL, features: Sequence[str] | None = None
) -> DataFrame:
    """Select the plot ID, features and label. Features default to all non-key, non-label columns."""
    features = features or [
        name for name in plots_df.columns if name not in (*KEYS, label)
    ]
    return plots_df.select("plot_id", *features, label)


def is_test(
    key: str = "plot_id", fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a row is in the test set, based on the first 16 bits of its key's hash.

    Unlike ``randomSplit``, the assignment is deterministic regardless of partitioning, other rows
    or task retries, and it requires no shuffle.
    """
    if not 0 < fraction < 1:
        raise ValueError("The test fraction must lie between 0 and 1")
    threshold = min(math.ceil(fraction * 0x10000), 0xFFFF)
    return (
        F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
        < f"{threshold:04x}"
    )


def train_test_split(
    plots_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Filter to plots whose features and label are all finite, and add an ``is_test`` flag."""
    valid_df = plots_df.filter(all_finite([*features, label]))
    return valid_df.withColumn("is_test", is_test(fraction=test_fraction, seed=seed))


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set of a split."""
    return split_df.filter(~F.col("is_test"))


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the test set of a split."""
    return split_df.filter(F.col("is_test"))


def split_sizes(
    plots_df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Return a single row with the counts of training, test and invalid plots."""
    is_valid = F.coalesce(all_finite([*features, label]), F.lit(False))
    return plots_df.select(is_valid.alias("usable"), is_test().alias("is_test")).agg(
        F.count_if(F.col("usable") & ~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("usable") & F.col("is_test")).alias("test_rows"),
        F.count_if(~F.col("usable")).alias("unusable_rows"),
    )
