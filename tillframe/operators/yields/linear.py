"""Least-squares yield models, fitted across all plots or per farm.

Fitting computes means and covariances in one aggregation, then solves the normal equations. MLlib's
``LinearRegression`` is not used because it silently returns a non-unique solution when features are
constant or collinear, and fits only one group per job. Predictions are native column expressions,
so they support whole-stage codegen and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.functions.columns import all_of
from tillframe.functions.numbers import all_finite, finite, has_variation
from tillframe.operators.yields.training import PREDICTION, NullModel, require_features
from tillframe.sources.schemas import LABEL
from tillframe.sources.tables import create_small_table

LINEAR_FEATURES = ("rain_mm", "fertilizer", "sun_hours")
MIN_PLOTS_PER_FARM = 5
# A feature is collinear if the others leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10

_COEFFICIENT_SCHEMA = "term string, coefficient double, train_rows bigint"
_SAVED_MODEL_SCHEMA = "features array<string>, coefficients array<double>, intercept double, train_rows bigint"


@dataclass(frozen=True)
class LinearModel:
    """A linear yield model with an intercept and one unstandardized coefficient per feature."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    train_rows: int = 0

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (
            weight * finite(name)
            for name, weight in zip(self.features, self.coefficients)
        )
        return sum(terms, F.lit(float(self.intercept)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``tch_pred``, which is null where a feature is null, NaN or infinite."""
        require_features(df, self.features)
        return df.withColumn(PREDICTION, self.prediction())


def linear_fit(
    train: DataFrame, features: Sequence[str] = LINEAR_FEATURES, label: str = LABEL
) -> LinearModel | NullModel:
    """Fit ordinary least squares with an intercept. Return ``NullModel`` if no unique fit exists.

    With no features, the model predicts the mean of the label.
    """
    features = tuple(features)
    num_features = len(features)
    moments = _compute_moments(train, features, label, by=[]).first()
    if moments["row_count"] <= num_features or not moments["features_vary"]:
        return NullModel(features)

    indices = range(num_features + 1)
    covariance = np.array(
        [[moments[_covariance_column_name(i, j)] for j in indices] for i in indices]
    )
    means = np.array([moments[f"mean_{i}"] for i in indices])
    stddevs = np.sqrt(np.diag(covariance)[:num_features])
    correlation = covariance[:num_features, :num_features] / np.outer(stddevs, stddevs)
    if np.any(np.linalg.eigvalsh(correlation) <= COLLINEARITY_TOLERANCE):
        return NullModel(features)
    weights = (
        np.linalg.solve(correlation, covariance[:num_features, num_features] / stddevs)
        / stddevs
    )
    intercept = float(means[num_features] - weights @ means[:num_features])
    return LinearModel(
        features, tuple(weights.tolist()), intercept, moments["row_count"]
    )


def coefficient_table(spark: SparkSession, model: LinearModel | NullModel) -> DataFrame:
    """Return one row for the intercept and one per feature, or no rows for a ``NullModel``."""
    if not model:
        return create_small_table(spark, [], _COEFFICIENT_SCHEMA)
    terms = [("intercept", model.intercept), *zip(model.features, model.coefficients)]
    return create_small_table(
        spark,
        [(term, value, model.train_rows) for term, value in terms],
        _COEFFICIENT_SCHEMA,
    )


def save_linear(spark: SparkSession, model: LinearModel | NullModel, path: str) -> None:
    """Save a fitted model or ``NullModel`` as one JSON record, overwriting the directory."""
    params = (
        (model.coefficients, model.intercept, model.train_rows)
        if model
        else (None, None, None)
    )
    create_small_table(
        spark, [(model.features, *params)], _SAVED_MODEL_SCHEMA
    ).write.mode("overwrite").json(path)


def load_linear(spark: SparkSession, path: str) -> LinearModel | NullModel:
    """Load a model saved by :func:`save_linear`."""
    features, coefficients, intercept, train_rows = spark.read.json(
        path, _SAVED_MODEL_SCHEMA
    ).first()
    if intercept is None:
        return NullModel(tuple(features))
    return LinearModel(tuple(features), tuple(coefficients), intercept, train_rows)


def linear_fit_by_group(
    plots_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = LINEAR_FEATURES,
    label: str = LABEL,
    min_rows: int = MIN_PLOTS_PER_FARM,
) -> DataFrame:
    """Fit one model per group and return its intercept, ``coef_<feature>`` and in-sample R-squared.

    ``fitted`` is false and the estimates are null for groups that are too small or have no unique
    fit. Only moments are shuffled, so groups can be any size. Each group's normal equations are
    then solved within a single row, by Gauss-Jordan elimination with one projection per feature.
    """
    num_features = len(features)
    indices = range(num_features + 1)

    def get_cell(row: int, column: int) -> Column:
        return F.col(f"cell_{row}_{column}")

    equations_df = _compute_moments(plots_df, features, label, by).withColumns(
        {
            f"cell_{i}_{j}": F.col(_covariance_column_name(i, j))
            for i in indices
            for j in indices
        }
        | {
            "fitted": (F.col("row_count") >= max(min_rows, num_features + 1))
            & F.col("features_vary")
        }
    )
    for pivot in range(num_features):
        is_independent = get_cell(pivot, pivot) > COLLINEARITY_TOLERANCE * F.col(
            _covariance_column_name(pivot, pivot)
        )
        updates = {"fitted": F.col("fitted") & is_independent}
        for column in indices[pivot + 1 :]:
            scaled = F.try_divide(get_cell(pivot, column), get_cell(pivot, pivot))
            for row in indices:
                eliminated = get_cell(row, column) - get_cell(row, pivot) * scaled
                updates[f"cell_{row}_{column}"] = scaled if row == pivot else eliminated
        equations_df = equations_df.withColumns(updates)

    explained_mean = sum(
        (get_cell(i, num_features) * F.col(f"mean_{i}") for i in range(num_features)),
        F.lit(0.0),
    )
    unexplained = F.try_divide(
        get_cell(num_features, num_features),
        F.col(_covariance_column_name(num_features, num_features)),
    )
    estimates = {
        "intercept": F.col(f"mean_{num_features}") - explained_mean,
        **{
            f"coef_{feature}": get_cell(i, num_features)
            for i, feature in enumerate(features)
        },
        "r2": F.when(F.col("label_varies"), F.least(1 - unexplained, F.lit(1.0))),
    }
    return equations_df.select(
        *by,
        F.col("row_count").alias("plot_count"),
        "fitted",
        *(
            F.when(F.col("fitted"), value).alias(name)
            for name, value in estimates.items()
        ),
    )


def _compute_moments(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Compute per-group means and covariances of valid rows, indexed by feature with the label last."""
    columns = [*features, label]
    pairs = combinations_with_replacement(enumerate(columns), 2)
    return (
        df.filter(all_finite(columns))
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            all_of(has_variation(feature) for feature in features).alias(
                "features_vary"
            ),
            has_variation(label).alias("label_varies"),
            *(F.avg(column).alias(f"mean_{i}") for i, column in enumerate(columns)),
            *(
                F.covar_pop(a, b).alias(_covariance_column_name(i, j))
                for (i, a), (j, b) in pairs
            ),
        )
    )


def _covariance_column_name(i: int, j: int) -> str:
    return f"covariance_{min(i, j)}_{max(i, j)}"
