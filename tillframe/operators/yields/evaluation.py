"""Evaluate yield models on held-out plots."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import finite, has_variation
from tillframe.operators.joins import union_with_labels
from tillframe.operators.yields.forest import ForestSettings, forest_fit
from tillframe.operators.yields.linear import LINEAR_FEATURES, linear_fit
from tillframe.operators.yields.training import (
    PREDICTION,
    YieldModel,
    held_out_rows,
    split_sizes,
    train_test_split,
    training_rows,
)
from tillframe.session import run_concurrently
from tillframe.sources.schemas import FEATURES, LABEL

FOREST_SIZES = (40, 120, 300)


def with_residuals(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``residual``: actual minus predicted yield, or null if either is missing."""
    return scored.withColumn("residual", finite(label) - F.col(PREDICTION))


def regression_metrics(
    scored: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute R-squared (against the group mean) and MAE per group; null where undefined."""
    residual = F.col(label) - F.col(PREDICTION)
    r2 = 1 - F.try_divide(F.avg(residual * residual), F.var_pop(label))
    return scored.groupBy(*by).agg(
        F.count("*").alias("test_rows"),
        F.when(has_variation(label), r2).alias("r2"),
        F.avg(F.abs(residual)).alias("mae"),
    )


def compare_models(models: Mapping[str, YieldModel], plots: DataFrame) -> DataFrame:
    """Evaluate each model on the same test set. Return no rows if the training set is empty."""
    split_counts = split_sizes(plots).first()
    test_df = held_out_rows(train_test_split(plots))
    metrics = {
        name: regression_metrics(model.predict(test_df))
        for name, model in models.items()
    }
    count_columns = [
        F.lit(split_counts[split]).cast("bigint").alias(split)
        for split in ("train_rows", "test_rows")
    ]
    comparison = union_with_labels(metrics, "model").select(
        "model", *count_columns, "r2", "mae"
    )
    return comparison.filter(F.col("train_rows") > 0)


def model_comparison(
    plots: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and compare a mean baseline, three- and six-feature linear models and a random forest."""
    train_df = training_rows(train_test_split(plots))
    models = run_concurrently(
        plots.sparkSession,
        mean=partial(linear_fit, train_df, ()),
        linear_3=partial(linear_fit, train_df, LINEAR_FEATURES),
        linear_6=partial(linear_fit, train_df, FEATURES),
        forest=partial(forest_fit, train_df, settings=settings),
    )
    return compare_models(models, plots)


def forest_size_sweep(
    plots: DataFrame,
    tree_counts: Sequence[int] = FOREST_SIZES,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare test metrics for random forests that differ only in their number of trees."""
    train_df = training_rows(train_test_split(plots))
    fit_tasks = {
        str(num_trees): partial(
            forest_fit, train_df, settings=replace(settings, trees=num_trees)
        )
        for num_trees in tree_counts
    }
    comparison = compare_models(
        run_concurrently(plots.sparkSession, **fit_tasks), plots
    )
    tree_count = F.col("model").cast("int").alias("tree_count")
    return comparison.select(tree_count, *comparison.columns[1:])
