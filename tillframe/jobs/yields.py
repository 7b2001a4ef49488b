"""Crop yield batch jobs: linear model prescriptions, random forest analysis and plan scoring."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillframe.operators.joins import union_with_labels
from tillframe.operators.yields import profiling, scenarios
from tillframe.operators.yields.evaluation import regression_metrics
from tillframe.operators.yields.forest import (
    ForestModel,
    ForestSettings,
    feature_importance,
    forest_fit,
)
from tillframe.operators.yields.linear import LINEAR_FEATURES, LinearModel, linear_fit
from tillframe.operators.yields.scenarios import EconomicTerms
from tillframe.operators.yields.sensitivity import response_curves
from tillframe.operators.yields.training import (
    PREDICTION,
    NullModel,
    held_out_rows,
    split_sizes,
    train_test_split,
    training_rows,
)
from tillframe.session import run_concurrently
from tillframe.sources import paths
from tillframe.sources.exports import ExportSummary, write_results
from tillframe.sources.schemas import FEATURES, LABEL, PLANNED_PLOTS, PLOTS
from tillframe.sources.tables import read_table
from tillframe.workspace import checkpoint

log = logging.getLogger(__name__)


def yield_prescription(
    spark: SparkSession,
    source: str,
    output: str,
    terms: EconomicTerms = EconomicTerms(),
) -> ExportSummary:
    """Profile yields, fit and evaluate a linear model, and recommend inputs at median rainfall.

    ``prescription`` has one row, or is empty if no model can be fitted to the plots.
    """
    plots = read_table(spark, source, PLOTS)
    split = train_test_split(plots, LINEAR_FEATURES)
    task_results = run_concurrently(
        spark,
        model=lambda: linear_fit(training_rows(split), LINEAR_FEATURES),
        sizes=lambda: _log_split_sizes(checkpoint(split_sizes(plots, LINEAR_FEATURES))),
        typical=lambda: checkpoint(profiling.typical_conditions(split, ["rain_mm"])),
        statistics=lambda: profiling.describe_columns(plots, [LABEL]),
        histogram=lambda: profiling.histogram(plots, LABEL),
    )
    model = task_results["model"]
    candidates = scenarios.all_scenarios(
        scenarios.with_terms(task_results["typical"], terms), model
    )
    metrics = regression_metrics(model.predict(held_out_rows(split)))
    results = {
        "prescription": _select_best_scenario(
            model, task_results["sizes"].first(), metrics.first(), candidates
        ),
        "plot_counts": task_results["sizes"],
        "yield_statistics": task_results["statistics"],
        "yield_histogram": task_results["histogram"],
        "feasible_scenarios": scenarios.feasible_scenarios(candidates).select(
            "fertilizer", "sun_hours", *scenarios.OUTCOME_COLUMNS
        ),
        "top_scenarios": scenarios.top_scenarios(candidates),
        "profit_matrix": scenarios.profit_pivot(candidates),
    }
    export_summary = write_results(results, output)
    if not model:
        log.warning(
            "The plots do not determine a linear model, so nothing is recommended"
        )
    elif not export_summary.row_counts["feasible_scenarios"]:
        log.warning(
            "No scenario fits a budget of %g; raise it or lower the costs", terms.budget
        )
    return export_summary


def _select_best_scenario(
    model: LinearModel | NullModel, sizes: Row, metrics: Row, candidates: DataFrame
) -> DataFrame:
    """Return the best scenario as one row, with split sizes, model coefficients and metrics."""
    weight_names = ["intercept", *(f"coef_{feature}" for feature in model.features)]
    weights = (
        (model.intercept, *model.coefficients) if model else [None] * len(weight_names)
    )
    model_stats = {
        **dict(zip(weight_names, weights)),
        "r2": metrics.r2,
        "mae": metrics.mae,
    }
    best = scenarios.best_scenario(candidates, by=["rain_mm"])
    return best.withColumnRenamed("rain_mm", "rain_median").select(
        *(
            F.lit(sizes[name]).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows")
        ),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in model_stats.items()
        ),
        "*",
    )


def forest_yield_study(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> ExportSummary:
    """Train and evaluate a random forest, rank features and compute a fertilizer response curve."""
    plots = read_table(spark, source, PLOTS)
    split = train_test_split(plots)
    task_results = run_concurrently(
        spark,
        model=lambda: forest_fit(training_rows(split), settings=settings),
        sizes=lambda: _log_split_sizes(checkpoint(split_sizes(plots))),
        typical=lambda: checkpoint(profiling.typical_conditions(split, FEATURES)),
        density=lambda: profiling.feature_target_density(plots, "fertilizer", LABEL),
    )
    model = task_results["model"]
    scored = model.predict(held_out_rows(split))
    predictions = checkpoint(scored.select("plot_id", LABEL, PREDICTION))
    results = {
        "study": _build_model_report(model, predictions, task_results["typical"]),
        "plot_counts": task_results["sizes"],
        "test_predictions": predictions,
        "fertilizer_yield_density": task_results["density"],
    }
    return write_results(results, output)


def _build_model_report(
    model: ForestModel | NullModel, predictions: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Union metrics, feature importance and the fertilizer curve, numbering rows per section."""
    metrics = regression_metrics(predictions).unpivot(
        [], ["r2", "mae"], "name", "value"
    )
    importance = feature_importance(predictions.sparkSession, model)
    curve = response_curves(model, baseline, ["fertilizer"])
    points = curve.select(F.col("step_no") + 1, "feature", "feature_value", PREDICTION)
    sections = {
        "metric": metrics.withColumn(
            "row_no", F.when(F.col("name") == "r2", 1).otherwise(2)
        ),
        "importance": importance.toDF("row_no", "name", "value"),
        "what_if": points.toDF("row_no", "name", "x", "value"),
    }
    report = union_with_labels(sections, "section").select(
        "section", "row_no", "name", "x", "value"
    )
    return report if model else report.limit(0)


def train_forest(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> ExportSummary:
    """Train a random forest, save it to a new ``output/model`` directory and rank its features.

    If there are no valid training rows, the feature importance table is empty and no model is saved.
    """
    train = training_rows(train_test_split(read_table(spark, source, PLOTS)))
    if model := forest_fit(train, settings=settings):
        model.save(paths.join(output, "model"))
    else:
        log.warning("%s has no usable training plots, so no model is saved", source)
    return write_results(
        {"feature_importance": feature_importance(spark, model)}, output
    )


def score_plans(
    spark: SparkSession, model: str, source: str, output: str
) -> ExportSummary:
    """Predict the yield of each plot's latest plan using only the forest saved at ``model``."""
    planned_plots = read_table(spark, source, PLANNED_PLOTS)
    scores = scenarios.plan_scores(planned_plots, ForestModel.load(model))
    return write_results({"plan_scores": scores}, output)


def _log_split_sizes(sizes: DataFrame) -> DataFrame:
    log.info("%d plots train, %d are held out and %d are unusable", *sizes.first())
    return sizes
