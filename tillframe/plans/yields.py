"""Queries over harvested and planned plots.

The *linear model* predicts yield from rain, fertilizer and sun hours. The *random forest* uses all
six features. Each is fitted on the training split of the plots with finite features and label.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.jobs import yields as jobs
from tillframe.operators.yields import (
    allocation,
    evaluation,
    forest,
    linear,
    profiling,
    scenarios,
    sensitivity,
    training,
)
from tillframe.operators.yields.linear import LINEAR_FEATURES
from tillframe.operators.yields.training import PREDICTION, NullModel, YieldModel
from tillframe.sources import paths
from tillframe.sources.schemas import FEATURES, LABEL
from tillframe.sources.tables import load_table, get_table_path
from tillframe.workspace import create_scratch_folder

NUMERIC_COLUMNS = (*FEATURES, LABEL)
GRID_COLUMNS = ("fertilizer_level", "sun_level")
DECISION_COLUMNS = ("fertilizer", "sun_hours")
PIVOT_BUDGETS = (1100, 700)


def _load_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "plots")


def _planned(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "planned_plots")


def _fit_linear_model(
    plots: DataFrame,
) -> tuple[linear.LinearModel | NullModel, DataFrame]:
    split_df = training.train_test_split(plots, LINEAR_FEATURES)
    return (
        linear.linear_fit(training.training_rows(split_df), LINEAR_FEATURES),
        split_df,
    )


def _forest(plots: DataFrame) -> tuple[forest.ForestModel | NullModel, DataFrame]:
    split_df = training.train_test_split(plots)
    return forest.forest_fit(training.training_rows(split_df)), split_df


def _build_plan_contexts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, YieldModel]:
    model, _ = _fit_linear_model(_load_plots(spark, data_dir))
    return scenarios.plan_contexts(_planned(spark, data_dir), model), model


def yield_prescription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients, metrics and most profitable inputs at median rain."""
    input_path = get_table_path(data_dir, "plots")
    output_dir = create_scratch_folder(spark, "prescription")
    return jobs.yield_prescription(spark, input_path, output_dir).read("prescription")


def forest_yield_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's metrics, feature importances and fertilizer response."""
    input_path = get_table_path(data_dir, "plots")
    output_dir = create_scratch_folder(spark, "study")
    return jobs.forest_yield_study(spark, input_path, output_dir).read("study")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feature and the yield."""
    return profiling.describe_columns(_load_plots(spark, data_dir), NUMERIC_COLUMNS)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles in a single scan."""
    return profiling.approx_describe_columns(
        _load_plots(spark, data_dir), NUMERIC_COLUMNS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yield histogram with 18 equal-width bins."""
    return profiling.histogram(_load_plots(spark, data_dir), LABEL)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and range of each feature, overall and per farm."""
    profile_fn = partial(
        profiling.feature_profile, _load_plots(spark, data_dir), FEATURES
    )
    return profiling.overall_and_by_farm(profile_fn)


def feature_target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of fertilizer and yield."""
    return profiling.feature_target_density(
        _load_plots(spark, data_dir), "fertilizer", LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the yield."""
    return profiling.feature_correlations(_load_plots(spark, data_dir), NUMERIC_COLUMNS)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the plot ID, feature and label columns."""
    return training.select_features(_load_plots(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid plots roughly 70/30 into training and test sets by hashing the plot ID."""
    return training.train_test_split(select_features(spark, data_dir))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress yield on all six features and return the least-squares coefficients."""
    train_df = training.training_rows(train_test_split(spark, data_dir))
    return linear.coefficient_table(spark, linear.linear_fit(train_df, FEATURES))


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's predicted yield and residual for each plot."""
    plots = _load_plots(spark, data_dir)
    model, _ = _fit_linear_model(plots)
    scored_df = evaluation.with_residuals(model.predict(plots))
    return scored_df.select(
        "plot_id", training.is_test().alias("is_test"), PREDICTION, "residual"
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the yield of each plot's latest plan with the linear model."""
    model, _ = _fit_linear_model(_load_plots(spark, data_dir))
    return scenarios.plan_scores(_planned(spark, data_dir), model)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test R-squared and mean absolute error, overall and per farm."""
    model, split_df = _fit_linear_model(_load_plots(spark, data_dir))
    scored_df = model.predict(training.held_out_rows(split_df))
    metrics_df = profiling.overall_and_by_farm(
        partial(evaluation.regression_metrics, scored_df)
    )
    return metrics_df.filter(F.col("test_rows") > 0)


def linear_fit_by_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear model for each farm."""
    farm_plots_df = _load_plots(spark, data_dir).filter(F.col("farm_id").isNotNull())
    return linear.linear_fit_by_group(farm_plots_df, ["farm_id"])


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its predictions on the test set."""
    model, split_df = _forest(_load_plots(spark, data_dir))
    return model.predict(training.held_out_rows(split_df)).select(
        "plot_id", LABEL, PREDICTION
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the random forest's error reduction."""
    model, _ = _forest(_load_plots(spark, data_dir))
    return forest.feature_importance(spark, model)


def what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict yield with the random forest while varying fertilizer, rain or soil moisture.

    All other features are held at their typical values.
    """
    model, split_df = _forest(_load_plots(spark, data_dir))
    curves_df = sensitivity.what_if(
        model, split_df, ["fertilizer", "rain_mm", "soil_moisture"]
    )
    return curves_df.select("feature", "step_no", "feature_value", PREDICTION)


def what_if_by_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's fertilizer response curve at each farm's median conditions."""
    model, split_df = _fit_linear_model(_load_plots(spark, data_dir))
    curves_df = sensitivity.what_if(model, split_df, ["fertilizer"], by=["farm_id"])
    return curves_df.select(
        "farm_id", "step_no", "fertilizer", "rain_mm", "sun_hours", PREDICTION
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's partial dependence on each feature, averaged over all plots."""
    model, split_df = _forest(_load_plots(spark, data_dir))
    return sensitivity.partial_dependence(
        model, split_df, [[name] for name in FEATURES]
    ).select(
        F.col("features")[0].alias("feature"),
        F.col("steps")[0].alias("step_no"),
        F.col("values")[0].alias("feature_value"),
        "plot_count",
        "mean_pred",
    )


def partial_dependence_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's two-way partial dependence on rain and fertilizer."""
    model, split_df = _forest(_load_plots(spark, data_dir))
    return sensitivity.partial_dependence(
        model, split_df, [["rain_mm", "fertilizer"]]
    ).select(
        F.col("steps")[0].alias("rain_step"),
        F.col("steps")[1].alias("fertilizer_step"),
        F.col("values")[0].alias("rain_mm"),
        F.col("values")[1].alias("fertilizer"),
        "plot_count",
        "mean_pred",
    )


def forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate random forests with 40, 120 and 300 trees on the test set."""
    return evaluation.forest_size_sweep(_load_plots(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean baseline, both linear models and the random forest on the same test set."""
    return evaluation.model_comparison(_load_plots(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, then predict the yield of each plot's latest plan."""
    model, _ = _forest(_load_plots(spark, data_dir))
    if model:
        model_path = paths.join(create_scratch_folder(spark, "forest"), "model")
        model.save(model_path)
        model = forest.ForestModel.load(model_path)
    return scenarios.plan_scores(_planned(spark, data_dir), model)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all combinations of fertilizer and sun hours for each farm at its median rain."""
    valid_df = training.train_test_split(_load_plots(spark, data_dir), LINEAR_FEATURES)
    farm_rain_df = profiling.typical_conditions(valid_df, ["rain_mm"], by=["farm_id"])
    return scenarios.scenario_grid(farm_rain_df).select(
        "farm_id", *GRID_COLUMNS, "rain_mm", *DECISION_COLUMNS
    )


def scenario_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, cost and profit per scenario for each farm at its median rain."""
    model, _ = _fit_linear_model(_load_plots(spark, data_dir))
    grid_df = scenario_grid(spark, data_dir)
    profit_df = scenarios.scenario_profit(scenarios.with_terms(grid_df), model)
    return profit_df.select(*grid_df.columns, *scenarios.OUTCOME_COLUMNS)


def feasible_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenarios within each planned plot's budget."""
    scenarios_df = scenarios.all_scenarios(*_build_plan_contexts(spark, data_dir))
    feasible_df = scenarios.feasible_scenarios(scenarios_df)
    return feasible_df.select(
        "plot_id", *GRID_COLUMNS, *DECISION_COLUMNS, *scenarios.OUTCOME_COLUMNS
    )


def best_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable scenario for each planned plot, given its prices and budget."""
    scenarios_df = scenarios.all_scenarios(*_build_plan_contexts(spark, data_dir))
    return scenarios.best_scenario(scenarios_df, by=["plot_id"])


def top_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable scenarios within each planned plot's budget."""
    scenarios_df = scenarios.all_scenarios(*_build_plan_contexts(spark, data_dir))
    return scenarios.top_scenarios(scenarios_df, by=["plot_id"])


def profit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot profit by fertilizer and sun hours at median rain, for default and reduced budgets."""
    model, split_df = _fit_linear_model(_load_plots(spark, data_dir))
    baseline_df = scenarios.with_terms(
        profiling.typical_conditions(split_df, ["rain_mm"])
    )
    contexts_df = baseline_df.withColumn(
        "budget", F.explode(F.lit(list(PIVOT_BUDGETS)))
    )
    pivot_df = scenarios.profit_pivot(
        scenarios.all_scenarios(contexts_df, model), by=["budget"]
    )
    return pivot_df.withColumn("fertilizer", F.col("fertilizer").cast("int"))


def forest_best_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's most profitable scenario per planned plot, at default prices."""
    model, _ = _forest(_load_plots(spark, data_dir))
    contexts_df = scenarios.plan_contexts(
        _planned(spark, data_dir), model, own=["budget"]
    )
    return scenarios.best_scenario(
        scenarios.all_scenarios(contexts_df, model), by=["plot_id"]
    )


def budget_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season's maximum total profit at each per-plot budget level."""
    return scenarios.budget_frontier(*_build_plan_contexts(spark, data_dir))


def farm_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each farm's pooled budget to its planned plots to approximately maximize profit."""
    return allocation.farm_budget_allocation(*_build_plan_contexts(spark, data_dir))
