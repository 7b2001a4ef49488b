"""Tests for the random forest: accuracy against least squares, determinism and downstream queries."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.comparing import assert_same_rows, to_rows, run_sql
from tillframe.jobs import yields as jobs
from tillframe.operators.yields import evaluation, scenarios, sensitivity
from tillframe.operators.yields.forest import (
    ForestSettings,
    feature_importance,
    forest_fit,
)
from tillframe.operators.yields.training import (
    held_out_rows,
    train_test_split,
    training_rows,
)
from tillframe.plans import yields, yields_sql
from tillframe.sources.schemas import FEATURES, SchemaError
from tillframe.sources.tables import load_table

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=4)
METRICS_SCHEMA = "train_rows bigint, test_rows bigint, r2 double, mae double"
SCENARIO_SCHEMA = (
    "fertilizer double, sun_hours double, tch_pred double, cost double, profit double"
)


class LeastSquaresBaseline:
    """NumPy least-squares baseline with six features, using a dataset's train/test split."""

    def __init__(self, data_dir):
        self.usable = run_sql(yields_sql.TRAIN_TEST_SPLIT, data_dir).to_pandas()
        self.train, self.test = (group for _, group in self.usable.groupby("is_test"))
        self.spread = self.usable.tch.std()

    def predict(self, pdf, features=FEATURES):
        def build_design_matrix(data):
            return np.column_stack(
                [np.ones(len(data)), *(data[name] for name in features)]
            )

        return (
            build_design_matrix(pdf)
            @ np.linalg.lstsq(build_design_matrix(self.train), self.train.tch)[0]
        )

    def accuracy(self, features=FEATURES):
        return accuracy(self.test.tch, self.predict(self.test, features))

    def distance(self, pdf):
        """Return the MAE of ``tch_pred`` against the baseline, in standard deviations of yield."""
        return np.abs(pdf.tch_pred - self.predict(pdf)).mean() / self.spread

    def steps(self, feature, num_steps):
        return np.linspace(
            self.usable[feature].min(), self.usable[feature].max(), num_steps
        )

    def assert_nearly_as_accurate(self, r2, mae):
        linear_r2, linear_mae = self.accuracy()
        assert r2 > linear_r2 - 0.1 and mae < 1.3 * linear_mae

    def assert_plausible_ranking(self, features, importances):
        correlations = self.usable[list(FEATURES)].corrwith(self.usable.tch).abs()
        assert sorted(features) == sorted(FEATURES)
        assert set(features[:2]) == set(correlations.nlargest(2).index)
        assert importances.is_monotonic_decreasing and importances.min() >= 0
        assert importances.sum() == pytest.approx(1)


def fill_non_finite(values, default):
    return values.where(np.isfinite(values), default)


def accuracy(actual, predicted):
    residuals = actual - predicted
    return 1 - np.mean(residuals**2) / np.var(actual), np.mean(np.abs(residuals))


@pytest.fixture(scope="module")
def yardstick(sample_dir):
    return LeastSquaresBaseline(sample_dir)


@pytest.fixture(scope="module")
def run_query(spark, sample_dir):
    """Return a query runner that checks schema and key uniqueness and fits the forest only once."""
    fit_cache, original_fit = [], yields._forest

    def fit_once(plots_df):
        fit_cache[:] = fit_cache or [original_fit(plots_df)]
        return fit_cache[0]

    def run(query, expected_schema, *key_columns):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(yields, "_forest", fit_once)
            result_df = query(spark, sample_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        result_pdf = result_df.toPandas()
        assert not result_pdf.duplicated(list(key_columns)).any()
        return result_pdf.sort_values(list(key_columns))

    return run


@pytest.fixture(scope="module")
def plans(sample_dir):
    return (
        run_sql(yields_sql.CURRENT_PLANS, sample_dir).to_pandas().sort_values("plot_id")
    )


@pytest.fixture(scope="module")
def awkward_plots(spark, awkward_dir):
    return load_table(spark, awkward_dir, "plots")


@pytest.fixture(scope="module")
def small_forest(awkward_plots):
    return forest_fit(
        training_rows(train_test_split(awkward_plots)), settings=SMALL_FOREST_SETTINGS
    )


def test_held_out_accuracy_is_close_to_baseline(run_query, yardstick):
    predictions = run_query(
        yields.forest_fit, "plot_id bigint, tch double, tch_pred double", "plot_id"
    )
    assert dict(zip(predictions.plot_id, predictions.tch)) == dict(
        yardstick.test[["plot_id", "tch"]].values
    )
    yardstick.assert_nearly_as_accurate(
        *accuracy(predictions.tch, predictions.tch_pred)
    )
    assert predictions.tch_pred.between(
        yardstick.train.tch.min(), yardstick.train.tch.max()
    ).all()


def test_most_correlated_features_have_highest_importance(
    spark, run_query, yardstick, small_forest
):
    schema = "rank_no int, feature string, importance double"
    ranking = run_query(yields.feature_importance, schema, "rank_no")
    yardstick.assert_plausible_ranking(list(ranking.feature), ranking.importance)
    assert feature_importance(spark, small_forest, k=3).count() == 3


def test_what_if_curves_increase_and_are_close_to_baseline(run_query, yardstick):
    schema = "feature string, step_no int, feature_value double, tch_pred double"
    curves = run_query(yields.what_if, schema, "feature", "step_no")
    assert set(curves.feature) == {"fertilizer", "rain_mm", "soil_moisture"}
    for feature, curve in curves.groupby("feature"):
        assert list(curve.feature_value) == pytest.approx(yardstick.steps(feature, 40))
        assert curve.tch_pred.iloc[-1] > curve.tch_pred.iloc[0]
        inputs = {**yardstick.usable.median(), feature: curve.feature_value}
        assert yardstick.distance(curve.assign(**inputs)) < 0.5


def test_what_if_holds_other_features_at_median(small_forest, awkward_plots):
    split_df = train_test_split(awkward_plots)
    curve = sensitivity.what_if(small_forest, split_df, ["rain_mm"]).toPandas()
    valid_plots = split_df.toPandas()
    for feature in set(FEATURES) - {"rain_mm"}:
        assert list(curve[feature]) == pytest.approx(
            [valid_plots[feature].median()] * 40
        )


def test_partial_dependence_is_close_to_baseline(run_query, yardstick):
    schema = "feature string, step_no int, feature_value double, "
    schema += "plot_count bigint, mean_pred double"
    points = run_query(yields.partial_dependence, schema, "feature", "step_no")
    assert set(points.feature) == set(FEATURES)
    assert set(points.plot_count) == {len(yardstick.usable)}
    for feature, curve in points.groupby("feature"):
        assert list(curve.feature_value) == pytest.approx(yardstick.steps(feature, 30))
        inputs = {**yardstick.usable.mean(), feature: curve.feature_value}
        assert (
            yardstick.distance(curve.assign(**inputs, tch_pred=curve.mean_pred)) < 0.5
        )


def test_two_way_partial_dependence_is_close_to_baseline(run_query, yardstick):
    schema = "rain_step int, fertilizer_step int, rain_mm double, fertilizer double, "
    schema += "plot_count bigint, mean_pred double"
    points = run_query(
        yields.partial_dependence_pair, schema, "rain_step", "fertilizer_step"
    )
    assert len(points) == 900 and set(points.plot_count) == {len(yardstick.usable)}
    for feature, step in (
        ("rain_mm", points.rain_step),
        ("fertilizer", points.fertilizer_step),
    ):
        assert list(points[feature]) == pytest.approx(
            yardstick.steps(feature, 30)[step]
        )
    other_means = yardstick.usable.drop(columns=["rain_mm", "fertilizer"]).mean()
    assert (
        yardstick.distance(points.assign(**other_means, tch_pred=points.mean_pred))
        < 0.7
    )


def test_accuracy_is_close_to_baseline_for_all_forest_sizes(run_query, yardstick):
    sweep = run_query(
        yields.forest_size_sweep, f"tree_count int, {METRICS_SCHEMA}", "tree_count"
    )
    assert list(sweep.tree_count) == [40, 120, 300] and sweep.r2.is_unique
    for row in sweep.itertuples():
        assert (row.train_rows, row.test_rows) == (
            len(yardstick.train),
            len(yardstick.test),
        )
        yardstick.assert_nearly_as_accurate(row.r2, row.mae)


def test_model_comparison_reports_forest_close_to_baseline(run_query, yardstick):
    comparison = run_query(
        yields.model_comparison, f"model string, {METRICS_SCHEMA}", "model"
    )
    metrics = {row.model: (row.r2, row.mae) for row in comparison.itertuples()}
    assert list(metrics) == ["forest", "linear_3", "linear_6", "mean"]
    assert metrics["linear_6"] == pytest.approx(yardstick.accuracy())
    yardstick.assert_nearly_as_accurate(*metrics["forest"])


def test_yield_study_contains_metrics_importances_and_what_if_curve(
    run_query, yardstick
):
    schema = "section string, row_no int, name string, x double, value double"
    study = run_query(yields.forest_yield_study, schema, "section", "row_no")
    importances, metrics, curve = (group for _, group in study.groupby("section"))
    assert list(metrics["name"]) == ["r2", "mae"]
    yardstick.assert_nearly_as_accurate(*metrics.value)
    yardstick.assert_plausible_ranking(list(importances["name"]), importances.value)
    assert list(curve.x) == pytest.approx(yardstick.steps("fertilizer", 40))
    inputs = {**yardstick.usable.median(), "fertilizer": curve.x}
    assert yardstick.distance(curve.assign(**inputs, tch_pred=curve.value)) < 0.5


def test_plan_scores_are_close_to_baseline(run_query, plans, yardstick):
    schema = (
        "plot_id bigint, revision int, farm_id bigint, scored boolean, tch_pred double"
    )
    scores = run_query(yields.score_with_saved_model, schema, "plot_id")
    assert list(scores.plot_id) == list(plans.plot_id)
    scores = scores.merge(plans, on=["plot_id", "revision"])
    assert list(scores.scored) == list(np.isfinite(plans[list(FEATURES)]).all(axis=1))
    assert yardstick.distance(scores[scores.scored]) < 0.35


def test_recommendations_are_within_budget_and_close_to_baseline(
    run_query, plans, yardstick
):
    schema = f"plot_id bigint, feasible_count bigint, {SCENARIO_SCHEMA}"
    best_scenarios = run_query(yields.forest_best_scenario, schema, "plot_id")
    fixed_inputs = plans.drop(columns=["fertilizer", "sun_hours"])
    valid_plans = fixed_inputs[np.isfinite(fixed_inputs.filter(FEATURES)).all(axis=1)]
    assert list(best_scenarios.plot_id) == list(valid_plans.plot_id)
    costs = np.add.outer(2 * np.linspace(120, 280, 17), 30 * np.linspace(6, 11, 17))
    assert list(best_scenarios.feasible_count) == [
        np.sum(costs <= b) for b in fill_non_finite(valid_plans.budget, 1100)
    ]

    feasible = best_scenarios[best_scenarios.feasible_count > 0].merge(
        valid_plans, on="plot_id"
    )
    assert list(feasible.cost) == pytest.approx(
        list(2 * feasible.fertilizer + 30 * feasible.sun_hours)
    )
    assert list(feasible.profit) == pytest.approx(
        list(35 * feasible.tch_pred - feasible.cost)
    )
    assert (feasible.cost <= fill_non_finite(feasible.budget, 1100)).all()
    assert yardstick.distance(feasible) < 0.6


def test_farm_allocation_stays_within_pooled_budget(run_query, plans):
    schema = f"plot_id bigint, farm_id bigint, funded boolean, {SCENARIO_SCHEMA}"
    allocations = run_query(yields.farm_budget_allocation, schema, "plot_id")
    valid_plans = plans[plans.farm_id.notna() & np.isfinite(plans.rain_mm)]
    assert (
        list(allocations.plot_id) == list(valid_plans.plot_id)
        and allocations.funded.any()
    )
    joined = allocations.merge(
        valid_plans, on=["plot_id", "farm_id"], suffixes=("", "_planned")
    )
    for _, farm in joined.groupby("farm_id"):
        fertilizer_price = fill_non_finite(farm.fertilizer_price, 2)
        sun_hour_price = fill_non_finite(farm.sun_hour_price, 30)
        min_costs = np.minimum(
            120 * fertilizer_price, 280 * fertilizer_price
        ) + np.minimum(6 * sun_hour_price, 11 * sun_hour_price)
        budget = fill_non_finite(farm.budget, 1100).sum()
        assert set(farm.funded) == {min_costs.sum() <= budget}
        if farm.funded.all():
            revenue = fill_non_finite(farm.price_per_ton, 35) * farm.tch_pred
            assert np.allclose(
                farm.cost,
                fertilizer_price * farm.fertilizer + sun_hour_price * farm.sun_hours,
            )
            assert np.allclose(farm.profit, revenue - farm.cost)
            assert farm.cost.sum() <= budget + 1e-6


def test_partial_dependence_from_leaf_counts_matches_brute_force(
    small_forest, awkward_plots
):
    feature_sets = [["rain_mm"], ["labor_cost"], ["fertilizer", "rain_mm"]]
    black_box_model = SimpleNamespace(features=FEATURES, predict=small_forest.predict)
    repartitioned_df = awkward_plots.repartition(3)
    leaf_based_df = sensitivity.partial_dependence(
        small_forest, repartitioned_df, feature_sets, 7
    )
    brute_force_df = sensitivity.partial_dependence(
        black_box_model, awkward_plots, feature_sets, 7
    )
    assert brute_force_df.count() == 7 + 7 + 49
    assert_same_rows(leaf_based_df, to_rows(brute_force_df))


def test_batched_grid_prediction_matches_pointwise_prediction(table, small_forest):
    contexts_df = scenarios.with_terms(
        table("planned_plots", awkward.planned_plots())
    ).repartition(2)
    pointwise_df = scenarios.scenario_profit(
        scenarios.scenario_grid(contexts_df), small_forest
    )
    batched_df = scenarios.all_scenarios(contexts_df, small_forest)
    assert not pointwise_df.where("tch_pred IS NULL").isEmpty()
    assert_same_rows(batched_df, to_rows(pointwise_df))


def test_best_scenario_maximizes_profit_within_budget(table, small_forest):
    plans_df = table("planned_plots", awkward.planned_plots())
    contexts_df = scenarios.plan_contexts(plans_df, small_forest, own=["budget"])
    candidates_df = scenarios.all_scenarios(contexts_df, small_forest)
    expected = []
    for plot_id, group in candidates_df.toPandas().groupby("plot_id"):
        feasible = group[group.cost <= group.budget][
            ["fertilizer", "sun_hours", *scenarios.OUTCOME_COLUMNS]
        ]
        best = min(
            feasible.values.tolist(),
            key=lambda row: (-row[-1], row),
            default=[None] * 5,
        )
        expected.append((plot_id, len(feasible), *best))
    assert_same_rows(scenarios.best_scenario(candidates_df, ["plot_id"]), expected)


def test_each_tree_uses_full_size_bootstrap_sample_on_large_table(spark):
    features = [F.rand(seed).alias(name) for seed, name in enumerate(FEATURES)]
    plots_df = spark.range(130_000).select(F.col("id").alias("plot_id"), *features)
    model = forest_fit(
        plots_df.withColumn("tch", plots_df.rain_mm),
        settings=replace(SMALL_FOREST_SETTINGS, max_depth=2),
    )
    root_nodes = model.nodes(spark).where("node = 0").toPandas()
    assert list(root_nodes.row_count) == pytest.approx(
        [130_000] * SMALL_FOREST_SETTINGS.trees, rel=0.02
    )


def test_training_memory_limit_does_not_change_trees(spark, monkeypatch):
    features = [F.rand(seed).alias(name) for seed, name in enumerate(FEATURES)]
    plots_df = spark.range(100_000).select(F.col("id").alias("plot_id"), *features)
    plots_df = plots_df.withColumn("tch", plots_df.rain_mm + plots_df.fertilizer)
    # With eight trees, the deepest level needs multiple passes under the lower memory limit.
    settings = ForestSettings(trees=8)
    low_memory_model = forest_fit(plots_df, settings=settings)
    assert low_memory_model.regressor.getMaxMemoryInMB() == 4

    monkeypatch.setattr(
        "tillframe.operators.yields.forest.MIN_ROWS_FOR_SMALL_PASSES", 100_001
    )
    high_memory_model = forest_fit(plots_df, settings=settings)
    assert high_memory_model.regressor.getMaxMemoryInMB() == 96
    assert_same_rows(
        low_memory_model.nodes(spark), to_rows(high_memory_model.nodes(spark))
    )


def test_forest_is_independent_of_row_order_and_test_labels(
    small_forest, awkward_plots
):
    split_df = train_test_split(awkward_plots.orderBy(F.rand(1)).repartition(5))
    relabelled_df = split_df.withColumn(
        "tch", F.when(F.col("is_test"), 0.0).otherwise(F.col("tch"))
    )
    retrained_model = forest_fit(
        training_rows(relabelled_df), settings=SMALL_FOREST_SETTINGS
    )
    expected_df, actual_df = (
        m.predict(awkward_plots).select("tch_pred")
        for m in (small_forest, retrained_model)
    )
    assert to_rows(expected_df) == to_rows(actual_df)


def test_saved_model_scores_match_in_memory_model(
    spark, awkward_dir, small_forest, tmp_path
):
    model_path = str(tmp_path / "model")
    plans_df = load_table(spark, awkward_dir, "planned_plots")
    training_output = jobs.train_forest(
        spark, f"{awkward_dir}/plots.parquet", str(tmp_path), SMALL_FOREST_SETTINGS
    )
    assert training_output.row_counts == {"feature_importance": len(FEATURES)}
    scoring_output = jobs.score_plans(
        spark, model_path, f"{awkward_dir}/planned_plots.parquet", str(tmp_path)
    )
    expected_df = scenarios.plan_scores(plans_df, small_forest)
    assert sorted(to_rows(scoring_output.read("plan_scores"))) == sorted(
        to_rows(expected_df)
    )
    with pytest.raises(SchemaError, match="labor_cost"):
        scenarios.plan_scores(plans_df.drop("labor_cost"), small_forest)


def test_models_are_compared_on_same_held_out_set(
    awkward_dir, awkward_plots, small_forest
):
    baseline = LeastSquaresBaseline(awkward_dir)
    predictions = small_forest.predict(
        held_out_rows(train_test_split(awkward_plots))
    ).toPandas()
    expected_metrics = {
        "mean": baseline.accuracy([]),
        "linear_3": baseline.accuracy(["rain_mm", "fertilizer", "sun_hours"]),
        "linear_6": baseline.accuracy(),
        "forest": accuracy(predictions.tch, predictions.tch_pred),
    }
    split_sizes = len(baseline.train), len(baseline.test)
    assert_same_rows(
        evaluation.model_comparison(awkward_plots, SMALL_FOREST_SETTINGS),
        [(name, *split_sizes, *metrics) for name, metrics in expected_metrics.items()],
    )
    sweep_df = evaluation.forest_size_sweep(
        awkward_plots,
        [1, SMALL_FOREST_SETTINGS.trees],
        replace(SMALL_FOREST_SETTINGS, trees=99),
    )
    single_tree, multi_tree = sweep_df.orderBy("tree_count").collect()
    assert multi_tree == pytest.approx(
        (SMALL_FOREST_SETTINGS.trees, *split_sizes, *expected_metrics["forest"])
    )
    assert single_tree.tree_count == 1 and single_tree.r2 < multi_tree.r2


def test_yield_study_metrics_match_written_predictions(spark, awkward_dir, tmp_path):
    job_output = jobs.forest_yield_study(
        spark, f"{awkward_dir}/plots.parquet", str(tmp_path), SMALL_FOREST_SETTINGS
    )
    study = job_output.read("study").toPandas()
    predictions = job_output.read("test_predictions").toPandas()
    sections = dict(list(study.sort_values("row_no").groupby("section")))
    for name, row_count in {"metric": 2, "importance": 6, "what_if": 40}.items():
        assert list(sections[name].row_no) == list(range(1, row_count + 1))
        assert set(sections[name].x.notna()) == {name == "what_if"}
    assert tuple(sections["metric"].value) == pytest.approx(
        accuracy(predictions.tch, predictions.tch_pred)
    )
    assert job_output.read("plot_counts").first().test_rows == len(predictions)
    assert job_output.row_counts["fertilizer_yield_density"] > 0


def test_single_training_row_gives_constant_prediction(spark, table):
    plots_df = table("plots", [(1, 1, *[5.0] * 6, 70.0)])
    model = forest_fit(plots_df, settings=ForestSettings(trees=20))
    assert model.predict(plots_df).first().tch_pred == pytest.approx(70)
    assert feature_importance(
        spark, model
    ).toPandas().importance.sum() == pytest.approx(1)
