"""Tests for yield profiling, the linear model, scenario search and budget allocation."""

import logging
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.comparing import (
    assert_estimates_quantiles,
    assert_same_rows,
    assert_same_table,
    to_rows,
    run_sql,
)
from tillframe.jobs import yields as jobs
from tillframe.operators.yields import (
    linear,
    profiling,
    scenarios,
    sensitivity,
    training,
)
from tillframe.operators.yields.allocation import farm_budget_allocation
from tillframe.operators.yields.linear import LINEAR_FEATURES, LinearModel
from tillframe.plans import yields, yields_sql
from tillframe.sources.schemas import FEATURES, PLOTS, SchemaError
from tillframe.sources.tables import create_small_table

KNOWN_MODEL = LinearModel(LINEAR_FEATURES, (0.018, 0.12, 0.7), 0)


@pytest.fixture
def plots(table):
    return table("plots", awkward.make_plots())


def test_constant_column_histogram_has_unit_range(spark):
    constant_df = create_small_table(spark, [[5.0], [5.0], [math.nan]], "tch double")
    assert to_rows(profiling.histogram(constant_df, "tch", bins=2)) == [
        (0, 4.5, 5, 0),
        (1, 5, 5.5, 2),
    ]


def test_constant_column_correlation_is_null(plots):
    features_df = plots.withColumns(
        {"flat": F.col("plot_id") * 0 + 0.1, "far": F.col("tch") * 3 + 1e6}
    )
    correlations_df = profiling.feature_correlations(
        features_df.repartition(7), ["tch", "flat", "far"]
    )
    assert_same_rows(
        correlations_df.drop("pair_count"),
        [("tch", "flat", None), ("tch", "far", 1.0), ("flat", "far", None)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    column_stats = to_rows(yields.approx_describe_columns(spark, data_dir))
    assert [row[0] for row in column_stats] == PLOTS.names[2:]
    for name, count, mean, min_value, *quartiles, max_value in column_stats:
        finite_table = run_sql(
            f"SELECT {name} FROM plots WHERE isfinite({name})", data_dir
        )
        values = finite_table[name].to_pylist()
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        assert mean == pytest.approx(np.mean(values))
        assert_estimates_quantiles(quartiles, values, [0.25, 0.5, 0.75])


def test_train_test_split_respects_fraction_and_seed(spark):
    test_masks = [
        training.is_test("id"),
        training.is_test("id", 0.1),
        training.is_test("id", seed=7),
    ]
    fractions_df = spark.range(20_000).agg(
        *(
            F.avg(mask.cast("int"))
            for mask in [*test_masks, test_masks[0] & test_masks[2]]
        )
    )
    assert fractions_df.first() == pytest.approx((0.3, 0.1, 0.3, 0.09), abs=0.01)


@pytest.mark.parametrize("offset", [0, 1e9])
def test_linear_fit_matches_numpy_regardless_of_feature_offset(plots, offset):
    valid_df = training.train_test_split(plots).select(*FEATURES, "tch")
    data = np.array(to_rows(valid_df))
    centred = data - data.mean(axis=0)
    expected = np.linalg.lstsq(centred[:, :-1], centred[:, -1])[0]
    model = linear.linear_fit(
        valid_df.withColumn("rain_mm", F.col("rain_mm") + offset), FEATURES
    )
    assert model.coefficients == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    "fertilizer",
    [
        "plot_id * 0 + 180.1d",
        "rain_mm / 7 - 3 * sun_hours",
        "if(plot_id < -17, fertilizer, null)",
    ],
)
def test_constant_collinear_or_insufficient_data_returns_null_model(
    spark, plots, fertilizer
):
    model = linear.linear_fit(
        plots.withColumn("fertilizer", F.expr(fertilizer)).repartition(7)
    )
    assert not model
    assert model.predict(plots).isEmpty()
    assert linear.coefficient_table(spark, model).isEmpty()


@pytest.mark.parametrize(
    "model", [LinearModel(("a",), (1 / 3,), 0.1, 9), training.NullModel(("a",))]
)
def test_linear_model_save_load_round_trip(spark, tmp_path, model):
    linear.save_linear(spark, model, str(tmp_path / "model"))
    assert linear.load_linear(spark, str(tmp_path / "model")) == model


def test_predict_raises_on_missing_feature(plots):
    with pytest.raises(SchemaError, match="sun_hours"):
        KNOWN_MODEL.predict(plots.drop("sun_hours"))


def test_what_if_accepts_custom_feature_range(spark):
    schema = ", ".join(f"{feature} double" for feature in LINEAR_FEATURES)
    plots_df = create_small_table(spark, [(1000, 0, 6), (2000, 50, 10)], schema)
    ranges = {"fertilizer": (100, 200)}
    curve_df = sensitivity.what_if(
        KNOWN_MODEL, plots_df, ["fertilizer"], 3, ranges=ranges
    )
    assert_same_rows(
        curve_df.select("feature_value", "tch_pred"),
        [(100.0, 44.6), (150.0, 50.6), (200.0, 56.6)],
    )


def test_best_scenario_with_loose_tight_and_infeasible_budgets(spark):
    rows = [(1350, budget) for budget in (1100, 700, 420, 419)]
    budgets_df = create_small_table(spark, rows, "rain_mm double, budget double")
    scenarios_df = scenarios.all_scenarios(
        scenarios.with_terms(budgets_df, own=["budget"]), KNOWN_MODEL
    )
    assert_same_rows(
        scenarios.best_scenario(scenarios_df, by=["budget"]),
        [
            (1100.0, 289, 280.0, 6.0, 62.1, 740.0, 1433.5),
            (700.0, 183, 260.0, 6.0, 59.7, 700.0, 1389.5),
            (420.0, 1, 120.0, 6.0, 42.9, 420.0, 1081.5),
            (419.0, 0, None, None, None, None, None),
        ],
    )


def best_total_profit(options_by_plot, budget):
    """Return the exact maximum profit within budget via the Pareto frontier, or None if infeasible."""
    costs, profits = np.zeros(1), np.zeros(1)
    for options in options_by_plot:
        option_costs, option_profits = np.array(options).T
        costs = np.add.outer(costs, option_costs).ravel()
        profits = np.add.outer(profits, option_profits).ravel()
        order = np.lexsort((-profits, costs))
        costs, profits = costs[order], profits[order]
        pareto_mask = np.diff(np.maximum.accumulate(profits), prepend=-np.inf) > 1e-9
        costs = costs[pareto_mask]
        profits = profits[pareto_mask]
    return max(profits[costs <= budget], default=None)


@pytest.mark.parametrize("budget_share", [1.0, 0.8, 0.65])
def test_allocation_is_within_budget_and_near_optimal(table, budget_share):
    planned_df = table("planned_plots", awkward.planned_plots())
    contexts_df = scenarios.plan_contexts(planned_df, KNOWN_MODEL).filter(
        "farm_id IS NOT NULL"
    )
    contexts_df = contexts_df.withColumn(
        "budget", F.floor(F.col("budget") * budget_share).cast("double")
    )
    budgets = dict(to_rows(contexts_df.groupBy("farm_id").sum("budget")))
    options = defaultdict(dict)
    for row in scenarios.all_scenarios(contexts_df, KNOWN_MODEL).collect():
        options[row.plot_id][row.fertilizer, row.sun_hours] = (row.cost, row.profit)
    allocations_by_farm = defaultdict(list)
    for row in farm_budget_allocation(contexts_df, KNOWN_MODEL).collect():
        allocations_by_farm[row.farm_id].append(row)

    assert sorted(
        row.plot_id for rows in allocations_by_farm.values() for row in rows
    ) == sorted(options)
    for farm_id, rows in allocations_by_farm.items():
        farm_options = [list(options[row.plot_id].values()) for row in rows]
        optimum = best_total_profit(farm_options, budgets[farm_id])
        if optimum is None:
            assert {row[2:] for row in rows} == {(False, None, None, None, None, None)}
            continue
        for row in rows:
            assert row.funded
            assert (row.cost, row.profit) == options[row.plot_id][
                row.fertilizer, row.sun_hours
            ]
        max_profit_step = (
            max(np.ptp(np.array(plot_options)[:, 1]) for plot_options in farm_options)
            / 16
        )
        assert sum(row.cost for row in rows) <= budgets[farm_id]
        assert sum(row.profit for row in rows) >= optimum - max_profit_step - 1e-6


def test_prescription_exports_supporting_tables(spark, awkward_dir, tmp_path):
    terms = scenarios.EconomicTerms(budget=700)
    export = jobs.yield_prescription(
        spark, f"{awkward_dir}/plots.parquet", str(tmp_path), terms
    )
    assert export.row_counts == {
        "prescription": 1,
        "plot_counts": 1,
        "yield_statistics": 1,
        "yield_histogram": 18,
        "feasible_scenarios": 183,
        "top_scenarios": 5,
        "profit_matrix": 15,
    }
    counts = export.read("plot_counts").first()
    assert sum(counts) == len(awkward.make_plots()) and counts.unusable_rows > 0
    assert (
        export.read("top_scenarios").first()[1:]
        == export.read("prescription").first()[-5:]
    )
    expected_histogram = run_sql(yields_sql.YIELD_HISTOGRAM, awkward_dir)
    assert_same_table(export.read("yield_histogram"), expected_histogram)


def test_prescription_warns_when_no_scenario_is_feasible(
    spark, awkward_dir, tmp_path, caplog
):
    source = f"{awkward_dir}/plots.parquet"
    terms = scenarios.EconomicTerms(budget=419)
    with caplog.at_level(logging.WARNING, "tillframe"):
        export = jobs.yield_prescription(spark, source, str(tmp_path), terms)
    assert "No scenario fits a budget of 419" in caplog.text
    assert export.read("prescription").first()[-6:] == (0, None, None, None, None, None)
