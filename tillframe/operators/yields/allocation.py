"""Allocate each farm's pooled budget across its plots.

This is a multiple-choice knapsack problem. Every plot starts at its cheapest scenario, and the
remaining budget is spent greedily on upgrades in order of profit per unit cost. That order solves the
problem's linear relaxation (Sinha and Zoltners, 1979), so rounding the last upgrade down to a whole
level loses less than the profit of one level of one plot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.numbers import clamp
from tillframe.operators.running import group_sum, add_running_measures, running_sum
from tillframe.operators.yields.linear import LinearModel
from tillframe.operators.yields.scenarios import (
    LEVERS,
    OUTCOME_COLUMNS,
    Lever,
    apply_lever_levels,
    scenario_profit,
)
from tillframe.operators.yields.training import NullModel
from tillframe.workspace import checkpoint


def farm_budget_allocation(
    contexts: DataFrame,
    model: LinearModel | NullModel,
    levers: Sequence[Lever] = LEVERS,
) -> DataFrame:
    """Select one scenario per plot, keeping each farm's total cost within its pooled budget.

    If even the cheapest scenarios exceed the budget, ``funded`` is false and the scenario is null.
    Spend is computed as a running sum rather than a single-task loop, so it tolerates skewed farms.
    """
    farm_plots = checkpoint(contexts.filter(F.col("farm_id").isNotNull()))
    coefficients = dict(zip(model.features, model.coefficients)) if model else {}
    upgrade_structs = [
        _lever_upgrade(lever_no, lever, coefficients.get(lever.feature, 0.0))
        for lever_no, lever in enumerate(levers)
    ]
    upgrades = farm_plots.select(
        "farm_id", "plot_id", F.inline(F.array(*upgrade_structs))
    )

    upgrade_cost = F.col("steps") * F.col("step_cost")
    prioritised_upgrades = add_running_measures(
        upgrades,
        by=["farm_id"],
        order=["priority", "plot_id", "lever_no"],
        measures={
            "price_so_far": running_sum(upgrade_cost),
            "farm_spare": group_sum("spare"),
        },
    )
    remaining_budget = F.col("farm_spare") - (F.col("price_so_far") - upgrade_cost)
    affordable_steps = clamp(
        F.floor(F.try_divide(remaining_budget, F.col("step_cost"))), 0, F.col("steps")
    )
    funded_steps = F.when(remaining_budget >= upgrade_cost, F.col("steps")).otherwise(
        affordable_steps
    )
    level = F.col("cheapest_level") + F.col("direction") * funded_steps

    plot_levels = prioritised_upgrades.groupBy("plot_id").agg(
        F.bool_and(F.col("farm_spare") >= 0).alias("funded"),
        *(
            F.max(F.when(F.col("lever_no") == lever_no, level)).alias(
                lever.level_column
            )
            for lever_no, lever in enumerate(levers)
        ),
    )
    selected_scenarios = scenario_profit(
        apply_lever_levels(farm_plots.join(plot_levels, "plot_id"), levers),
        model,
        levers,
    )
    scenario_columns = [*(lever.feature for lever in levers), *OUTCOME_COLUMNS]
    return selected_scenarios.select(
        "plot_id",
        "farm_id",
        "funded",
        *(
            F.when(F.col("funded"), F.col(name)).alias(name)
            for name in scenario_columns
        ),
    )


def _lever_upgrade(lever_no: int, lever: Lever, yield_per_unit: float) -> Column:
    """Build a struct for moving a lever from its cheapest level to the opposite end, if profitable.

    Under a linear model, every step has the same marginal cost and profit. Summing ``spare`` over
    a plot's levers gives the budget remaining after its cheapest scenario.
    """
    unit_price = F.col(lever.price_column)
    max_level = lever.levels - 1
    step_size = (lever.high - lever.low) / max_level
    direction = F.when(unit_price >= 0, 1).otherwise(-1)
    cheapest_level = F.when(unit_price >= 0, 0).otherwise(max_level)
    step_cost = F.abs(unit_price) * step_size
    step_profit = (
        direction * step_size * (F.col("price_per_ton") * yield_per_unit - unit_price)
    )
    budget = F.col("budget") if lever_no == 0 else F.lit(0.0)
    return F.struct(
        F.lit(lever_no).alias("lever_no"),
        cheapest_level.alias("cheapest_level"),
        direction.alias("direction"),
        F.when(step_profit > 0, max_level).otherwise(0).alias("steps"),
        step_cost.alias("step_cost"),
        F.when(step_profit > 0, step_cost / step_profit)
        .otherwise(0.0)
        .alias("priority"),
        (budget - unit_price * lever.value(cheapest_level)).alias("spare"),
    )
