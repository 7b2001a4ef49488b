"""Grid search over fertilizer doses and sun hours for the most profitable scenario within budget.

A *context* is a row with the model's remaining features plus prices and a budget, such as the
typical plot, a farm or a planned plot. Each context is exploded into scenarios within its
partition, which avoids a join with the grid and keeps the context's scenarios co-located.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.columns import ColumnOrName, all_of
from tillframe.functions.numbers import all_finite, explode_steps, finite, value_at_step
from tillframe.operators.ranking import descending_order, top_k_per_group
from tillframe.operators.yields.forest import ForestModel
from tillframe.operators.yields.training import PREDICTION, YieldModel, require_features
from tillframe.session import get_parallelism
from tillframe.sources.tables import create_small_table


@dataclass(frozen=True)
class Lever:
    """A grower-controlled input with a unit price and ``levels`` evenly spaced values."""

    feature: str
    level_column: str
    price_column: str
    low: float
    high: float
    levels: int = 17

    def value(self, level: ColumnOrName) -> Column:
        """Return the input amount at a zero-based level."""
        return value_at_step(
            F.lit(float(self.low)), F.lit(float(self.high)), level, self.levels
        )


FERTILIZER = Lever("fertilizer", "fertilizer_level", "fertilizer_price", 120, 280)
SUN_HOURS = Lever("sun_hours", "sun_level", "sun_hour_price", 6, 11)
LEVERS = (FERTILIZER, SUN_HOURS)


@dataclass(frozen=True)
class EconomicTerms:
    """The selling price, unit costs and per-plot budget."""

    price_per_ton: float = 35.0
    fertilizer_price: float = 2.0
    sun_hour_price: float = 30.0
    budget: float = 1100.0


ALL_TERM_COLUMNS = tuple(field.name for field in fields(EconomicTerms))
OUTCOME_COLUMNS = (PREDICTION, "cost", "profit")
FRONTIER_BUDGETS = tuple(range(400, 1101, 50))


def with_terms(
    contexts_df: DataFrame,
    terms: EconomicTerms = EconomicTerms(),
    own: Sequence[str] = (),
) -> DataFrame:
    """Add ``terms`` as columns. Finite values in the ``own`` columns override these defaults."""
    defaults = {name: F.lit(float(value)) for name, value in asdict(terms).items()}
    return contexts_df.withColumns(
        defaults | {n: F.coalesce(finite(n), defaults[n]) for n in own}
    )


def get_latest_plans(plans_df: DataFrame) -> DataFrame:
    """Deduplicate plans, keeping each plot's latest revision. Supports batch and streaming input."""
    plan_struct = F.struct(*(name for name in plans_df.columns if name != "plot_id"))
    latest_df = plans_df.groupBy("plot_id").agg(
        F.max_by(plan_struct, "revision").alias("plan")
    )
    return latest_df.select("plot_id", "plan.*")


def plan_scores(plans_df: DataFrame, model: YieldModel) -> DataFrame:
    """Predict the yield of each plot's latest plan. Incomplete plans get a null prediction."""
    require_features(plans_df, model.features)
    id_columns = ("plot_id", "revision", "farm_id")
    predictions_df = model.predict(
        get_latest_plans(plans_df.select(*id_columns, *model.features))
    )
    return predictions_df.select(
        *id_columns, F.col(PREDICTION).isNotNull().alias("scored"), PREDICTION
    )


def plan_contexts(
    plans_df: DataFrame,
    model: YieldModel,
    terms: EconomicTerms = EconomicTerms(),
    own: Sequence[str] = ALL_TERM_COLUMNS,
    levers: Sequence[Lever] = LEVERS,
) -> DataFrame:
    """Build contexts from the latest plans that the model can score.

    The partition count is set explicitly because each row later explodes into hundreds of
    scenarios, which adaptive query execution cannot anticipate from the small input size.
    """
    lever_features = {lever.feature for lever in levers}
    fixed_features = [
        feature for feature in model.features if feature not in lever_features
    ]
    latest_df = get_latest_plans(
        plans_df.select("plot_id", "revision", "farm_id", *fixed_features, *own)
    )
    contexts_df = with_terms(latest_df.filter(all_finite(fixed_features)), terms, own)
    # Partition by range, because Spark optimizes away a hash shuffle that matches the aggregation's.
    return contexts_df.repartitionByRange(
        get_parallelism(plans_df.sparkSession), "plot_id"
    )


def scenario_grid(
    contexts_df: DataFrame, levers: Sequence[Lever] = LEVERS
) -> DataFrame:
    """Explode each context into one row per combination of lever levels."""
    for lever in levers:
        contexts_df = contexts_df.withColumn(
            lever.level_column, explode_steps(lever.levels)
        )
    return apply_lever_levels(contexts_df, levers)


def apply_lever_levels(
    contexts_df: DataFrame, levers: Sequence[Lever] = LEVERS
) -> DataFrame:
    """Set each lever's feature from its level column."""
    values = {lever.feature: lever.value(lever.level_column) for lever in levers}
    return contexts_df.withColumns(values)


def scenario_profit(
    grid_df: DataFrame, model: YieldModel, levers: Sequence[Lever] = LEVERS
) -> DataFrame:
    """Add the predicted yield, cost and profit."""
    return _with_cost_and_profit(model.predict(grid_df), levers)


def all_scenarios(
    contexts_df: DataFrame, model: YieldModel, levers: Sequence[Lever] = LEVERS
) -> DataFrame:
    """Generate all scenarios for each context, with predicted yield, cost and profit."""
    grids = {
        lever.feature: np.linspace(lever.low, lever.high, lever.levels)
        for lever in levers
    }
    if not (isinstance(model, ForestModel) and set(grids) <= set(model.features)):
        return scenario_profit(scenario_grid(contexts_df, levers), model, levers)

    grid_index = F.lit(0)
    for lever in levers:
        grid_index = grid_index * lever.levels + F.col(lever.level_column)
    grid_df = scenario_grid(model.with_grid_deviations(contexts_df, grids), levers)
    predictions_df = model.from_deviation(
        grid_df.withColumn("deviation", F.get("deviations", grid_index))
    )
    return _with_cost_and_profit(predictions_df.drop("deviations", "deviation"), levers)


def _with_cost_and_profit(
    predictions_df: DataFrame, levers: Sequence[Lever]
) -> DataFrame:
    cost = sum(F.col(lever.price_column) * F.col(lever.feature) for lever in levers)
    profit = F.col("price_per_ton") * F.col(PREDICTION) - F.col("cost")
    return predictions_df.withColumn("cost", cost).withColumn("profit", profit)


def feasible_scenarios(scenarios_df: DataFrame) -> DataFrame:
    """Return the scenarios whose cost is within budget."""
    return scenarios_df.filter(_is_affordable())


def best_scenario(
    scenarios_df: DataFrame, by: Sequence[str] = (), levers: Sequence[Lever] = LEVERS
) -> DataFrame:
    """Return each context's count of feasible scenarios and the most profitable one (null if none).

    Ties are broken by the lowest value of each lever, in order.
    """
    # Keep the first scenario even if it is over budget, so that every context appears in the output.
    is_first = all_of(F.col(lever.level_column) == 0 for lever in levers)
    output_columns = [*(lever.feature for lever in levers), *OUTCOME_COLUMNS]
    candidate = F.when(
        _is_affordable(), F.struct((-F.col("profit")).alias("loss"), *output_columns)
    )
    return (
        scenarios_df.filter(_is_affordable() | is_first)
        .groupBy(*by)
        .agg(
            F.count_if(_is_affordable()).alias("feasible_count"),
            F.min(candidate).alias("best"),
        )
        .select(*by, "feasible_count", *(f"best.{name}" for name in output_columns))
    )


def top_scenarios(
    scenarios_df: DataFrame,
    k: int = 5,
    by: Sequence[str] = (),
    levers: Sequence[Lever] = LEVERS,
) -> DataFrame:
    """Return each context's top ``k`` feasible scenarios, ranked as in :func:`best_scenario`."""
    lever_features = [lever.feature for lever in levers]
    top_df = top_k_per_group(
        feasible_scenarios(scenarios_df),
        by,
        descending_order("profit", *lever_features),
        k,
    )
    return top_df.select(*by, "rank_no", *lever_features, *OUTCOME_COLUMNS)


def profit_pivot(
    scenarios_df: DataFrame,
    by: Sequence[str] = (),
    row_lever: Lever = FERTILIZER,
    column_lever: Lever = SUN_HOURS,
) -> DataFrame:
    """Pivot profit by one lever's values and another's levels. Over-budget cells are null."""
    levels = list(range(column_lever.levels))
    grouped = feasible_scenarios(scenarios_df).groupBy(*by, row_lever.feature)
    prefix = column_lever.level_column.removesuffix("level")
    renames = {str(level): f"{prefix}{level:02d}" for level in levels}
    return (
        grouped.pivot(column_lever.level_column, levels)
        .avg("profit")
        .withColumnsRenamed(renames)
    )


def budget_frontier(
    contexts_df: DataFrame,
    model: YieldModel,
    budgets: Sequence[int] = FRONTIER_BUDGETS,
    levers: Sequence[Lever] = LEVERS,
) -> DataFrame:
    """Compute season totals for each per-plot budget, using every plot's best feasible scenario.

    A scenario is optimal for budgets from its own cost up to, but excluding, the cost of the
    cheapest higher-ranked scenario. One sort per plot therefore covers any number of budgets.
    """
    profit_order = descending_order("profit", *(lever.feature for lever in levers))
    plot_window = Window.partitionBy("plot_id").orderBy(*profit_order)
    min_preceding_cost = F.min("cost").over(
        plot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = (
        all_scenarios(contexts_df, model, levers)
        .withColumn("outbid_at", F.coalesce(min_preceding_cost, F.lit(float("inf"))))
        .filter(F.col("cost") < F.col("outbid_at"))
        .withColumn("budget", F.explode(F.lit(list(budgets))))
        .filter(_is_affordable() & (F.col("budget") < F.col("outbid_at")))
        .groupBy("budget")
        .agg(
            F.count("*").alias("funded_plots"),
            F.sum("cost").alias("total_cost"),
            F.sum("profit").alias("total_profit"),
        )
    )
    budgets_df = create_small_table(
        contexts_df.sparkSession, [[b] for b in budgets if model], "budget int"
    )
    return budgets_df.join(totals_df, "budget", "left").fillna(0)


def _is_affordable() -> Column:
    return F.col("cost") <= F.col("budget")
