"""Sensitivity analysis of predicted yield: what-if response curves and partial dependence."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import nested_literal
from tillframe.functions.numbers import all_finite, explode_steps, value_at_step
from tillframe.kernels import leaf_boxes
from tillframe.operators.joins import union_all
from tillframe.operators.yields.forest import ForestModel
from tillframe.operators.yields.profiling import typical_conditions
from tillframe.operators.yields.training import PREDICTION, YieldModel

WHAT_IF_STEPS = 40
DEPENDENCE_STEPS = 30

_POINT_TOTALS_SCHEMA = "sweep_no int, steps array<int>, plot_count bigint, total double"


def what_if(
    model: YieldModel,
    plots_df: DataFrame,
    swept_features: Sequence[str],
    num_steps: int = WHAT_IF_STEPS,
    by: Sequence[str] = (),
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute a response curve per group and swept feature, holding the others at group medians.

    Each feature is swept over its entry in ``ranges``, defaulting to the group's min and max. The
    output has ``feature``, ``step_no``, ``feature_value``, the model's inputs and its prediction.
    """
    baseline_df = typical_conditions(plots_df, model.features, by)
    return response_curves(model, baseline_df, swept_features, num_steps, by, ranges)


def response_curves(
    model: YieldModel,
    baseline_df: DataFrame,
    swept_features: Sequence[str],
    num_steps: int = WHAT_IF_STEPS,
    by: Sequence[str] = (),
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute :func:`what_if` curves from precomputed :func:`typical_conditions`."""
    sweeps = []
    for name in swept_features:
        observed_range = (F.col(f"{name}_min"), F.col(f"{name}_max"))
        low, high = (
            F.lit(bound).cast("double")
            for bound in (ranges or {}).get(name, observed_range)
        )
        sweeps.append(
            F.struct(F.lit(name).alias("feature"), low.alias("low"), high.alias("high"))
        )
    value = F.col("feature_value")
    curves_df = (
        baseline_df.select(*by, *model.features, F.inline(F.array(*sweeps)))
        .withColumn("step_no", explode_steps(num_steps))
        .withColumn(
            "feature_value",
            value_at_step(F.col("low"), F.col("high"), "step_no", num_steps),
        )
        .withColumns(
            {
                f: F.when(F.col("feature") == f, value).otherwise(F.col(f))
                for f in swept_features
            }
        )
    )
    return model.predict(
        curves_df.select(*by, "feature", "step_no", value, *model.features)
    )


def partial_dependence(
    model: YieldModel,
    plots_df: DataFrame,
    sweeps: Sequence[Sequence[str]],
    num_steps: int = DEPENDENCE_STEPS,
) -> DataFrame:
    """Compute the mean prediction over all plots at each point of a feature grid.

    Implements partial dependence (Friedman, 2001). Each sweep lists features that are varied jointly
    from min to max, while the other features keep their observed values. Each output row contains
    the sweep's ``features``, ``steps`` and ``values`` as arrays.
    """
    rows = plots_df.filter(all_finite(model.features)).select(*model.features)
    ranges = rows.agg(
        *(F.array(F.min(f), F.max(f)).alias(f) for f in model.features)
    ).first()
    grids = {
        feature: np.linspace(low or 0.0, high or 0.0, num_steps)
        for feature, (low, high) in ranges.asDict().items()
    }
    compute_totals = (
        _totals_by_leaves if isinstance(model, ForestModel) else _totals_by_scoring
    )
    features_by_sweep = nested_literal(
        [list(sweep) for sweep in sweeps], "array<array<string>>"
    )
    grid_lookup = nested_literal(
        {f: grid.tolist() for f, grid in grids.items()}, "map<string,array<double>>"
    )
    return (
        compute_totals(model, rows, sweeps, grids)
        .groupBy("sweep_no", "steps")
        .agg(F.sum("plot_count").alias("plot_count"), F.sum("total").alias("total"))
        .withColumn("features", F.get(features_by_sweep, "sweep_no"))
        .select(
            "features",
            "steps",
            F.zip_with("features", "steps", lambda f, step: grid_lookup[f][step]).alias(
                "values"
            ),
            "plot_count",
            (F.col("total") / F.col("plot_count")).alias("mean_pred"),
        )
    )


def _totals_by_scoring(
    model: YieldModel,
    rows: DataFrame,
    sweeps: Sequence[Sequence[str]],
    grids: Mapping[str, np.ndarray],
) -> DataFrame:
    """Score every plot at every grid point. Works for any model."""
    scored_dfs = []
    for sweep_index, sweep in enumerate(sweeps):
        grid_df = rows
        for feature in sweep:
            exploded_grid = F.posexplode(
                nested_literal(grids[feature].tolist(), "array<double>")
            )
            grid_df = grid_df.drop(feature).select(
                "*", exploded_grid.alias(f"{feature}_step", feature)
            )
        scored_dfs.append(
            model.predict(grid_df).select(
                F.lit(sweep_index).alias("sweep_no"),
                F.array(*(f"{feature}_step" for feature in sweep)).alias("steps"),
                F.lit(1).alias("plot_count"),
                F.col(PREDICTION).alias("total"),
            )
        )
    return union_all(scored_dfs)


def _totals_by_leaves(
    model: ForestModel,
    rows: DataFrame,
    sweeps: Sequence[Sequence[str]],
    grids: Mapping[str, np.ndarray],
) -> DataFrame:
    """Compute a forest's prediction totals at a per-plot cost that is independent of grid size.

    Each task counts its plots per leaf and emits one row per grid point.
    """
    leaves = model.leaves(rows.sparkSession)
    axes = [{model.features.index(f): grids[f] for f in sweep} for sweep in sweeps]
    deviations_df = rows.mapInArrow(
        partial(leaf_boxes.grid_totals, leaves, axes), _POINT_TOTALS_SCHEMA
    )
    plot_count = F.col("plot_count")
    means_df = model.from_deviation(
        deviations_df.withColumn("deviation", F.col("total") / plot_count)
    )
    return means_df.withColumn("total", F.col(PREDICTION) * plot_count)
