"""DuckDB reference SQL for the plot queries, run against views named after the input tables."""

from collections.abc import Sequence
from itertools import combinations

from tillframe.sources.schemas import FEATURES, LABEL

_NUMERIC_COLUMNS = (*FEATURES, LABEL)
_LINEAR_FEATURES = ("rain_mm", "fertilizer", "sun_hours")
_IS_TEST = "md5(plot_id || ':42') < '4ccd'"


def _finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def _all_finite(columns: Sequence[str]) -> str:
    return " AND ".join(f"isfinite({column})" for column in columns)


def _for_each_column(
    columns: Sequence[str], select_template: str, suffix: str = ""
) -> str:
    """Build one SELECT per column and combine them with UNION ALL.

    In ``select_template``, ``{}`` is the column name and ``value`` its value (NULL if not finite).
    """
    return " UNION ALL ".join(
        f"SELECT {select_template.format(name)} FROM (SELECT *, {_finite_or_null(name)} AS value FROM plots) {suffix}"
        for name in columns
    )


def _least_squares(
    from_clause: str, features: Sequence[str], group_key: str = "0"
) -> str:
    """Build SQL for a least-squares fit per ``group_key``, omitting groups without a unique fit.

    The query returns ``fit_key``, ``intercept``, ``coef_<feature>``, ``fit_rows`` and ``fit_r2``.
    Each feature in turn is regressed out of the later columns (modified Gram-Schmidt), and the
    coefficients are computed from those slopes by back substitution.
    """
    num_features = len(features)
    centred_exprs = [
        f"avg({name}) OVER g AS mean_{i}, {name} - avg({name}) OVER g AS rest_{i}_0"
        for i, name in enumerate([*features, LABEL])
    ]
    window_clause = "WINDOW g AS (PARTITION BY fit_key)"
    query = f"SELECT *, {', '.join(centred_exprs)} FROM (SELECT *, {group_key} AS fit_key FROM {from_clause}) {window_clause}"
    for i in range(num_features):
        residual_exprs = [
            f"regr_slope(rest_{j}_{i}, rest_{i}_{i}) OVER g AS slope_{j}_{i}, "
            f"rest_{j}_{i} - slope_{j}_{i} * rest_{i}_{i} AS rest_{j}_{i + 1}"
            for j in range(i + 1, num_features + 1)
        ]
        query = f"SELECT *, {', '.join(residual_exprs)} FROM ({query}) {window_clause}"
    coefficient_exprs = [
        f"any_value(slope_{num_features}_{i})"
        + "".join(
            f" - any_value(slope_{j}_{i}) * coef_{features[j]}"
            for j in range(i + 1, num_features)
        )
        + f" AS coef_{features[i]}"
        for i in reversed(range(num_features))
    ]
    intercept_terms = "".join(
        f" - coef_{name} * any_value(mean_{i})" for i, name in enumerate(features)
    )
    full_rank_checks = [
        f"min({name}) < max({name}) "
        f"AND var_pop(nullif(rest_{i}_{i}, 'nan')) > 1e-10 * var_pop({name})"
        for i, name in enumerate(features)
    ]
    return f"""
        SELECT fit_key, count(*) AS fit_rows, {", ".join(coefficient_exprs)},
               any_value(mean_{num_features}) {intercept_terms} AS intercept,
               CASE WHEN min(tch) < max(tch)
                    THEN 1 - avg(rest_{num_features}_{num_features} ^ 2) / var_pop(tch) END AS fit_r2
        FROM ({query}) GROUP BY fit_key HAVING {" AND ".join(full_rank_checks)}
    """


# CTEs for the valid plots and the fitted linear model (one row, or none without a unique fit).
LINEAR_MODEL = f"""
WITH usable AS (
    SELECT *, {_IS_TEST} AS is_test FROM plots WHERE {_all_finite([*_LINEAR_FEATURES, LABEL])}
), model AS ({_least_squares("usable WHERE NOT is_test", _LINEAR_FEATURES)})
"""
PREDICTION = " + ".join(
    ["intercept", *(f"coef_{f} * {_finite_or_null(f)}" for f in _LINEAR_FEATURES)]
)
CURRENT_PLANS = """(
    SELECT DISTINCT * FROM planned_plots
    QUALIFY revision = max(revision) OVER (PARTITION BY plot_id)
)"""

_METRICS = f"""
    count(*) AS test_rows,
    CASE WHEN min(tch) < max(tch) THEN 1 - avg((tch - ({PREDICTION})) ^ 2) / var_pop(tch) END AS r2,
    avg(abs(tch - ({PREDICTION}))) AS mae
"""
_GRID = """(
    SELECT (range // 17)::INT AS fertilizer_level, (range % 17)::INT AS sun_level,
           120 + 10e0 * fertilizer_level AS fertilizer, 6 + 0.3125e0 * sun_level AS sun_hours
    FROM range(17 * 17)
)"""
_DEFAULT_OUTCOME_COLUMNS = f"""
    {PREDICTION} AS tch_pred, 2 * fertilizer + 30 * sun_hours AS cost,
    35 * tch_pred - cost AS profit
"""
_ORDER_BY_PROFIT = "ORDER BY profit DESC, fertilizer, sun_hours"
_SCENARIO_COLUMNS = "fertilizer, sun_hours, tch_pred, cost, profit"
_FARM_MEDIAN_RAIN = (
    "(SELECT farm_id, median(rain_mm) AS rain_mm FROM usable GROUP BY farm_id)"
)

_TYPICAL_SCENARIOS = f"""{LINEAR_MODEL}, scenarios AS (
    SELECT *, {_DEFAULT_OUTCOME_COLUMNS}
    FROM (SELECT median(rain_mm) AS rain_mm FROM usable), {_GRID}, model
)"""
_PLAN_SCENARIOS = f"""{LINEAR_MODEL}, plans AS (
    SELECT plot_id, rain_mm, coalesce({_finite_or_null("budget")}, 1100) AS own_budget,
           coalesce({_finite_or_null("price_per_ton")}, 35) AS price_per_ton,
           coalesce({_finite_or_null("fertilizer_price")}, 2) AS fertilizer_price,
           coalesce({_finite_or_null("sun_hour_price")}, 30) AS sun_hour_price
    FROM {CURRENT_PLANS} WHERE isfinite(rain_mm)
), scenarios AS (
    SELECT *, {PREDICTION} AS tch_pred,
           fertilizer_price * fertilizer + sun_hour_price * sun_hours AS cost,
           price_per_ton * tch_pred - cost AS profit
    FROM plans, {_GRID}, model
)"""

COLUMN_STATISTICS = _for_each_column(
    _NUMERIC_COLUMNS,
    """'{}' AS column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
       median(value) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value""",
)

_PROFILE_COLUMNS = """'{}' AS feature, count(value) AS value_count, median(value) AS median_value,
              min(value) AS min_value, max(value) AS max_value"""

FEATURE_PROFILE = f"""
{_for_each_column(FEATURES, "'farm' AS scope, farm_id, " + _PROFILE_COLUMNS, "GROUP BY farm_id")}
UNION ALL {_for_each_column(FEATURES, "'all', NULL, " + _PROFILE_COLUMNS)}
"""


def _histogram_bounds(column: str) -> str:
    margin = f"if(min({column}) = max({column}), 0.5, 0)"
    return f"min({column}) - {margin} AS {column}_lo, max({column}) + {margin} AS {column}_hi"


def _bin_index(column: str) -> str:
    return f"least(floor(18 * ({column} - {column}_lo) / ({column}_hi - {column}_lo)), 17)::INT"


def _bin_edge(column: str, bin_no: str) -> str:
    return f"{column}_lo + ({bin_no}) * ({column}_hi - {column}_lo) / 18"


YIELD_HISTOGRAM = f"""
WITH known AS (SELECT tch FROM plots WHERE isfinite(tch))
SELECT range::INT AS bin_no, {_bin_edge("tch", "range")} AS bin_low,
       {_bin_edge("tch", "range + 1")} AS bin_high,
       count(*) FILTER ({_bin_index("tch")} = range) AS plot_count
FROM known, (SELECT {_histogram_bounds("tch")} FROM known), range(18) GROUP BY range, tch_lo, tch_hi
"""

FERTILIZER_YIELD_DENSITY = f"""
WITH known AS (SELECT * FROM plots WHERE isfinite(fertilizer) AND isfinite(tch)), binned AS (
    SELECT *, {_bin_index("fertilizer")} AS fertilizer_bin, {_bin_index("tch")} AS tch_bin
    FROM known, (SELECT {_histogram_bounds("fertilizer")}, {_histogram_bounds("tch")} FROM known)
)
SELECT fertilizer_bin, tch_bin, {_bin_edge("fertilizer", "fertilizer_bin")} AS fertilizer_low,
       {_bin_edge("tch", "tch_bin")} AS tch_low, count(*) AS plot_count
FROM binned GROUP BY ALL
"""

FEATURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
                    THEN corr({a}, {b}) END AS correlation
        FROM plots WHERE {_all_finite([a, b])}"""
    for a, b in combinations(_NUMERIC_COLUMNS, 2)
)

FEATURES_AND_LABEL = "SELECT * EXCLUDE (farm_id) FROM plots"

TRAIN_TEST_SPLIT = f"""
SELECT * EXCLUDE (farm_id), {_IS_TEST} AS is_test FROM plots WHERE {_all_finite(_NUMERIC_COLUMNS)}
"""

LINEAR_COEFFICIENTS = f"""
SELECT unnest({["intercept", *FEATURES]}) AS term,
       unnest([intercept, {", ".join(f"coef_{name}" for name in FEATURES)}]) AS coefficient,
       fit_rows AS train_rows
FROM ({_least_squares(f"({TRAIN_TEST_SPLIT}) WHERE NOT is_test", FEATURES)})
"""

LINEAR_PREDICTIONS = f"""{LINEAR_MODEL}
SELECT plot_id, {_IS_TEST} AS is_test, {PREDICTION} AS tch_pred,
       {_finite_or_null("tch")} - tch_pred AS residual
FROM plots, model
"""

PLAN_PREDICTIONS = f"""{LINEAR_MODEL}
SELECT plot_id, revision, farm_id, ({PREDICTION}) IS NOT NULL AS scored, {PREDICTION} AS tch_pred
FROM {CURRENT_PLANS}, model
"""

REGRESSION_METRICS = f"""{LINEAR_MODEL}
SELECT if(grouping(farm_id) = 1, 'all', 'farm') AS scope, farm_id, {_METRICS}
FROM usable, model WHERE is_test GROUP BY ROLLUP (farm_id) HAVING count(*) > 0
"""

LINEAR_FIT_BY_FARM = f"""{LINEAR_MODEL}
SELECT farm_id, plot_count, fit_key IS NOT NULL AS fitted,
       intercept, coef_rain_mm, coef_fertilizer, coef_sun_hours, fit_r2 AS r2
FROM (SELECT farm_id, count(*) AS plot_count FROM usable WHERE farm_id IS NOT NULL GROUP BY farm_id)
LEFT JOIN ({_least_squares("usable", _LINEAR_FEATURES, "farm_id")})
       ON fit_key = farm_id AND fit_rows >= 5
"""

FERTILIZER_RESPONSE_BY_FARM = f"""{LINEAR_MODEL}, curves AS (
    SELECT farm_id, range::INT AS step_no,
           min(fertilizer) + range * (max(fertilizer) - min(fertilizer)) / 39 AS fertilizer,
           median(rain_mm) AS rain_mm, median(sun_hours) AS sun_hours
    FROM usable, range(40) GROUP BY farm_id, range
)
SELECT curves.*, {PREDICTION} AS tch_pred FROM curves, model
"""

SCENARIO_GRID = f"""{LINEAR_MODEL}
SELECT farm_id, fertilizer_level, sun_level, rain_mm, fertilizer, sun_hours
FROM {_FARM_MEDIAN_RAIN}, {_GRID}
"""

SCENARIO_PROFIT = f"""{LINEAR_MODEL}
SELECT farm_id, fertilizer_level, sun_level, rain_mm, fertilizer, sun_hours, {_DEFAULT_OUTCOME_COLUMNS}
FROM {_FARM_MEDIAN_RAIN}, {_GRID}, model
"""

FEASIBLE_SCENARIOS = f"""{_PLAN_SCENARIOS}
SELECT plot_id, fertilizer_level, sun_level, {_SCENARIO_COLUMNS} FROM scenarios WHERE cost <= own_budget
"""

TOP_SCENARIOS = f"""{_PLAN_SCENARIOS}
SELECT plot_id, (row_number() OVER (PARTITION BY plot_id {_ORDER_BY_PROFIT}))::INT AS rank_no, {_SCENARIO_COLUMNS}
FROM scenarios WHERE cost <= own_budget QUALIFY rank_no <= 5
"""

BEST_SCENARIO = f"""{_PLAN_SCENARIOS}
SELECT plot_id, feasible_count, {_SCENARIO_COLUMNS}
FROM (SELECT plot_id, count(*) FILTER (cost <= own_budget) AS feasible_count
      FROM scenarios GROUP BY plot_id)
LEFT JOIN (SELECT * FROM scenarios WHERE cost <= own_budget
           QUALIFY row_number() OVER (PARTITION BY plot_id {_ORDER_BY_PROFIT}) = 1) USING (plot_id)
"""

BUDGET_FRONTIER = f"""{_PLAN_SCENARIOS}, budgets AS (
    SELECT range::INT AS budget FROM range(400, 1101, 50), model
), chosen AS (
    SELECT budget, cost, profit FROM scenarios JOIN budgets ON cost <= budget
    QUALIFY row_number() OVER (PARTITION BY budget, plot_id {_ORDER_BY_PROFIT}) = 1
)
SELECT budget, count(cost) AS funded_plots, coalesce(sum(cost), 0) AS total_cost,
       coalesce(sum(profit), 0) AS total_profit
FROM budgets LEFT JOIN chosen USING (budget) GROUP BY budget
"""

PROFIT_PIVOT = f"""{_TYPICAL_SCENARIOS}
SELECT budget, fertilizer::INT AS fertilizer,
       {", ".join(f"max(profit) FILTER (sun_level = {n}) AS sun_{n:02d}" for n in range(17))}
FROM scenarios JOIN (SELECT unnest([1100, 700]) AS budget) ON cost <= budget GROUP BY 1, 2
"""

YIELD_PRESCRIPTION = f"""{_TYPICAL_SCENARIOS}
SELECT fit_rows AS train_rows, test_rows, intercept, coef_rain_mm, coef_fertilizer, coef_sun_hours,
       r2, mae, rain_mm AS rain_median, count(*) OVER () AS feasible_count, {_SCENARIO_COLUMNS}
FROM scenarios, (SELECT {_METRICS} FROM usable, model WHERE is_test)
WHERE cost <= 1100 {_ORDER_BY_PROFIT} LIMIT 1
"""
