"""Check that every query with a SQL equivalent returns the same result as its reference SQL."""

import pytest

from tests.comparing import assert_same_table, run_sql
from tillframe.plans import (
    imagery,
    imagery_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
    yields,
    yields_sql,
)
from tillframe.plans.catalog import named_queries

REFERENCE_SQL = [
    (sales.transaction_report, sales_sql.TRANSACTION_REPORT),
    (sales.sales_dashboard, sales_sql.SALES_DASHBOARD),
    (sales.load_transactions, sales_sql.LOADED_RECORDS),
    (sales.ledger_report, sales_sql.LEDGER_REPORT),
    (sales.upload_quality_report, sales_sql.UPLOAD_QUALITY_REPORT),
    (sales.upsert_transactions, sales_sql.MERGED_TRANSACTIONS),
    (sales.sql_over_views, sales_sql.PRODUCT_SALES_BY_REGION),
    (sales.export_results, sales_sql.HIGH_VALUE_TRANSACTIONS),
    (sales.high_value_transactions, sales_sql.HIGH_VALUE_TRANSACTIONS),
    (sales.top_transactions, sales_sql.TOP_TRANSACTIONS),
    (sales.global_metrics, sales_sql.GLOBAL_METRICS),
    (sales.sales_by_region, sales_sql.SALES_BY_REGION),
    (sales.region_sales_ranked, sales_sql.REGION_SALES_RANKED),
    (sales.sales_per_second, sales_sql.SALES_PER_SECOND),
    (sales.suspicious_users, sales_sql.SUSPICIOUS_USERS),
    (sales.most_active_users, sales_sql.MOST_ACTIVE_USERS),
    (sales.top_spenders, sales_sql.TOP_SPENDERS),
    (sales.top_products, sales_sql.TOP_PRODUCTS),
    (sales.top_products_by_region, sales_sql.TOP_PRODUCTS_BY_REGION),
    (sales.trailing_metrics, sales_sql.TRAILING_METRICS),
    (sales.user_sessions, sales_sql.USER_SESSIONS),
    (sales.user_running_totals, sales_sql.USER_RUNNING_TOTALS),
    (sales.rolling_fraud_flags, sales_sql.ROLLING_FRAUD_FLAGS),
    (sales.user_risk_profile, sales_sql.USER_RISK_PROFILE),
    (sales.watermark_loss, sales_sql.WATERMARK_LOSS),
    (streams.stream_transaction_report, sales_sql.TRANSACTION_REPORT),
    (streams.stream_top_transactions, sales_sql.TOP_TRANSACTIONS),
    (streams.stream_running_aggregates, streams_sql.RUNNING_AGGREGATES),
    (streams.stream_batch_totals, streams_sql.BATCH_TOTALS),
    (streams.stream_batch_progress, streams_sql.BATCH_PROGRESS),
    (streams.tumbling_sales, streams_sql.TUMBLING_SALES),
    (streams.sliding_sales, streams_sql.SLIDING_SALES),
    (streams.stream_trailing_metrics, streams_sql.TRAILING_MINUTES),
    (streams.fraud_bursts, streams_sql.FRAUD_BURSTS),
    (streams.stream_live_dashboard, streams_sql.LIVE_DASHBOARD),
    (streams.stream_user_sessions, sales_sql.USER_SESSIONS),
    (streams.stream_user_state, streams_sql.USER_COUNTERS),
    (streams.stream_region_hops, streams_sql.REGION_HOPS),
    (streams.stream_checkpointed, streams_sql.ARCHIVED_SALES),
    (streams.amount_outliers, streams_sql.AMOUNT_OUTLIERS),
    (streams.stream_transactions, streams_sql.PARSED_MESSAGES),
    (streams.stream_message_sales, streams_sql.MESSAGE_SALES),
    (streams.stream_message_report, streams_sql.MESSAGE_REPORT),
    (streams.stream_message_alerts, streams_sql.MESSAGE_ALERTS),
    (streams.stream_plan_scores, streams_sql.PLAN_SCORES),
    (yields.yield_prescription, yields_sql.YIELD_PRESCRIPTION),
    (yields.describe_columns, yields_sql.COLUMN_STATISTICS),
    (yields.histogram, yields_sql.YIELD_HISTOGRAM),
    (yields.feature_profile, yields_sql.FEATURE_PROFILE),
    (yields.feature_target_density, yields_sql.FERTILIZER_YIELD_DENSITY),
    (yields.feature_correlations, yields_sql.FEATURE_CORRELATIONS),
    (yields.select_features, yields_sql.FEATURES_AND_LABEL),
    (yields.train_test_split, yields_sql.TRAIN_TEST_SPLIT),
    (yields.linear_fit, yields_sql.LINEAR_COEFFICIENTS),
    (yields.linear_predict, yields_sql.LINEAR_PREDICTIONS),
    (yields.predict, yields_sql.PLAN_PREDICTIONS),
    (yields.regression_metrics, yields_sql.REGRESSION_METRICS),
    (yields.linear_fit_by_farm, yields_sql.LINEAR_FIT_BY_FARM),
    (yields.what_if_by_farm, yields_sql.FERTILIZER_RESPONSE_BY_FARM),
    (yields.scenario_grid, yields_sql.SCENARIO_GRID),
    (yields.scenario_profit, yields_sql.SCENARIO_PROFIT),
    (yields.feasible_scenarios, yields_sql.FEASIBLE_SCENARIOS),
    (yields.best_scenario, yields_sql.BEST_SCENARIO),
    (yields.top_scenarios, yields_sql.TOP_SCENARIOS),
    (yields.profit_pivot, yields_sql.PROFIT_PIVOT),
    (yields.budget_frontier, yields_sql.BUDGET_FRONTIER),
    (imagery.scene_summary, imagery_sql.SCENE_SUMMARY),
    (imagery.scene_metadata, imagery_sql.SCENE_METADATA),
    (imagery.band_stats, imagery_sql.BAND_STATISTICS),
    (imagery.ndvi, imagery_sql.NDVI_MAP),
    (imagery.ndvi_stats, imagery_sql.NDVI_STATISTICS),
    (imagery.scene_interpretation, imagery_sql.SCENE_INTERPRETATION),
    (imagery.vegetation_mask, imagery_sql.VEGETATION_MASK),
    (imagery.vegetation_cover, imagery_sql.VEGETATION_COVER),
    (imagery.ndvi_classes, imagery_sql.NDVI_CLASSES),
    (imagery.ndvi_overviews, imagery_sql.NDVI_OVERVIEWS),
    (imagery.rgb_composite, imagery_sql.RGB_COMPOSITE),
    (imagery.ground_cell_ndvi, imagery_sql.GROUND_CELL_NDVI),
    (imagery.ndvi_change, imagery_sql.NDVI_CHANGE),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), REFERENCE_SQL, ids=[query.__name__ for query, _ in REFERENCE_SQL]
)


@parametrize_queries
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    expected = run_sql(sql, awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_dir), expected)


@parametrize_queries
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query, sql):
    assert_same_table(query(spark, empty_dir), run_sql(sql, empty_dir))


@pytest.mark.parametrize(
    "name", sorted(set(named_queries()) - {q.__name__ for q, _ in REFERENCE_SQL})
)
def test_query_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    result_df = named_queries()[name](spark, empty_dir)
    if name == "approx_describe_columns":
        assert [row[1:] for row in result_df.collect()] == [(0, *[None] * 6)] * 7
    else:
        assert result_df.isEmpty()
