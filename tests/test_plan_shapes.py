"""Tests for physical plan properties that affect scalability: shuffles, pushdown and skew."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.comparing import measure_shuffle_bytes, largest_task_share, to_rows
from tillframe.operators.sales import activity, bursts
from tillframe.plans import imagery, sales, yields
from tillframe.session import temporary_settings

# Maximum number of shuffles allowed in each query's final plan.
EXPECTED_SHUFFLES = {
    sales.high_value_transactions: 0,
    sales.top_transactions: 0,
    sales.sales_per_second: 1,
    sales.top_spenders: 1,
    sales.approx_arrival_delays: 1,
    sales.rolling_fraud_flags: 1,
    sales.watermark_loss: 1,
    sales.user_sessions: 2,
    sales.approx_active_users: 2,
    sales.user_risk_profile: 3,
    yields.linear_predict: 0,
    yields.linear_fit_by_farm: 1,
    yields.best_scenario: 2,
    yields.top_scenarios: 2,
    imagery.ndvi: 0,
    imagery.rgb_composite: 0,
    imagery.ndvi_classes: 1,
    imagery.ground_cell_ndvi: 1,
    imagery.ndvi_change: 2,
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def scattered_sales(table):
    """Return an hour of sparse sales across many users, so pre-aggregation has little effect."""
    rng = random.Random(0)
    rows = [
        awkward.make_transaction(
            n,
            n / 6 + rng.random(),
            f"u{rng.randrange(2000)}",
            rng.randrange(9999) / 100,
        )
        for n in range(20_000)
    ]
    return table("shop_transactions", rows)


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLES, ids=[query.__name__ for query in EXPECTED_SHUFFLES]
)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[query]
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "pushed", "columns"),
    [
        (sales.top_transactions, "GreaterThan(amount,200.0)", 6),
        (sales.trailing_metrics, "GreaterThan(ts,", 2),
        (sales.top_spenders, "IsNotNull(user_id)", 2),
        (yields.feature_target_density, "IsNotNull(tch)", 2),
        (imagery.ground_cell_ndvi, "GreaterThan(b6,0)", 6),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, query, pushed, columns
):
    plan = plan_of(query(spark, sample_dir), "formatted")
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == columns


@pytest.mark.parametrize("query", [yields.best_scenario, yields.feasible_scenarios])
def test_scenario_search_distributes_small_input_across_tasks(spark, sample_dir, query):
    assert largest_task_share(query(spark, sample_dir)) < 0.3


@pytest.mark.parametrize(
    "operator", [activity.user_running_totals, bursts.rolling_fraud_flags]
)
def test_hot_key_with_identical_timestamps_does_not_skew_tasks(table, operator):
    single_txn_df = table("shop_transactions", [awkward.make_transaction(0, 0)])
    skewed_df = single_txn_df.withColumn(
        "txn_id", F.explode(F.sequence(F.lit(1), F.lit(30_000)))
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(single_txn_df.sparkSession, no_coalesce_conf):
        result_df = operator(skewed_df)
        assert result_df.count() == 30_000
        assert largest_task_share(result_df) < 0.4


def test_risk_profile_limits_shuffle_bytes_per_transaction(scattered_sales):
    profile_df = activity.user_risk_profile(scattered_sales)
    assert 0 < measure_shuffle_bytes(profile_df) / scattered_sales.count() < 50


def test_user_sessions_shuffle_less_than_baseline_without_adding_skew(scattered_sales):
    sessions_df = activity.user_sessions(scattered_sales)
    baseline_df = activity.merge_sessions(
        activity.build_partial_sessions(scattered_sales)
    )
    assert sorted(to_rows(sessions_df)) == sorted(to_rows(baseline_df))
    assert measure_shuffle_bytes(sessions_df) < 0.95 * measure_shuffle_bytes(
        baseline_df
    )
    assert largest_task_share(sessions_df) <= largest_task_share(baseline_df)
