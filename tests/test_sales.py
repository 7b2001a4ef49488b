"""Tests for sales operator edge cases, approximation error bounds and batch job steps."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from tests.awkward import timestamp_at, make_transaction
from tests.comparing import (
    assert_estimates_quantiles,
    assert_same_rows,
    assert_same_table,
    to_rows,
    run_sql,
)
from tillframe.operators.sales import activity, arrivals, bursts, summaries, windows
from tillframe.plans import sales_sql
from tillframe.sources.tables import (
    load_table,
    read_table,
    create_small_table,
    write_table,
)


@pytest.fixture
def sales(table):
    return lambda *rows: table("shop_transactions", rows)


@pytest.fixture
def eight(sales):
    return sales(
        make_transaction(1, 0, "user_1", 200.00, "North", "prod_100"),
        make_transaction(2, 0.5, "user_1", 200.01, "North", "prod_100"),
        make_transaction(3, 9.999999, "user_1", 10.00, "South", "prod_101"),
        make_transaction(4, 10, "user_1", 500.00, "South", "prod_101"),
        make_transaction(5, 29, "user_2", 400.00, "East", "prod_102"),
        make_transaction(6, 30, "user_2", 400.01, "East", "prod_102"),
        make_transaction(7, 31, "user_2", 500.00, "West", "prod_103"),
        make_transaction(8, 90, "user_3", 50.00, "Centre", "prod_100"),
    )


@pytest.fixture(params=["by block", "by sweep"])
def either_method(request, monkeypatch):
    monkeypatch.setattr(bursts, "has_hot_group", lambda *_: request.param == "by sweep")


def column(df, name):
    return [value for (value,) in to_rows(df.select(name))]


def test_thresholds_are_exclusive(eight):
    assert column(summaries.high_value_transactions(eight), "txn_id") == [2, 4, 5, 6, 7]
    assert column(summaries.high_value_transactions(eight, 400), "txn_id") == [4, 6, 7]
    assert column(summaries.suspicious_users(eight, more_than=3), "user_id") == [
        "user_1"
    ]
    assert column(windows.fraud_bursts(eight), "total_amount") == [910.01]


def test_rankings_are_sorted_with_ties_broken_by_key(eight):
    assert column(summaries.largest_sales(eight), "txn_id") == [4, 7, 6, 5, 2]
    regions_df = summaries.region_sales_ranked(eight)
    products_df = summaries.top_products(eight, 3)
    assert column(regions_df, "total_amount") == [800.01, 510, 500, 400.01, 50]
    assert column(products_df, "product_id") == ["prod_100", "prod_101", "prod_102"]


def test_window_end_is_exclusive(eight):
    south_df = windows.tumbling_sales(eight, sizes=[10]).filter("region = 'South'")
    assert sorted(column(south_df, "window_start")) == [
        timestamp_at(0),
        timestamp_at(10),
    ]
    assert sum(column(windows.sliding_sales(eight), "txn_count")) == 3 * 8


def test_trailing_window_start_is_exclusive(eight):
    assert to_rows(summaries.trailing_metrics(eight)) == [
        (timestamp_at(90), 2, 550, 275, 50, 500, timestamp_at(31))
    ]
    as_of_df = summaries.trailing_metrics(
        eight, span_seconds=10, as_of=str(timestamp_at(10))
    )
    assert column(as_of_df, "txn_count") == [3]


def test_totals_are_exact_to_the_cent(sales):
    amounts = [0.1] * 1000 + [999999999999.99, 0.07, -999999999999.99]
    totals_df = summaries.global_metrics(
        sales(*(make_transaction(n, 0, amount=a) for n, a in enumerate(amounts)))
    )
    assert column(totals_df, "total_amount") == [100.07]


def test_gap_of_exactly_five_minutes_extends_session(sales):
    sales_df = sales(
        make_transaction(1, 0),
        make_transaction(2, 300),
        make_transaction(3, 600.000001),
    )
    assert_same_rows(
        activity.user_sessions(sales_df),
        [
            ("u", timestamp_at(0), timestamp_at(600), 2, 2.0),
            ("u", timestamp_at(600.000001), timestamp_at(900.000001), 1, 1.0),
        ],
    )


def test_sessions_count_duplicates_and_isolate_extreme_amounts(sales):
    sales_df = sales(
        *[make_transaction(1, 0, amount=0.07)] * 2,
        make_transaction(2, 299.999999, amount=math.nan),
        make_transaction(3, 301, amount=-0.29),
        make_transaction(4, 1000, amount=1e307),
        make_transaction(5, 2000, amount=math.inf),
        make_transaction(6, 3000, amount=999999999999.99),
        make_transaction(7, 0, "", None),
        make_transaction(8, 0, None),
        make_transaction(9, None, arrived=0),
    )
    assert sorted(to_rows(activity.user_sessions(sales_df))) == [
        ("", timestamp_at(0), timestamp_at(300), 1, None),
        ("u", timestamp_at(0), timestamp_at(601), 4, -0.15),
        ("u", timestamp_at(1000), timestamp_at(1300), 1, pytest.approx(1e307)),
        ("u", timestamp_at(2000), timestamp_at(2300), 1, None),
        ("u", timestamp_at(3000), timestamp_at(3300), 1, 999999999999.99),
    ]


def test_risk_profile_counts_duplicates_and_rows_with_nulls(sales):
    sales_df = sales(
        *[make_transaction(1, 29.999999, amount=400.01)] * 4,
        make_transaction(2, 30, amount=400.0, region="north"),
        make_transaction(3, 330, amount=math.inf, region=None),
        make_transaction(4, 630.000001, region=""),
        *[make_transaction(5, None, arrived=0)] * 5,
        make_transaction(6, None, "untimed", math.nan, None, arrived=0),
        make_transaction(7, 0, "", None),
        make_transaction(8, 0, None),
    )
    assert_same_rows(
        activity.user_risk_profile(sales_df),
        [
            ("u", 12, 2006.04, 4, 3, 1, 4, 2),
            ("untimed", 1, None, 0, 0, 0, 0, 0),
            ("", 1, None, 0, 1, 0, 1, 1),
        ],
    )


@pytest.mark.parametrize(("burst", "gap"), [(30, 300), (30, 30), (7, 20), (13, 45)])
def test_burst_and_session_counts_match_python_reference(spark, burst, gap):
    rng = random.Random(0)
    epoch = datetime(1970, 1, 1)
    visit_starts = [rng.randrange(-9000, 9000) for _ in range(60)]
    times = sorted(
        start + rng.randrange(120) for start in visit_starts for _ in range(12)
    )
    rows = [("u", epoch + timedelta(seconds=time), 1.0, "North") for time in times]
    schema = "user_id string, ts timestamp_ntz, amount double, region string"
    profile = activity.user_risk_profile(
        create_small_table(spark, rows, schema),
        burst_seconds=burst,
        more_than=2,
        gap_seconds=gap,
    ).first()
    window_counts = Counter(time // burst for time in times).values()
    assert profile.burst_windows == sum(count > 2 for count in window_counts)
    assert profile.peak_window_count == max(window_counts)
    assert profile.session_count == 1 + sum(b - a > gap for a, b in pairwise(times))


def test_rolling_window_includes_ties_and_excludes_start(sales, either_method):
    sales_df = sales(
        *(
            make_transaction(n, time)
            for n, time in enumerate([15, 15.000001, 44, 45, 45])
        )
    )
    assert_same_rows(
        bursts.rolling_fraud_flags(sales_df),
        [
            (txn_id, "u", timestamp_at(45), 4, 4.0, timestamp_at(15.000001))
            for txn_id in (3, 4)
        ],
    )


def test_extreme_amount_does_not_affect_other_windows(sales, either_method):
    burst_rows = [make_transaction(n, 100 + n, amount=0.01) for n in range(4)]
    outlier_rows = [
        make_transaction(10, 0, amount=1e20),
        make_transaction(11, 110, amount=1e20),
    ]
    flags_df = bursts.rolling_fraud_flags(sales(*burst_rows, *outlier_rows))
    assert_same_rows(flags_df.select("txn_id", "span_total"), [(3, 0.04), (11, 1e20)])


def test_extreme_amounts_are_summed_without_precision_loss_in_later_windows(
    sales, either_method
):
    amounts = [1e307, 1, 1, 1e26, 1, 0.01, -0.02, 0.04, -1e40]
    sales_df = sales(
        *(
            make_transaction(n, 8 * n, amount=float(amount))
            for n, amount in enumerate(amounts)
        )
    )
    totals_df = bursts.rolling_fraud_flags(sales_df).select("txn_id", "span_total")
    assert_same_rows(
        totals_df, [(3, 1e307), (4, 1e26), (5, 1e26), (6, 1e26), (7, 1.03), (8, -1e40)]
    )
    assert totals_df.filter("txn_id = 7").first().span_total == 1.03
    assert summaries.global_metrics(sales_df).first().total_amount == pytest.approx(
        1e307
    )


def test_both_burst_detection_strategies_match_reference_sql(
    spark, awkward_dir, either_method
):
    flags_df = bursts.rolling_fraud_flags(
        load_table(spark, awkward_dir, "shop_transactions")
    )
    assert_same_table(flags_df, run_sql(sales_sql.ROLLING_FRAUD_FLAGS, awkward_dir))


def test_detects_burst_across_block_boundary(sales, either_method):
    sales_df = sales(
        *(
            make_transaction(n, time)
            for n, time in enumerate([270, 270.000001, 280, 299, 300])
        )
    )
    flags_df = bursts.rolling_fraud_flags(sales_df.union(sales_df))
    assert_same_rows(
        flags_df.select("txn_id", "span_count", "span_first_ts"),
        [(3, 4, timestamp_at(270)), (4, 4, timestamp_at(270.000001))],
    )


def test_sale_is_late_once_watermark_delay_has_elapsed(sales):
    sales_df = sales(
        make_transaction(1, 15, arrived=20),
        make_transaction(2, 9, arrived=20),
        make_transaction(3, 9, arrived=19),
    )
    loss_df = arrivals.watermark_loss(sales_df, delays=[5, 6])
    assert_same_rows(loss_df.select("delay_seconds", "late_count"), [(5, 1), (6, 0)])


def test_approx_arrival_delays_are_within_error_bounds(spark, sample_dir):
    groups = defaultdict(list)
    table = load_table(spark, sample_dir, "shop_transactions")
    for _, ts, _, _, _, region, arrived_at in to_rows(table.dropna(subset="ts")):
        hour = arrived_at.replace(minute=0, second=0, microsecond=0)
        groups[hour, region].append((arrived_at - ts).total_seconds())
    for hour, region, count, max_delay, *estimates in to_rows(
        arrivals.approx_arrival_delays(table)
    ):
        delays = groups.pop((hour, region))
        assert (count, max_delay) == (len(delays), max(delays))
        assert_estimates_quantiles(estimates, delays, [0.5, 0.95, 0.99])
    assert not groups


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, request, folder
):
    table = load_table(spark, request.getfixturevalue(folder), "shop_transactions")
    groups = defaultdict(list)
    for _, ts, user, product, _, region, _ in to_rows(table.dropna(subset="ts")):
        hour = ts.replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            groups[*period, region].append((user, product))

    estimates_df = summaries.approx_active_users(table)
    for *key, count, est_users, est_products in to_rows(estimates_df):
        group_rows = groups.pop(tuple(key))
        assert count == len(group_rows)
        for estimate, values in zip((est_users, est_products), zip(*group_rows)):
            assert math.isclose(estimate, len(set(values) - {None}), rel_tol=0.05)
    assert not groups
    with_duplicates_df = summaries.approx_active_users(
        table.union(table).repartition(5)
    )
    assert_same_rows(
        with_duplicates_df.drop("txn_count"), to_rows(estimates_df.drop("txn_count"))
    )
