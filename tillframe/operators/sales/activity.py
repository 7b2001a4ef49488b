"""Per-user activity over time: sessions, running totals, risk profile and region hops.

The data is skewed: one user may account for a third of all sales, so no operator here sorts a
user's sales in a single task. They either pre-aggregate into fixed time buckets or use
:func:`add_running_measures`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.clock import (
    MINUTE,
    epoch_micros,
    floor_to_window,
    interval_seconds,
    seconds_between,
)
from tillframe.functions.numbers import cents, from_cents, money_sum
from tillframe.operators.joins import union_all
from tillframe.operators.running import (
    preceding_max,
    lag_value,
    add_running_measures,
    running_sum,
)
from tillframe.operators.sales.summaries import (
    OUTLIER_THRESHOLD,
    TIME_RANGE,
    TOTAL_MEASURES,
    amount_above,
    summarise,
)
from tillframe.operators.sales.windows import BURST_LIMIT, BURST_SECONDS
from tillframe.session import SHUFFLE_PARTITIONS

SESSION_GAP_SECONDS = 5 * MINUTE
HOP_SECONDS = 30
# More burst windows per bucket mean fewer rows to shuffle, but wider rows in memory.
MAX_WINDOWS_PER_CELL = 4


def filter_sales_with_user_and_time(sales: DataFrame) -> DataFrame:
    """Return sales with a non-null user ID and event time."""
    return sales.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def user_sessions(
    sales: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's sales, splitting on inactivity longer than ``gap_seconds``."""
    return merge_sessions(
        _repartition_by_user(build_partial_sessions(sales, gap_seconds))
    )


def build_partial_sessions(
    sales: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build one partial session per user and time bucket of ``gap_seconds``.

    Sales in the same bucket are always less than the gap apart, so they share a session. This caps
    a user's rows at the number of buckets, regardless of sales volume. Spark's built-in
    ``session_window`` would instead shuffle all of a user's sales to one task.
    """
    time_bucket = floor_to_window("ts", gap_seconds)
    return summarise(
        filter_sales_with_user_and_time(sales),
        ["user_id", time_bucket],
        (*TOTAL_MEASURES, *TIME_RANGE),
    ).select(
        "user_id",
        F.col("first_ts").alias("session_start"),
        (F.col("last_ts") + interval_seconds(gap_seconds)).alias("session_end"),
        *TOTAL_MEASURES,
    )


def _repartition_by_user(partial_sessions: DataFrame) -> DataFrame:
    """Repartition partial sessions by user so that merging needs no further shuffle.

    Rows are shuffled with a duration and whole cents, which compress better than a second timestamp
    and a fractional amount. Adaptive query execution sizes tasks by compressed bytes and would then
    sort more rows per task, so the partition count is pinned to the configured value.
    """
    num_partitions = int(partial_sessions.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    duration = (F.col("session_end") - F.col("session_start")).alias("length")
    compact_sessions = partial_sessions.select(
        "user_id",
        duration,
        "txn_count",
        cents("total_amount").alias("cents"),
        "session_start",
    )
    return compact_sessions.repartition(num_partitions, "user_id").select(
        "user_id",
        "session_start",
        (F.col("session_start") + F.col("length")).alias("session_end"),
        "txn_count",
        from_cents("cents").alias("total_amount"),
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's contiguous or overlapping sessions."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("session_start") > previous_max_end, F.lit(True))
    return (
        partial_sessions.withColumn("opens_session", is_new_session)
        .withColumn("session_no", F.count_if("opens_session").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("txn_count").alias("txn_count"),
            money_sum("total_amount").alias("total_amount"),
        )
        .drop("session_no")
    )


def user_running_totals(sales: DataFrame) -> DataFrame:
    """Compute each user's running count, running spend and time since the previous sale.

    Sales are deduplicated and ordered by event time.
    """
    valid_sales = filter_sales_with_user_and_time(sales).select(
        "txn_id", "user_id", "ts", "amount"
    )
    totals = add_running_measures(
        valid_sales.withColumn("micros", epoch_micros("ts")),
        by=["user_id"],
        order=["micros", "txn_id"],
        measures={
            "running_count": running_sum(F.lit(1)),
            "running_cents": running_sum(cents("amount")),
            "previous_ts": preceding_max("ts"),
        },
        distinct=True,
        row_count=sales.count(),
    )
    return totals.select(
        "txn_id",
        "user_id",
        "ts",
        "running_count",
        from_cents(F.coalesce("running_cents", F.lit(0))).alias("running_total"),
        seconds_between("previous_ts", "ts").alias("gap_seconds"),
    )


def user_risk_profile(
    sales: DataFrame,
    outlier_amount: float = OUTLIER_THRESHOLD,
    burst_seconds: int = BURST_SECONDS,
    more_than: int = BURST_LIMIT,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Build one risk profile per non-null user: volume, outliers, regions, bursts and sessions.

    Totals need no timestamps, so they are pre-aggregated by region. Bursts and sessions need no
    amounts, so they are pre-aggregated by time bucket. The two are unioned and shuffled once by user.
    """
    if burst_seconds > gap_seconds:
        raise ValueError("A burst window cannot be longer than the session gap")
    region_totals = (
        sales.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "region")
        .agg(
            F.col("region").isNotNull().alias("has_region"),
            F.count("*").alias("sales"),
            F.sum(cents("amount")).alias("cents"),
            F.count_if(amount_above(outlier_amount)).alias("outliers"),
        )
        .drop("region")
    )
    burst_buckets = _aggregate_burst_buckets(
        sales, burst_seconds, more_than, gap_seconds
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_sale_ts = F.lag("first_ts").over(user_window) + F.lag("length").over(
        user_window
    )
    exceeds_gap = F.col("first_ts") > previous_sale_ts + interval_seconds(gap_seconds)
    return (
        union_all([burst_buckets, region_totals])
        .withColumn(
            "opens_session", F.coalesce(exceeds_gap, F.col("first_ts").isNotNull())
        )
        .groupBy("user_id")
        .agg(
            F.sum("sales").alias("txn_count"),
            from_cents(F.sum("cents")).alias("total_amount"),
            F.sum("outliers").alias("outlier_count"),
            F.count_if("has_region").alias("region_count"),
            F.coalesce(F.sum("bursts"), F.lit(0)).alias("burst_windows"),
            F.coalesce(F.max("peak"), F.lit(0)).alias("peak_window_count"),
            F.count_if("opens_session").alias("session_count"),
        )
    )


def _aggregate_burst_buckets(
    sales: DataFrame, burst_seconds: int, more_than: int, gap_seconds: int
) -> DataFrame:
    """Compute the burst count, peak window count and time range per user and time bucket.

    A bucket spans a whole number of burst windows and is no longer than the session gap, so its
    sales share a session.
    """
    windows_per_bucket = min(gap_seconds // burst_seconds, MAX_WINDOWS_PER_CELL)
    window_counts = [
        F.count_if(F.col("window_no") == window_no)
        for window_no in range(windows_per_bucket)
    ]
    return (
        filter_sales_with_user_and_time(sales)
        .withColumn("cell", floor_to_window("ts", windows_per_bucket * burst_seconds))
        .withColumn("window_no", F.floor(seconds_between("cell", "ts") / burst_seconds))
        .groupBy("user_id", "cell")
        .agg(
            sum((count > more_than).cast("int") for count in window_counts).alias(
                "bursts"
            ),
            F.greatest(F.lit(0), *window_counts).alias("peak"),
            (F.max("ts") - F.min("ts")).alias("length"),
            F.min("ts").alias("first_ts"),
        )
        .drop("cell")
    )


def select_purchases_with_region(sales: DataFrame) -> DataFrame:
    """Select sales with a user, region and event time, adding arrival time in epoch microseconds."""
    sales_with_region = filter_sales_with_user_and_time(sales).filter(
        F.col("region").isNotNull()
    )
    arrival_micros = epoch_micros("arrived_at").alias("arrival")
    return sales_with_region.select("user_id", arrival_micros, "txn_id", "region", "ts")


def region_hops(
    purchases: DataFrame,
    within_seconds: int = HOP_SECONDS,
    row_count: int | None = None,
) -> DataFrame:
    """Find purchases within ``within_seconds`` of the user's previous one, but in another region.

    Expects the output of :func:`select_purchases_with_region`. Purchases are deduplicated and
    ordered by arrival time. Passing an approximate ``row_count`` avoids a scan.
    """
    purchase_pairs = add_running_measures(
        purchases,
        by=["user_id"],
        order=["arrival", "txn_id"],
        measures={"before": lag_value(F.struct("txn_id", "region", "ts"))},
        distinct=True,
        row_count=row_count,
    ).select(
        "txn_id",
        "user_id",
        "region",
        F.col("before.txn_id").alias("previous_txn_id"),
        F.col("before.region").alias("previous_region"),
        seconds_between("before.ts", "ts").alias("gap_seconds"),
    )
    region_changed = F.col("region") != F.col("previous_region")
    return purchase_pairs.filter(
        region_changed & (F.abs("gap_seconds") <= within_seconds)
    )
