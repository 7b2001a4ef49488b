"""Sales summaries and rankings.

Rows are not deduplicated, NaN and infinite amounts are treated as null, and keys match exactly,
with null as its own group. :func:`summarise` supports batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.clock import (
    DAY,
    HOUR,
    epoch_micros,
    floor_to_window,
    from_epoch_micros,
    format_timestamp,
    interval_seconds,
)
from tillframe.functions.columns import ColumnOrName
from tillframe.functions.numbers import (
    cents,
    finite,
    from_cents,
    is_finite,
    money_sum,
    percent,
)
from tillframe.operators.joins import join_null_safe, union_with_labels
from tillframe.operators.ranking import (
    descending_order,
    add_global_rank,
    top_k,
    top_k_per_group,
)
from tillframe.workspace import checkpoint

SALE_COLUMNS = ("txn_id", "ts", "user_id", "product_id", "amount", "region")
# Sales rank by amount descending; the remaining columns break ties, even when IDs are missing.
SALE_RANKING = ("amount", "txn_id", "ts", "user_id", "product_id", "region")
HIGH_VALUE_THRESHOLD = 200.0
OUTLIER_THRESHOLD = 400.0
SUSPICIOUS_COUNT = 5
TOP_SALES = 10
TOP_PRODUCTS = 5

TOTAL_MEASURES = ("txn_count", "total_amount")
BASIC_MEASURES = (*TOTAL_MEASURES, "mean_amount")
AMOUNT_RANGE = ("min_amount", "max_amount")
TIME_RANGE = ("first_ts", "last_ts")
ALL_MEASURES = (*BASIC_MEASURES, *AMOUNT_RANGE, *TIME_RANGE)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

_MEASURES: dict[str, Callable[[], Column]] = {
    "txn_count": lambda: F.count("*"),
    "total_amount": lambda: money_sum("amount"),
    "mean_amount": lambda: from_cents(F.sum(cents("amount")))
    / F.count(cents("amount")),
    "min_amount": lambda: F.min(finite("amount")),
    "max_amount": lambda: F.max(finite("amount")),
    "first_ts": lambda: F.min("ts"),
    "last_ts": lambda: F.max("ts"),
}


def summarise(
    sales: DataFrame,
    by: Sequence[ColumnOrName],
    measures: Sequence[str] = BASIC_MEASURES,
) -> DataFrame:
    """Compute the named measures per group. Map-side aggregation avoids skew from hot keys."""
    return sales.groupBy(*by).agg(*(_MEASURES[name]().alias(name) for name in measures))


def amount_above(threshold: float) -> Column:
    """Return a predicate matching finite amounts strictly above the threshold."""
    return (F.col("amount") > threshold) & is_finite("amount")


def high_value_transactions(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return all sales strictly above the threshold."""
    return sales.filter(amount_above(threshold)).select(*SALE_COLUMNS)


def largest_sales(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, k: int = TOP_SALES
) -> DataFrame:
    """Return the ``k`` largest sales above the threshold, breaking ties by ``txn_id``."""
    return top_k(
        high_value_transactions(sales, threshold), descending_order(*SALE_RANKING), k
    )


def format_sale_listing(ranked_sales: DataFrame) -> DataFrame:
    """Format ranked sales for a report, omitting ``txn_id`` and showing event time to the second."""
    event_time = format_timestamp("ts").alias("event_time")
    return ranked_sales.select(
        "rank_no", event_time, "user_id", "product_id", "amount", "region"
    )


def top_transactions(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, k: int = TOP_SALES
) -> DataFrame:
    """Return the ``k`` largest sales above the threshold, formatted for a report."""
    return format_sale_listing(largest_sales(sales, threshold, k))


def global_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate all sales into one row of measures, even if the input is empty."""
    return summarise(sales, [], ALL_MEASURES)


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Compute the count, total and mean per region."""
    return summarise(sales, ["region"])


def rank_regions(region_summaries: DataFrame) -> DataFrame:
    """Rank region summaries by total amount, descending."""
    return add_global_rank(region_summaries, descending_order("total_amount", "region"))


def region_sales_ranked(sales: DataFrame) -> DataFrame:
    """Rank regions by total sales, including the count, mean, minimum and maximum."""
    return rank_regions(summarise(sales, ["region"], (*BASIC_MEASURES, *AMOUNT_RANGE)))


def sales_per_second(sales: DataFrame) -> DataFrame:
    """Compute the count, total and mean per second and region, formatting times after aggregation."""
    per_second = summarise(
        sales, [floor_to_window("ts", 1).alias("event_time"), "region"]
    )
    return per_second.withColumn("event_time", format_timestamp("event_time"))


def frequent_users(sales: DataFrame, more_than: int) -> DataFrame:
    """Summarise users whose all-time transaction count exceeds ``more_than``."""
    user_summaries = summarise(sales, ["user_id"], (*BASIC_MEASURES, *TIME_RANGE))
    return user_summaries.filter(F.col("txn_count") > more_than)


def rank_users(user_summaries: DataFrame) -> DataFrame:
    """Rank user summaries by transaction count, descending."""
    return add_global_rank(user_summaries, descending_order("txn_count", "user_id"))


def suspicious_users(sales: DataFrame, more_than: int = SUSPICIOUS_COUNT) -> DataFrame:
    """Return all users whose transaction count exceeds ``more_than``, ranked by count."""
    return rank_users(frequent_users(sales, more_than))


def most_active_users(sales: DataFrame, k: int = 10, more_than: int = 3) -> DataFrame:
    """Return the top ``k`` users by transaction count, among those exceeding ``more_than``."""
    return top_k(
        frequent_users(sales, more_than), descending_order("txn_count", "user_id"), k
    )


def top_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` products by transaction count, regardless of revenue."""
    return top_k(
        summarise(sales, ["product_id"]), descending_order("txn_count", "product_id"), k
    )


def top_spenders(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users by spend, ignoring sales without a user or a finite amount."""
    valid_sales = sales.filter(F.col("user_id").isNotNull() & is_finite("amount"))
    user_totals = summarise(valid_sales, ["user_id"], ("total_amount", "txn_count"))
    return top_k(user_totals, descending_order("total_amount", "user_id"), k)


def top_products_by_region(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return each region's top ``k`` products by count, with their share of its transactions."""
    product_summaries = checkpoint(summarise(sales, ["region", "product_id"]))
    ranked_products = top_k_per_group(
        product_summaries, ["region"], descending_order("txn_count", "product_id"), k
    )
    region_counts = product_summaries.groupBy("region").agg(
        F.sum("txn_count").alias("region_count")
    )
    share = percent("txn_count", "region_count").alias("share_percent")
    with_totals = join_null_safe(ranked_products, region_counts, ["region"])
    return with_totals.select("region", "rank_no", "product_id", *BASIC_MEASURES, share)


def union_report_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four transaction report results, labelling each in the ``result`` column."""
    sale_columns = ("event_time", "user_id", "product_id", "amount", "region")
    row_no = F.col("rank_no").alias("row_no")
    return union_with_labels(results, "result").select(
        "result", row_no, *sale_columns, *ALL_MEASURES
    )


def dashboard_panels(sales: DataFrame, num_products: int = 3) -> DataFrame:
    """Union overall metrics, regions, most active users and top products, labelled by panel."""
    panels = {
        "overall": global_metrics(sales).withColumn("rank_no", F.lit(1).cast("bigint")),
        "regions": rank_regions(sales_by_region(sales)).withColumnRenamed(
            "region", "label"
        ),
        "active_users": most_active_users(sales).withColumnRenamed("user_id", "label"),
        "top_products": top_products(sales, num_products).withColumnRenamed(
            "product_id", "label"
        ),
    }
    row_no = F.col("rank_no").alias("row_no")
    return union_with_labels(panels, "panel").select(
        "panel", row_no, "label", *ALL_MEASURES
    )


def trailing_metrics(
    sales: DataFrame, span_seconds: int = 60, as_of: str | None = None
) -> DataFrame:
    """Aggregate the trailing window ending at ``as_of`` (default: the latest sale) into one row.

    The end time is resolved to a literal first, so predicate pushdown can skip older files.
    """
    if as_of is None:
        latest_micros = sales.agg(epoch_micros(F.max("ts"))).first()[0]
        end_ts = from_epoch_micros(F.lit(latest_micros).cast("bigint"))
    else:
        end_ts = F.lit(as_of).cast("timestamp_ntz")
    recent_sales = sales.filter(
        (F.col("ts") > end_ts - interval_seconds(span_seconds))
        & (F.col("ts") <= end_ts)
    )
    return summarise(
        recent_sales, [], (*BASIC_MEASURES, *AMOUNT_RANGE, "first_ts")
    ).select(end_ts.alias("as_of"), "*")


def approx_active_users(sales: DataFrame) -> DataFrame:
    """Estimate distinct users and products per region by hour, by day and over all time.

    HyperLogLog sketches are built once at the hourly grain, then merged for the coarser grains.
    """
    estimate_aliases = {"user_id": "est_users", "product_id": "est_products"}
    hourly_sketches = (
        sales.filter(F.col("ts").isNotNull())
        .groupBy(floor_to_window("ts", HOUR).alias("hour"), "region")
        .agg(
            F.count("*").alias("txn_count"),
            *(_hll_sketch(key).alias(key) for key in estimate_aliases),
        )
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_to_window("hour", DAY),
        "all": F.lit(None),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            *(
                _hll_estimate(F.hll_union_agg(key)).alias(name)
                for key, name in estimate_aliases.items()
            ),
        )
    )


def _hll_sketch(key: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)), SKETCH_PRECISION
    )


def _hll_estimate(sketch: Column) -> Column:
    # Union the sketch with itself to make the estimate independent of input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
