"""Batch queries over sales and uploaded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.jobs import sales as jobs
from tillframe.operators.joins import union_all
from tillframe.operators.sales import activity, arrivals, bursts, summaries, uploads
from tillframe.sources import exports, tables
from tillframe.sources.tables import load_table, get_table_path
from tillframe.workspace import create_scratch_folder

PRODUCT_SALES_BY_REGION = """
    SELECT region, product_id, count(*) AS txn_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM transactions
    GROUP BY region, product_id
"""


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_transactions")


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top sales, region totals, suspicious users and top products, read back from CSV."""
    source_path = get_table_path(data_dir, "shop_transactions")
    outputs = jobs.transaction_report(
        spark, source_path, create_scratch_folder(spark, "report")
    )
    return summaries.union_report_results(outputs.read_all())


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panels: overall metrics, regions, most active users and top products."""
    source_path = get_table_path(data_dir, "shop_transactions")
    return jobs.sales_dashboard(
        spark, source_path, create_scratch_folder(spark, "dashboard")
    ).read("panels")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded records and return the union of valid and quarantined rows with statuses."""
    source_path = get_table_path(data_dir, "txn_records")
    outputs = jobs.load_transactions(
        spark, source_path, create_scratch_folder(spark, "load")
    )
    valid_records = outputs.read("transactions").withColumn("status", F.lit(uploads.OK))
    records = union_all([valid_records, outputs.read("quarantine")])
    return records.select("record_id", "status", *summaries.SALE_COLUMNS)


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records, rejected records and already ingested sales per uploaded file."""
    records = load_table(spark, data_dir, "txn_records")
    return uploads.upload_quality_report(records, _load_sales(spark, data_dir))


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded sales and corrections into the ledger and return the merged sales."""
    sales_path, records_path = (
        get_table_path(data_dir, name) for name in ("shop_transactions", "txn_records")
    )
    ledger = jobs.upsert_transactions(
        spark, sales_path, records_path, create_scratch_folder(spark, "ledger")
    )
    return ledger.sales.read().drop("record_id")


def ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction report after upserting uploaded records, read back from CSV."""
    sales_path, records_path = (
        get_table_path(data_dir, name) for name in ("shop_transactions", "txn_records")
    )
    outputs = jobs.ledger_report(
        spark, sales_path, records_path, create_scratch_folder(spark, "ledger")
    )
    return summaries.union_report_results(outputs.read_all())


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a named view with SQL for the sales count and time range per region and product."""
    sales = _load_sales(spark, data_dir)
    return tables.sql_over_views(spark, PRODUCT_SALES_BY_REGION, transactions=sales)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales above 200 as CSV to a run folder and read them back."""
    results = {"high_value": high_value_transactions(spark, data_dir)}
    return exports.export_results(results, create_scratch_folder(spark, "export")).read(
        "high_value"
    )


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with an amount above 200."""
    return summaries.high_value_transactions(_load_sales(spark, data_dir))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest sales with an amount above 200."""
    return summaries.top_transactions(_load_sales(spark, data_dir))


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total, mean, min, max and time range of all sales."""
    return summaries.global_metrics(_load_sales(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count, total and mean per region."""
    return summaries.sales_by_region(_load_sales(spark, data_dir))


def region_sales_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total sales, including the count and the mean, min and max amount."""
    regions = summaries.region_sales_ranked(_load_sales(spark, data_dir))
    return regions.select(
        "region", "rank_no", *summaries.BASIC_MEASURES, *summaries.AMOUNT_RANGE
    )


def sales_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count, total and mean per second and region."""
    return summaries.sales_per_second(_load_sales(spark, data_dir))


def suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than three transactions in total, ranked by count."""
    users = summaries.suspicious_users(_load_sales(spark, data_dir), more_than=3)
    return users.select(
        "user_id", "rank_no", *summaries.BASIC_MEASURES, *summaries.TIME_RANGE
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by transaction count, among those with more than three."""
    return summaries.most_active_users(_load_sales(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by total spend."""
    spenders = summaries.top_spenders(_load_sales(spark, data_dir))
    return spenders.withColumn("rank_no", F.col("rank_no").cast("int"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales count."""
    return summaries.top_products(_load_sales(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five products by sales count, with revenue and share of sales."""
    return summaries.top_products_by_region(_load_sales(spark, data_dir))


def trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over the 60-second window ending at the latest sale."""
    return summaries.trailing_metrics(_load_sales(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts per region by hour, by day and overall."""
    return summaries.approx_active_users(_load_sales(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's transactions into sessions, splitting on gaps longer than five minutes."""
    return activity.user_sessions(_load_sales(spark, data_dir))


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cumulative count and spend after every transaction."""
    return activity.user_running_totals(_load_sales(spark, data_dir))


def rolling_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions where the user's count in a rolling 30-second window exceeds three."""
    return bursts.rolling_fraud_flags(_load_sales(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile per user: volume, amount outliers, regions, bursts and sessions."""
    return activity.user_risk_profile(_load_sales(spark, data_dir))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late sales that each watermark delay would drop, per region."""
    return arrivals.watermark_loss(_load_sales(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival, per hour and region."""
    return arrivals.approx_arrival_delays(_load_sales(spark, data_dir))
