"""Queries that run a streaming job over a stored table until all rows are processed."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillframe.functions.clock import DAY, HOUR
from tillframe.operators.sales.summaries import SALE_COLUMNS, union_report_results
from tillframe.sources.streams import TableReplay, stream_table
from tillframe.sources.tables import load_table
from tillframe.streaming import fields, ingest, messages, totals, users, windows
from tillframe.streaming.job import StreamJob
from tillframe.workspace import create_scratch_folder

Job = TypeVar("Job", bound=StreamJob)

# The watermark only advances between micro-batches, so this determines which late sales are dropped.
LATE_DATA_SPAN = 4 * HOUR


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Job],
    table: str = "shop_transactions",
    **options: DataFrame,
) -> Job:
    """Run a job over all available input. Its result must not depend on input order."""
    stream = stream_table(spark, data_dir, table)
    return job(stream, create_scratch_folder(spark, "stream"), **options).catch_up()


def _replay_with_restart(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Job],
    *columns: str,
    span: int = DAY,
) -> Job:
    """Replay one micro-batch per ``span`` seconds of arrival time, restarting the job halfway."""
    output_dir = create_scratch_folder(spark, "stream")
    sales = load_table(spark, data_dir, "shop_transactions").select(
        *columns, "arrived_at"
    )
    replay = TableReplay(sales, span)
    batch_writers = [partial(replay.land, period) for period in replay.periods]
    midpoint = len(batch_writers) // 2
    job(replay.stream, output_dir).keep_up(batch_writers[:midpoint])
    return job(replay.stream, output_dir).keep_up(batch_writers[midpoint:])


def _finalize_job(job: Job) -> Job:
    job.conclude()
    return job


def stream_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming transaction report and read back its final CSV export."""
    report = _run_to_completion(spark, data_dir, totals.TransactionReport)
    return union_report_results(report.export().read_all())


def stream_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the ten largest sales with an amount above 200."""
    return _run_to_completion(spark, data_dir, totals.TopTransactions).result()


def stream_running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running aggregates over the stream for each region, user and product."""
    return _run_to_completion(spark, data_dir, totals.RunningAggregates).result()


def stream_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products with at least 0.5% of sales using a bounded-size sketch."""
    return _run_to_completion(spark, data_dir, totals.FrequentKeys).result()


def stream_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count and total per region for each two-second arrival-time batch."""
    return _run_to_completion(spark, data_dir, windows.BatchTotals).result()


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, event count and region count of each two-second arrival-time batch."""
    return _finalize_job(
        _run_to_completion(spark, data_dir, windows.BatchProgress)
    ).result()


def tumbling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per region in tumbling windows of 10, 20, 30 and 60 seconds."""
    return _run_to_completion(spark, data_dir, windows.TumblingSales).result()


def sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per region in 30-second windows that slide every 10 seconds."""
    return _run_to_completion(spark, data_dir, windows.SlidingSales).result()


def stream_trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales metrics in trailing 60-second windows that slide every 10 seconds."""
    return _run_to_completion(spark, data_dir, windows.TrailingMetrics).result()


def fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with more than three transactions in a 30-second tumbling window."""
    return _run_to_completion(spark, data_dir, windows.FraudBursts).result()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each ten-second window once, using a five-second watermark delay.

    Each replayed micro-batch covers four hours of arrival time. A sale is dropped if an earlier
    micro-batch advanced the watermark far enough to close its window.
    """
    columns = ("ts", "amount", "region")
    job = _replay_with_restart(
        spark, data_dir, windows.ClosedWindows, *columns, span=LATE_DATA_SPAN
    )
    return _finalize_job(job).result()


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's sales count, mean amount and top three products by sales count."""
    return _run_to_completion(spark, data_dir, windows.LiveDashboard).result()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build user sessions, extending or merging them when late sales arrive."""
    return _run_to_completion(spark, data_dir, users.UserSessions).result()


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's transaction count and spend, alerting on their fourth transaction."""
    return _replay_with_restart(
        spark, data_dir, users.UserCounters, "txn_id", "user_id", "amount"
    ).result()


def stream_region_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive purchases by the same user in different regions within 30 seconds."""
    job = _replay_with_restart(
        spark, data_dir, users.RegionHops, "txn_id", "ts", "user_id", "region"
    )
    return job.result()


def stream_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales archive after stopping the job halfway and resuming from its checkpoint."""
    return _replay_with_restart(
        spark, data_dir, ingest.SalesArchive, *SALE_COLUMNS
    ).result()


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each sale with an amount above 400."""
    return _run_to_completion(spark, data_dir, ingest.AmountOutliers).result()


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate broker messages and return each as a parsed sale or with its rejection reason."""
    return _run_to_completion(
        spark, data_dir, ingest.MessageIngest, "txn_messages"
    ).result()


def stream_message_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per minute and region from broker messages, deduplicating redeliveries."""
    return _finalize_job(
        _run_to_completion(spark, data_dir, messages.MessageSales, "txn_messages")
    ).result()


def stream_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction report over broker messages and read back its final CSV export."""
    report = _run_to_completion(spark, data_dir, messages.MessageReport, "txn_messages")
    return union_report_results(report.export().read_all())


def stream_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each broker message with an amount above 400 and each per-user burst."""
    return _run_to_completion(
        spark, data_dir, messages.MessageAlerts, "txn_messages"
    ).result()


def stream_plan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the yield for each plot's highest revision, updating as plans arrive."""
    plots = load_table(spark, data_dir, "plots")
    return _run_to_completion(
        spark, data_dir, fields.PlanScores, "planned_plots", plots=plots
    ).result()


def stream_orthophoto_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vegetation cover for the latest valid upload at each path."""
    return _run_to_completion(
        spark, data_dir, fields.OrthophotoCover, "orthophoto_files"
    ).result()
