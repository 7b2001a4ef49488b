"""Streaming jobs that count each broker message exactly once, even if it is late or redelivered.

Each job maintains a table of valid messages and a quarantine table of invalid ones. A message's
amount may be any JSON number, so sums are not rounded to cents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.clock import MINUTE, floor_to_window
from tillframe.functions.columns import ColumnOrName
from tillframe.functions.numbers import cents
from tillframe.operators.joins import union_with_labels
from tillframe.operators.ranking import descending_order, add_global_rank, top_k
from tillframe.operators.sales import summaries
from tillframe.operators.sales.summaries import (
    AMOUNT_RANGE,
    BASIC_MEASURES,
    TIME_RANGE,
    TOTAL_MEASURES,
)
from tillframe.operators.sales.uploads import MESSAGE_KEY
from tillframe.operators.sales.windows import BURST_LIMIT, BURST_SECONDS
from tillframe.session import run_concurrently
from tillframe.sources import paths
from tillframe.sources.exports import ExportSummary, export_results
from tillframe.sources.sinks import build_key_filter, build_time_range_filter
from tillframe.streaming.ingest import MessageIngest
from tillframe.streaming.totals import DIMENSIONS, TopTransactions, figures_of
from tillframe.workspace import cached

# Metric name -> (SQL expression for a single sale, aggregate function that merges partial values).
_METRICS = {
    "txn_count": ("1L", F.sum),
    "total_amount": ("amount", F.sum),
    "min_amount": ("amount", F.min),
    "max_amount": ("amount", F.max),
    "first_ts": ("ts", F.min),
    "last_ts": ("ts", F.max),
}


class MessageSales(MessageIngest):
    """Ingests broker messages and incrementally aggregates sales by time window and region."""

    KEY = ("window_start", "region")

    def __init__(self, messages: DataFrame, output: str, size_seconds: int = MINUTE):
        super().__init__(messages, output)
        self.groups = [
            floor_to_window("ts", size_seconds).alias("window_start"),
            "region",
        ]
        schema = _to_metric_rows(self.stream, self.groups, TOTAL_MEASURES).schema
        self.windows = self.keyed_table("windows", schema, self.KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = _to_metric_rows(
            self.ingest(batch_df, batch_id), self.groups, TOTAL_MEASURES
        )
        keys_df = new_df.select("window_start")
        existing_df = self.windows.lookup(
            keys_df, batch_id, build_time_range_filter(keys_df, "window_start")
        )
        self.windows.upsert(_combined(existing_df, new_df), batch_id)

    def result(self) -> DataFrame:
        return _with_mean(self.windows.read())


class MessageReport(MessageIngest):
    """Incrementally updates the transaction report from broker messages and exports it as CSV."""

    def __init__(self, messages: DataFrame, output: str):
        super().__init__(messages, output)
        self.largest = TopTransactions(_with_null_txn_id(self.stream), output)
        self.figures = self.keyed_table(
            "figures", _explode_dimensions(self.stream).schema, ["key"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.ingest(batch_df, batch_id)
        new_df = _explode_dimensions(sales)
        existing_df = self.figures.lookup(
            new_df.select("key"), batch_id, build_key_filter(new_df, "key")
        )
        run_concurrently(
            self.spark,
            high_value=lambda: self.largest.store(_with_null_txn_id(sales), batch_id),
            figures=lambda: self.figures.upsert(
                _combined(existing_df, new_df).orderBy("key"), batch_id
            ),
        )

    def results(self) -> dict[str, DataFrame]:
        """Return the four results by name, ranked on read because one sale can shift every rank."""
        metrics_df = _with_mean(self.figures.read())
        regions = figures_of(metrics_df, "region", (*BASIC_MEASURES, *AMOUNT_RANGE))
        users = figures_of(metrics_df, "user_id", (*BASIC_MEASURES, *TIME_RANGE))
        suspicious_users = users.filter(F.col("txn_count") > summaries.SUSPICIOUS_COUNT)
        products = figures_of(metrics_df, "product_id", BASIC_MEASURES)
        region_order = [
            cents("total_amount").desc_nulls_last(),
            F.asc_nulls_last("region"),
        ]
        product_order = descending_order("txn_count", "product_id")
        return run_concurrently(
            self.spark,
            high_value=lambda: self.largest.result().orderBy("rank_no"),
            regions=lambda: add_global_rank(regions, region_order),
            fraud=lambda: summaries.rank_users(suspicious_users),
            top_products=lambda: top_k(products, product_order, summaries.TOP_PRODUCTS),
        )

    def result(self) -> DataFrame:
        return summaries.union_report_results(self.results())

    def export(self, run_id: str | None = None) -> ExportSummary:
        """Write the current results as CSV to ``exports/<run_id>`` under the output path."""
        return export_results(
            self.results(), paths.join(self.output, "exports"), run_id
        )

    def conclude(self) -> dict[str, object]:
        """Export the final results to a new run folder."""
        return super().conclude() | self.export().report()


class MessageAlerts(MessageIngest):
    """Maintains one alerts table for amount outliers and per-user bursts in broker messages."""

    ALERT_SCHEMA = (
        "alert_type string, user_id string, window_start timestamp_ntz, broker_shard int, "
        "broker_offset bigint, txn_count bigint, total_amount double, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz"
    )
    KEY = ("window_start", "user_id")
    MEASURES = (*TOTAL_MEASURES, *TIME_RANGE)

    def __init__(
        self,
        messages: DataFrame,
        output: str,
        threshold: float = summaries.OUTLIER_THRESHOLD,
        size_seconds: int = BURST_SECONDS,
        more_than: int = BURST_LIMIT,
    ):
        super().__init__(messages, output)
        self.threshold = threshold
        self.more_than = more_than
        self.groups = [
            floor_to_window("ts", size_seconds).alias("window_start"),
            "user_id",
        ]
        schema = _to_metric_rows(self.stream, self.groups, self.MEASURES).schema
        self.windows = self.keyed_table("windows", schema, self.KEY)
        self.alerts = self.keyed_table(
            "alerts", self.ALERT_SCHEMA, [*self.KEY, *MESSAGE_KEY]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.ingest(batch_df, batch_id)
        outliers = sales.filter(summaries.amount_above(self.threshold))
        new_df = _to_metric_rows(
            sales.dropna(subset="user_id"), self.groups, self.MEASURES
        )
        keys_df = new_df.select(*self.KEY)
        existing_df = self.windows.lookup(
            keys_df, batch_id, build_time_range_filter(keys_df, "window_start")
        )
        with cached(_combined(existing_df, new_df)) as windows:
            alerts = {
                "outlier": _to_metric_rows(
                    outliers, [*self.groups, *MESSAGE_KEY], self.MEASURES
                ),
                "burst": windows.filter(F.col("txn_count") > self.more_than),
            }
            run_concurrently(
                self.spark,
                windows=lambda: self.windows.upsert(windows, batch_id),
                alerts=lambda: self.alerts.upsert(
                    union_with_labels(alerts, "alert_type"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def report(self) -> dict[str, int]:
        return super().report() | {"alerts": self.result().count()}


def _to_metric_rows(
    sales: DataFrame, group_cols: Sequence[ColumnOrName], metrics: Sequence[str]
) -> DataFrame:
    """Convert each sale to a single-row partial aggregate of the given metrics."""
    return sales.select(
        *group_cols, *(F.expr(_METRICS[name][0]).alias(name) for name in metrics)
    )


def _combined(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge existing and new partial aggregates, grouping by the non-metric columns."""
    group_cols = [name for name in new_df.columns if name not in _METRICS]
    agg_exprs = [
        _METRICS[name][1](name).alias(name)
        for name in new_df.columns
        if name in _METRICS
    ]
    return existing_df.unionByName(new_df).groupBy(*group_cols).agg(*agg_exprs)


def _explode_dimensions(sales: DataFrame) -> DataFrame:
    """Unpivot each sale to one metric row per dimension. ``key`` is non-null even for null values."""
    unpivoted_df = sales.unpivot(
        ["ts", "amount"], list(DIMENSIONS), "dimension", "key_value"
    )
    key = F.concat_ws("=", "dimension", "key_value").alias("key")
    return _to_metric_rows(
        unpivoted_df, [key, "dimension", "key_value"], list(_METRICS)
    )


def _with_null_txn_id(sales: DataFrame) -> DataFrame:
    return sales.withColumn("txn_id", F.lit(None).cast("bigint")).select(
        *summaries.SALE_COLUMNS
    )


def _with_mean(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn(
        "mean_amount", F.col("total_amount") / F.col("txn_count")
    )
