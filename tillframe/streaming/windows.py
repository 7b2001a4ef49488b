"""Streaming aggregations over event-time windows and arrival-time slots.

All jobs except :class:`ClosedWindows` update a window whenever a sale for it arrives, however late.
Set ``delay_seconds`` to bound their state with a watermark; sales behind it may then be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.clock import MINUTE, floor_to_window, interval_seconds
from tillframe.operators.ranking import descending_order, top_k_per_group, update_top_k
from tillframe.operators.sales import arrivals, windows
from tillframe.operators.sales.summaries import (
    AMOUNT_RANGE,
    BASIC_MEASURES,
    TOTAL_MEASURES,
    summarise,
)
from tillframe.session import SHUFFLE_PARTITIONS, run_concurrently
from tillframe.sources.sinks import build_time_range_filter
from tillframe.streaming.job import (
    AggregateTable,
    StreamJob,
    combine_streams,
    select_stream_rows,
)
from tillframe.workspace import cached


class TumblingSales(AggregateTable):
    """Maintains sales aggregates per region over tumbling windows of several sizes."""

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        sizes: Sequence[int] = windows.TUMBLING_SIZES,
        delay_seconds: int | None = None,
    ):
        tumbling = windows.tumbling_sales(sales, sizes, delay_seconds=delay_seconds)
        super().__init__(tumbling, output, ["size_seconds", "window_start", "region"])


class SlidingSales(AggregateTable):
    """Maintains sales aggregates per region over sliding windows."""

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = windows.SLIDING_SECONDS,
        slide_seconds: int = windows.SLIDE_SECONDS,
        delay_seconds: int | None = None,
    ):
        keys = ["region"]
        sliding = windows.sliding_sales(
            sales, size_seconds, slide_seconds, keys, delay_seconds
        )
        super().__init__(sliding, output, ["window_start", *keys])


class TrailingMetrics(AggregateTable):
    """Maintains sales count, total, mean, min and max over a trailing window.

    By default, the window is one minute long and slides every ten seconds.
    """

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = MINUTE,
        slide_seconds: int = windows.SLIDE_SECONDS,
        delay_seconds: int | None = None,
    ):
        measures = (*BASIC_MEASURES, *AMOUNT_RANGE)
        metrics = windows.aggregate_by_window(
            sales, size_seconds, [], measures, delay_seconds, slide_seconds
        )
        super().__init__(metrics, output, ["window_end"])


class FraudBursts(AggregateTable):
    """Upserts one alert for each user and window whose sales count exceeds a threshold."""

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = windows.BURST_SECONDS,
        more_than: int = windows.BURST_LIMIT,
        delay_seconds: int | None = None,
    ):
        bursts = windows.fraud_bursts(sales, size_seconds, more_than, delay_seconds)
        super().__init__(bursts, output, ["window_start", "user_id"])


class BatchTotals(AggregateTable):
    """Maintains the sales count and total per region for each arrival batch.

    A batch is a time slot of ``arrived_at``, not a Spark micro-batch, so the results are unaffected
    by micro-batch boundaries or outages.
    """

    interval = f"{windows.SLOT_SECONDS} seconds"

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = windows.SLOT_SECONDS,
        delay_seconds: int | None = None,
    ):
        totals = windows.arrival_slot_totals(sales, size_seconds, delay_seconds)
        super().__init__(totals, output, ["batch_start", "region"])


class BatchProgress(BatchTotals):
    """Maintains totals per arrival batch, and a progress log of event counts and active regions."""

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = windows.SLOT_SECONDS,
        delay_seconds: int | None = None,
    ):
        super().__init__(sales, output, size_seconds, delay_seconds)
        schema = arrivals.slot_activity(self.stream).schema
        self.progress = self.keyed_table("progress", schema, ["batch_start"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.table.upsert(batch, batch_id)
            slots = batch.select("batch_start")
            totals = self.table.lookup(
                slots, batch_id + 1, build_time_range_filter(slots, "batch_start")
            )
            self.progress.upsert(arrivals.slot_activity(totals), batch_id)

    def result(self) -> DataFrame:
        """Return the progress log, numbered on read since a late file can add an earlier batch."""
        return arrivals.number_slots(self.progress.read())

    def report(self) -> dict[str, int]:
        return {"batches": self.progress.read().count()}


class ClosedWindows(StreamJob):
    """Publishes each window once, when the watermark passes it, and drops late sales.

    Closed windows are evicted from the state store, so memory usage is bounded. Spark's watermark
    starts at the Unix epoch, so sales dated before 1970 count as late.
    """

    output_mode = "append"
    RECEIPT_SCHEMA = (
        "window_start timestamp_ntz, txn_count bigint, last_ts timestamp_ntz"
    )
    # Executors may still be starting when the number of state store partitions is fixed.
    MIN_ASSUMED_CORES = 12

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        size_seconds: int = 10,
        delay_seconds: int = 5,
    ):
        closed = windows.aggregate_by_window(
            sales, size_seconds, ["region"], TOTAL_MEASURES, delay_seconds
        )
        received = sales.select("ts").dropna()
        super().__init__(combine_streams(closed=closed, received=received), output)
        self.size_seconds = size_seconds
        self.delay_seconds = delay_seconds
        self.published = self.append_table("windows", closed.schema)
        self.receipts = self.append_table("receipts", self.RECEIPT_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # A single aggregation counts received sales per window and passes closed windows through.
        keys = [
            "closed",
            floor_to_window("ts", self.size_seconds).alias("window_start"),
        ]
        rows = batch.select("closed", "received.ts")
        with cached(summarise(rows, keys, ("txn_count", "last_ts"))) as aggregated:
            closed = select_stream_rows(aggregated, "closed").hint("rebalance")
            received_counts = aggregated.filter(F.col("closed").isNull()).hint(
                "rebalance"
            )
            run_concurrently(
                self.spark,
                windows=lambda: self.published.append(closed, batch_id),
                receipts=lambda: self.receipts.append(received_counts, batch_id),
            )

    def result(self) -> DataFrame:
        return self.published.read()

    def report(self) -> dict[str, int]:
        """Count published and dropped sales by reconciling closed windows with received counts.

        Spark's dropped-rows metric counts partial aggregates rather than sales, so it undercounts.
        """
        received_counts = self.receipts.read()
        max_ts = received_counts.agg(F.max("last_ts")).scalar()
        close_ts = F.col("window_start") + interval_seconds(
            self.size_seconds + self.delay_seconds
        )
        expected = (
            received_counts.filter(close_ts <= max_ts)
            .agg(F.sum("txn_count"))
            .first()[0]
            or 0
        )
        published = self.result().agg(F.sum("txn_count")).first()[0] or 0
        return {"published_sales": published, "dropped_as_late": expected - published}

    def _query_settings(self) -> dict[str, str]:
        """Cap shuffle partitions so that there is at most one state store per core.

        The stores receive one row per window and region, not per sale. Every task sends the driver
        a metric for every store, so the overhead is quadratic in the number of stores.
        """
        settings = super()._query_settings()
        requested = int(
            settings.get(SHUFFLE_PARTITIONS) or self.spark.conf.get(SHUFFLE_PARTITIONS)
        )
        cores = max(self.spark.sparkContext.defaultParallelism, self.MIN_ASSUMED_CORES)
        return settings | {SHUFFLE_PARTITIONS: str(min(requested, cores))}


class LiveDashboard(StreamJob):
    """Maintains the sales count, mean amount and top-k products by sales count for each minute."""

    SCHEMA = (
        "window_start timestamp_ntz, rank_no int, product_id string, product_count bigint, "
        "product_total double, window_count bigint, window_mean double"
    )

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        k: int = 3,
        size_seconds: int = MINUTE,
        delay_seconds: int | None = None,
    ):
        # Duplicate each sale so it counts in both the per-product and the whole-window aggregate.
        exploded = sales.withColumn("is_whole", F.explode(F.lit([False, True])))
        keyed = exploded.withColumn(
            "product_id", F.when(~F.col("is_whole"), F.col("product_id"))
        )
        keys = ["is_whole", "product_id"]
        super().__init__(
            windows.aggregate_by_window(
                keyed, size_seconds, keys, BASIC_MEASURES, delay_seconds
            ),
            output,
        )
        self.k = k
        self.rankings = self.keyed_table(
            "rankings", self.SCHEMA, ["window_start", "rank_no"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        order_by = descending_order("txn_count", "product_id")
        with cached(
            top_k_per_group(batch, ["window_start", "is_whole"], order_by, self.k)
        ) as top_k:
            window_metrics = top_k.filter("is_whole").select(
                "window_start",
                F.col("txn_count").alias("window_count"),
                F.col("mean_amount").alias("window_mean"),
            )
            candidates = top_k.filter(~F.col("is_whole")).select(
                "window_start",
                "product_id",
                F.col("txn_count").alias("product_count"),
                F.col("total_amount").alias("product_total"),
            )
            window_keys = window_metrics.select("window_start")
            stored = self.rankings.lookup(
                window_keys,
                batch_id,
                build_time_range_filter(window_keys, "window_start"),
            )
            top_products = update_top_k(
                stored,
                candidates,
                "product_id",
                "product_count",
                self.k,
                by=["window_start"],
            )
            self.rankings.upsert(
                top_products.join(window_metrics, "window_start"), batch_id
            )

    def result(self) -> DataFrame:
        return self.rankings.read()
