"""Stateful per-user streaming jobs: sessions, counters with threshold alerts, and region hops.

None of them uses ``applyInPandasWithState``, which sends all of a key's rows in a batch to one
Python task. The data is skewed (one user may account for a third of the rows), so state is stored
in keyed tables and each micro-batch is pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillframe.functions.numbers import add_present, cents, from_cents
from tillframe.operators.joins import attach
from tillframe.operators.ranking import top_k_per_group
from tillframe.operators.sales import activity
from tillframe.session import run_concurrently
from tillframe.sources.sinks import build_key_filter, build_time_range_filter
from tillframe.streaming.job import StreamJob
from tillframe.workspace import cached


class UserSessions(StreamJob):
    """Maintains user sessions. A late sale may extend a session or merge two sessions."""

    output_mode = "append"

    def __init__(
        self,
        sales: DataFrame,
        output: str,
        gap_seconds: int = activity.SESSION_GAP_SECONDS,
    ):
        super().__init__(sales.select("user_id", "ts", "amount"), output)
        self.gap_seconds = gap_seconds
        self.sessions = self.keyed_table(
            "sessions",
            activity.build_partial_sessions(sales).schema,
            ["user_id", "session_start", "session_end"],
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            activity.build_partial_sessions(batch, self.gap_seconds)
        ) as new_sessions:
            time_filter = build_time_range_filter(
                new_sessions, "session_start", "session_end"
            )
            existing = self.sessions.lookup(
                new_sessions.select("user_id"), batch_id, time_filter
            )
            merged = activity.merge_sessions(new_sessions.unionByName(existing))
            self.sessions.upsert(merged, batch_id, remove=existing)

    def result(self) -> DataFrame:
        return self.sessions.read()


class UserCounters(StreamJob):
    """Maintains a count and total per user, and alerts once when the count exceeds a threshold.

    Sales must be delivered in arrival order. Each micro-batch is aggregated to one row per user.
    Sales are ranked only for users who cross the threshold in that batch, to find the sale that
    triggered the alert.
    """

    output_mode = "append"
    COUNTER_SCHEMA = "user_id string, txn_count bigint, cents double"
    ALERT_SCHEMA = "user_id string, alert_txn_id bigint, alert_at timestamp_ntz, alert_total double"

    def __init__(self, sales: DataFrame, output: str, more_than: int = 3):
        user_sales = sales.where(F.col("user_id").isNotNull()).select(
            "user_id", "arrived_at", "txn_id", cents("amount").alias("cents")
        )
        super().__init__(user_sales, output)
        self.more_than = more_than
        self.counters = self.keyed_table("counters", self.COUNTER_SCHEMA, ["user_id"])
        self.alerts = self.append_table("alerts", self.ALERT_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.counters.lookup(
            batch.select("user_id"), batch_id, build_key_filter(batch, "user_id")
        )
        increments = batch.select("user_id", F.lit(1).alias("txn_count"), "cents")
        previous = stored.withColumns(
            {"had_count": stored.txn_count, "had_cents": stored.cents}
        )
        rows = previous.unionByName(increments, allowMissingColumns=True).fillna(
            {"had_count": 0}
        )
        sum_exprs = [F.sum(name).alias(name) for name in rows.drop("user_id").columns]
        with cached(rows.groupBy("user_id").agg(*sum_exprs)) as counters:
            self.counters.upsert(counters.orderBy("user_id"), batch_id)
            self.alerts.append(self._new_alerts(counters, batch), batch_id)

    def result(self) -> DataFrame:
        total = from_cents("cents").alias("total_amount")
        user_totals = self.counters.read().select("user_id", "txn_count", total)
        return user_totals.join(self.alerts.read(), "user_id", "left")

    def _new_alerts(self, counters: DataFrame, sales: DataFrame) -> DataFrame:
        limit = self.more_than
        alert_users = counters.where(
            (F.col("had_count") <= limit) & (F.col("txn_count") > limit)
        )
        user_sales = attach(
            sales, alert_users.drop("txn_count", "cents"), "user_id", ["txn_id"]
        )
        arrival_order = [F.col("arrived_at"), F.col("txn_id")]
        earliest_sales = top_k_per_group(
            user_sales, ["user_id"], arrival_order, limit + 1
        )
        sales_up_to_alert = earliest_sales.where(
            F.col("had_count") + F.col("rank_no") <= limit + 1
        )
        return sales_up_to_alert.groupBy("user_id").agg(
            F.max_by("txn_id", "rank_no").alias("alert_txn_id"),
            F.max("arrived_at").alias("alert_at"),
            from_cents(add_present(F.max("had_cents"), F.sum("cents"))).alias(
                "alert_total"
            ),
        )


class RegionHops(StreamJob):
    """Alerts when a user's consecutive purchases are close in time but in different regions.

    Sales must be delivered in arrival order. Each user's latest purchase is stored, so consecutive
    purchases are compared even across a restart. A purchase that is not later than the stored one
    (for example, from a redelivered file) raises no alert and is quarantined in ``out_of_order``.
    """

    output_mode = "append"
    ALERT_SCHEMA = (
        "txn_id bigint, user_id string, region string, "
        "previous_txn_id bigint, previous_region string, gap_seconds double"
    )

    def __init__(
        self, sales: DataFrame, output: str, within_seconds: int = activity.HOP_SECONDS
    ):
        super().__init__(activity.select_purchases_with_region(sales), output)
        self.within_seconds = within_seconds
        self.last_purchases = self.keyed_table(
            "last_purchases", self.stream.schema, ["user_id"]
        )
        self.alerts = self.append_table("alerts", self.ALERT_SCHEMA)
        self.out_of_order = self.append_table("out_of_order", self.stream.schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sort_key = F.struct("arrival", "txn_id")
        # Compute each user's latest purchase, the row count and the minimum sort key in one pass.
        stats = Observation()
        observed = batch.observe(
            stats, F.count("*").alias("rows"), F.min(sort_key).alias("start")
        )
        with cached(
            top_k_per_group(observed, ["user_id"], [sort_key.desc()], 1)
        ) as latest:
            users = latest.select("user_id")
            stored = self.last_purchases.lookup(
                users, batch_id, build_key_filter(users, "user_id")
            )
            # Spark reports no observed metrics for an empty batch.
            row_count, min_sort_key = (
                (0, (0, 0)) if latest.isEmpty() else stats.get.values()
            )
            with cached(stored) as previous:
                high_water_marks = self._reached(previous, min_sort_key, sort_key)
                is_new = F.coalesce(sort_key > F.col("reached"), F.lit(True))
                if high_water_marks.isEmpty():
                    # The batch is in order, so there are no rows to join or quarantine.
                    high_water_marks, is_new = high_water_marks.limit(0), F.lit(True)
                joined = attach(batch, high_water_marks, "user_id", ["txn_id"], "left")
                purchases = joined.where(is_new).drop("reached").unionByName(previous)
                hops = activity.region_hops(purchases, self.within_seconds, row_count)
                updates = (
                    latest.join(high_water_marks, "user_id", "left")
                    .where(is_new)
                    .orderBy("user_id")
                )
                run_concurrently(
                    self.spark,
                    alerts=lambda: self.alerts.append(hops, batch_id),
                    last_purchases=lambda: self.last_purchases.upsert(
                        updates, batch_id
                    ),
                    out_of_order=lambda: self.out_of_order.append(
                        joined.where(~is_new), batch_id
                    ),
                )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def report(self) -> dict[str, int]:
        return {
            "alerts": self.result().count(),
            "out_of_order": self.out_of_order.read().count(),
        }

    @staticmethod
    def _reached(stored: DataFrame, start: tuple[int, int], place: Column) -> DataFrame:
        """Return per-user high-water marks at or after ``start``; empty for an in-order batch."""
        arrival, txn_id = map(F.lit, start)
        overlap = stored.where(
            place >= F.struct(arrival.alias("arrival"), txn_id.alias("txn_id"))
        )
        return overlap.select("user_id", place.alias("reached"))
