"""Arrival latency of sales, and the late data a streaming watermark would drop."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to_window,
    seconds_between,
)
from tillframe.functions.numbers import cents, from_cents, percent
from tillframe.operators.joins import attach
from tillframe.operators.quantiles import approx_quantiles
from tillframe.operators.ranking import add_global_rank
from tillframe.operators.running import running_min, add_running_measures
from tillframe.workspace import checkpoint

CANDIDATE_DELAYS = (0, 5, 30, 60, 600, 3600)
DELAY_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}


def approx_arrival_delays(sales: DataFrame) -> DataFrame:
    """Estimate quantiles of arrival minus event time, in seconds, per arrival hour and region."""
    return (
        sales.filter(F.col("ts").isNotNull())
        .select(
            floor_to_window("arrived_at", HOUR).alias("hour_start"),
            "region",
            seconds_between("ts", "arrived_at").alias("delay"),
        )
        .groupBy("hour_start", "region")
        .agg(
            F.count("*").alias("txn_count"),
            F.max("delay").alias("max_delay"),
            *approx_quantiles("delay", DELAY_QUANTILES),
        )
    )


def slot_activity(slot_totals: DataFrame) -> DataFrame:
    """Count events and active regions per arrival-time slot."""
    return slot_totals.groupBy("batch_start").agg(
        F.sum("txn_count").alias("event_count"), F.count("*").alias("active_regions")
    )


def number_slots(activity: DataFrame) -> DataFrame:
    """Add a zero-based batch number and time since the first slot to :func:`slot_activity` output."""
    ranked_slots = add_global_rank(activity, [F.col("batch_start")])
    first_batch_start = ranked_slots.agg(F.min("batch_start")).scalar()
    return ranked_slots.select(
        (F.col("rank_no") - 1).alias("batch_no"),
        "batch_start",
        "event_count",
        "active_regions",
        seconds_between(first_batch_start, "batch_start")
        .cast("bigint")
        .alias("elapsed_seconds"),
    )


def watermark_loss(
    sales: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS, window_seconds: int = 10
) -> DataFrame:
    """Measure sales arriving after their window closed, per watermark delay (seconds) and region.

    A window closes on arrival of the first sale whose event time is at least the delay past the
    window's end. Close times are computed per window, so the sales are never sorted.
    """
    valid_sales = sales.filter(F.col("ts").isNotNull())
    sales_with_close_times = attach(
        valid_sales.withColumn("window_start", floor_to_window("ts", window_seconds)),
        checkpoint(_compute_window_close_times(valid_sales, delays, window_seconds)),
        on="window_start",
        spread_by=["txn_id"],
    )
    loss_structs = []
    for delay in delays:
        is_late = F.col("arrived_at") >= F.col(f"closed_after_{delay}")
        late_cents = F.coalesce(F.sum(F.when(is_late, cents("amount"))), F.lit(0))
        loss_structs.append(
            F.struct(
                F.lit(delay).alias("delay_seconds"),
                "region",
                F.count("*").alias("txn_count"),
                F.count_if(is_late).alias("late_count"),
                percent(F.count_if(is_late), F.count("*")).alias("late_percent"),
                from_cents(late_cents).alias("late_amount"),
            )
        )
    per_region = sales_with_close_times.groupBy("region").agg(
        F.array(*loss_structs).alias("losses")
    )
    return per_region.select(F.inline("losses"))


def _compute_window_close_times(
    valid_sales: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """Return the arrival time that closes each window for each delay, or null if it stays open."""
    # Every deadline falls on a bucket boundary, so only each bucket's first arrival matters.
    time_bucket = floor_to_window("ts", math.gcd(window_seconds, *delays)).alias("tick")
    first_arrivals = checkpoint(
        valid_sales.groupBy(time_bucket).agg(F.min("arrived_at").alias("arrived"))
    )
    windows = first_arrivals.select(
        floor_to_window("tick", window_seconds).alias("window_start")
    )
    deadlines = windows.distinct().withColumn("delay", F.explode(F.lit(list(delays))))
    deadline_offset_micros = (
        F.col("delay").cast("bigint") + window_seconds
    ) * MICROS_PER_SECOND

    # In descending event-time order, a deadline follows all buckets that start at or after it.
    timeline = first_arrivals.select(
        (-epoch_micros("tick")).alias("moment"),
        F.lit(0).alias("is_deadline"),
        "arrived",
    ).unionByName(
        deadlines.withColumns(
            {
                "moment": -(epoch_micros("window_start") + deadline_offset_micros),
                "is_deadline": F.lit(1),
            }
        ),
        allowMissingColumns=True,
    )
    close_times = add_running_measures(
        timeline, [], ["moment", "is_deadline"], {"closed": running_min("arrived")}
    )
    close_time_exprs = [
        F.min(F.when(F.col("delay") == delay, F.col("closed"))).alias(
            f"closed_after_{delay}"
        )
        for delay in delays
    ]
    return (
        close_times.filter(F.col("is_deadline") == 1)
        .groupBy("window_start")
        .agg(*close_time_exprs)
    )
