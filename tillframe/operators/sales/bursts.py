"""Detect bursts of sales by one user over rolling time spans, not just fixed windows.

A sliding window frame re-aggregates the whole span for every row, which is quadratic for a
high-volume user. Both strategies here subtract running sums instead, and give the same result.

Sums use decimals so that subtracting an amount leaves no floating-point error. No decimal type
covers the range of a double, so any extremely large amounts are summed separately by magnitude.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to_window,
    interval_seconds,
)
from tillframe.functions.numbers import finite, is_finite
from tillframe.operators.running import running_min, add_running_measures, running_sum
from tillframe.operators.sales.activity import filter_sales_with_user_and_time
from tillframe.operators.sales.windows import BURST_LIMIT, BURST_SECONDS
from tillframe.operators.slicing import has_hot_group

SPANS_PER_BLOCK = 10

# Amounts of 10**25 or more are scaled down ten digits at a time, which preserves their precision.
_UNSCALED_DIGITS, _SCALE_STEP = 25, 10

# Tie-break order for sweep events with the same timestamp.
_ADD, _READ, _SUBTRACT = range(3)


def rolling_fraud_flags(
    sales: DataFrame, span_seconds: int = BURST_SECONDS, more_than: int = BURST_LIMIT
) -> DataFrame:
    """Return sales where the user's count in the span ending at that sale exceeds ``more_than``.

    Sales are deduplicated and partitioned by user and time block in one shuffle. If any block is
    too large for one task, falls back to a slower sweep-line algorithm that can be split anywhere.
    """
    valid_sales = filter_sales_with_user_and_time(sales).select(
        "txn_id", "user_id", "ts", "amount"
    )
    scales = _collect_distinct_scales(sales)
    if has_hot_group(
        valid_sales, ["user_id", _block_start(F.col("ts"), span_seconds)], sales.count()
    ):
        spans = _spans_by_sweep(valid_sales, span_seconds, scales)
    else:
        spans = _spans_by_block(valid_sales, span_seconds, more_than, scales)
    span_total = sum(
        F.col(f"span_cents_{scale}").cast("double") / 100 * 10.0**scale
        for scale in scales
    )
    return spans.filter(F.col("span_count") > more_than).select(
        "txn_id",
        "user_id",
        "ts",
        "span_count",
        F.when(F.col("priced_count") > 0, span_total).alias("span_total"),
        "span_first_ts",
    )


def _block_start(ts: Column, span_seconds: int) -> Column:
    return floor_to_window(ts, SPANS_PER_BLOCK * span_seconds)


def _amount_scale() -> Column:
    """Return the base-10 exponent used to scale a finite amount down to fit a decimal."""
    magnitude = F.abs(finite("amount"))
    scale_steps = F.floor((F.log10(magnitude) - _UNSCALED_DIGITS) / _SCALE_STEP) + 1
    return F.when(magnitude < 10.0**_UNSCALED_DIGITS, 0).otherwise(
        scale_steps * _SCALE_STEP
    )


def _collect_distinct_scales(sales: DataFrame) -> list[int]:
    """Collect the distinct amount scales (at most 30) in descending order.

    Predicate pushdown lets the scan skip files with no oversized amounts.
    """
    limit = 10.0**_UNSCALED_DIGITS
    oversized_sales = sales.filter(
        is_finite("amount") & ((sales.amount >= limit) | (sales.amount <= -limit))
    )
    return sorted(
        {0, *oversized_sales.agg(F.collect_set(_amount_scale())).first()[0]},
        reverse=True,
    )


def _decimal_cents(scale: int) -> Column:
    """Return the amount as scaled decimal cents if its scale matches ``scale``, otherwise 0."""
    scaled_cents = F.rint(F.col("amount") / 10.0**scale * 100)
    return (
        F.when(_amount_scale() == scale, scaled_cents)
        .otherwise(0)
        .cast("decimal(28,0)")
    )


def _spans_by_block(
    sales: DataFrame, span_seconds: int, more_than: int, scales: Sequence[int]
) -> DataFrame:
    """Compute rolling aggregates within time blocks that have enough rows to contain a burst.

    Each block also includes the preceding span's rows as lookback.
    """
    own_block = F.col("own_block")
    overlap_block = _block_start(
        F.col("ts") + interval_seconds(span_seconds), span_seconds
    )
    blocks = F.when(own_block == overlap_block, F.array(own_block)).otherwise(
        F.array(own_block, overlap_block)
    )
    block_window = Window.partitionBy("user_id", "block")
    ordered_window = block_window.orderBy("micros", "txn_id")
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_sales = (
        sales.withColumn("own_block", _block_start(F.col("ts"), span_seconds))
        .withColumns({"micros": epoch_micros("ts"), "block": F.explode(blocks)})
        .withColumns(
            {
                "is_repeat": F.lead("txn_id")
                .over(ordered_window)
                .eqNullSafe(F.col("txn_id")),
                "next_ts": F.lead("ts").over(ordered_window),
                "block_count": F.count("*").over(full_frame),
            }
        )
        .filter(~F.col("is_repeat") & (F.col("block_count") > more_than))
    )

    running_frame = block_window.orderBy("micros").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_frame = running_frame.rangeBetween(
        Window.unboundedPreceding, -span_seconds * MICROS_PER_SECOND
    )

    def aggregate_over_span(aggregate: Column) -> Column:
        return aggregate.over(running_frame) - F.coalesce(
            aggregate.over(expired_frame), F.lit(0)
        )

    span_measures = {
        "span_count": aggregate_over_span(F.count("*")),
        "priced_count": aggregate_over_span(F.count(finite("amount"))),
        **{
            f"span_cents_{scale}": aggregate_over_span(F.sum(_decimal_cents(scale)))
            for scale in scales
        },
        "span_first_ts": F.coalesce(
            F.max("next_ts").over(expired_frame), F.min("ts").over(running_frame)
        ),
    }
    return candidate_sales.withColumns(span_measures).filter(
        F.col("block") == _block_start(F.col("ts"), span_seconds)
    )


def _spans_by_sweep(
    sales: DataFrame, span_seconds: int, scales: Sequence[int]
) -> DataFrame:
    """Compute rolling aggregates from running sums that add and subtract each sale once."""
    count_delta = F.col("count_change")

    def apply_sign(cents: Column) -> Column:
        return F.when(count_delta > 0, cents).when(count_delta < 0, -cents)

    running_totals = add_running_measures(
        _build_sweep_events(sales, span_seconds),
        by=["user_id"],
        order=["moment", "phase", "txn_id"],
        measures={
            "span_count": running_sum("count_change"),
            "priced_count": running_sum(F.when(is_finite("amount"), count_delta)),
            **{
                f"span_cents_{scale}": running_sum(apply_sign(_decimal_cents(scale)))
                for scale in scales
            },
            "span_first_ts": running_min("ts"),
        },
        distinct=True,
    )
    return running_totals.filter(F.col("phase") == _READ)


def _build_sweep_events(sales: DataFrame, span_seconds: int) -> DataFrame:
    """Expand each sale into add, read and subtract events for a reverse-chronological sweep.

    In reverse order, the last sale added is the earliest in the span, so a running minimum finds it.
    """

    def build_event(event_micros: Column, phase: int, count_delta: int) -> Column:
        return F.struct(
            (-event_micros).alias("moment"),
            F.lit(phase).alias("phase"),
            F.lit(count_delta).alias("count_change"),
        )

    micros = F.col("micros")
    last_span_end = micros + (span_seconds * MICROS_PER_SECOND - 1)
    events = F.array(
        build_event(last_span_end, _ADD, 1),
        build_event(micros, _READ, 0),
        build_event(micros, _SUBTRACT, -1),
    )
    return sales.withColumn("micros", epoch_micros("ts")).select(
        *sales.columns, F.inline(events)
    )
