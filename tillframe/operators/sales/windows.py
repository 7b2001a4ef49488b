"""Event-time window aggregations over sales, for batch or streaming DataFrames.

Windows are clock-aligned, start-inclusive and end-exclusive. Sales with a null timestamp are
ignored. By default there is no watermark, so all late data counts and a stream keeps state for every
window. With ``delay_seconds``, a window's state is evicted once a sale is seen that far past its end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_instant,
    interval_seconds,
    to_instant,
)
from tillframe.operators.sales.summaries import (
    BASIC_MEASURES,
    TIME_RANGE,
    TOTAL_MEASURES,
    summarise,
)

TUMBLING_SIZES = (10, 20, 30, 60)
SLIDING_SECONDS = 30
SLIDE_SECONDS = 10
BURST_SECONDS = 30
BURST_LIMIT = 3
SLOT_SECONDS = 2


def aggregate_by_window(
    sales: DataFrame,
    size_seconds: int,
    by: Sequence[str],
    measures: Sequence[str] = BASIC_MEASURES,
    delay_seconds: int | None = None,
    slide_seconds: int | None = None,
    time: str = "ts",
) -> DataFrame:
    """Aggregate per ``time`` window and group. Windows overlap if the slide is less than the size."""
    valid_sales = sales.filter(F.col(time).isNotNull()).withColumn(
        "instant", to_instant(time)
    )
    if delay_seconds is not None:
        valid_sales = valid_sales.withWatermark("instant", f"{delay_seconds} seconds")
    slide_seconds = slide_seconds or size_seconds
    window = F.window("instant", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return summarise(valid_sales, [window, *by], measures).select(
        from_instant("window.start").alias("window_start"),
        from_instant("window.end").alias("window_end"),
        *by,
        *measures,
    )


def tumbling_sales(
    sales: DataFrame,
    sizes: Sequence[int] = TUMBLING_SIZES,
    by: Sequence[str] = ("region",),
    delay_seconds: int | None = None,
) -> DataFrame:
    """Summarise sales over tumbling windows of several sizes (seconds) in a single aggregation."""
    size_micros = F.col("size_seconds").cast("bigint") * MICROS_PER_SECOND
    end_micros = F.col("micros") - F.pmod("micros", size_micros) + size_micros
    windowed_sales = (
        sales.filter(F.col("ts").isNotNull())
        .withColumn("micros", epoch_micros("ts"))
        .withColumn("size_seconds", F.explode(F.lit(list(sizes))))
        .withColumn("end", F.timestamp_micros(end_micros))
    )
    if delay_seconds is not None:
        # Extend the watermark delay: window ends lead event time by up to the largest window size.
        windowed_sales = windowed_sales.withWatermark(
            "end", f"{delay_seconds + max(sizes)} seconds"
        )
    return summarise(windowed_sales, ["size_seconds", "end", *by]).select(
        "size_seconds",
        (from_instant("end") - interval_seconds(F.col("size_seconds"))).alias(
            "window_start"
        ),
        from_instant("end").alias("window_end"),
        *by,
        *BASIC_MEASURES,
    )


def sliding_sales(
    sales: DataFrame,
    size_seconds: int = SLIDING_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    by: Sequence[str] = ("region",),
    delay_seconds: int | None = None,
) -> DataFrame:
    """Aggregate sales over sliding windows."""
    return aggregate_by_window(
        sales, size_seconds, by, BASIC_MEASURES, delay_seconds, slide_seconds
    )


def fraud_bursts(
    sales: DataFrame,
    size_seconds: int = BURST_SECONDS,
    more_than: int = BURST_LIMIT,
    delay_seconds: int | None = None,
) -> DataFrame:
    """Find non-null users whose transaction count in a tumbling window exceeds ``more_than``."""
    sales_with_user = sales.filter(F.col("user_id").isNotNull())
    per_user = aggregate_by_window(
        sales_with_user,
        size_seconds,
        ["user_id"],
        (*BASIC_MEASURES, *TIME_RANGE),
        delay_seconds,
    )
    return per_user.filter(F.col("txn_count") > more_than)


def arrival_slot_totals(
    sales: DataFrame, slot_seconds: int = SLOT_SECONDS, delay_seconds: int | None = None
) -> DataFrame:
    """Compute the non-cumulative count and total per region and arrival-time slot."""
    slot_totals = aggregate_by_window(
        sales,
        slot_seconds,
        ["region"],
        TOTAL_MEASURES,
        delay_seconds,
        time="arrived_at",
    )
    return slot_totals.select(
        F.col("window_start").alias("batch_start"), "region", *TOTAL_MEASURES
    )
