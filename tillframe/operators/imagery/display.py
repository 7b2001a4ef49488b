"""True-colour display values with a per-scene contrast stretch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.columns import all_of
from tillframe.functions.numbers import clamp
from tillframe.functions.spectral import is_opaque
from tillframe.operators.joins import attach
from tillframe.workspace import checkpoint

CHANNELS = ("red", "green", "blue")
TRUE_COLOUR_BANDS = ("b1", "b2", "b3")
# The darkest and brightest two percent of a scene are clipped.
CLIP_PERCENTS = (2, 98)


def stretch_limits(
    pixels: DataFrame,
    bands: tuple[str, str, str] = TRUE_COLOUR_BANDS,
    clip: tuple[int, int] = CLIP_PERCENTS,
) -> DataFrame:
    """Return ``limits``, each channel's exact [low, high] percentiles, per scene with visible pixels.

    Percentiles come from a histogram, which has at most 65,536 rows per scene and channel because
    samples are 16-bit.
    """
    histogram = (
        pixels.filter(_is_visible(bands))
        .select("scene_id", F.posexplode(F.array(*bands)).alias("channel", "value"))
        .groupBy("scene_id", "channel", "value")
        .count()
    )
    channel_window = Window.partitionBy("scene_id", "channel")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(channel_window.orderBy("value")),
            "total": F.sum("count").over(channel_window),
        }
    )

    def get_percentile(channel: int, percent: int) -> Column:
        reached = 100 * F.col("so_far") >= percent * F.col("total")
        return F.min(F.when((F.col("channel") == channel) & reached, F.col("value")))

    limits = [
        F.array(*(get_percentile(channel, p) for p in clip))
        for channel in range(len(bands))
    ]
    return cumulative.groupBy("scene_id").agg(F.array(*limits).alias("limits"))


def rgb_composite(
    pixels: DataFrame,
    bands: tuple[str, str, str] = TRUE_COLOUR_BANDS,
    clip: tuple[int, int] = CLIP_PERCENTS,
) -> DataFrame:
    """Return RGB values from 0 to 255 for every pixel, with 0 for pixels that are not ``visible``."""
    limits = checkpoint(stretch_limits(pixels, bands, clip))
    visible = F.coalesce(_is_visible(bands), F.lit(False))
    channels = []
    for channel, (name, band) in enumerate(zip(CHANNELS, bands)):
        low, high = (F.col("limits")[channel][bound] for bound in (0, 1))
        scaled = clamp(F.floor(255 * (F.col(band) - low) / (high - low)), 0, 255).cast(
            "int"
        )
        channels.append(F.when(visible & (high > low), scaled).otherwise(0).alias(name))
    with_limits = attach(pixels, limits, "scene_id", ["y", "x"], how="left")
    return with_limits.select("scene_id", "y", "x", visible.alias("visible"), *channels)


def _is_visible(bands: tuple[str, str, str]) -> Column:
    return is_opaque() & all_of(F.col(band).isNotNull() for band in bands)
