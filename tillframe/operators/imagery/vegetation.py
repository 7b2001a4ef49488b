"""NDVI maps, vegetation cover, land cover classes and their interpretation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.functions.columns import bucketize
from tillframe.functions.numbers import percent
from tillframe.functions.spectral import (
    STANDARD_INDEX,
    VegetationIndex,
    is_opaque,
    pixel_area,
)
from tillframe.operators.imagery.scenes import statistic_aggregates
from tillframe.operators.joins import attach, union_all
from tillframe.operators.quantiles import approx_quantiles
from tillframe.workspace import checkpoint

# Labels mapped to their inclusive upper bounds. The three mappings classify per-pixel NDVI,
# a scene's mean NDVI and its standard deviation, respectively.
LAND_COVER = {
    "water": 0.0,
    "bare_soil": 0.2,
    "sparse": 0.3,
    "moderate": 0.5,
    "dense": 0.7,
    "very_dense": math.inf,
}
VEGETATION_LABELS = {"sparse": 0.3, "moderate": 0.5, "dense": math.inf}
VARIABILITY_LABELS = {"low": 0.15, "moderate": 0.3, "high": math.inf}

NDVI_PERCENTILES = {"p02": 0.02, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p98": 0.98}
# Overview levels that share a shuffle. Each group is built from the previous group's last level.
LEVEL_GROUPS = (range(1, 2), range(2, 5), range(5, 32))


def ndvi_map(pixels: DataFrame, index: VegetationIndex = STANDARD_INDEX) -> DataFrame:
    """Return each pixel's NDVI, or null where it is undefined."""
    return vegetation_mask(pixels, index).drop("is_vegetation")


def vegetation_mask(
    pixels: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Return each pixel's NDVI and ``is_vegetation`` flag."""
    is_vegetation = index.is_vegetation().alias("is_vegetation")
    return pixels.select(
        "scene_id", "y", "x", index.ndvi().alias("ndvi"), is_vegetation
    )


def ndvi_stats(pixels: DataFrame, index: VegetationIndex = STANDARD_INDEX) -> DataFrame:
    """Compute the count, min, max, mean and population stddev of non-null NDVI per scene."""
    stat_cols = [
        agg.alias(f"ndvi_{name}")
        for name, agg in statistic_aggregates(F.col("ndvi")).items()
    ]
    per_scene = ndvi_map(pixels, index).groupBy("scene_id")
    return per_scene.agg(F.count("ndvi").alias("ndvi_count"), *stat_cols)


def scene_interpretation(
    stats_df: DataFrame,
    vegetation_labels: Mapping[str, float] = VEGETATION_LABELS,
    variability_labels: Mapping[str, float] = VARIABILITY_LABELS,
) -> DataFrame:
    """Add labels for the mean and standard deviation to the output of :func:`ndvi_stats`."""
    return stats_df.select(
        "*",
        bucketize(F.col("ndvi_mean"), vegetation_labels).alias("vegetation_label"),
        bucketize(F.col("ndvi_std"), variability_labels).alias("variability_label"),
    )


def approx_ndvi_percentiles(
    pixels: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Compute approximate NDVI percentiles per scene, for colour scales and field comparisons."""
    return (
        ndvi_map(pixels, index)
        .groupBy("scene_id")
        .agg(
            F.count("ndvi").alias("ndvi_count"),
            *approx_quantiles("ndvi", NDVI_PERCENTILES),
        )
    )


def vegetation_cover(
    pixels: DataFrame, scenes: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Compute each scene's percent cover (with and without transparent padding) and its area."""
    counts = pixels.groupBy("scene_id").agg(
        F.count("*").alias("pixel_count"),
        F.count_if(index.is_vegetation()).alias("vegetated_pixels"),
        F.count_if(is_opaque()).alias("opaque_pixels"),
        F.count_if(is_opaque() & index.is_vegetation()).alias("opaque_vegetated"),
    )
    areas = scenes.select("scene_id", pixel_area().alias("pixel_m2"))
    return counts.join(areas, "scene_id", "left").select(
        "scene_id",
        "pixel_count",
        "vegetated_pixels",
        percent("vegetated_pixels", "pixel_count").alias("vegetation_percent"),
        "opaque_pixels",
        percent("opaque_vegetated", "opaque_pixels").alias("opaque_vegetation_percent"),
        (F.col("vegetated_pixels") * F.col("pixel_m2")).alias("vegetated_m2"),
    )


def ndvi_classes(
    pixels: DataFrame,
    index: VegetationIndex = STANDARD_INDEX,
    classes: Mapping[str, float] = LAND_COVER,
) -> DataFrame:
    """Return each scene's count and share of non-null NDVI pixels per class, even if zero."""
    ndvi = F.col("ndvi")
    lower_bounds = [-math.inf, *classes.values()]
    structs = []
    for (name, upper), lower in zip(classes.items(), lower_bounds):
        count = F.count_if((ndvi > lower) & (ndvi <= upper))
        share = percent(count, F.count(ndvi)).alias("share_percent")
        structs.append(
            F.struct(F.lit(name).alias("class_name"), count.alias("pixel_count"), share)
        )
    per_scene = (
        ndvi_map(pixels, index)
        .groupBy("scene_id")
        .agg(F.array(*structs).alias("classes"))
    )
    return per_scene.select("scene_id", F.inline("classes"))


def ndvi_overviews(
    pixels: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Build an NDVI overview pyramid, with one row per block of 2**L by 2**L pixels at level L.

    A scene's levels run from 1 to the first with a single block. Coarse levels are aggregated from
    finer ones, so the pyramid takes three progressively smaller shuffles for any number of levels.
    """
    top_level = F.length(F.bin(F.max(F.greatest("x", "y")))).alias("top_level")
    top_levels = checkpoint(pixels.groupBy("scene_id").agg(top_level))
    source_blocks = attach(
        vegetation_mask(pixels, index), top_levels, "scene_id", ["y", "x"]
    ).select(
        "scene_id",
        "top_level",
        F.col("y").alias("block_y"),
        F.col("x").alias("block_x"),
        F.lit(1).alias("pixel_count"),
        F.col("ndvi").isNotNull().cast("int").alias("ndvi_count"),
        F.col("is_vegetation").cast("int").alias("vegetated_pixels"),
        F.col("ndvi").alias("ndvi_sum"),
    )
    overviews = []
    for levels in LEVEL_GROUPS:
        overviews.append(_downsample_blocks(source_blocks, levels))
        source_blocks = overviews[-1].filter(F.col("level_no") == levels[-1])
    pyramid = union_all(overviews).withColumn(
        "ndvi_mean", F.try_divide("ndvi_sum", "ndvi_count")
    )
    return pyramid.drop("top_level", "ndvi_sum")


def _downsample_blocks(blocks: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Aggregate blocks from the preceding level into ``levels``, up to each scene's top level."""

    def downsample_axis(axis: str) -> Column:
        shift_bits = F.col("level_no") - (levels[0] - 1)
        return F.call_function("shiftright", F.col(axis), shift_bits).alias(axis)

    level_count = F.greatest(F.col("top_level") - (levels[0] - 1), F.lit(0))
    sum_cols = ("pixel_count", "ndvi_count", "vegetated_pixels", "ndvi_sum")
    return (
        blocks.withColumn(
            "level_no", F.explode(F.slice(F.lit(list(levels)), 1, level_count))
        )
        .groupBy(
            "scene_id",
            "top_level",
            "level_no",
            downsample_axis("block_y"),
            downsample_axis("block_x"),
        )
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
