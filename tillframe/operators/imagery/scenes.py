"""Per-scene metadata, band statistics and nested summaries.

Each is a single aggregation with a map-side combine, so a very large scene costs no more than its
share of the scan. All standard deviations are population standard deviations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.numbers import percent, has_variation
from tillframe.functions.spectral import (
    STANDARD_INDEX,
    VegetationIndex,
    is_opaque,
    metres_per_pixel,
)
from tillframe.sources.schemas import BANDS

REGISTER_COLUMNS = ("input_file", "crs", "geo_transform")
STATISTICS = ("min", "max", "mean", "std")
# Partial aggregates that can be merged into statistics for a whole group.
MOMENTS = {
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "variance": F.var_pop,
}


def statistic_aggregates(value: Column) -> dict[str, Column]:
    """Return min, max, mean and standard deviation aggregates of non-null values, as doubles."""
    stddev = F.when(has_variation(value), F.stddev_pop(value)).when(
        ~has_variation(value), 0.0
    )
    aggregates = (F.min(value), F.max(value), F.avg(value), stddev)
    return {
        name: aggregate.cast("double")
        for name, aggregate in zip(STATISTICS, aggregates)
    }


def pool_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's partial ``MOMENTS`` into its ``count`` and ``STATISTICS``.

    Expects few rows per group. Variance is pooled around the group mean, which keeps it
    numerically stable for near-constant bands.
    """
    count = F.col("count")
    mean = F.col("mean")
    window = Window.partitionBy(*by)
    group_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    sum_of_squares = count * (F.col("variance") + F.pow(mean - group_mean, 2))
    stddev = F.sqrt(F.try_divide(F.sum("squares"), F.sum(count)))
    return (
        moments_df.withColumn("squares", sum_of_squares)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(count), F.lit(0)).alias("count"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.try_divide(F.sum(count * mean), F.sum(count)).alias("mean"),
            F.when(F.min("min") == F.max("max"), 0.0).otherwise(stddev).alias("std"),
        )
    )


def scene_metadata(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the size, band count, CRS and resolution of every scene, registered or not."""
    extents = pixels.groupBy("scene_id").agg(
        F.count("*").alias("pixel_count"), *_extent_aggregates()
    )
    return (
        scenes.select("scene_id", *REGISTER_COLUMNS)
        .join(extents, "scene_id", "full")
        .fillna({"pixel_count": 0, "band_count": 0})
        .withColumn("metres_per_pixel", metres_per_pixel())
    )


def band_stats(pixels: DataFrame) -> DataFrame:
    """Compute statistics per scene and band, over ``all`` pixels and over ``opaque`` pixels.

    Each pixel is aggregated once, grouped by opacity, and the partial aggregates are then merged.
    """
    band_moments = [
        F.struct(
            F.lit(band_number).alias("band"),
            *(agg_func(band).alias(n) for n, agg_func in MOMENTS.items()),
        )
        for band_number, band in enumerate(BANDS, 1)
    ]
    in_scope = (F.col("scope") == "all") | F.col("opaque")
    moments_df = (
        pixels.groupBy("scene_id", is_opaque().alias("opaque"))
        .agg(F.array(*band_moments).alias("bands"))
        .withColumn("scope", F.explode(F.lit(["all", "opaque"])))
        .select("scene_id", "opaque", "scope", F.inline("bands"))
        .withColumns({name: F.when(in_scope, F.col(name)) for name in MOMENTS})
    )
    renames = {"count": "value_count", **{name: f"{name}_value" for name in STATISTICS}}
    return pool_moments(moments_df, ["scene_id", "band", "scope"]).withColumnsRenamed(
        renames
    )


def build_ndvi_section(
    stat_cols: Mapping[str, Column], threshold: Column, cover_percent: Column
) -> Column:
    """Build a summary's ``ndvi`` struct from the NDVI ``STATISTICS`` and vegetation cover."""
    return F.struct(
        stat_cols["mean"].isNotNull().alias("computed"),
        *_alias_columns(stat_cols),
        threshold.alias("veg_threshold"),
        cover_percent.alias("vegetation_percent"),
    )


def build_summary(stats_df: DataFrame, key_col: str, source_col: str) -> DataFrame:
    """Project image metadata, ``per_band`` statistics and ``ndvi`` into the summary schema."""
    band_names = F.transform(
        "per_band", lambda _, position: F.concat(F.lit("band_"), position + 1)
    )
    return stats_df.select(
        key_col,
        F.col(source_col).alias("input"),
        F.col("band_count").alias("bands"),
        "width",
        "height",
        "crs",
        F.col("geo_transform").alias("transform"),
        F.map_from_arrays(band_names, "per_band").alias("band_stats"),
        "ndvi",
    )


def scene_summaries(
    pixels: DataFrame, scenes: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Return one nested summary per non-empty scene. All statistics include transparent pixels."""
    cover_percent = percent(F.count_if(index.is_vegetation()), F.count("*"))
    stats_df = pixels.groupBy("scene_id").agg(
        *_extent_aggregates(),
        F.array(
            *(
                F.struct(*_alias_columns(statistic_aggregates(F.col(band))))
                for band in BANDS
            )
        ).alias("per_band"),
        build_ndvi_section(
            statistic_aggregates(index.ndvi()),
            F.lit(float(index.threshold)),
            cover_percent,
        ).alias("ndvi"),
    )
    enriched_df = stats_df.join(
        scenes.select("scene_id", *REGISTER_COLUMNS), "scene_id", "left"
    )
    return build_summary(enriched_df, "scene_id", "input_file")


def summary_by_band(summaries: DataFrame, key_col: str) -> DataFrame:
    """Flatten nested summaries into one row per band."""
    return summaries.select(
        "*", F.explode("band_stats").alias("band_name", "stats")
    ).select(
        key_col,
        F.substring_index("band_name", "_", -1).cast("int").alias("band"),
        F.col("input").alias("input_file"),
        "width",
        "height",
        F.col("bands").alias("band_count"),
        "crs",
        F.col("transform").alias("geo_transform"),
        *(F.col(f"stats.{name}").alias(f"band_{name}") for name in STATISTICS),
        *(
            F.col(f"ndvi.{name}").alias(f"ndvi_{name}")
            for name in ("computed", *STATISTICS)
        ),
        "ndvi.vegetation_percent",
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _extent_aggregates() -> list[Column]:
    """Return aggregates for the number of non-empty bands and the width and height in pixels."""
    return [
        sum((F.count(band) > 0).cast("int") for band in BANDS).alias("band_count"),
        (F.max("x") + 1).alias("width"),
        (F.max("y") + 1).alias("height"),
    ]
