"""Build a catalog, summaries and pixel rows from uploaded GeoTIFF files.

Building the catalog reads each file once and computes statistical moments per block of rows.
Summaries and vegetation cover are aggregated from those moments, without shuffling files or pixels.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillframe.functions.numbers import percent
from tillframe.functions.spectral import STANDARD_INDEX, VegetationIndex
from tillframe.kernels import catalog, geotiff
from tillframe.operators.imagery.scenes import (
    STATISTICS,
    build_summary,
    build_ndvi_section,
    pool_moments,
)
from tillframe.operators.joins import attach
from tillframe.session import get_parallelism
from tillframe.sources.schemas import BANDS, ORTHOPHOTO_FILES

_READ_TASK_COLUMN = "_reading_task"
# A read task is skewed if it holds more than this multiple of the average pixels per task.
_MAX_SKEW_FACTOR = 3


def build_image_catalog(
    files: DataFrame,
    index: VegetationIndex = STANDARD_INDEX,
    clip: tuple[int, ...] = (),
) -> DataFrame:
    """Return each upload's size, georeference and moments, or the ``reason`` it is unreadable.

    ``colour_limits`` holds the ``clip`` percentiles of the three colour bands, if requested.
    This reads every file, so cache or checkpoint it before passing it to the functions below.
    """
    catalog_df = _build_catalog(
        files, partial(catalog.measure_bands, **asdict(index), clip=clip)
    )
    return catalog_df.withColumn("veg_threshold", F.lit(float(index.threshold)))


def validate_files(files: DataFrame) -> DataFrame:
    """Build the catalog without statistics, for jobs that only need to identify valid files."""
    return _build_catalog(files, catalog.check_only)


def select_valid_files(files: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_bytes`` and ``colour_limits`` for the catalog's valid images."""
    valid_df = catalog_df.where(_is_valid()).select("file_id", "colour_limits")
    return attach(files.select("file_id", "file_bytes"), valid_df, "file_id")


def _build_catalog(
    files: DataFrame, measure: Callable[[geotiff.Image], dict]
) -> DataFrame:
    catalog_df = files.select(*ORTHOPHOTO_FILES.names).mapInArrow(
        partial(catalog.describe_files, measure=measure),
        from_arrow_schema(catalog.SCHEMA, prefer_timestamp_ntz=True),
    )
    return catalog_df.withColumn(_READ_TASK_COLUMN, F.spark_partition_id())


def catalog_to_scenes(catalog_df: DataFrame) -> DataFrame:
    """Convert the catalog's valid images to a scene register. Files have no capture time."""
    return catalog_df.where(_is_valid()).select(
        F.col("file_id").alias("scene_id"),
        F.col("file_path").alias("input_file"),
        "crs",
        "geo_transform",
        F.lit(None).cast("timestamp_ntz").alias("captured_at"),
        "uploaded_at",
        "width",
        "height",
        "band_count",
    )


def select_unreadable_files(catalog_df: DataFrame) -> DataFrame:
    """Return the catalog's unreadable files with their failure reasons."""
    return catalog_df.where(~_is_valid()).select(
        "file_id", "file_path", "uploaded_at", "reason"
    )


def is_skewed(catalog_df: DataFrame) -> bool:
    """Return whether any read task holds enough of the pixels to become a straggler."""
    task_sizes = catalog_df.groupBy(_READ_TASK_COLUMN).agg(
        F.sum(_pixel_count()).alias("pixels")
    )
    largest, total = task_sizes.agg(F.max("pixels"), F.sum("pixels")).fillna(0).first()
    pixels_per_block = geotiff.SAMPLES_PER_BLOCK / len(BANDS)
    return largest > _MAX_SKEW_FACTOR * max(
        pixels_per_block, total / get_parallelism(catalog_df.sparkSession)
    )


def decode_pixels(files: DataFrame, deal_out: bool = False) -> DataFrame:
    """Decode the output of :func:`select_valid_files` into one row per pixel.

    Each row has the first six bands, with nulls for missing ones. Pixels stay in the task that
    read their file unless ``deal_out`` is set, which first repartitions the row blocks evenly.
    """
    blocks = files.select("file_id", "file_bytes").mapInArrow(
        geotiff.split_into_blocks, from_arrow_schema(geotiff.BLOCK_SCHEMA)
    )
    if deal_out:
        blocks = blocks.repartition(
            get_parallelism(files.sparkSession), "file_id", "first_row"
        )

    pixel = F.col("pixel")
    band_count = F.col("band_count")
    last_pixel = (F.size("samples") / band_count).cast("int") - 1
    return blocks.withColumn(
        "pixel", F.explode(F.sequence(F.lit(0), last_pixel))
    ).select(
        F.col("file_id").alias("scene_id"),
        (F.col("first_row") + (pixel / F.col("width")).cast("int")).alias("y"),
        (pixel % F.col("width")).alias("x"),
        *(
            F.when(
                band_count > offset, F.get("samples", pixel * band_count + offset)
            ).alias(band)
            for offset, band in enumerate(BANDS)
        ),
    )


def image_summaries(catalog_df: DataFrame) -> DataFrame:
    """Return one nested summary per valid image. All statistics include transparent pixels."""
    is_ndvi = F.col("band") == catalog.NDVI_BAND
    band_struct = F.struct("band", F.struct(*STATISTICS).alias("figures"))
    stats_df = (
        pool_moments(_parts(catalog_df).repartition("file_id"), ["file_id", "band"])
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(F.when(~is_ndvi, band_struct)))[
                "figures"
            ].alias("per_band"),
            *(F.max(F.when(is_ndvi, F.col(name))).alias(name) for name in STATISTICS),
        )
    )
    stat_cols = {name: F.col(name) for name in STATISTICS}
    ndvi = build_ndvi_section(stat_cols, F.col("veg_threshold"), _vegetation_percent())
    images = catalog_df.join(stats_df, "file_id").withColumn("ndvi", ndvi)
    return build_summary(images, "file_id", "file_path")


def cover_by_path(catalog_df: DataFrame) -> DataFrame:
    """Return upload counts and the latest valid upload's vegetation cover for each path.

    Supports streaming input. Each unreadable upload also gets its own row, with details in
    ``unreadable``, so that a single pass over the files produces both results.
    """
    ndvi_parts = F.filter("parts", lambda part: part["band"] == catalog.NDVI_BAND)
    ndvi_count = F.aggregate(
        ndvi_parts, F.lit(0.0), lambda acc, part: acc + part["count"]
    )
    ndvi_sum = F.aggregate(
        ndvi_parts, F.lit(0.0), lambda acc, part: acc + part["count"] * part.mean
    )
    cover = F.struct(
        "uploaded_at",
        "file_id",
        _pixel_count().alias("pixel_count"),
        "vegetated_pixels",
        _vegetation_percent().alias("vegetation_percent"),
        F.try_divide(ndvi_sum, ndvi_count).alias("ndvi_mean"),
    )
    group_keys = F.array(
        F.lit(None), F.struct("file_id", "file_path", "uploaded_at", "reason")
    )
    return (
        catalog_df.withColumn(
            "unreadable", F.explode_outer(F.when(~_is_valid(), group_keys))
        )
        .groupBy("file_path", "unreadable")
        .agg(
            F.count("*").alias("upload_count"),
            F.count_if(~_is_valid()).alias("unreadable_count"),
            F.max(F.when(_is_valid(), cover)).alias("latest"),
        )
        .select("*", "latest.*")
        .drop("latest", "uploaded_at")
    )


def _parts(catalog_df: DataFrame) -> DataFrame:
    return catalog_df.select("file_id", F.inline("parts"))


def _is_valid() -> Column:
    return F.col("reason").isNull()


def _pixel_count() -> Column:
    return F.col("width").cast("bigint") * F.col("height")


def _vegetation_percent() -> Column:
    return percent("vegetated_pixels", _pixel_count())
