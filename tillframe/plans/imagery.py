"""Queries over the pixel table and uploaded image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.jobs import imagery as jobs
from tillframe.operators.imagery import display, ground, patches, scenes, vegetation
from tillframe.operators.joins import union_all
from tillframe.sources.tables import load_table, get_table_path
from tillframe.workspace import create_scratch_folder


def _load_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pixels")


def _load_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scenes")


def orthophoto_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-band summaries of uploads, read back from JSON. Unreadable images get band 0."""
    source_path = get_table_path(data_dir, "orthophoto_files")
    outputs = jobs.orthophoto_analysis(
        spark, source_path, create_scratch_folder(spark, "analysis")
    )
    bands = scenes.summary_by_band(outputs.read("summaries"), "file_id").drop(
        "input_file"
    )
    unreadable = outputs.read("unreadable").select("file_id", F.lit(0).alias("band"))
    is_readable = (F.col("band") > 0).alias("readable")
    return union_all([bands, unreadable]).select(
        "file_id", "band", is_readable, *bands.columns[2:]
    )


def orthophoto_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid uploaded images into a pixel table and return its rows."""
    source_path = get_table_path(data_dir, "orthophoto_files")
    outputs = jobs.orthophoto_to_pixels(
        spark, source_path, create_scratch_folder(spark, "pixels")
    )
    return outputs.read("pixels").withColumnRenamed("scene_id", "file_id")


def scene_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded image's report manifest, or the failure reason if it is unreadable."""
    source_path = get_table_path(data_dir, "orthophoto_files")
    outputs = jobs.scene_report_bundle(
        spark, source_path, create_scratch_folder(spark, "bundle")
    )
    unreadable = outputs.read("unreadable").select("file_id", "reason")
    return union_all([outputs.read("manifest"), unreadable])


def scene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-band summaries of each scene, read back from JSON."""
    source_paths = get_table_path(data_dir, "pixels"), get_table_path(
        data_dir, "scenes"
    )
    outputs = jobs.scene_summary(
        spark, *source_paths, create_scratch_folder(spark, "summary")
    )
    return scenes.summary_by_band(outputs.read("summaries"), "scene_id")


def scene_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions, band count, CRS and resolution of each scene."""
    return scenes.scene_metadata(
        _load_pixels(spark, data_dir), _load_scenes(spark, data_dir)
    )


def band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per scene and band, with and without transparent padding."""
    return scenes.band_stats(_load_pixels(spark, data_dir))


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDVI for each pixel."""
    return vegetation.ndvi_map(_load_pixels(spark, data_dir))


def ndvi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of NDVI per scene."""
    return vegetation.ndvi_stats(_load_pixels(spark, data_dir))


def scene_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scene's NDVI statistics with vegetation and variability labels."""
    return vegetation.scene_interpretation(ndvi_stats(spark, data_dir))


def approx_ndvi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate NDVI percentiles per scene."""
    return vegetation.approx_ndvi_percentiles(_load_pixels(spark, data_dir))


def vegetation_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pixel's NDVI and vegetation flag, partitioned by scene, and read them back."""
    source_path = get_table_path(data_dir, "pixels")
    return jobs.vegetation_mask(
        spark, source_path, create_scratch_folder(spark, "mask")
    ).read("mask")


def vegetation_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vegetated pixel count, cover percentage and area per scene."""
    return vegetation.vegetation_cover(
        _load_pixels(spark, data_dir), _load_scenes(spark, data_dir)
    )


def ndvi_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pixels per scene and NDVI land cover class."""
    return vegetation.ndvi_classes(_load_pixels(spark, data_dir))


def ndvi_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an overview pyramid of each scene's NDVI map and vegetation mask."""
    return vegetation.ndvi_overviews(_load_pixels(spark, data_dir))


def rgb_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true-colour RGB display values for each pixel."""
    return display.rgb_composite(_load_pixels(spark, data_dir))


def ground_cell_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate NDVI and vegetation cover by scene and one-metre grid cell."""
    return ground.ground_cell_ndvi(
        _load_pixels(spark, data_dir), _load_scenes(spark, data_dir)
    )


def ndvi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDVI change between consecutive flights for each one-metre grid cell."""
    return ground.ndvi_change(
        _load_pixels(spark, data_dir), _load_scenes(spark, data_dir)
    )


def vegetation_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected vegetation patches in each scene, with their size, extent and vigour."""
    return patches.vegetation_patches(_load_pixels(spark, data_dir))


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid pixel to one of six land cover clusters fitted on the spectral bands."""
    output_dir = create_scratch_folder(spark, "clusters")
    return jobs.spectral_clusters(
        spark, get_table_path(data_dir, "pixels"), output_dir
    ).read("assignments")
