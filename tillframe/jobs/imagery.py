"""Batch jobs that process drone imagery from uploaded files or the pixel table."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillframe.functions.spectral import STANDARD_INDEX, VegetationIndex
from tillframe.kernels import pictures
from tillframe.operators.imagery import clusters, orthophotos, vegetation
from tillframe.operators.imagery.display import CLIP_PERCENTS
from tillframe.operators.imagery.reports import build_report_files
from tillframe.operators.imagery.scenes import scene_summaries
from tillframe.session import get_parallelism
from tillframe.sources import paths
from tillframe.sources.exports import ExportSummary, write_results
from tillframe.sources.schemas import ORTHOPHOTO_FILES, PIXELS, SCENES
from tillframe.sources.tables import read_table
from tillframe.workspace import checkpoint


def orthophoto_analysis(
    spark: SparkSession,
    source: str,
    output: str,
    index: VegetationIndex = STANDARD_INDEX,
    fmt: str = "parquet",
) -> ExportSummary:
    """Write a summary of each uploaded image as JSON Lines, and list unreadable files."""
    files = read_table(spark, source, ORTHOPHOTO_FILES, fmt)
    catalog = checkpoint(orthophotos.build_image_catalog(files, index))
    results = {
        "summaries": orthophotos.image_summaries(catalog),
        "unreadable": orthophotos.select_unreadable_files(catalog),
    }
    return write_results(results, output, "json")


def orthophoto_to_pixels(
    spark: SparkSession, source: str, output: str, fmt: str = "parquet"
) -> ExportSummary:
    """Load uploaded images into a pixel table and a scene table, and list unreadable files.

    Each upload's ``file_id`` becomes its ``scene_id``. The tables are valid inputs to the jobs below.
    """
    files = read_table(spark, source, ORTHOPHOTO_FILES, fmt)
    catalog = checkpoint(orthophotos.validate_files(files))
    images = orthophotos.select_valid_files(files, catalog)
    results = {
        "pixels": orthophotos.decode_pixels(
            images, deal_out=orthophotos.is_skewed(catalog)
        ),
        "scenes": orthophotos.catalog_to_scenes(catalog),
        "unreadable": orthophotos.select_unreadable_files(catalog),
    }
    return write_results(results, output)


def scene_report_bundle(
    spark: SparkSession,
    source: str,
    output: str,
    index: VegetationIndex = STANDARD_INDEX,
    fmt: str = "parquet",
) -> ExportSummary:
    """Write ``reports/<file_id>`` for each valid upload: rendered images, page, summary and index.

    Executors write the report directories. ``manifest`` lists their files, and ``unreadable`` lists
    the uploads that were skipped.
    """
    files = read_table(spark, source, ORTHOPHOTO_FILES, fmt)
    catalog = checkpoint(orthophotos.build_image_catalog(files, index, CLIP_PERCENTS))
    reports_uri = paths.to_arrow_uri(spark, paths.join(output, "reports"))
    style = pictures.RenderSettings(**asdict(index))
    images = orthophotos.select_valid_files(files, catalog)
    if orthophotos.is_skewed(catalog):
        images = images.repartition(get_parallelism(spark), "file_id")
    render = partial(pictures.write_pictures, base_uri=reports_uri, style=style)
    rendered = checkpoint(
        images.mapInArrow(render, from_arrow_schema(pictures.RENDER_RESULT_SCHEMA))
    )
    report_files = build_report_files(orthophotos.image_summaries(catalog), rendered)
    manifest = report_files.mapInArrow(
        partial(pictures.write_texts, base_uri=reports_uri),
        report_files.drop("text").schema,
    )
    results = {
        "manifest": manifest,
        "unreadable": orthophotos.select_unreadable_files(catalog),
    }
    return write_results(results, output)


def scene_summary(
    spark: SparkSession,
    pixels: str,
    scenes: str,
    output: str,
    index: VegetationIndex = STANDARD_INDEX,
) -> ExportSummary:
    """Write a summary of each scene in the pixel table as JSON Lines."""
    tables = read_table(spark, pixels, PIXELS), read_table(spark, scenes, SCENES)
    return write_results({"summaries": scene_summaries(*tables, index)}, output, "json")


def vegetation_mask(
    spark: SparkSession,
    source: str,
    output: str,
    index: VegetationIndex = STANDARD_INDEX,
) -> ExportSummary:
    """Write the NDVI map and vegetation mask, partitioned by scene for single-scene reads."""
    mask = vegetation.vegetation_mask(read_table(spark, source, PIXELS), index)
    return write_results({"mask": mask}, output, partition_by=["scene_id"])


def spectral_clusters(
    spark: SparkSession, source: str, output: str, k: int = 6
) -> ExportSummary:
    """Write each valid pixel's land cover cluster, and each cluster's size and band means."""
    clustered = clusters.spectral_clusters(read_table(spark, source, PIXELS), k)
    results = {
        "assignments": clustered.select("scene_id", "y", "x", "cluster_no"),
        "clusters": clusters.cluster_profiles(clustered),
    }
    return write_results(results, output)
