"""NDVI aggregated to a one-metre ground grid, and its change between consecutive flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.numbers import percent
from tillframe.functions.spectral import (
    STANDARD_INDEX,
    VegetationIndex,
    has_usable_transform,
    is_opaque,
)
from tillframe.operators.joins import attach

# Smaller changes in a cell's mean NDVI are rounding error and are reported as zero.
CHANGE_TOLERANCE = 1e-9

_CELL = ("cell_east", "cell_north")


def ground_cell_ndvi(
    pixels: DataFrame, scenes: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Compute NDVI and vegetation cover per georeferenced scene and one-metre cell.

    Each opaque pixel with a non-null NDVI is assigned entirely to the cell containing its centre.
    """
    return _aggregate_ground_cells(pixels, scenes, index).drop("captured_at")


def ndvi_change(
    pixels: DataFrame, scenes: DataFrame, index: VegetationIndex = STANDARD_INDEX
) -> DataFrame:
    """Compare each cell's mean NDVI with the previous dated flight over it in the same CRS."""
    cells = _aggregate_ground_cells(
        pixels, scenes.filter(F.col("captured_at").isNotNull()), index
    )
    cell_window = Window.partitionBy("crs", *_CELL).orderBy("captured_at", "scene_id")
    with_previous = cells.select(
        "scene_id",
        *_CELL,
        "crs",
        F.lag("scene_id").over(cell_window).alias("previous_scene_id"),
        "ndvi_mean",
        F.lag("ndvi_mean").over(cell_window).alias("previous_ndvi_mean"),
    )
    change = F.col("ndvi_mean") - F.col("previous_ndvi_mean")
    return with_previous.filter(F.col("previous_scene_id").isNotNull()).withColumn(
        "ndvi_change", F.when(F.abs(change) < CHANGE_TOLERANCE, 0.0).otherwise(change)
    )


def _aggregate_ground_cells(
    pixels: DataFrame, scenes: DataFrame, index: VegetationIndex
) -> DataFrame:
    georeferenced = scenes.filter(F.col("crs").isNotNull() & has_usable_transform())
    scene_metadata = georeferenced.select(
        "scene_id", "crs", "captured_at", "geo_transform"
    )
    valid_pixels = pixels.filter(is_opaque() & index.ndvi().isNotNull())

    t0, t1, t2, t3, t4, t5 = (F.col("geo_transform")[position] for position in range(6))
    x, y = F.col("x") + 0.5, F.col("y") + 0.5
    east = F.floor(t0 + x * t1 + y * t2).alias("cell_east")
    north = F.floor(t3 + x * t4 + y * t5).alias("cell_north")
    return (
        attach(valid_pixels, scene_metadata, "scene_id", ["y", "x"])
        .groupBy("scene_id", east, north, "crs", "captured_at")
        .agg(
            F.count("*").alias("pixel_count"),
            F.avg(index.ndvi()).alias("ndvi_mean"),
            percent(F.count_if(index.is_vegetation()), F.count("*")).alias(
                "vegetation_percent"
            ),
        )
    )
