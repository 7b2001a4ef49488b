"""Exact connected-component labelling of vegetation, for scenes and patches of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillframe.functions.spectral import STANDARD_INDEX, VegetationIndex
from tillframe.kernels import labelling
from tillframe.operators.components import connected_components
from tillframe.operators.imagery.vegetation import ndvi_map
from tillframe.workspace import checkpoint

TILE_SIZE = 512


def vegetation_patches(
    pixels: DataFrame,
    index: VegetationIndex = STANDARD_INDEX,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the size, bounds and mean NDVI of each 4-connected patch of vegetated pixels.

    Scenes are split into square tiles that are labelled independently. Only fragments that touch
    a tile border are then merged, using graph connected components.
    """
    fragments = checkpoint(
        ndvi_map(pixels.where(index.is_vegetation()), index)
        .withColumns(
            {f"tile_{axis}": F.floor(F.col(axis) / tile_size) for axis in "yx"}
        )
        .groupBy("scene_id", "tile_y", "tile_x")
        .applyInArrow(
            lambda tile: labelling.label_tile(tile, tile_size),
            from_arrow_schema(labelling.FRAGMENT_SCHEMA),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    interior_df = fragments.where(F.size("seams") == 0).drop("seams", "node")
    patches = interior_df.unionByName(
        _merge_tile_fragments(fragments.where(F.size("seams") > 0))
    )
    first_pos = F.col("first_position")
    return patches.select(
        "scene_id",
        F.call_function("div", first_pos, F.lit(labelling.ROW_STRIDE))
        .cast("int")
        .alias("first_y"),
        (first_pos % labelling.ROW_STRIDE).cast("int").alias("first_x"),
        "pixel_count",
        "max_y",
        "min_x",
        "max_x",
        (F.col("ndvi_sum") / F.col("pixel_count")).alias("ndvi_mean"),
    )


def _merge_tile_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments that share a tile seam. A seam has two sides, so yields at most one edge."""
    edges = (
        fragments.select("scene_id", "node", F.explode("seams").alias("seam"))
        .groupBy("scene_id", "seam")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    agg_funcs = {
        "first_position": F.min,
        "pixel_count": F.sum,
        "max_y": F.max,
        "min_x": F.min,
        "max_x": F.max,
        "ndvi_sum": F.sum,
    }
    return (
        fragments.join(connected_components(edges), "node", "left")
        .groupBy("scene_id", F.coalesce("component", "node").alias("patch"))
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .drop("patch")
    )
