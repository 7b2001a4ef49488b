"""Brute-force checks of pixel operators with no SQL equivalent, and NDVI class boundary tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests import awkward
from tests.comparing import assert_estimates_quantiles, assert_same_rows, to_rows
from tillframe.functions.spectral import VegetationIndex
from tillframe.jobs import imagery as jobs
from tillframe.operators.imagery import clusters, patches, vegetation
from tillframe.plans import imagery
from tillframe.sources.schemas import SchemaError
from tillframe.sources.tables import load_table


@pytest.fixture
def eight(table):
    bands = [
        (0, 0),
        (100, 0),
        (90, 110),
        (75, 125),
        (70, 130),
        (60, 140),
        (40, 160),
        (0, 65535),
    ]
    rows = [
        (1, 0, x, red, 0, 0, nir, 0, 255 if x else 0)
        for x, (red, nir) in enumerate(bands)
    ]
    return table("pixels", rows)


def reference_ndvi(pixels):
    return {
        (scene_id, y, x): (nir - red) / (nir + red)
        for scene_id, y, x, red, _, _, nir, _, _ in pixels
        if None not in (red, nir) and red + nir
    }


def flood_fill(pixels):
    unvisited = {
        coord: ndvi for coord, ndvi in reference_ndvi(pixels).items() if ndvi > 0.3
    }
    for seed in sorted(unvisited):
        patch, stack = {}, [seed]
        while stack:
            scene_id, y, x = coord = stack.pop()
            if coord in unvisited:
                patch[coord] = unvisited.pop(coord)
                stack += [(scene_id, y + 1, x), (scene_id, y - 1, x)]
                stack += [(scene_id, y, x + 1), (scene_id, y, x - 1)]
        if patch:
            _, ys, xs = zip(*patch)
            yield *seed, len(patch), max(ys), min(xs), max(xs), sum(
                patch.values()
            ) / len(patch)


def test_threshold_is_exclusive_and_class_upper_bounds_are_inclusive(eight, table):
    mask_df = vegetation.vegetation_mask(eight)
    classes_df = vegetation.ndvi_classes(eight)
    assert [row.is_vegetation for row in mask_df.collect()] == [False] * 5 + [True] * 3
    assert [row.pixel_count for row in classes_df.collect()] == [1, 1, 2, 1, 1, 1]
    assert vegetation.ndvi_stats(eight).first().ndvi_mean == pytest.approx(1.65 / 7)
    cover_df = vegetation.vegetation_cover(
        eight, table("scenes", awkward.make_scenes())
    )
    assert_same_rows(cover_df, [(1, 8, 3, 37.5, 7, 300 / 7, 3 / 16)])


def test_bands_and_threshold_are_configurable(eight):
    swapped_df = vegetation.vegetation_mask(
        eight, VegetationIndex(red=4, nir=1, threshold=-0.2)
    )
    assert [row.x for row in swapped_df.where("is_vegetation").collect()] == [1, 2]
    with pytest.raises(ValueError, match="1 to 6"):
        VegetationIndex(red=0)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_ndvi_percentiles_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pixels = to_rows(load_table(spark, data_dir, "pixels"))
    ndvi_by_scene = defaultdict(list)
    for (scene_id, _, _), ndvi in reference_ndvi(pixels).items():
        ndvi_by_scene[scene_id].append(ndvi)
    percentile_rows = to_rows(imagery.approx_ndvi_percentiles(spark, data_dir))
    assert sorted(row[0] for row in percentile_rows) == sorted(
        {row[0] for row in pixels}
    )
    for scene_id, count, *estimates in percentile_rows:
        assert count == len(ndvi_by_scene[scene_id])
        if count:
            assert_estimates_quantiles(
                estimates, ndvi_by_scene[scene_id], [0.02, 0.25, 0.5, 0.75, 0.98]
            )
        else:
            assert estimates == [None] * 5


@pytest.mark.parametrize("tile_size", [3, 16, patches.TILE_SIZE])
def test_patches_match_flood_fill_for_any_tile_size(table, tile_size):
    serpentine_pixels = [
        (99, y, x, 1, 0, 0, 9, 0, 0)
        for y in range(21)
        for x in range(21)
        if y % 2 == 0 or x == (20 if y % 4 == 1 else 0)
    ]
    diagonal_pixels = [(98, n, n, 1, 0, 0, 9, 0, 255) for n in range(7)]
    pixels = awkward.make_pixels() + serpentine_pixels + diagonal_pixels
    patches_df = patches.vegetation_patches(
        table("pixels", pixels), tile_size=tile_size
    )
    assert_same_rows(patches_df, flood_fill(pixels))


def test_clusters_converge_with_lower_sse_than_single_band_split(
    spark, sample_dir, tmp_path
):
    job_output = jobs.spectral_clusters(
        spark, f"{sample_dir}/pixels.parquet", str(tmp_path)
    )
    valid_pixels = (
        load_table(spark, sample_dir, "pixels").toPandas().dropna().query("b6 > 0")
    )
    assignments = job_output.read("assignments").toPandas().merge(valid_pixels)
    assert len(assignments) == len(valid_pixels) == job_output.row_counts["assignments"]

    bands = assignments[list(clusters.SPECTRAL_BANDS)].to_numpy()
    labels = assignments.cluster_no.to_numpy()
    centroids = np.array([bands[labels == label].mean(axis=0) for label in range(6)])
    distances = ((bands[:, None] - centroids) ** 2).sum(axis=2)
    nir_bins = np.array_split(bands[np.argsort(bands[:, 3])], 6)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    baseline_sse = sum(len(group) * group.var(axis=0).sum() for group in nir_bins)
    assert ((bands - centroids[labels]) ** 2).sum() < baseline_sse
    assert_same_rows(
        job_output.read("clusters"),
        [(n, int(np.sum(labels == n)), *centroids[n]) for n in range(6)],
    )


def test_saturated_pixels_do_not_distort_other_clusters(table):
    true_centroids = np.repeat([150, 600, 1100, 1700, 2400, 70_000], [1900] * 5 + [500])
    bands = (
        np.random.default_rng(0)
        .normal(true_centroids[:, None], 30, (10_000, 5))
        .clip(0, 65535)
        .round()
    )
    pixels_df = table(
        "pixels", [(1, 0, x, *map(int, row), 255) for x, row in enumerate(bands)]
    )

    def compute_sse(df):
        labels = (
            df.select("x", "cluster_no").toPandas().sort_values("x").cluster_no.values
        )
        groups = [bands[labels == label] for label in set(labels)]
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assembler = VectorAssembler(
        inputCols=list(clusters.SPECTRAL_BANDS), outputCol="features"
    )
    baseline_model = Pipeline(
        stages=[assembler, KMeans(k=6, seed=42, predictionCol="cluster_no")]
    ).fit(pixels_df)
    clustered_df = clusters.spectral_clusters(pixels_df)
    assert (
        sorted(clustered_df.toPandas().cluster_no.value_counts()) == [500] + [1900] * 5
    )
    assert compute_sse(clustered_df) <= 1.001 * compute_sse(
        baseline_model.transform(pixels_df)
    )


def test_groups_identical_pixels_with_fewer_spectra_than_clusters(table):
    rows = [(1, 0, x, *[1000 * (x % 2)] * 5, 255) for x in range(6)]
    rows += [(1, 1, 0, None, 1, 1, 1, 1, 255), (1, 1, 1, 1, 1, 1, 1, 1, None)]
    labels = [
        row.cluster_no
        for row in clusters.spectral_clusters(table("pixels", rows)).collect()
    ]
    assert labels == labels[:2] * 3 and labels[0] != labels[1]


def test_mask_is_partitioned_by_scene_id(spark, awkward_dir, tmp_path):
    jobs.vegetation_mask(spark, f"{awkward_dir}/pixels.parquet", str(tmp_path))
    partition_df = spark.read.parquet(str(tmp_path / "mask" / "scene_id=78"))
    assert to_rows(partition_df) == [(0, 0, 0.6, True)]


def test_scene_summary_validates_both_input_schemas(spark, awkward_dir, tmp_path):
    pixels_path = f"{awkward_dir}/pixels.parquet"
    scenes_path = f"{awkward_dir}/scenes.parquet"
    for input_paths in ((pixels_path, pixels_path), (scenes_path, scenes_path)):
        with pytest.raises(SchemaError):
            jobs.scene_summary(spark, *input_paths, str(tmp_path))
