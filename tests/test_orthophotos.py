"""Tests for orthophoto uploads, from decoding to report generation. Corrupt files are synthetic."""

import json
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward, images
from tests.comparing import assert_same_rows, to_rows
from tests.images import GEO_TRANSFORM, SHORT, random_samples
from tillframe.functions.spectral import VegetationIndex
from tillframe.jobs import imagery as jobs
from tillframe.kernels import catalog, geotiff
from tillframe.operators.imagery import display
from tillframe.operators.imagery.scenes import STATISTICS, summary_by_band
from tillframe.plans import imagery, streams
from tillframe.sources.schemas import ORTHOPHOTO_FILES
from tillframe.sources.streams import file_stream
from tillframe.streaming.fields import OrthophotoCover

SAMPLES = random_samples(0, 5, 3)
INTACT_SAMPLES_BY_ID = {
    file_id: samples
    for file_id, *_, samples in awkward.make_uploads()
    if samples is not None
}
UNREADABLE_FILE_IDS = [
    file_id for file_id, *_, samples in awkward.make_uploads() if samples is None
]


def decode(file_bytes):
    image = geotiff.read_header(pa.scalar(file_bytes, pa.binary()))
    return np.concatenate([block for _, block in geotiff.iter_row_blocks(image)])


def summary_statistics(values):
    return [
        float(f(values)) if len(values) else None
        for f in (np.min, np.max, np.mean, np.std)
    ]


def ndvi_values(samples, red=1, nir=4):
    if samples.shape[2] < nir:
        return np.array([])
    red = samples[..., red - 1]
    nir = samples[..., nir - 1]
    valid_mask = red + nir > 0
    return (nir - red)[valid_mask] / (nir + red)[valid_mask]


@settings(database=None, deadline=None)
@given(
    shape=st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 8)),
    order=st.sampled_from("<>"),
    deflate=st.booleans(),
    rows_per_strip=st.sampled_from([1, 2, 5, 2**32 - 1]),
)
def test_samples_round_trip_for_any_encoding(shape, order, deflate, rows_per_strip):
    samples = random_samples(1, *shape)
    assert np.array_equal(
        decode(images.geotiff(samples, order, deflate, rows_per_strip)), samples
    )


@pytest.mark.parametrize("deflate", [False, True])
def test_file_truncated_at_any_offset_is_unreadable(deflate):
    file_bytes = images.geotiff(SAMPLES, deflate=deflate)
    for length in range(len(file_bytes)):
        with pytest.raises(geotiff.UnreadableImageError):
            decode(file_bytes[:length])


@pytest.mark.parametrize("deflate", [False, True])
def test_catalog_handles_single_byte_corruption(deflate):
    file_bytes = images.geotiff(SAMPLES, deflate=deflate)
    corrupt_files = [
        file_bytes[:offset] + bytes([value]) + file_bytes[offset + 1 :]
        for offset in range(len(file_bytes))
        for value in (0, 1, 5, 9, 11, 12, 128, 255)
    ]
    compute_stats = partial(
        catalog.measure_bands, red=1, nir=4, threshold=0.3, clip=(2, 98)
    )
    (result_batch,) = catalog.describe_files(
        [pa.record_batch({"file_bytes": corrupt_files})], compute_stats
    )
    assert result_batch["reason"].null_count + result_batch["width"].null_count == len(
        corrupt_files
    )


@pytest.mark.parametrize(
    ("tags", "reason"),
    [
        ({258: (SHORT, [8] * 6)}, "16-bit"),
        ({339: (SHORT, [2] * 6)}, "unsigned"),
        ({259: (SHORT, [5])}, "compression"),
        ({317: (SHORT, [2])}, "compression"),
        ({284: (SHORT, [2])}, "interleaved"),
        ({257: (SHORT, [50])}, "strips do not cover"),
        ({256: (SHORT, [4])}, "too short"),
        ({256: (SHORT, [0])}, "no image size"),
    ],
)
def test_rejects_unsupported_tiffs_with_reason(tags, reason):
    with pytest.raises(geotiff.UnreadableImageError, match=reason):
        decode(images.geotiff(SAMPLES, tags=tags))


def test_single_strip_image_stats_use_bounded_memory():
    samples = np.tile(random_samples(3, 50, 40), (60, 50, 1))
    file_bytes = images.geotiff(samples, deflate=True, rows_per_strip=len(samples))
    image = geotiff.read_header(pa.scalar(file_bytes))
    tracemalloc.start()
    stats = catalog.measure_bands(image, red=1, nir=4, threshold=0.3, clip=(2, 98))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    visible_rgb = samples[samples[..., 5] > 0, :3]
    expected_limits = np.percentile(visible_rgb, (2, 98), axis=0, method="inverted_cdf")
    assert stats["colour_limits"] == expected_limits.T.tolist()
    assert peak_bytes < 2 * samples.size / 4


def test_loaded_pixels_match_source_samples(spark, awkward_dir, tmp_path):
    source_path = f"{awkward_dir}/orthophoto_files.parquet"
    for _ in range(2):
        job_output = jobs.orthophoto_to_pixels(spark, source_path, str(tmp_path))
    assert_same_rows(
        job_output.read("pixels"),
        [
            (file_id, y, x, *[*samples[y, x].tolist(), None, None, None][:6])
            for file_id, samples in INTACT_SAMPLES_BY_ID.items()
            for y, x in np.ndindex(samples.shape[:2])
        ],
    )
    scenes_df = job_output.read("scenes").select(
        "scene_id", "height", "width", "band_count"
    )
    assert_same_rows(
        scenes_df,
        [
            (file_id, *samples.shape)
            for file_id, samples in INTACT_SAMPLES_BY_ID.items()
        ],
    )
    reasons = [
        "cut off",
        "empty file",
        "empty file",
        "not a classic TIFF",
        "damaged strip",
    ]
    unreadable_df = job_output.read("unreadable").select("file_id", "reason")
    assert_same_rows(unreadable_df, zip(UNREADABLE_FILE_IDS, reasons))


def test_scene_summaries_match_source_file_summaries(spark, awkward_dir, tmp_path):
    source_path = f"{awkward_dir}/orthophoto_files.parquet"
    job_output = jobs.orthophoto_to_pixels(spark, source_path, str(tmp_path))
    table_paths = job_output.path("pixels"), job_output.path("scenes")
    scene_summaries_df = jobs.scene_summary(
        spark, *table_paths, str(tmp_path / "a")
    ).read("summaries")
    file_summaries_df = jobs.orthophoto_analysis(
        spark, source_path, str(tmp_path / "b")
    ).read("summaries")
    six_band_ids = [
        file_id
        for file_id, samples in INTACT_SAMPLES_BY_ID.items()
        if samples.shape[2] == 6
    ]
    assert_same_rows(
        summary_by_band(
            scene_summaries_df.filter(scene_summaries_df.scene_id.isin(six_band_ids)),
            "scene_id",
        ),
        to_rows(summary_by_band(file_summaries_df.filter("bands = 6"), "file_id")),
    )


def test_orthophoto_analysis_matches_numpy(spark, awkward_dir):
    expected = [(file_id, 0, False, *[None] * 15) for file_id in UNREADABLE_FILE_IDS]
    for file_id, samples in INTACT_SAMPLES_BY_ID.items():
        height, width, band_count = samples.shape
        ndvi = ndvi_values(samples)
        georeference = ("EPSG:32617", GEO_TRANSFORM) if samples.any() else (None, None)
        cover_percent = 100 * int(sum(ndvi > 0.3)) / (width * height)
        for band in range(band_count):
            stats = (
                *summary_statistics(samples[..., band]),
                len(ndvi) > 0,
                *summary_statistics(ndvi),
                cover_percent,
            )
            expected.append(
                (
                    file_id,
                    band + 1,
                    True,
                    width,
                    height,
                    band_count,
                    *georeference,
                    *stats,
                )
            )
    assert_same_rows(imagery.orthophoto_analysis(spark, awkward_dir), expected)


def test_rerun_with_different_bands_overwrites_json_summaries(
    spark, awkward_dir, tmp_path
):
    source_path = f"{awkward_dir}/orthophoto_files.parquet"
    for vegetation_index in (
        VegetationIndex(),
        VegetationIndex(red=2, nir=3, threshold=0.1),
    ):
        jobs.orthophoto_analysis(spark, source_path, str(tmp_path), vegetation_index)
    part_files = tmp_path.glob("summaries/*.json")
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    summaries = {summary["file_id"]: summary for summary in map(json.loads, lines)}
    assert len(lines) == len(INTACT_SAMPLES_BY_ID)
    assert summaries[3]["input"] == "A.tif"
    assert list(summaries[3]["band_stats"]) == ["band_1", "band_2", "band_3"]
    assert summaries[3]["ndvi"]["veg_threshold"] == 0.1
    assert summaries[3]["ndvi"]["mean"] == pytest.approx(
        ndvi_values(INTACT_SAMPLES_BY_ID[3], 2, 3).mean()
    )


def test_cover_uses_latest_valid_upload_per_path(spark, awkward_dir):
    def compute_expected_cover(file_id):
        ndvi = ndvi_values(INTACT_SAMPLES_BY_ID[file_id])
        vegetation_count = int(sum(ndvi > 0.3))
        return (
            file_id,
            63,
            vegetation_count,
            100 * vegetation_count / 63,
            summary_statistics(ndvi)[2],
        )

    assert_same_rows(
        streams.stream_orthophoto_cover(spark, awkward_dir),
        [
            ("a.tif", 3, 1, *compute_expected_cover(1)),
            ("A.tif", 2, 0, *compute_expected_cover(3)),
            ("año <1> & 2.tif", 1, 0, *compute_expected_cover(5)),
            ("bad.tif", 3, 3, *[None] * 5),
            ("last strip.tif", 1, 1, *[None] * 5),
        ],
    )


def test_reads_tiff_directory_as_batch_and_streaming_source(spark, tmp_path):
    input_dir = tmp_path / "flights"
    (input_dir / "may").mkdir(parents=True)
    (input_dir / "may" / "field.TIF").write_bytes(images.geotiff(SAMPLES))
    (input_dir / "cut.tiff").write_bytes(images.geotiff(SAMPLES)[:50])
    (input_dir / "notes.txt").write_text("no image")

    job_output = jobs.orthophoto_analysis(
        spark, str(input_dir), str(tmp_path / "out"), fmt="tiff"
    )
    summary = job_output.read("summaries").first()
    assert job_output.row_counts == {"summaries": 1, "unreadable": 1}
    assert summary.input.endswith("may/field.TIF")
    assert summary.ndvi.mean == pytest.approx(ndvi_values(SAMPLES).mean())

    stream = file_stream(spark, str(input_dir), ORTHOPHOTO_FILES, "tiff")
    job = OrthophotoCover(stream, str(tmp_path / "cover")).catch_up()
    assert job.report() == {"paths": 2, "unreadable": 1}
    assert job.result().dropna().first().file_id == summary.file_id


def test_multi_block_image_is_split_across_tasks(spark, tmp_path):
    samples = random_samples(2, 701, 500)
    samples[..., 4], samples[700, 9, 4] = 65535, 65534
    file_bytes = images.geotiff(samples, deflate=True, rows_per_strip=300)
    upload = (1, "large.tif", awkward.START_TIME, file_bytes)
    source_path = awkward.write_rows(
        tmp_path / "files.parquet", "orthophoto_files", [upload]
    )
    pixels_df = jobs.orthophoto_to_pixels(spark, source_path, str(tmp_path)).read(
        "pixels"
    )
    assert len(pixels_df.inputFiles()) > 1
    band_table = pixels_df.orderBy("y", "x").drop("scene_id", "y", "x").toArrow()
    assert np.array_equal(
        np.column_stack(band_table.columns).reshape(samples.shape), samples
    )

    jobs.scene_report_bundle(spark, source_path, str(tmp_path))
    summary = json.loads((tmp_path / "reports/1/summary.json").read_text())
    merged_stats = [*summary["band_stats"].values(), summary["ndvi"]]
    for stats, values in zip(
        merged_stats, [*samples.T, ndvi_values(samples)], strict=True
    ):
        assert [stats[name] for name in STATISTICS] == pytest.approx(
            summary_statistics(values), rel=1e-9
        )
    mask = images.read_png((tmp_path / "reports/1/vegetation_mask.png").read_bytes())
    red, nir = samples[..., 0], samples[..., 3]
    assert np.array_equal(mask[..., 0] == 0, 10 * (nir - red) > 3 * (nir + red))


def test_writes_complete_report_bundle_for_each_valid_image(
    spark, table, awkward_dir, tmp_path
):
    output_dir = tmp_path / "año 100%"
    job_output = jobs.scene_report_bundle(
        spark, f"{awkward_dir}/orthophoto_files.parquet", str(output_dir)
    )
    written_files = [
        (int(f.parent.name), f.name, f.stat().st_size)
        for f in output_dir.glob("reports/*/*")
    ]
    assert_same_rows(job_output.read("manifest"), written_files)
    assert job_output.row_counts == {
        "manifest": 7 * len(INTACT_SAMPLES_BY_ID),
        "unreadable": len(UNREADABLE_FILE_IDS),
    }

    for file_id, name, size in written_files:
        report_dir, (height, width, _) = (
            output_dir / "reports" / str(file_id),
            INTACT_SAMPLES_BY_ID[file_id].shape,
        )
        assert (
            name == "index.txt"
            or f"{name}\t{size} bytes" in (report_dir / "index.txt").read_text()
        )
        if name.endswith(".png"):
            panel_count = 3 if name == "comparison.png" else 1
            image = images.read_png((report_dir / name).read_bytes())
            assert image.shape == (height, panel_count * width, 4)
            assert f'src="{name}"' in (report_dir / "report.html").read_text()
    assert (
        "año &lt;1&gt; &amp; 2.tif"
        in (output_dir / "reports/5/report.html").read_text()
    )
    summary = json.loads((output_dir / "reports/0/summary.json").read_text())
    report_html = (output_dir / "reports/0/report.html").read_text()
    assert f"{summary['ndvi']['vegetation_percent']:.2f}" in report_html

    pixels = [
        (0, y, x, *INTACT_SAMPLES_BY_ID[0][y, x].tolist())
        for y, x in np.ndindex(INTACT_SAMPLES_BY_ID[0].shape[:2])
    ]
    image = images.read_png((output_dir / "reports/0/true_colour.png").read_bytes())
    for _, y, x, is_visible, *rgb in to_rows(
        display.rgb_composite(table("pixels", pixels))
    ):
        assert image[y, x].tolist() == [*rgb, 255 * is_visible]
