"""Extract image metadata and compute partial statistics per row block for Spark to aggregate."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillframe.kernels import geotiff

# Sentinel ``band`` value for NDVI statistics. Real bands are numbered from 1.
NDVI_BAND = 0

_PARTIAL_STATS_FIELDS = {"band": pa.int32(), "count": pa.int64()}
_PARTIAL_STATS_FIELDS |= dict.fromkeys(("min", "max", "mean", "variance"), pa.float64())
SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "uploaded_at": pa.timestamp("us"),
        "reason": pa.string(),
        "width": pa.int32(),
        "height": pa.int32(),
        "band_count": pa.int32(),
        "crs": pa.string(),
        "geo_transform": pa.list_(pa.float64()),
        "parts": pa.list_(pa.struct(_PARTIAL_STATS_FIELDS)),
        "vegetated_pixels": pa.int64(),
        "colour_limits": pa.list_(pa.list_(pa.int32())),
    }
)


def describe_files(
    batches: Iterable[pa.RecordBatch],
    measure: Callable[[geotiff.Image], dict[str, object]],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per upload with its metadata or failure reason. Used with ``mapInArrow``."""
    for batch in batches:
        records = []
        for file_bytes in batch["file_bytes"]:
            try:
                image = geotiff.read_header(file_bytes)
                records.append(image._asdict() | measure(image))
            except geotiff.UnreadableImageError as error:
                records.append({"reason": str(error)})
        columns = [
            (
                batch[name]
                if name in batch.column_names
                else [record.get(name) for record in records]
            )
            for name in SCHEMA.names
        ]
        yield pa.record_batch(columns, schema=SCHEMA)


def ndvi(samples: np.ndarray, red: int, nir: int) -> np.ndarray:
    """Compute the NDVI of each pixel in a block, or NaN where it is undefined."""
    ndvi_values = np.full(samples.shape[:2], np.nan)
    if samples.shape[2] >= max(red, nir):
        red_values, nir_values = (
            samples[..., band - 1].astype(float) for band in (red, nir)
        )
        total = nir_values + red_values
        np.divide(nir_values - red_values, total, out=ndvi_values, where=total > 0)
    return ndvi_values


def is_visible(samples: np.ndarray) -> np.ndarray:
    """Return the visibility mask: all true without an opacity band, all false without RGB bands."""
    band_count = samples.shape[2]
    return (
        samples[..., 5] > 0
        if band_count >= 6
        else np.full(samples.shape[:2], band_count >= 3)
    )


def check_only(image: geotiff.Image) -> dict[str, object]:
    """Validate an image by decoding it, without computing statistics."""
    for _ in geotiff.iter_row_blocks(image):
        pass
    return {}


def measure_bands(
    image: geotiff.Image,
    red: int,
    nir: int,
    threshold: float,
    clip: tuple[int, ...] = (),
) -> dict[str, object]:
    """Compute partial band statistics and count vegetated pixels.

    Also compute the ``clip`` percentiles of each colour band's visible samples, if there are any.
    """
    partial_stats, vegetated_count = [], 0
    histograms = np.zeros((3 if clip else 0, 2**16), np.int64)
    for _, samples in geotiff.iter_row_blocks(image):
        partial_stats += _moments(
            samples.reshape(-1, image.band_count).T.astype(float, order="C"), 1
        )
        ndvi_values = ndvi(samples, red, nir)
        if (valid_ndvi := ndvi_values[~np.isnan(ndvi_values)]).size:
            partial_stats += _moments(valid_ndvi[None], NDVI_BAND)
            vegetated_count += int(np.count_nonzero(valid_ndvi > threshold))
        if clip:
            for counts, values in zip(histograms, samples[is_visible(samples)].T):
                counts += np.bincount(values, minlength=len(counts))
    limits = [_percentiles(counts, clip) for counts in histograms if counts.any()]
    return {
        "parts": partial_stats,
        "vegetated_pixels": vegetated_count,
        "colour_limits": limits,
    }


def _percentiles(counts: np.ndarray, percents: tuple[int, ...]) -> list[int]:
    cumulative_counts = np.cumsum(counts)
    ranks = [
        max(math.ceil(percent * cumulative_counts[-1] / 100), 1) for percent in percents
    ]
    return np.searchsorted(cumulative_counts, ranks).tolist()


def _moments(bands: np.ndarray, first_band: int) -> list[tuple]:
    stats = np.array(
        [bands.min(1), bands.max(1), bands.mean(1), bands.var(1)]
    ).T.tolist()
    return [(band, bands.shape[1], *row) for band, row in enumerate(stats, first_band)]
