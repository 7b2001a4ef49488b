"""Write the files of report folders from inside tasks: PNG pictures of an image, and texts.

A retried task writes the same bytes to the same names.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillframe.kernels import catalog, geotiff

CAPTIONS = {
    "true_colour.png": "True colour",
    "ndvi.png": "NDVI",
    "vegetation_mask.png": "Vegetation mask",
    "comparison.png": "Side by side",
}

# RGBA colours: the NDVI scale at -1, 0 and 1, and the mask's bare and vegetated pixels.
NDVI_COLOURS = np.array([(165, 0, 38, 255), (255, 255, 191, 255), (0, 104, 55, 255)])
MASK_COLOURS = np.array([(240, 240, 240, 255), (0, 104, 55, 255)], np.uint8)

RENDER_RESULT_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "byte_counts": pa.list_(pa.int64())}
)


class RenderSettings(NamedTuple):
    """The NDVI's bands, counted from 1, and threshold."""

    red: int
    nir: int
    threshold: float


class PngWriter:
    """Streams rows of 8-bit RGBA pixels into a PNG file."""

    def __init__(self, stream: pa.NativeFile, width: int, height: int):
        self.stream = stream
        self.compressor = zlib.compressobj()
        stream.write(b"\x89PNG\r\n\x1a\n")
        self._chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))

    def add_rows(self, rgba: np.ndarray) -> None:
        """Append rows, each led by the byte that says it is unfiltered."""
        lines = np.insert(rgba.reshape(len(rgba), -1), 0, 0, axis=1)
        self._chunk(b"IDAT", self.compressor.compress(lines.tobytes()))

    def finish(self) -> int:
        """End the picture and return its size in bytes."""
        self._chunk(b"IDAT", self.compressor.flush())
        self._chunk(b"IEND", b"")
        return self.stream.tell()

    def _chunk(self, kind: bytes, body: bytes) -> None:
        checksum = zlib.crc32(kind + body)
        self.stream.write(
            struct.pack(">I", len(body)) + kind + body + struct.pack(">I", checksum)
        )


def write_pictures(
    batches: Iterable[pa.RecordBatch], base_uri: str, style: RenderSettings
) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: write intact images' ``CAPTIONS`` pictures, and give their sizes."""
    filesystem, base = FileSystem.from_uri(base_uri)
    for batch in batches:
        painted = []
        for row, file_id in enumerate(batch["file_id"].to_pylist()):
            image = geotiff.read_header(batch["file_bytes"][row])
            limits = batch["colour_limits"][row].as_py()
            sizes = _write_image(filesystem, f"{base}/{file_id}", image, limits, style)
            painted.append({"file_id": file_id, "byte_counts": sizes})
        yield pa.RecordBatch.from_pylist(painted, RENDER_RESULT_SCHEMA)


def write_texts(
    batches: Iterable[pa.RecordBatch], base_uri: str
) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: write each ``text`` to ``<file_id>/<artifact>``; pass the rest on."""
    filesystem, base = FileSystem.from_uri(base_uri)
    for batch in batches:
        for row in batch.filter(batch["text"].is_valid()).to_pylist():
            with filesystem.open_output_stream(
                f"{base}/{row['file_id']}/{row['artifact']}"
            ) as out:
                out.write(row["text"].encode())
        yield batch.drop_columns("text")


def _write_image(
    filesystem: FileSystem,
    folder: str,
    image: geotiff.Image,
    limits: list[list[int]],
    style: RenderSettings,
) -> list[int]:
    """Paint a block of rows at a time, so that no picture is ever whole in memory."""
    filesystem.create_dir(folder)
    with ExitStack() as open_files:
        writers = {}
        for _, samples in geotiff.iter_row_blocks(image):
            for name, rgba in zip(
                CAPTIONS, _render_block(samples.astype(np.int32), limits, style)
            ):
                if name not in writers:
                    stream = filesystem.open_output_stream(f"{folder}/{name}")
                    open_files.enter_context(stream)
                    writers[name] = PngWriter(stream, rgba.shape[1], image.height)
                writers[name].add_rows(rgba)
        return [writer.finish() for writer in writers.values()]


def _render_block(
    samples: np.ndarray, limits: list[list[int]], style: RenderSettings
) -> list[np.ndarray]:
    """The pictures of ``CAPTIONS`` for one block. Padding and undefined NDVI are transparent."""
    colour = np.full((*samples.shape[:2], 4), (0, 0, 0, 255), np.uint8)
    for channel, (low, high) in enumerate(limits):
        if high > low:
            stretched = 255 * (samples[..., channel] - low) // (high - low)
            colour[..., channel] = stretched.clip(0, 255)
    colour[~catalog.is_visible(samples)] = 0

    ndvi = catalog.ndvi(samples, style.red, style.nir)
    shades = np.stack(
        [np.interp(ndvi, (-1, 0, 1), channel) for channel in NDVI_COLOURS.T], axis=2
    )
    ndvi_map = np.nan_to_num(shades).astype(np.uint8)
    mask = MASK_COLOURS[(ndvi > style.threshold).astype(int)]
    return [colour, ndvi_map, mask, np.hstack([colour, ndvi_map, mask])]
