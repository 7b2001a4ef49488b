"""Read GeoTIFFs uploaded by drones (TIFF 6.0 and GeoTIFF 1.0).

A valid file is a classic single-image TIFF in either byte order, with interleaved unsigned 16-bit
samples stored in strips that are uncompressed or Deflate-compressed without a predictor.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# TIFF and GeoTIFF tag numbers.
WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
ROWS_PER_STRIP = 278
STRIP_BYTE_COUNTS = 279
PLANAR_CONFIGURATION = 284
PREDICTOR = 317
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINTS = 33922
GEO_KEYS = 34735
# The key in GEO_KEYS that holds the EPSG code.
PROJECTED_CRS_KEY = 3072

BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
UNCOMPRESSED = 1
DEFLATE = (8, 32946)
# NumPy dtypes for TIFF field types 1 to 12. Rationals are only checked for length.
FIELD_TYPES = dict(enumerate("u1 u1 u2 u4 u8 i1 u1 i2 i4 i8 f4 f8".split(), start=1))

SAMPLES_PER_BLOCK = 400_000
# A strip may hold a whole image, so it is read in chunks. One chunk decompresses to at most 16 MB.
_CHUNK_BYTES = 2**14

BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "width": pa.int32(),
        "band_count": pa.int32(),
        "first_row": pa.int32(),
        "samples": pa.list_(pa.int32()),
    }
)


class UnreadableImageError(Exception):
    """Raised when a file is corrupt or unsupported. The message gives the reason."""


class Image(NamedTuple):
    """An image's metadata and encoded strips."""

    width: int
    height: int
    band_count: int
    crs: str | None
    geo_transform: list[float] | None
    byte_order: str
    is_deflated: bool
    rows_per_strip: int
    strips: list[memoryview]


def read_header(file_bytes: pa.BinaryScalar) -> Image:
    """Parse a file's metadata. Corrupt strip data is only detected by :func:`iter_row_blocks`."""
    data = memoryview(file_bytes.as_buffer() or b"").cast("B")
    if not data:
        raise UnreadableImageError("empty file")
    byte_order = BYTE_ORDERS.get(bytes(data[:4]))
    if byte_order is None:
        raise UnreadableImageError("not a classic TIFF")
    tags = _read_tags(data, byte_order)

    def get_int(tag: int, default: int) -> int:
        value = tags.get(tag, [default])[0]
        return value if isinstance(value, int) else 0

    width = get_int(WIDTH, 0)
    height = get_int(HEIGHT, 0)
    band_count = get_int(SAMPLES_PER_PIXEL, 1)
    rows_per_strip = get_int(ROWS_PER_STRIP, height)
    compression = get_int(COMPRESSION, UNCOMPRESSED)
    if min(width, height, band_count, rows_per_strip) < 1:
        raise UnreadableImageError("no image size")
    if set(tags.get(BITS_PER_SAMPLE, [1])) != {16} or set(
        tags.get(SAMPLE_FORMAT, [1])
    ) != {1}:
        raise UnreadableImageError("samples are not unsigned 16-bit")
    if band_count > 1 and get_int(PLANAR_CONFIGURATION, 1) != 1:
        raise UnreadableImageError("samples are not interleaved")
    if compression not in (UNCOMPRESSED, *DEFLATE) or get_int(PREDICTOR, 1) != 1:
        raise UnreadableImageError("unsupported compression")
    offsets = tags.get(STRIP_OFFSETS, [])
    sizes = tags.get(STRIP_BYTE_COUNTS, [])
    if not len(offsets) == len(sizes) == -(-height // rows_per_strip):
        raise UnreadableImageError("strips do not cover the image")

    strips = [_slice_bytes(data, offset, size) for offset, size in zip(offsets, sizes)]
    encoding = (byte_order, compression in DEFLATE, rows_per_strip, strips)
    return Image(
        width,
        height,
        band_count,
        _parse_crs(tags),
        _parse_geo_transform(tags),
        *encoding,
    )


def iter_row_blocks(image: Image) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the first row index and the (row, column, band) samples of each size-limited block."""
    samples_per_row = image.width * image.band_count
    block_bytes = 2 * samples_per_row * max(1, SAMPLES_PER_BLOCK // samples_per_row)
    buffer, first_row = bytearray(), 0
    for chunk in chain(_decode_strips(image), [None]):
        buffer += chunk or b""
        while len(buffer) >= block_bytes or (chunk is None and buffer):
            samples = np.frombuffer(buffer[:block_bytes], f"{image.byte_order}u2")
            del buffer[:block_bytes]
            yield first_row, samples.reshape(-1, image.width, image.band_count)
            first_row += len(samples) // samples_per_row


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split previously validated images into row blocks. Used with ``mapInArrow``."""
    blocks, sample_count = [], 0
    for batch in batches:
        for file_id, file_bytes in zip(
            batch["file_id"].to_pylist(), batch["file_bytes"]
        ):
            image = read_header(file_bytes)
            for first_row, samples in iter_row_blocks(image):
                flat_samples = samples.astype(np.int32).ravel()
                blocks.append(
                    (file_id, image.width, image.band_count, first_row, flat_samples)
                )
                sample_count += len(flat_samples)
                if sample_count >= SAMPLES_PER_BLOCK:
                    yield pa.record_batch(list(zip(*blocks)), schema=BLOCK_SCHEMA)
                    blocks, sample_count = [], 0
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=BLOCK_SCHEMA)


def _slice_bytes(data: memoryview, offset: int, size: int) -> memoryview:
    if not (
        isinstance(offset + size, int) and 0 <= offset <= offset + size <= len(data)
    ):
        raise UnreadableImageError("cut off")
    return data[offset : offset + size]


def _read_tags(data: memoryview, byte_order: str) -> dict[int, list]:
    (ifd_offset,) = struct.unpack(f"{byte_order}I", _slice_bytes(data, 4, 4))
    (tag_count,) = struct.unpack(f"{byte_order}H", _slice_bytes(data, ifd_offset, 2))
    directory = _slice_bytes(data, ifd_offset + 2, 12 * tag_count + 4)
    if any(directory[-4:]):
        raise UnreadableImageError("more than one picture")
    tags = {}
    for tag, field_type, count, value in struct.iter_unpack(
        f"{byte_order}HHI4s", directory[:-4]
    ):
        if count and field_type in FIELD_TYPES:
            dtype = np.dtype(byte_order + FIELD_TYPES[field_type])
            if count * dtype.itemsize > len(value):
                value = _slice_bytes(
                    data,
                    struct.unpack(f"{byte_order}I", value)[0],
                    count * dtype.itemsize,
                )
            tags[tag] = np.frombuffer(value, dtype, count).tolist()
    return tags


def _decode_strips(image: Image) -> Iterator[bytes | memoryview]:
    """Yield decoded strip data in bounded chunks, dropping padding after each strip's last row."""
    for strip_index, strip in enumerate(image.strips):
        row_count = min(
            image.rows_per_strip, image.height - strip_index * image.rows_per_strip
        )
        remaining_bytes = 2 * row_count * image.width * image.band_count
        decompressor = zlib.decompressobj()
        for start in range(0, len(strip), _CHUNK_BYTES):
            chunk = strip[start : start + _CHUNK_BYTES]
            try:
                chunk = (
                    decompressor.decompress(chunk) if image.is_deflated else chunk
                )[:remaining_bytes]
            except zlib.error as error:
                raise UnreadableImageError("damaged strip") from error
            remaining_bytes -= len(chunk)
            yield chunk
        if image.is_deflated and not decompressor.eof:
            raise UnreadableImageError("damaged strip")
        if remaining_bytes:
            raise UnreadableImageError("strip is too short")


def _parse_crs(tags: dict[int, list]) -> str | None:
    keys = tags.get(GEO_KEYS, [])
    for key, tag_location, value in zip(keys[4::4], keys[5::4], keys[7::4]):
        if key == PROJECTED_CRS_KEY and not tag_location:
            return f"EPSG:{value}"
    return None


def _parse_geo_transform(tags: dict[int, list]) -> list[float] | None:
    scale = tags.get(PIXEL_SCALE, [])
    tie_points = tags.get(TIE_POINTS, [])
    if len(scale) < 2 or len(tie_points) < 6:
        return None
    column, row, _, easting, northing = map(float, tie_points[:5])
    scale_x, scale_y = map(float, scale[:2])
    return [
        easting - column * scale_x,
        scale_x,
        0.0,
        northing + row * scale_y,
        0.0,
        -scale_y,
    ]
