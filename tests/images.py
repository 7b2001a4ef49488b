"""Write small GeoTIFFs and read PNGs, independently of the library's own codecs."""

import struct
import zlib

import numpy as np

SHORT = (3, "H")
LONG = (4, "I")
DOUBLE = (12, "d")
GEO_TRANSFORM = [500000.0, 0.05, 0.0, 1200000.0, 0.0, -0.04]


def random_samples(seed, height, width, bands=6):
    """Generate random 16-bit samples with a transparent black first column."""
    samples = np.random.default_rng(seed).integers(0, 65536, (height, width, bands))
    if bands >= 6:
        samples[..., 5] = 255
    samples[:, 0] = 0
    return samples


def geotiff(
    samples, endian="<", deflate=False, rows_per_strip=4, georeferenced=True, tags=None
):
    """Encode a (row, column, band) array as TIFF bytes. ``tags`` overrides the default tags."""
    height, width, bands = samples.shape
    start_rows = range(0, height, rows_per_strip)
    strips = [
        samples[top : top + rows_per_strip].astype(f"{endian}u2").tobytes()
        for top in start_rows
    ]
    if deflate:
        strips = [zlib.compress(strip) for strip in strips]
    strip_sizes = [len(strip) for strip in strips]
    fields = {
        256: (LONG, [width]),
        257: (SHORT, [height]),
        258: (SHORT, [16] * bands),
        259: (SHORT, [8 if deflate else 1]),
        273: (LONG, [8 + sum(strip_sizes[:i]) for i in range(len(strip_sizes))]),
        277: (SHORT, [bands]),
        278: (LONG, [rows_per_strip]),
        279: (LONG, strip_sizes),
    }
    if georeferenced:
        easting, scale_x, _, northing, _, scale_y = GEO_TRANSFORM
        fields[33550] = (DOUBLE, [scale_x, -scale_y, 0])
        fields[33922] = (DOUBLE, [0, 0, 0, easting, northing, 0])
        fields[34735] = (SHORT, [1, 1, 0, 2, 1024, 0, 1, 1, 3072, 0, 1, 32617])
    fields |= tags or {}

    ifd_offset = 8 + sum(strip_sizes)
    overflow_offset = ifd_offset + 2 + 12 * len(fields) + 4
    ifd = struct.pack(f"{endian}H", len(fields))
    overflow = b""
    for tag, ((type_id, format_char), values) in sorted(fields.items()):
        value = struct.pack(f"{endian}{len(values)}{format_char}", *values)
        if len(value) > 4:
            pointer = struct.pack(f"{endian}I", overflow_offset + len(overflow))
            value, overflow = pointer, overflow + value
        ifd += struct.pack(f"{endian}HHI4s", tag, type_id, len(values), value)
    header = (b"II" if endian == "<" else b"MM") + struct.pack(
        f"{endian}HI", 42, ifd_offset
    )
    return header + b"".join(strips) + ifd + bytes(4) + overflow


def read_png(data):
    """Decode an unfiltered RGBA PNG to a (row, column, channel) array, verifying its checksums."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        body = data[offset + 8 : offset + 8 + size]
        assert struct.unpack_from(">I", data, offset + 8 + size) == (
            zlib.crc32(chunk_type + body),
        )
        chunks[chunk_type] = chunks.get(chunk_type, b"") + body
        offset += size + 12
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + 4 * width
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(height, width, 4)
