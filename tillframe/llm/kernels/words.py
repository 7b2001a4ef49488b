"""Split a batch of texts into words or pieces without allocating a Python object for each."""

import re

import numpy as np
import pyarrow as pa

from tillframe.llm.kernels.arrays import parent_indices
from tillframe.llm.kernels.hashing import hash_byte_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII characters.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that do not start a character."""
    return data & 0xC0 == 0x80


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and the byte offsets of their boundaries."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(~is_continuation_byte(data), True))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Per word: ``starts`` and ``ends`` (offsets into ``data``), ``hashes`` and ``rows`` (text index).
    Per text: ``counts`` (word count), ``offsets`` (first byte) and ``bounds`` (first word index).
    """

    def __init__(self, texts: pa.Array, byte_class: bytes) -> None:
        self.data, self.offsets = utf8_buffers(texts)
        in_word = np.frombuffer(self.data.tobytes().translate(byte_class), bool)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.hashes = hash_byte_ranges(self.data, self.starts, self.ends - self.starts)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.rows = parent_indices(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        last_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.bounds[self.rows[word_indices]]

    def character_offsets(
        self, byte_offsets: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within each text."""
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        text_starts = self.offsets[rows]
        n_skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return byte_offsets - text_starts - n_skipped
