"""Count tokens without storing the token ids."""

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import Columns, balanced_slices, segment_sums
from tillframe.llm.kernels.words import to_binary_array, utf8_buffers

# A tokenizer uses about 100 times a batch's size in memory until the batch is encoded.
ENCODING_BATCH_BYTES = 2**15

# Unicode whitespace, plus the space marker used in SentencePiece vocabularies.
_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
] + ["▁".encode()]


def tokenizers_lengths(tokenizer: object, texts: list[str]) -> list[int]:
    """Count tokens with a ``tokenizers.Tokenizer``, single-threaded as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))


def sentencepiece_lengths(processor: object, texts: list[str]) -> list[int]:
    """Count tokens with a ``SentencePieceProcessor``, single-threaded as a task has one core."""
    return list(map(len, processor.encode(texts, num_threads=1)))


@dataclass(frozen=True)
class TokenCounter:
    """Count tokens by segment, splitting text before any of the ``separators`` that follows a word.

    ``adds_space`` indicates that the tokenizer prepends a space to its input. That space replaces
    the separator, which is dropped from the segment.
    """

    lengths: Callable[[list[str]], list[int]]
    separators: bytes = b""
    adds_space: bool = False

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        data, offsets = utf8_buffers(batch["text"])
        is_split = self._safe_cuts(data, offsets)
        n_bytes = np.diff(offsets)
        dropped_indices = np.flatnonzero(is_split & self.adds_space)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        segments = to_binary_array(
            np.delete(data, dropped_indices),
            splits - np.searchsorted(dropped_indices, splits),
        )
        dict_encoded = pc.dictionary_encode(segments)
        counts = self._count(dict_encoded.dictionary.cast(pa.large_string()))
        n_tokens = segment_sums(
            counts[dict_encoded.indices.to_numpy()], np.searchsorted(splits, offsets)
        )
        return {"n_bytes": n_bytes, "n_tokens": n_tokens}

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of separators that are interior to a text and do not follow whitespace."""
        separator_table = bytes(value in self.separators for value in range(256))
        is_split = np.append(
            np.frombuffer(data.tobytes().translate(separator_table), bool), False
        )
        is_split[offsets] = is_split[offsets - 1] = False
        positions = np.flatnonzero(is_split)
        positions = positions[
            np.isin(data[positions - 1], [space[-1] for space in _SPACES], kind="table")
        ]
        for space in _SPACES:
            byte_matches = [
                data[positions - 1 - lookback] == value
                for lookback, value in enumerate(space[::-1])
            ]
            is_split[positions[np.logical_and.reduce(byte_matches)]] = False
        return is_split

    def _count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for rows in balanced_slices(
            pc.binary_length(texts).to_numpy(), ENCODING_BATCH_BYTES
        ):
            counts[rows] = self.lengths(
                texts[rows].to_numpy(zero_copy_only=False).tolist()
            )
        return counts
