"""64-bit hashes of words and word sequences, winnowing, and Bloom filter lookups."""

from collections.abc import Callable

import numpy as np

from tillframe.llm.kernels.arrays import lengths_to_offsets, expand_ranges, segment_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_LOW_32_BITS_MASK = 2**32 - 1

# A hash's low bits select a Bloom filter block. The six bits at each shift select a bit within it.
BLOOM_BIT_SHIFTS = (46, 52, 58)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def chain(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from the start of each range as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    return int64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in eight-byte blocks."""
    hashes = mix64(leading_bytes(data, starts, lengths)) + lengths * GOLDEN_RATIO_64
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_tail_blocks)
    block_offsets = 8 * expand_ranges(1, n_tail_blocks)
    tail_blocks = leading_bytes(
        data,
        starts[range_indices] + block_offsets,
        lengths[range_indices] - block_offsets,
    )
    hashes[long_ranges] += segment_sums(
        chain(mix64(tail_blocks), block_offsets), lengths_to_offsets(n_tail_blocks)
    )
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine each range of hashes into a single hash."""
    return segment_sums(
        chain(hashes[expand_ranges(starts, lengths)], expand_ranges(0, lengths)),
        lengths_to_offsets(lengths),
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive hashes."""
    return _sliding_reduce(hashes, width, chain)


def winnow(
    ngram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the index of the minimum hash in each window of ``width`` n-grams, leftmost on ties.

    Selection depends only on a window's contents, so identical windows select the same n-gram.
    """
    packed = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(len(ngram_hashes))
    return _sliding_reduce(packed, width, np.minimum)[window_starts] & _LOW_32_BITS_MASK


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test hashes against the Bloom filter. May give false positives, but never false negatives."""
    blocks = bloom[hashes & (len(bloom) - 1)]
    all_bits_set = np.ones(len(hashes), np.int64)
    for shift in BLOOM_BIT_SHIFTS:
        all_bits_set &= blocks >> ((hashes >> shift) & 63)
    return all_bits_set.astype(bool)
