"""Shingle sets and their one-permutation MinHash signatures."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    Columns,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from tillframe.llm.kernels.hashing import chain, hash_ngrams, mix64, hash_sequences
from tillframe.llm.kernels.words import NOT_SPACE, Words


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    words = Words(pc.ascii_lower(texts), NOT_SPACE)
    starts = words.window_starts(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_text_hashes = hash_sequences(
        words.hashes, words.bounds[short_rows], words.counts[short_rows]
    )
    insert_positions = np.searchsorted(starts, words.bounds[short_rows])
    shingles = np.insert(
        hash_ngrams(words.hashes, shingle_words)[starts],
        insert_positions,
        short_text_hashes,
    )
    rows = np.insert(words.rows[starts], insert_positions, short_rows)

    for start, stop in pairwise(lengths_to_offsets(np.bincount(rows)).tolist()):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(rows, shingles)
    return shingles[is_distinct], np.bincount(rows[is_distinct], minlength=len(texts))


def one_permutation_signatures(
    shingles: np.ndarray, sizes: np.ndarray, bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of ``bins`` equal-width hash ranges.

    An empty bin copies the first non-empty bin in its own random probe order, which is the same
    for all sets. This is optimal densification (Shrivastava, 2017): two sets collide in any bin
    with probability equal to their Jaccard similarity, however few shingles they have.
    """
    rows = parent_indices(sizes)
    bin_indices = (((shingles >> 32) + 2**31) * bins) >> 32
    is_bin_min = run_start_mask(rows, bin_indices)
    signatures = np.zeros((len(sizes), bins), np.int64)
    is_filled = np.zeros((len(sizes), bins), bool)
    signatures[rows[is_bin_min], bin_indices[is_bin_min]] = shingles[is_bin_min]
    is_filled[rows[is_bin_min], bin_indices[is_bin_min]] = True

    rows, bin_indices = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for source_by_bin in (
        mix64(np.arange(bins * bins)).reshape(bins, bins).argsort(axis=0)
    ):
        source_bins = source_by_bin[bin_indices]
        has_source = is_filled[rows, source_bins]
        signatures[rows[has_source], bin_indices[has_source]] = signatures[
            rows[has_source], source_bins[has_source]
        ]
        rows = rows[~has_source]
        bin_indices = bin_indices[~has_source]
    return signatures


def sign(
    batch: pa.RecordBatch, shingle_words: int, bands: int, band_rows: int
) -> Columns:
    """Return each text's shingle count, a 128-bit hash of its shingle set, and its LSH buckets."""
    shingles, sizes = shingle_sets(batch["text"], shingle_words)
    signatures = one_permutation_signatures(shingles, sizes, bands * band_rows)
    band_indices = np.tile(np.arange(bands), len(sizes))
    buckets = reduce(chain, signatures.reshape(-1, band_rows).T, band_indices)
    key_halves = [
        segment_sums(hashes, lengths_to_offsets(sizes))
        for hashes in (shingles, mix64(shingles))
    ]
    return {
        "doc_key": batch["doc_key"],
        "n_shingles": sizes,
        "set_key": pa.StructArray.from_arrays(key_halves, ["high", "low"]),
        "buckets": to_list_array(buckets, np.full(len(sizes), bands)),
    }


def list_shingles(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    """Return each text's full shingle set."""
    return {
        "node": batch["node"],
        "shingles": to_list_array(*shingle_sets(batch["text"], shingle_words)),
    }
