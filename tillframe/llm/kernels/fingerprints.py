"""Winnowed fingerprints of training and test texts, with the words needed to extend a match."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    Columns,
    run_start_mask,
    to_list_array,
    expand_ranges,
    group_records_by_row,
)
from tillframe.llm.kernels.hashing import chain, hash_ngrams, might_contain, winnow
from tillframe.llm.kernels.words import ALPHANUMERIC, Words


def mark_items(batch: pa.RecordBatch, window_words: int, gram_words: int) -> Columns:
    """Fingerprint each benchmark item. An item shorter than `window_words` forms a single window."""
    words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    item_window_sizes = np.minimum(words.counts, window_words)[words.rows]
    candidates = np.hstack(
        [
            _select_fingerprints(words, size + 1, gram_words)
            for size in range(window_words)
        ]
    )
    anchors, windows, _ = candidates
    records = _build_fingerprint_records(
        words, gram_words, *candidates[:, windows == item_window_sizes[anchors]]
    )
    return {"item_id": batch["item_id"], "marks": records}


def mark_documents(
    batch: pa.RecordBatch, windows: Sequence[int], gram_words: int, bloom: np.ndarray
) -> Columns:
    """Return each document's word count and the fingerprints that pass the benchmark Bloom filter."""
    words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    candidates = np.hstack(
        [_select_fingerprints(words, window, gram_words) for window in windows]
    )
    _, _, fingerprints = candidates
    records = _build_fingerprint_records(
        words, gram_words, *candidates[:, might_contain(bloom, fingerprints)]
    )
    return {"doc_key": batch["doc_key"], "n_words": words.counts, "marks": records}


def _select_fingerprints(words: Words, window: int, gram_words: int) -> np.ndarray:
    """Winnow n-grams into a (3, n) array of anchor indices, window sizes and fingerprint hashes."""
    ngram_size = min(gram_words, window)
    ngram_hashes = hash_ngrams(words.hashes, ngram_size)
    anchors = winnow(ngram_hashes, words.window_starts(window), window - ngram_size + 1)
    anchors = anchors[run_start_mask(anchors)]
    return np.stack(
        [anchors, np.full(len(anchors), window), chain(ngram_hashes[anchors], window)]
    )


def _build_fingerprint_records(
    words: Words,
    gram_words: int,
    anchors: np.ndarray,
    windows: np.ndarray,
    hashes: np.ndarray,
) -> pa.ListArray:
    """Build one fingerprint record per anchor, grouped by input row.

    Each record includes the hashes of the words that the anchor's windows can cover,
    ordered nearest first in both directions.
    """
    rows = words.rows[anchors]
    positions = words.positions(anchors)
    lookbehind = np.minimum(positions, (windows - gram_words).clip(0))
    lookahead = np.minimum(words.counts[rows] - positions, windows)
    return group_records_by_row(
        rows,
        len(words.counts),
        fingerprint=hashes,
        window=windows,
        position=positions,
        behind=to_list_array(
            words.hashes[np.repeat(anchors, lookbehind) - expand_ranges(1, lookbehind)],
            lookbehind,
        ),
        ahead=to_list_array(words.hashes[expand_ranges(anchors, lookahead)], lookahead),
    )
