"""Seed-and-extend kernels for finding and removing repeated passages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    Columns,
    run_start_mask,
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
)
from tillframe.llm.kernels.hashing import hash_ngrams, winnow
from tillframe.llm.kernels.words import NOT_SPACE, Words, to_binary_array


def find_anchors(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    """Return one row per anchor, with the word span covered by the windows that selected it.

    ``stretch`` is the hash of that span. ``forks`` is true if the anchor has more than one
    distinct span hash within this batch.
    """
    words = Words(batch["text"], NOT_SPACE)
    starts = words.window_starts(min_words)
    ngram_hashes = hash_ngrams(words.hashes, anchor_words)
    anchor_indices = winnow(ngram_hashes, starts, min_words - anchor_words + 1)
    run_offsets = np.flatnonzero(np.append(run_start_mask(anchor_indices), True))
    first_starts = starts[run_offsets[:-1]]
    last_starts = starts[run_offsets[1:] - 1]
    anchor_hashes = ngram_hashes[anchor_indices[run_offsets[:-1]]]
    span_hashes = segment_sums(
        hash_ngrams(words.hashes, min_words)[starts], run_offsets
    )
    first_indices = _first_occurrence_indices(anchor_hashes)
    return {
        "doc_key": batch["doc_key"].take(words.rows[first_starts]),
        "start": words.positions(first_starts),
        "end": words.positions(last_starts) + min_words,
        "anchor": anchor_hashes,
        "stretch": span_hashes,
        "forks": np.bincount(first_indices, span_hashes != span_hashes[first_indices])[
            first_indices
        ]
        > 0,
        **_assign_lanes(first_indices),
    }


def extend_seeds(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    """Return one row per extension of an anchor to a ``min_words`` window within ``spans``."""
    words = Words(batch["text"], NOT_SPACE)
    span_starts, span_ends = _spans_to_word_ranges(words, batch["spans"])
    starts = expand_ranges(span_starts, span_ends - span_starts - min_words + 1)
    ngram_hashes = hash_ngrams(words.hashes, anchor_words)
    extension_hashes = hash_ngrams(words.hashes, min_words)[starts]
    return {
        "doc_key": batch["doc_key"].take(words.rows[starts]),
        "start": words.positions(starts),
        "anchor": ngram_hashes[
            winnow(ngram_hashes, starts, min_words - anchor_words + 1)
        ],
        "extension": extension_hashes,
        **_assign_lanes(_first_occurrence_indices(extension_hashes)),
    }


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _assign_lanes(first_indices: np.ndarray) -> Columns:
    """Flag in-batch duplicates in ``recurs`` and assign a ``lane`` (0 for a first occurrence)."""
    indices = np.arange(len(first_indices))
    return {
        "recurs": np.bincount(first_indices)[first_indices] > 1,
        "lane": indices * (first_indices != indices),
    }


def cut_repeats(batch: pa.RecordBatch) -> Columns:
    """Remove repeated spans and their trailing whitespace, returning the text and word counts."""
    words = Words(batch["text"], NOT_SPACE)
    span_starts, span_ends = _spans_to_word_ranges(words, batch["repeats"])
    rows = words.rows[span_starts]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], words.offsets[rows + 1]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    remaining_bytes = np.delete(
        words.data, expand_ranges(byte_starts, byte_ends - byte_starts)
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(span_ends - span_starts, span_offsets),
        "kept_text": to_binary_array(
            remaining_bytes,
            words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        ),
    }


def _spans_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to batch-level start and end word indices."""
    base_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    return (
        base_offsets + flat_spans.field("start").to_numpy(),
        base_offsets + flat_spans.field("end").to_numpy(),
    )
