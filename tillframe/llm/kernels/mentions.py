"""Detect PII mentions and extract their context terms."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    Columns,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from tillframe.llm.kernels.hashing import (
    hash_byte_ranges,
    might_contain,
    mix64,
    hash_sequences,
)
from tillframe.llm.kernels.words import (
    ALPHANUMERIC,
    Words,
    is_continuation_byte,
    to_binary_array,
)

# PII patterns, in the priority order used to break ties between spans.
PATTERNS = {
    "email": rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": rb"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": rb"[0-9](?:[ -]?[0-9])++",
    "phone": rb"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "protected")
# A pattern that fails at the start of one of these runs also fails at every later position in it.
# Skipping the whole run keeps the search linear.
_SKIP_PATTERNS = {"email": rb"[A-Za-z0-9._%+-]+", "ip": rb"[0-9]+"}
# Every full match contains its prefilter pattern, which is much cheaper to search for.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "([0-9][ -]?){12}",
    "phone": r"\+[0-9]",
}

STEM_BYTES = 3
_LUHN_DOUBLED = bytes.maketrans(b"0123456789", b"0246813579")


def find_mentions(
    batch: pa.RecordBatch, protected: Sequence[str], context_words: int
) -> Columns:
    """Return one row per mention with its span, value hash, and the terms in and around it."""
    texts = pc.ascii_lower(batch["text"]).fill_null("").cast(pa.binary())
    mentions = np.array(list(_iter_mentions(texts, protected)), np.int64)
    rows, kinds, starts, ends = mentions.reshape(-1, 4).T.copy()
    matched_rows, rows = np.unique(rows, return_inverse=True)
    words = Words(texts.take(matched_rows), ALPHANUMERIC)
    starts = starts + words.offsets[rows]
    ends = ends + words.offsets[rows]

    context_starts = np.searchsorted(words.ends, starts, "right") - context_words
    context_starts = np.maximum(context_starts, words.bounds[rows])
    context_ends = np.minimum(
        np.searchsorted(words.starts, ends) + context_words, words.bounds[rows + 1]
    )
    context_indices = expand_ranges(context_starts, context_ends - context_starts)
    terms = np.column_stack(
        [words.hashes[context_indices], _stem_hashes(words, context_indices)]
    )
    return {
        "doc_key": batch["doc_key"].take(matched_rows[rows]),
        "rank": kinds,
        "start": words.character_offsets(starts, rows),
        "end": words.character_offsets(ends, rows),
        "entity": hash_byte_ranges(words.data, starts, ends - starts),
        "context": hash_sequences(
            words.hashes, context_starts, context_ends - context_starts
        ),
        "terms": to_list_array(terms.ravel(), 2 * (context_ends - context_starts)),
    }


def count_terms(batch: pa.RecordBatch, bloom: np.ndarray) -> Columns:
    """Return the document frequency of each word or stem that passes the Bloom filter."""
    words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    terms = np.concatenate([words.hashes, _stem_hashes(words, slice(None))])
    is_candidate = might_contain(bloom, terms)
    dict_encoded = pc.dictionary_encode(terms[is_candidate])
    term_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    term_doc_keys = np.sort(
        term_ids * len(batch) + np.tile(words.rows, 2)[is_candidate]
    )
    return {
        "term": dict_encoded.dictionary,
        "docs": np.bincount(term_doc_keys[run_start_mask(term_doc_keys)] // len(batch)),
    }


def locate_terms(batch: pa.RecordBatch, bloom: np.ndarray) -> Columns:
    """Return the span and stem of each word occurrence that passes the Bloom filter."""
    words = Words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    word_indices = np.flatnonzero(might_contain(bloom, words.hashes))
    rows = words.rows[word_indices]
    starts = words.starts[word_indices]
    lengths = _stem_lengths(words, word_indices)
    return {
        "doc_key": batch["doc_key"].take(rows),
        "start": words.character_offsets(starts, rows),
        "end": words.character_offsets(words.ends[word_indices], rows),
        "term": words.hashes[word_indices],
        "stem_term": _stem_hashes(words, word_indices),
        "stem": to_binary_array(
            words.data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
    }


def _iter_mentions(
    texts: pa.Array, protected: Sequence[str]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row index, kind index, and start and end byte offsets of each mention."""
    patterns = dict(PATTERNS)
    prefilters = dict(_PREFILTER_PATTERNS)
    if phrases := sorted(
        {phrase.encode().lower() for phrase in protected if phrase}, reverse=True
    ):
        alternation = b"|".join(map(re.escape, phrases))
        word_char = rb"[0-9a-z\x80-\xFF]"
        patterns["protected"] = b"(?<!%s)(?:%s)(?!%s)" % (
            word_char,
            alternation,
            word_char,
        )
    for kind, pattern in patterns.items():
        regex = re.compile(b"(%s)|%s" % (pattern, _SKIP_PATTERNS.get(kind, b"(?!)")))
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefilters.get(kind, ""))
        ):
            for match in regex.finditer(texts[row].as_py()):
                if match[1] and _is_valid(kind, match[1]):
                    yield row, KINDS.index(kind), *match.span()


def _is_valid(kind: str, value: bytes) -> bool:
    digits = re.sub(rb"[^0-9]", b"", value)
    if kind == "ip":
        return all(
            int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in value.split(b".")
        )
    if kind == "card":
        luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits.decode())) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _stem_lengths(words: Words, word_indices: np.ndarray | slice) -> np.ndarray:
    """Return stem lengths: a word's first ``STEM_BYTES``, extended to a UTF-8 boundary."""
    starts = words.starts[word_indices]
    ends = np.minimum(starts + STEM_BYTES, words.ends[word_indices])
    is_continuation = np.append(is_continuation_byte(words.data), False)
    while (needs_extension := is_continuation[ends]).any():
        ends += needs_extension
    return ends - starts


def _stem_hashes(words: Words, word_indices: np.ndarray | slice) -> np.ndarray:
    return mix64(
        hash_byte_ranges(
            words.data, words.starts[word_indices], _stem_lengths(words, word_indices)
        )
    )
