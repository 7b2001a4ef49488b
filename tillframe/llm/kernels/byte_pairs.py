"""Byte-level BPE kernels: pre-tokenize text, look words up in the lexicon, and merge the rest."""

import heapq
import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles

from tillframe.llm.kernels.arrays import (
    Columns,
    run_start_mask,
    to_list_array,
    parent_indices,
)
from tillframe.llm.kernels.transducer import transduce
from tillframe.llm.kernels.words import (
    decode_code_points,
    to_binary_array,
    utf8_buffers,
)

Tables = Mapping[str, pa.Array]

# Character classes used for pre-tokenization.
OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that end a word when they follow its leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Vectorized merging takes one pass per merge, so longer words are merged individually with a heap.
_MAX_VECTORIZED_WORD_BYTES = 64
_NO_MERGE = 2**31 - 1


def count_words(batch: pa.RecordBatch, tables: Tables) -> Columns:
    """Count the occurrences of each distinct word in the batch."""
    counts = pc.value_counts(split_words(tables, batch["text"])[0])
    return {"word": counts.field("values"), "occurrences": counts.field("counts")}


def merge_batch(batch: pa.RecordBatch, tables: Tables) -> Columns:
    """Compute each word's token ids by applying BPE merges."""
    return {"word": batch["word"], "ids": merge_words(tables, batch["word"])}


def encode_batch(batch: pa.RecordBatch, lexicon_file: str) -> Columns:
    """Encode each text as token ids, looking up or merging each distinct word once per batch."""
    tables = _memory_map_tables(lexicon_file)
    words, bounds = split_words(tables, batch["text"])
    dict_encoded = pc.dictionary_encode(words)
    in_lexicon, lexicon_ids = transduce(tables, dict_encoded.dictionary)
    merged_ids = merge_words(tables, dict_encoded.dictionary.filter(~in_lexicon))
    ids = _interleave(in_lexicon, lexicon_ids, merged_ids).take(dict_encoded.indices)
    return {"token_ids": pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)}


def decode_batch(batch: pa.RecordBatch, lexicon_file: str) -> Columns:
    """Decode each list of token ids, skipping unknown ids and replacing invalid UTF-8."""
    vocabulary = _memory_map_tables(lexicon_file)["vocabulary"]
    ids = batch["token_ids"]
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = pc.binary_join(
        to_list_array(tokens.fill_null(b""), counts), b""
    ).to_pylist()
    return {"decoded_text": pa.array([text.decode(errors="replace") for text in texts])}


def round_trip_batch(batch: pa.RecordBatch, lexicon_file: str) -> Columns:
    """Encode and then decode each text, returning both the token ids and the decoded text."""
    encoded = encode_batch(batch, lexicon_file)
    return encoded | decode_batch(pa.record_batch(encoded), lexicon_file)


def _memory_map_tables(lexicon_file: str) -> Tables:
    """Memory-map the executor's copy of the lexicon so that all its tasks share the same pages."""
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(lexicon_file))).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}


def split_words(tables: Tables, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts, returning a flat array of words and each text's offset into it.

    A word is a special token, a contraction, a run of whitespace, or a run of characters from one
    other class together with its leading space.
    """
    data, offsets = utf8_buffers(texts)
    code_points, byte_offsets = decode_code_points(data)
    special_spans = np.searchsorted(
        byte_offsets, _find_special_token_spans(tables, data, offsets)
    )
    # Words never cross a text boundary or a special token boundary.
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[
        special_spans.ravel()
    ] = True

    classes = tables["classes"].to_numpy()[code_points]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]
    is_last_space = (classes == SPACE) & is_word_start[1:] & ~is_boundary[1:]
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (code_points == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    word_offsets = byte_offsets[is_word_start]
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_special_token_spans(
    tables: Tables, data: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    special_tokens = sorted(tables["special"].to_pylist(), key=len, reverse=True)
    find_matches = re.compile(
        b"|".join(map(re.escape, special_tokens)) or b"(?!)"
    ).finditer
    return [
        match.span()
        for text_span in pairwise(offsets)
        for match in find_matches(data.data, *text_span)
    ]


def merge_words(tables: Tables, words: pa.Array) -> pa.ListArray:
    """Encode each word's bytes by repeatedly merging the lowest-ranked pair, leftmost first."""
    is_short = pc.binary_length(words).to_numpy() <= _MAX_VECTORIZED_WORD_BYTES
    long_word_ids = []
    if not is_short.all():
        pairs, ranks = (
            tables[name].to_numpy().tolist() for name in ("pairs", "pair_ranks")
        )
        rank_by_pair = dict(zip(pairs, ranks))
        merged_ids = tables["merged_ids"].to_numpy().tolist()
        for word in words.filter(~is_short).to_pylist():
            ids = tables["byte_ids"].to_numpy()[np.frombuffer(word, np.uint8)]
            long_word_ids.append(
                _merge_with_heap(ids.tolist(), rank_by_pair, merged_ids)
            )
    short_word_ids = _merge_vectorized(tables, words.filter(is_short))
    return _interleave(
        is_short, short_word_ids, pa.array(long_word_ids, short_word_ids.type)
    )


def _merge_vectorized(tables: Tables, words: pa.Array) -> pa.ListArray:
    pairs = tables["pairs"].to_numpy()
    pair_ranks = tables["pair_ranks"].to_numpy()
    data, offsets = utf8_buffers(words)
    ids = tables["byte_ids"].to_numpy()[data]
    word_indices = parent_indices(np.diff(offsets))
    ranks = np.full(len(ids), _NO_MERGE)
    stale = np.arange(len(ids))
    finished_ids = [ids[:0]]
    finished_word_indices = [word_indices[:0]]
    while len(ids):
        ranks[stale] = _NO_MERGE
        stale = stale[np.append(word_indices[1:] == word_indices[:-1], False)[stale]]
        pair_keys = ids[stale] << 32 | ids[stale + 1]
        pair_indices = np.searchsorted(pairs, pair_keys).clip(max=len(pairs) - 1)
        ranks[stale] = np.where(
            pairs[pair_indices] == pair_keys, pair_ranks[pair_indices], _NO_MERGE
        )

        word_starts = np.flatnonzero(run_start_mask(word_indices))
        best_merges = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ids)), word_starts
        )
        has_merge = best_merges >> 32 != _NO_MERGE
        is_active = np.repeat(has_merge, np.diff(word_starts, append=len(ids)))
        finished_ids.append(ids[~is_active])
        finished_word_indices.append(word_indices[~is_active])

        positions = best_merges[has_merge] & (2**32 - 1)
        ids[positions], ranks[positions], is_active[positions + 1] = (
            tables["merged_ids"].to_numpy()[ranks[positions]],
            -1,
            False,
        )
        ids = ids[is_active]
        word_indices = word_indices[is_active]
        ranks = ranks[is_active]
        positions = np.flatnonzero(ranks < 0)
        stale = np.concatenate([positions - 1, positions])

    word_indices = np.concatenate(finished_word_indices)
    ordered_ids = np.concatenate(finished_ids)[np.argsort(word_indices, kind="stable")]
    return to_list_array(
        ordered_ids.astype(np.int32), np.bincount(word_indices, minlength=len(words))
    )


def _merge_with_heap(
    ids: list[int], rank_by_pair: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge one word using a linked list, with -1 as the sentinel for ends and removed nodes."""
    ids.append(-1)
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids))) + [-1]
    heap = []

    def get_pair_rank(pos: int) -> int | None:
        return rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

    def push_candidate(pos: int) -> None:
        if (rank := get_pair_rank(pos)) is not None:
            heapq.heappush(heap, rank << 32 | pos)

    for pos in range(len(ids)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 2**32)
        if get_pair_rank(pos) == rank:
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = merged_ids[rank], -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [token for token in ids if token >= 0]


def _interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, taking from ``first`` where it is true."""
    positions = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask))
    return pa.concat_arrays([first, second]).take(positions - 1)
