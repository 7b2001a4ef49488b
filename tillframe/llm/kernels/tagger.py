"""A linear-chain conditional random field (CRF) that tags each word as toxic or clean.

A toxic tag scores the sum of the word's hashed feature weights, plus the transition weight
``stickiness`` if the previous word is also toxic. A clean tag scores 0.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    Columns,
    balanced_slices,
    run_start_mask,
    lengths_to_offsets,
    group_records_by_row,
)
from tillframe.llm.kernels.hashing import chain, leading_bytes, mix64
from tillframe.llm.kernels.words import ALPHANUMERIC, Words

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Score a document by its most toxic window of this many words, so padding cannot dilute the score.
PEAK_WINDOW_WORDS = 300

_MAX_LOG_ODDS = 30.0
_TOLERANCE = 1e-11
_FULL_SWEEPS = 3
_CACHE_BLOCK_WORDS = 12_000


class Tokens(Words):
    """Lowercased words. ``features`` has one row per distinct word and is indexed by ``kinds``."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(pc.utf8_lower(texts), ALPHANUMERIC)
        dict_encoded = pc.dictionary_encode(self.hashes)
        self.kinds = dict_encoded.indices.to_numpy().astype(np.intp)
        example_indices = np.zeros(len(dict_encoded.dictionary), np.intp)
        example_indices[self.kinds] = np.arange(len(self.kinds))

        starts = self.starts[example_indices]
        lengths = self.ends[example_indices] - self.starts[example_indices]
        prefix_bytes = leading_bytes(self.data, starts, lengths)
        prefix_hashes = [
            chain(mix64(prefix_bytes << 8 * (8 - size)), size) for size in PREFIX_BYTES
        ]
        self.features = np.column_stack(
            [self.hashes[example_indices], *prefix_hashes, lengths.clip(max=20)]
        )


class ConcatenatedTokens:
    """Concatenated :class:`Tokens` from consecutive slices of texts, without bytes or offsets."""

    def __init__(self, parts: Iterable[Tokens]) -> None:
        self.features = np.empty((0, len(PREFIX_BYTES) + 2), np.int64)
        word_ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.intp)]
        for part in parts:
            local_ids = pc.index_in(self.features[:, 0], pa.array(part.features[:, 0]))
            global_ids = np.full(len(part.features), -1, np.int32)
            global_ids[local_ids.drop_null().to_numpy()] = np.flatnonzero(
                local_ids.is_valid()
            )
            is_new = global_ids < 0
            global_ids[is_new] = len(self.features) + np.arange(is_new.sum())
            self.features = np.concatenate([self.features, part.features[is_new]])
            word_ids.append(global_ids[part.kinds])
            counts.append(part.counts)
        self.kinds = np.concatenate(word_ids)
        self.counts = np.concatenate(counts)
        self.bounds = lengths_to_offsets(self.counts)
        self.rows = np.arange(len(self.counts), dtype=np.int32).repeat(self.counts)


AnyTokens = Tokens | ConcatenatedTokens


@dataclass(frozen=True, eq=False)
class Tagger:
    """CRF parameters, plus the peak expected toxic word count at which a document scores 0.5."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stickiness: float
    half_score_mass: float = 0.5

    def marginals(self, tokens: AnyTokens) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        feature_indices = pc.index_in(tokens.features.ravel(), pa.array(self.features))
        weights = np.append(self.weights, 0.0)[feature_indices.fill_null(-1).to_numpy()]
        scores = self.bias + weights.reshape(tokens.features.shape).sum(axis=1)
        return forward_backward(tokens, scores, self.stickiness)[0]

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's score and the spans of words with toxic probability at least 0.5."""
        tokens = Tokens(batch["text"])
        marginals = self.marginals(tokens)
        odds = (peak_mass(tokens, marginals) / self.half_score_mass) ** 3

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        is_span_start = run_start_mask(
            toxic_indices - np.arange(len(toxic_indices)), tokens.rows[toxic_indices]
        )
        first_words = toxic_indices[is_span_start]
        last_words = toxic_indices[np.roll(is_span_start, -1)]
        rows = tokens.rows[first_words]
        start = tokens.character_offsets(tokens.starts[first_words], rows)
        end = tokens.character_offsets(tokens.ends[last_words], rows)
        spans = group_records_by_row(rows, len(batch), start=start, end=end)
        return {"score": odds / (1 + odds), "toxic_spans": spans}


def forward_backward(
    tokens: AnyTokens, scores: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float]:
    """Return each word's toxic marginal and the expected number of adjacent toxic pairs."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    marginals = np.empty(len(tokens.kinds))
    toxic_pairs = 0.0
    for text_slice in balanced_slices(tokens.counts, _CACHE_BLOCK_WORDS):
        word_slice = slice(
            tokens.bounds[text_slice.start], tokens.bounds[text_slice.stop]
        )
        marginals[word_slice], block_pairs = _infer_marginals(
            odds[tokens.kinds[word_slice]], tokens.rows[word_slice], transition_weight
        )
        toxic_pairs += block_pairs
    return marginals, toxic_pairs


def _infer_marginals(
    odds: np.ndarray, rows: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float]:
    is_same_text = rows[1:] == rows[:-1]
    coupling = np.where(is_same_text, np.exp(transition_weight), 1.0)
    forward_odds = odds * _forward_messages(odds, coupling)
    backward_messages = _forward_messages(odds[::-1], coupling[::-1])[::-1]
    belief = forward_odds * backward_messages
    backward_odds = (odds * backward_messages)[1:]
    joint_odds = forward_odds[:-1] * coupling * backward_odds
    pair_marginals = joint_odds / (1 + forward_odds[:-1] + backward_odds + joint_odds)
    return belief / (1 + belief), pair_marginals.sum(where=is_same_text)


def _forward_messages(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which preceding words scale each word's odds.

    The update is vectorized over all words, then repeated wherever its input changed. Influence
    decays quickly along the chain, so this converges in a few sweeps regardless of text length.
    """
    messages = np.ones(len(odds))
    for _ in range(_FULL_SWEEPS):
        belief = (odds * messages)[:-1]
        previous_messages = messages.copy()
        messages[1:] = (1 + coupling * belief) / (1 + belief)
    changed = np.flatnonzero(
        np.abs(messages - previous_messages) > _TOLERANCE * previous_messages
    )
    while len(changed := changed[changed < len(coupling)]):
        belief = odds[changed] * messages[changed]
        updated = (1 + coupling[changed] * belief) / (1 + belief)
        exceeds_tolerance = np.abs(updated / messages[changed + 1] - 1) > _TOLERANCE
        messages[changed + 1] = updated
        changed = changed[exceeds_tolerance] + 1
    return messages


def peak_mass(tokens: AnyTokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's maximum expected toxic word count in a ``PEAK_WINDOW_WORDS`` window."""
    peaks = np.zeros(len(tokens.counts))
    for row, (start, stop) in enumerate(pairwise(tokens.bounds.tolist())):
        rolling_sums = marginals[start:stop].cumsum()
        rolling_sums[PEAK_WINDOW_WORDS:] -= rolling_sums[:-PEAK_WINDOW_WORDS]
        peaks[row] = rolling_sums.max(initial=0.0)
    return peaks
