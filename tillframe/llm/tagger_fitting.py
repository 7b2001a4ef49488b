"""Fit the toxicity tagger to a bounded sample of labelled texts."""

from collections import defaultdict
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillframe.llm.kernels.arrays import (
    run_start_mask,
    expand_ranges,
    release_memory,
    split_batch,
)
from tillframe.llm.kernels.hashing import chain, hash_ngrams
from tillframe.llm.kernels.tagger import (
    ConcatenatedTokens,
    Tagger,
    Tokens,
    forward_backward,
    peak_mass,
)

ITERATIONS = 40
L2_PENALTY = 0.1
# Minimum lift in toxic texts and minimum log-likelihood ratio for a feature to count as predictive.
MIN_LIFT = 20.0
MIN_EVIDENCE = 6.0
# A feature seen in only one toxic text may just reflect that text's topic.
MIN_TOXIC_TEXTS = 2
# A word is tagged if its log-likelihood ratio exceeds this fraction of the maximum in its text.
MIN_RELATIVE_EVIDENCE = 0.3

# Tokenizing uses about 20 times the input size in memory, so process texts in small batches.
_SLICE_BYTES = 2**18
_NGRAM_SHARDS = 16


def fit_tagger(sample: pa.RecordBatch) -> Tagger:
    """Fit a tagger to rows of ``text``, ``is_toxic`` and nullable ``toxic_spans``."""
    sample = sample.select(["text", "is_toxic", "toxic_spans"])
    sample = sample.filter(_non_duplicate_mask(sample))
    tokens = ConcatenatedTokens(
        Tokens(batch["text"]) for batch in split_batch(sample, _SLICE_BYTES)
    )
    is_toxic = sample["is_toxic"].to_numpy(zero_copy_only=False)
    is_annotated = sample["toxic_spans"].is_valid().to_numpy(zero_copy_only=False)
    annotated_tags = _tags_from_annotations(sample.filter(is_annotated))
    del sample
    release_memory()

    features, columns = _factorize(tokens.features)
    release_memory()
    tags = _infer_tags(tokens, columns, is_toxic)
    tags[is_annotated[tokens.rows]] = annotated_tags

    # Drop features absent from toxic words: they could only lower a score whose bias is already low.
    selected = np.unique(columns[tokens.kinds[tags]])
    index_map = np.full(len(features), len(selected))
    index_map[selected] = np.arange(len(selected))
    features = features[selected]
    columns = index_map[columns]
    release_memory()
    weights = _maximise_likelihood(tokens, columns, tags, len(selected))
    tagger = Tagger(features, weights[: len(selected)], *weights[-2:])
    masses = peak_mass(tokens, tagger.marginals(tokens))
    return replace(tagger, half_score_mass=_find_best_threshold(masses, is_toxic))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's index into them."""
    encoded = pc.dictionary_encode(values.ravel())
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        values.shape
    )


def _non_duplicate_mask(sample: pa.RecordBatch) -> np.ndarray:
    """Return False for near-duplicates of earlier texts, whose rare words would look predictive."""
    shards = defaultdict(list)
    word_counts = np.empty(0, np.intp)
    for batch in split_batch(sample, _SLICE_BYTES):
        tokens = Tokens(batch["text"])
        starts = tokens.window_starts(3)
        occurrences = np.stack(
            [
                hash_ngrams(tokens.hashes, 3)[starts],
                tokens.rows[starts] + len(word_counts),
            ]
        )
        shard_ids = occurrences[0] % _NGRAM_SHARDS
        for shard in range(_NGRAM_SHARDS):
            shards[shard].append(occurrences[:, shard_ids == shard])
        word_counts = np.concatenate([word_counts, tokens.counts])

    duplicate_counts = np.zeros_like(word_counts)
    for ngrams, rows in map(np.hstack, shards.values()):
        order = np.argsort(ngrams, kind="stable")
        is_first = run_start_mask(ngrams[order])
        rows = rows[order]
        duplicate_rows = rows[rows[is_first][np.cumsum(is_first) - 1] < rows]
        duplicate_counts += np.bincount(duplicate_rows, minlength=len(word_counts))
    return duplicate_counts <= 0.7 * word_counts


def _infer_tags(
    tokens: ConcatenatedTokens, columns: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer word-level tags by selecting the most predictive words in each toxic text."""
    vocab_scores = _compute_log_likelihood_ratios(tokens, columns, is_toxic)[
        columns
    ].max(axis=1)
    tags = np.zeros(len(tokens.kinds), bool)
    for row in np.flatnonzero(is_toxic):
        words = slice(tokens.bounds[row], tokens.bounds[row + 1])
        scores = vocab_scores[tokens.kinds[words]]
        tags[words] = scores > MIN_RELATIVE_EVIDENCE * scores.max(initial=0.0)
    return tags


def _compute_log_likelihood_ratios(
    tokens: ConcatenatedTokens, columns: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each feature's log-likelihood ratio for toxicity, or 0 if it is not predictive.

    A text contributes one count per distinct word with the feature. A stem that appears in many
    forms in a few toxic texts therefore scores highly, while repeating a word has no effect.
    """
    n_texts = len(is_toxic)
    n_features = columns.max(initial=0) + 1

    def deduplicate_per_text(
        values: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = values * np.int64(n_texts) + rows
        pairs.sort()
        return np.divmod(pairs[run_start_mask(pairs)], n_texts)

    vocab_ids, rows = deduplicate_per_text(tokens.kinds, tokens.rows)
    in_toxic = is_toxic[rows]
    count_features = partial(np.bincount, minlength=n_features)
    n_toxic, n_clean, n_toxic_texts = np.zeros((3, n_features))
    for features in columns.T:
        toxic_features = features[vocab_ids[in_toxic]]
        n_toxic += count_features(toxic_features)
        n_clean += count_features(features[vocab_ids[~in_toxic]])
        n_toxic_texts += count_features(
            deduplicate_per_text(toxic_features, rows[in_toxic])[0]
        )

    # The base rate is the share of toxic texts for a common word, and of their words for a rare one.
    prior = max((flags.sum() + 1) / (len(flags) + 2) for flags in (is_toxic, in_toxic))
    rate = (n_toxic + 0.01) / (n_toxic + n_clean + 0.02)
    llr = n_toxic * np.log(rate / prior) + n_clean * np.log((1 - rate) / (1 - prior))
    is_predictive = (llr >= MIN_EVIDENCE) & (
        n_toxic / prior >= MIN_LIFT * n_clean / (1 - prior)
    )
    return llr * (is_predictive & (n_toxic_texts >= MIN_TOXIC_TEXTS))


def _tags_from_annotations(sample: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the words that overlap any of their text's ``toxic_spans``."""
    tags = [np.zeros(0, bool)]
    for batch in split_batch(sample, _SLICE_BYTES):
        tokens = Tokens(batch["text"])
        tags.append(np.zeros(len(tokens.kinds), bool))
        tags[-1][_find_words_in_spans(tokens, batch["toxic_spans"])] = True
    return np.concatenate(tags)


def _find_words_in_spans(tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    """Return the indices of the words that overlap their text's character spans."""
    flat_spans = spans.flatten()
    row_offsets = pc.list_parent_indices(spans).to_numpy() << 32
    starts, ends = (
        (tokens.rows << 32) + tokens.character_offsets(boundaries, tokens.rows)
        for boundaries in (tokens.starts, tokens.ends)
    )
    first = np.searchsorted(
        ends, row_offsets + flat_spans.field("start").to_numpy(), "right"
    )
    stop = np.searchsorted(starts, row_offsets + flat_spans.field("end").to_numpy())
    return expand_ranges(first, (stop - first).clip(0))


def _maximise_likelihood(
    tokens: ConcatenatedTokens, columns: np.ndarray, tags: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit the model weights with Rprop.

    Return the feature weights, then a zero for unused features, the bias and the transition weight.
    """
    # Most words share the same few features, so score each distinct combination only once.
    group_ids = (
        pc.dictionary_encode(reduce(chain, columns.T))
        .indices.to_numpy()
        .astype(np.intp)
    )
    columns = columns[np.unique(group_ids, return_index=True)[1]]
    word_group_ids = group_ids[tokens.kinds]

    weights = np.zeros(n_features + 3)
    weights[-2] = np.log((tags.sum() + 1e-3) / (len(tags) + 1e3))
    tagged_pairs = (tags[1:] & tags[:-1] & (tokens.rows[1:] == tokens.rows[:-1])).sum()
    steps = np.full(len(weights), 0.2)
    previous_gradient = np.zeros(len(weights))
    for _ in range(ITERATIONS if tags.any() else 0):
        scores = weights[-2] + weights[columns].sum(axis=1)
        marginals, expected_pairs = forward_backward(
            tokens, scores[group_ids], weights[-1]
        )
        errors = np.bincount(
            word_group_ids, np.subtract(tags, marginals, out=marginals)
        )
        gradient = np.bincount(
            columns.ravel(), errors.repeat(columns.shape[1]), len(weights)
        )
        gradient[-1] = tagged_pairs - expected_pairs
        gradient -= L2_PENALTY * weights
        gradient[-3:-1] = 0.0, errors.sum()

        sign_agreement = gradient * previous_gradient
        steps = np.select(
            [sign_agreement > 0, sign_agreement < 0], [steps * 1.2, steps / 2], steps
        )
        previous_gradient = np.where(sign_agreement < 0, 0.0, gradient)
        weights += np.sign(previous_gradient) * steps
    return weights


def _find_best_threshold(masses: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the median of the candidate thresholds that misclassify the fewest texts."""
    candidates = np.geomspace(0.2, 2.5, 33)
    error_counts = ((masses >= candidates[:, None]) != is_toxic).sum(axis=1)
    return float(np.median(candidates[error_counts == error_counts.min()]))
