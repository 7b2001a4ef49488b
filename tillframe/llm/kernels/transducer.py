"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in flat arrays."""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillframe.llm.kernels.arrays import lengths_to_offsets
from tillframe.llm.kernels.words import utf8_buffers

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_LABEL_COUNT = 257

TokenIds = tuple[int, ...]


def compile_arcs(lexicon: Mapping[bytes, TokenIds]) -> dict[str, pa.Array]:
    """Build the minimal transducer for a lexicon and return its arcs, sorted by state and label.

    Token ids are emitted as soon as all words on a path share them. Equivalent states are then
    merged, so words share suffixes as well as prefixes (Mihov and Maurel, 2000). The start state
    has the highest id.
    """
    state_ids: dict[tuple, int] = {(): 0}

    def build_arcs(words: list[bytes], depth: int) -> list[tuple[int, TokenIds, int]]:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if word[depth:] else _END_LABEL
        ):
            if label == _END_LABEL:
                arcs.append((label, lexicon[next(group)], 0))
                continue
            child_arcs = build_arcs(list(group), depth + 1)
            prefix = commonprefix([ids for _, ids, _ in child_arcs])
            state_key = tuple(
                (byte, ids[len(prefix) :], target) for byte, ids, target in child_arcs
            )
            arcs.append(
                (label, prefix, state_ids.setdefault(state_key, len(state_ids)))
            )
        return sorted(arcs)

    start_arcs = build_arcs(sorted(lexicon), 0)
    # Break the closure's reference cycle, which would keep the lexicon and states alive until GC.
    build_arcs = None
    arcs = [
        (state_id, *arc)
        for state_id, state in enumerate([*state_ids, start_arcs])
        for arc in state
    ]
    return {
        "arc_keys": pa.array(
            [state * _LABEL_COUNT + label for state, label, _, _ in arcs], pa.int64()
        ),
        "arc_outputs": pa.array([ids for _, _, ids, _ in arcs], pa.list_(pa.int32())),
        "arc_targets": pa.array([target for _, _, _, target in arcs], pa.int64()),
    }


def transduce(
    tables: Mapping[str, pa.Array], words: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the words found in the lexicon, and their token ids. Vectorised over words."""
    keys = tables["arc_keys"].to_numpy()
    targets = tables["arc_targets"].to_numpy()
    data, offsets = utf8_buffers(words)
    labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
    lengths = np.diff(offsets) + 1
    label_offsets = lengths_to_offsets(lengths)

    matched_arcs = np.full(len(labels), -1)
    positions = label_offsets[:-1]
    states = np.full(len(positions), keys[-1] // _LABEL_COUNT)
    while len(positions):
        lookup_keys = states * _LABEL_COUNT + labels[positions]
        arcs = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        has_arc = keys[arcs] == lookup_keys
        matched_arcs[positions[has_arc]] = arcs[has_arc]
        is_active = has_arc & (labels[positions] != _END_LABEL)
        positions = positions[is_active] + 1
        states = targets[arcs[is_active]]

    in_lexicon = matched_arcs[label_offsets[1:] - 1] >= 0
    outputs = tables["arc_outputs"].take(matched_arcs[np.repeat(in_lexicon, lengths)])
    token_offsets = outputs.offsets.take(lengths_to_offsets(lengths[in_lexicon]))
    return in_lexicon, pa.ListArray.from_arrays(token_offsets, outputs.values)
