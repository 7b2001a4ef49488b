"""Test that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    with_clashing_columns,
    random_words,
)
from tillframe.llm import near_duplicates
from tillframe.llm.kernels.minhash import one_permutation_signatures, shingle_sets
from tillframe.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows):
    ids = [doc_id for doc_id, _ in rows]
    shingles = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    valid_indices = [i for i in labels if shingles[i] and ids[i] is not None]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingles[a] & shingles[b])
        if labels[a] != labels[b] and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = [
        min(i for i, other in zip(ids, labels) if other == label) for label in labels
    ]
    return [
        (i, len(shingle_set), min_id, i == min_id)
        for i, shingle_set, min_id in zip(ids, shingles, min_ids)
    ]


def test_matches_brute_force_on_thresholds_chains_short_texts_and_edge_cases(
    documents, odd_rows
):
    base = random_words("base", 104)
    chain = random_words("chain", 200)
    texts = [
        " ".join(base),
        " ".join(base[:79]),  # Shares 75 of 100 shingles: meets the Jaccard threshold
        random_text("other", 104),
        random_text("other", 78),  # Shares 74 of 100 shingles: below the threshold
        *(" ".join(chain[start : start + 100]) for start in range(100, -1, -10)),
        "Three Short WORDS",
        "three\tshort\nwords",
        "three short",
        "École",
        "école",
    ]
    rows = [*enumerate(texts), *odd_rows]
    actual_rows = to_rows(find_near_duplicates(with_clashing_columns(documents(rows))))
    assert sorted(actual_rows, key=repr) == sorted(
        brute_force_near_duplicates(rows), key=repr
    )
    component_by_doc = {row[0]: row[2] for row in actual_rows}
    assert [component_by_doc[i] for i in (1, 3, 14, 16, 17, 19)] == [
        0,
        3,
        4,
        15,
        17,
        19,
    ]


def test_finds_similar_pairs_that_match_no_bucket_hub(documents):
    rng = random.Random(1)
    texts = [random_text("root", 120)]
    for seed in range(260):
        texts.append(
            replace_random_words(rng.choice(texts[:12]), seed, rng.randint(1, 6))
        )
    # Add pairs that are just similar enough to match each other, but not the root document or
    # the hubs of its LSH buckets.
    for pair in range(25):
        words = texts[0].split()
        for member in "ab":
            for index in (10 + pair, 45 + pair, 80 + pair):
                words[index] = f"pair{pair}{member}"
            texts.append(" ".join(words[:112]))
    rows = list(enumerate(texts[1:]))
    assert_same_rows(
        find_near_duplicates(documents(rows)), brute_force_near_duplicates(rows)
    )


def test_comparison_count_is_linear_for_large_groups(documents, monkeypatch):
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(candidates, *args):
        comparison_counts.append(candidates.select("node", "hub").distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    original = random_text("original", 150)
    boilerplate = random_text("boilerplate", 80)
    texts = [original] * 1000 + [
        replace_random_words(original, i, 2) for i in range(1000)
    ]
    texts += [f"{boilerplate} {random_text(i, 20)}" for i in range(1000)]
    result_df = find_near_duplicates(documents(texts)).select("doc_id", "component_id")
    assert_same_rows(result_df, [(i, 0 if i < 2000 else i) for i in range(3000)])
    assert sum(comparison_counts) < 10 * 2000


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(documents):
    text = random_text("kept", 80)
    rows = [
        (5, text),
        (3, text.upper().replace("Ä", "ä").replace("É", "é")),
        (9, text + " more"),
    ]
    rows += [(7, "twice"), (7, "twice"), (8, None), (None, text)]
    docs = with_clashing_columns(documents(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    assert_same_rows(deduplicated_df.select("doc_id"), [(3,), (7,), (8,), (None,)])


def test_empty_input_returns_no_groups(documents):
    assert to_rows(find_near_duplicates(documents([]))) == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    texts = [
        random_text(pair, 4 + n) for pair in range(60) for n in (size, size * 3 // 4)
    ]
    signatures = one_permutation_signatures(*shingle_sets(pa.array(texts), 5), bins=128)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.03)
    assert not np.any(signatures[0] == signatures[2])


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        Similarity(min_percent=0)
