"""Seed-and-extend matching removes the same words as a brute-force sliding window count."""

import random
from collections import Counter

import pytest

from tests.comparing import to_rows
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    with_clashing_columns,
    random_words,
)
from tillframe.llm import corpus
from tillframe.llm.repeats import remove_repeats


def brute_force_repeats(rows, width):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    window_counts = Counter(
        words[i : i + width]
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = [
            i for i in range(len(words)) if window_counts[words[i : i + width]] > 1
        ]
        removed_indices = {i for start in starts for i in range(start, start + width)}
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(result_df, rows, width):
    actual = to_rows(result_df.select("doc_id", "n_words", "n_removed", "kept_text"))
    actual = [(*counts, text.encode().split()) for *counts, text in actual]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, width), key=repr
    )


def test_matches_brute_force_on_thresholds_self_repeats_and_edge_cases(
    documents, odd_rows
):
    passage = random_words("passage", 90)
    original = random_text("original", 300)
    texts = [
        f"{random_text(i, 40)} {random_text(n, n)} {random_text(-i, 9)}"
        for i, n in enumerate((34, 34, 35, 35))
    ]
    texts += [" ".join(passage[:60]), " ".join(passage[20:]), " ".join(passage[30:70])]
    texts += [
        f"{random_text('self', 36)} between {random_text('self', 36)}",
        "same " * 35,
        "echo " * 36,
    ]
    texts += [
        original,
        original.upper(),
        *(replace_random_words(original, i, 4) for i in range(30)),
    ]
    rows = [*enumerate(texts), *odd_rows]
    assert_matches_brute_force(
        remove_repeats(with_clashing_columns(documents(rows))), rows, 35
    )


@pytest.mark.parametrize("anchor_words", [1, 5, 13])
def test_results_are_independent_of_anchor_length_and_join_strategy(
    documents, monkeypatch, anchor_words
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(anchor_words)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 45)))) for i in range(80)]
    assert_matches_brute_force(
        remove_repeats(documents(rows).repartition(7), 13, anchor_words), rows, 13
    )


def test_removes_frequent_passage_from_all_documents(documents):
    passage = random_text("common", 60)
    duplicate_text = random_text("copied", 80)
    text_factories = [
        lambda i: f"{random_text(i, 12)} {passage} {random_text(-i, 5)}",
        lambda _: duplicate_text,
        str,
    ]
    rows = [(i, text_factories[i % 3](i)) for i in range(1500)]
    rows.append((-1, replace_random_words(duplicate_text, "once", 1)))
    assert_matches_brute_force(remove_repeats(documents(rows).repartition(8)), rows, 35)


def test_removes_maximal_repeats_and_preserves_whitespace(documents):
    docs_df = documents(["Title\n\nb c d e\tend  here", "x b c d e"])
    result_df = (
        remove_repeats(docs_df, 3, 2).orderBy("doc_id").select("repeats", "kept_text")
    )
    expected_spans = [{"start": 1, "end": 5}]
    assert to_rows(result_df) == [
        (expected_spans, "Title\n\nend  here"),
        (expected_spans, "x "),
    ]


def test_empty_input_returns_no_rows(documents):
    assert to_rows(remove_repeats(documents([]))) == []
