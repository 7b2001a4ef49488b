"""Test that winnowing flags the same words as a brute-force search of all benchmark windows."""

import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import random_text, with_clashing_columns, random_words
from tillframe.llm import groups
from tillframe.llm.decontamination import drop_contaminated, find_contamination

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[tuple(words[i : i + 10])].add(item_id)
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(window) for window in item_ids_by_window}:
            for i in range(len(words) - width + 1):
                if ids := item_ids_by_window.get(tuple(words[i : i + width])):
                    hit_positions = hit_positions | set(range(i, i + width))
                    matched_ids = matched_ids | ids
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def test_matches_brute_force_on_excerpts_short_items_and_edge_cases(
    documents, corpus_table, odd_rows
):
    item = random_words("item", 30)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, "Just-Three WORDS"),
        (3, "lonely"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, random_text("nameless", 12)),
        (6, " ".join(item[15:27])),
    ]
    items += [
        (7, " ".join(random_words("long", 60_000)[-12:])),
        (8, random_text("twice", 10)),
    ]
    texts = [
        f"{random_text(i, 7)} {' '.join(item[i : i + 10])} {random_text(-i, 3)}"
        for i in range(21)
    ]
    texts += [
        " ".join(item[:9]),
        ", ".join(item),
        "just three",
        "is it just three words?",
    ]
    texts += [
        "Lonely, lonely.",
        "loneliness",
        random_text("nameless", 11),
        " ".join(item[:12] * 2),
    ]
    rows = [*enumerate(texts), *odd_rows]
    benchmark = with_clashing_columns(corpus_table("benchmark", items))
    result_df = find_contamination(with_clashing_columns(documents(rows)), benchmark)
    assert_same_rows(result_df.select(*COLUMNS), brute_force_contamination(rows, items))
    assert to_rows(result_df.filter("doc_id = 0").select("hits")) == [
        ([{"start": 7, "end": 17}],)
    ]


@pytest.mark.parametrize("gram_words, bloom_blocks", [(2, 2**20), (7, 2), (10, 2**20)])
def test_results_are_independent_of_ngram_and_bloom_filter_size(
    documents, corpus_table, monkeypatch, gram_words, bloom_blocks
):
    monkeypatch.setattr(groups, "MAX_BLOOM_BLOCKS", bloom_blocks)
    rng = random.Random(gram_words)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(150)]
    items = [(i, " ".join(rng.choices("ab", k=rng.randint(7, 16)))) for i in range(12)]
    result_df = find_contamination(
        documents(rows), corpus_table("benchmark", items), 10, gram_words
    )
    assert_same_rows(result_df.select(*COLUMNS), brute_force_contamination(rows, items))


def test_drop_contaminated_keeps_clean_rows_with_duplicate_or_null_ids(
    documents, corpus_table
):
    docs = documents([(1, "a leak here"), (1, "clean"), (None, "leak"), (None, None)])
    clean_df = drop_contaminated(docs, corpus_table("benchmark", [(1, "leak")]))
    assert_same_rows(clean_df, [(1, "clean"), (None, None)])


def test_empty_tables(documents, corpus_table):
    empty_benchmark = corpus_table("benchmark", [])
    benchmark = corpus_table("benchmark", [(1, "word")])
    assert to_rows(find_contamination(documents([]), benchmark)) == []
    assert to_rows(find_contamination(documents(["word"]), empty_benchmark)) == [
        (0, 1, [], 0, [], False)
    ]
