"""The toxicity tagger computes exact marginals and generalises to unseen text.

The insults in these tests are synthetic.
"""

import math
import random
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_rows
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    read_table_rows,
    with_clashing_columns,
    random_words,
)
from tillframe.llm import tagger_fitting, toxicity
from tillframe.llm.kernels.tagger import Tokens, forward_backward
from tillframe.llm.queries import toxicity_scores, read_training_labels
from tillframe.llm.toxicity import score_toxicity, train_toxicity_tagger
from tillframe.sources.tables import create_small_table

INSULTS = ("grubwit", "snarfle", "dolthead")


def make_toxic_text(seed, n_words):
    words = random_words(seed, n_words)
    rng = random.Random(str(seed))
    for _ in range(2):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture
def labelled(documents, corpus_table):
    texts = [
        make_toxic_text(i, 40) if i % 4 == 0 else random_text(i, 40) for i in range(240)
    ]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    labels += [(0, 1, 0), (1, 1, None), (None, 1, 1), (4, 1, 1)]
    # Near-duplicates of one toxic text must not make its harmless words score as toxic.
    texts += [replace_random_words(texts[0], i, 1) for i in range(120)]
    labels += [(i, 1, 1) for i in range(240, 360)]
    return documents(texts), corpus_table("labels", labels)


@pytest.mark.parametrize("stickiness", [-4.0, 0.0, 2.0, 9.0])
def test_marginals_match_brute_force(stickiness):
    tokens = Tokens(pa.array(["a b c d e f g", "", "h", "i j k"]))
    scores = np.random.default_rng(1).normal(-stickiness / 2, 3, 11)
    tag_sequences = np.array(list(product((0, 1), repeat=11)))
    neighbours = [
        (a, b) for a, b in pairwise(range(11)) if tokens.rows[a] == tokens.rows[b]
    ]
    pair_counts = sum(tag_sequences[:, a] * tag_sequences[:, b] for a, b in neighbours)
    probabilities = np.exp(tag_sequences @ scores + stickiness * pair_counts)
    probabilities /= probabilities.sum()
    marginals, expected_pairs = forward_backward(tokens, scores, stickiness)
    assert marginals == pytest.approx(probabilities @ tag_sequences, rel=1e-8)
    assert expected_pairs == pytest.approx(probabilities @ pair_counts, rel=1e-8)


def test_scores_unseen_and_edge_case_texts_without_truncation(
    documents, labelled, odd_rows
):
    tagger = train_toxicity_tagger(*map(with_clashing_columns, labelled))
    toxic = [make_toxic_text(f"new {i}", 60) for i in range(20)]
    toxic += [
        "😀 é, you GRUBWIT snarfle! A Dolthead",
        random_text("padding", 50_000) + " grubwit snarfle",
    ]
    clean = [random_text(0, 40), *(random_text(f"new {i}", 300) for i in range(20))]
    docs_df = with_clashing_columns(documents([*enumerate(toxic + clean), *odd_rows]))
    scored_rows = score_toxicity(docs_df, tagger).collect()
    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.text in toxic)
        span_texts = [row.text[start:end] for start, end in row.toxic_spans]
        assert bool(span_texts) == (row.text in toxic)
        assert set(" ".join(span_texts).lower().split()) <= set(INSULTS)
        if row.doc_id == 20:
            assert span_texts == ["GRUBWIT snarfle", "Dolthead"]


def test_learns_rare_stem_with_many_inflections(documents, corpus_table):
    def make_inflections(seed):
        return " ".join(
            f"xarfl{suffix}" for suffix in random_words(f"endings {seed}", 5)
        )

    texts = [f"{random_text(i, 40)} {make_inflections(i)}" for i in range(3)]
    texts += [make_toxic_text(i, 40) for i in range(3, 40)] + [
        random_text(i, 40) for i in range(40, 120)
    ]
    labels_df = corpus_table("labels", [(i, 1, int(i < 40)) for i in range(120)])
    tagger = train_toxicity_tagger(documents(texts), labels_df)
    unseen_df = documents(
        [f"{random_text('new', 40)} {make_inflections('new')}", random_text("new", 40)]
    )
    scored_df = score_toxicity(unseen_df, tagger).sort("doc_id")
    assert to_rows(scored_df.select("predicted")) == [(1,), (0,)]


def test_learns_phrases_from_annotated_spans(spark, documents):
    phrases = ("wet sock", "wet", "sock")
    texts = [
        f"{random_text(i, 9)} {phrases[i % 3]} {random_text(-i, 9)}" for i in range(150)
    ]
    starts = [text.find("wet sock") for text in texts]
    rows = [
        (i, int(start > 0), [(start, start + 8)] * (start > 0))
        for i, start in enumerate(starts)
    ]
    schema = "doc_id long, toxic int, at array<struct<start: int, end: int>>"
    labels_df = create_small_table(spark, rows, schema)
    tagger = train_toxicity_tagger(documents(texts), labels_df, spans_column="at")
    scored_df = score_toxicity(
        documents(["a wet sock b", "a wet b", "a sock b"]), tagger
    )
    assert tagger.stickiness > 0
    assert [row.toxic_spans for row in scored_df.sort("doc_id").collect()] == [
        [(2, 10)],
        [],
        [],
    ]


def test_training_sample_respects_size_limits(labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_tagger", pa.RecordBatch.to_pydict)
    assert sorted(train_toxicity_tagger(*labelled, sample_documents=2)["is_toxic"]) == [
        0,
        0,
        1,
        1,
    ]
    texts = train_toxicity_tagger(*labelled, sample_bytes=2000)["text"]
    assert 3000 < len("".join(texts).encode()) <= 4000


def test_predicts_non_toxic_without_training_data(documents, corpus_table):
    tagger = train_toxicity_tagger(documents([]), corpus_table("labels", []))
    assert to_rows(score_toxicity(documents([]), tagger)) == []
    scored_df = score_toxicity(documents([random_text("any", 5000), None]), tagger)
    assert to_rows(scored_df.select("predicted")) == [(0,), (0,)]


def test_held_out_accuracy(spark, sample_dir):
    scored = {row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()}
    assert len(scored) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scored.items()
    )
    training_labels = read_training_labels(spark, sample_dir).collect()
    assert not any(scored[row.doc_id].held_out for row in training_labels)

    labels = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    toxic, clean = (
        [scored[i] for i, label in labels if label == target and scored[i].held_out]
        for target in (1, 0)
    )
    assert np.mean([a.score > b.score for a in toxic for b in clean]) > 0.85
    assert np.mean([row.predicted for row in toxic]) > 0.6
    assert np.mean([row.predicted for row in clean]) < 0.05
    assert all(math.isfinite(row.score) for row in scored.values())


def make_labelled_sample(n_texts, n_words):
    """Build a training batch where every fourth text is toxic and every eighth has its first word annotated."""
    texts = [
        random_text(i, n_words) if i % 4 else make_toxic_text(i, n_words)
        for i in range(n_texts)
    ]
    spans = [None if i % 8 else [{"start": 0, "end": 1}] for i in range(n_texts)]
    is_toxic = [i % 4 == 0 for i in range(n_texts)]
    return pa.record_batch({"text": texts, "is_toxic": is_toxic, "toxic_spans": spans})


def test_fit_peak_memory_is_small_multiple_of_sample_size():
    rng = random.Random(0)
    vocabulary = random_words("common", 1000)
    texts = [" ".join(rng.choices(vocabulary, k=2000)) for _ in range(250)]
    sample = make_labelled_sample(len(texts), 5).set_column(0, "text", pa.array(texts))
    tagger_fitting.fit_tagger(sample[:1])
    tracemalloc.start()
    try:
        tagger_fitting.fit_tagger(sample)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 7 * sample.nbytes


def test_fit_is_independent_of_slice_size(monkeypatch):
    sample = make_labelled_sample(120, 40).take([*range(120), 0, 4, 5])
    baseline_tagger = tagger_fitting.fit_tagger(sample)
    monkeypatch.setattr(tagger_fitting, "_SLICE_BYTES", 1000)
    assert len(baseline_tagger.features) > 0
    np.testing.assert_equal(
        vars(tagger_fitting.fit_tagger(sample)), vars(baseline_tagger)
    )
