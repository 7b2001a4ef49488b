"""Quality signals match reference counts, and the selected cutoffs bound the false rejection rate."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import random_text, read_table_rows, with_clashing_columns
from tillframe.llm.quality import (
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    select_cutoffs,
    with_signals,
)
from tillframe.llm.queries import quality_verdicts
from tillframe.sources.tables import create_small_table

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SIGNALS_SCHEMA = (
    "doc_id long, lang string, n_symbols double, n_words long, base_failed boolean"
)
SYMBOL_RULE = [
    QualityRule(
        "symbols", "n_symbols", "n_words", tuple(n / 100 for n in range(150, 49, -1))
    )
]


def reference_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, g in enumerate(trigrams)
            if trigram_counts[g] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_signals_match_reference_on_edge_cases(documents, corpus_table, odd_rows):
    rng = random.Random(10)
    fragments = ["a", "b", "😀", "#|", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(400)]
    half_repeated = (
        f"{random_text('x', 15)} {random_text('y', 30)} {random_text('x', 15)}"
    )
    texts += [random_text("a", 49), random_text("a", 50), half_repeated]
    texts += [half_repeated.replace(random_text("y", 1), "")]
    rows = [*enumerate(texts), *odd_rows]
    docs_df = with_clashing_columns(documents(rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    signals_df = with_signals(docs_df)
    verdicts_df = apply_cutoffs(
        signals_df, select_cutoffs(signals_df, corpus_table("labels", [(1, None, 0)]))
    )
    assert_same_rows(
        verdicts_df.select("doc_id", *BASE_SIGNAL_COLUMNS, "kept", "`a.b`"),
        [
            (i, *reference_signals(text), not reference_signals(text)[-1], "extra")
            for i, text in rows
        ],
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0, 0.05),
        (0, 59, 0.05),
        (3, 10, 0.5),
        (10, 10, 0.2),
        (950, 20_000, 0.05),
    ]
    df = create_small_table(spark, cases, "k long, n long, rate double")
    expected = []
    for k, n, rate in cases:
        odds = Fraction(str(rate)).denominator - 1
        numerator = sum(math.comb(n, i) * odds ** (n - i) for i in range(k + 1))
        expected.append((k, n, numerator / (odds + 1) ** n))
    assert_same_rows(df.select("k", "n", binomial_cdf(df.k, df.n, df.rate)), expected)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark, corpus_table):
    # Good documents have ratios uniform on [0, 1], so a cutoff of c has a false rejection rate of 1 - c.
    # Bad ratios start at 0.8, so simply minimising the error would reject 20% of the good documents.
    rng = random.Random(2)
    rows = [
        (i, f"lang{i % 21}", rng.uniform(0.8, 1.1) if i % 2 else rng.random(), 1, False)
        for i in range(21 * 1200)
    ]
    labels_df = corpus_table("labels", [(i, 1 - i % 2, 0) for i in range(len(rows))])
    cutoffs = select_cutoffs(
        create_small_table(spark, rows, SIGNALS_SCHEMA), labels_df, rules=SYMBOL_RULE
    ).collect()
    assert len(cutoffs) == 21
    assert all(
        0.95 <= row.cutoff <= 1.0 and row.p_value <= 0.05 / 21 for row in cutoffs
    )


def test_selects_cutoff_per_stratum_from_labels(spark, corpus_table):
    groups = [("prose", 0.1, 1, 200), ("prose", 0.7, 0, 20)]
    groups += [(None, 1.0, 1, 200), (None, 1.4, 0, 20)]
    groups += [("scarce", 0.1, 1, 10), ("scarce", 0.7, 0, 20)]
    samples = [group[:3] for group in groups for _ in range(group[3])]
    rows = [(i, lang, ratio, 1, False) for i, (lang, ratio, _) in enumerate(samples)]
    # Duplicate rows must not inflate the sample size of the "scarce" stratum.
    signals_df = create_small_table(spark, rows + rows[-30:] * 50, SIGNALS_SCHEMA)
    labels_df = corpus_table(
        "labels", [(i, quality, 0) for i, (_, _, quality) in enumerate(samples)] * 2
    )
    cutoffs_df = select_cutoffs(signals_df, labels_df, rules=SYMBOL_RULE)
    verdicts_df = apply_cutoffs(signals_df, cutoffs_df, rules=SYMBOL_RULE)
    rejected_df = (
        verdicts_df.filter("not kept")
        .select("lang", "n_symbols", "failed_rules")
        .distinct()
    )
    assert_same_rows(
        rejected_df, [("prose", 0.7, ["symbols"]), (None, 1.4, ["symbols"])]
    )


def test_empty_input_returns_no_rows(corpus_table):
    signals_df = with_signals(corpus_table("documents", []))
    cutoffs_df = select_cutoffs(signals_df, corpus_table("labels", []))
    assert to_rows(apply_cutoffs(signals_df, cutoffs_df)) == []


def test_query_rejects_low_quality_and_keeps_good_documents(spark, sample_dir):
    actual = {row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()}
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected_signals = {
        doc_id: reference_signals(text) for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected_signals
    assert not any(row.kept and row.base_failed for row in actual.values())
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, actual[i].kept) for i, quality in labels if not actual[i].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0
