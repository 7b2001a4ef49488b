"""PII detection matches the reference regexes, and terms that disclose PII are redacted too.

All names, addresses and numbers in these tests are synthetic.
"""

import random
import re

from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import (
    random_text,
    sha256,
    read_table_rows,
    with_clashing_columns,
)
from tillframe.llm.personal_data import DisclosurePolicy, sanitise
from tillframe.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_on_edge_cases(documents, odd_rows):
    fragments = [
        "a@b.c",
        "_d@E.f",
        "@",
        ".",
        "-",
        " ",
        "+",
        "é😀",
        "\n",
        "1",
        "256",
        "0007",
        "10.0.0",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "1.2.3.4",
        "x",
    ]
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 9)))) for i in range(800)
    ]
    rows += [row for row in odd_rows if row[0] != 907]
    result_df = sanitise(with_clashing_columns(documents(rows)))
    actual = [
        (
            doc_id,
            [
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] in REFERENCE_PATTERNS
            ],
        )
        for doc_id, spans in to_rows(result_df.select("doc_id", "spans"))
    ]
    expected = [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_long_runs_and_many_matches_take_linear_time(documents):
    texts = [
        "x" * 500_000 + " a@b.c",
        "7" * 500_000 + " 1.2.3.4",
        "é a@b.c " * 20_000,
        None,
    ]
    actual = to_rows(
        sanitise(documents(texts)).orderBy("doc_id").select("sanitised_text")
    )
    expected = [
        "x" * 500_000 + " [EMAIL]",
        "7" * 500_000 + " [IP]",
        "é [EMAIL] " * 20_000,
        None,
    ]
    assert [text for (text,) in actual] == expected


def test_disclosing_terms_are_generalised_or_redacted_in_all_documents(documents):
    texts = ["Ask Zyxwort of Marlpit about the plan", "Marlpit@example.org"]
    texts += [
        f"{random_text(i, 3)} the Zyxwort Marlpit zq@example.org {random_text(-i, 3)}"
        for i in range(20)
    ]
    texts += [f"the market {random_text(f'filler {i}', 8)}" for i in range(200)]
    actual = dict(
        to_rows(sanitise(documents(texts)).select("doc_id", "sanitised_text"))
    )
    # Marlpit shares its prefix with other words, so the prefix is safe to keep. Zyxwort's is unique.
    assert actual[0] == "Ask [REMOVED] of mar* about the plan"
    assert actual[1] == "[EMAIL]"
    assert (
        actual[2]
        == f"{random_text(0, 3)} the [REMOVED] mar* [EMAIL] {random_text(0, 3)}"
    )
    assert [actual[i] for i in range(22, 222)] == texts[22:]


def test_redacts_terms_only_above_disclosure_threshold(documents):
    # p(entity) = 4 / 64 and p(entity | term) = 4 / 8, so the term discloses 3 of 4 bits.
    texts = (
        [f"w{i} insulin diabetes" for i in range(4)]
        + ["insulin"] * 4
        + ["nothing"] * 56
    )
    for threshold, expected in ((0.74, "[REMOVED]"), (0.76, "insulin")):
        result_df = sanitise(
            documents(texts), DisclosurePolicy(threshold, protected=["Diabetes"])
        )
        actual = dict(to_rows(result_df.select("doc_id", "sanitised_text")))
        assert (actual[0], actual[4]) == (f"w0 {expected} [PROTECTED]", expected)


def test_duplicate_passages_are_not_evidence_of_disclosure(documents):
    texts = ["rareword zq@example.org"] * 30 + ["other"] * 100
    result_df = sanitise(documents(texts)).select("sanitised_text").distinct()
    assert_same_rows(result_df, [("rareword [EMAIL]",), ("other",)])


def test_common_word_in_heavily_duplicated_text_is_not_redacted(documents):
    texts = [f"w{i % 3} welcome zq@example.org" for i in range(600)] + [
        "welcome",
        "other",
    ] * 20
    actual = dict(
        to_rows(sanitise(documents(texts)).select("doc_id", "sanitised_text"))
    )
    assert (actual[0], actual[600]) == ("w0 welcome [EMAIL]", "welcome")


def test_empty_input_returns_no_rows(documents):
    assert to_rows(sanitise(documents([]))) == []


def test_query_reports_spans_for_every_document(spark, sample_dir):
    actual = {
        row[0]: row[1:] for row in to_rows(personal_data_spans(spark, sample_dir))
    }
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = actual.pop(doc_id)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(all_spans.split(","))
    assert not actual
