"""Test that every corpus job runs from the CLI and writes one output row per input row."""

import json

import pytest

from tests.llm.corpora import random_text
from tillframe.llm.__main__ import main
from tillframe.llm.queries import BYTE_TOKENIZER, tokenizer_path
from tillframe.llm.tables import CORPUS_TABLES
from tillframe.sources.tables import create_small_table

# All rows are synthetic.
TABLES = {
    "documents": [(i, random_text(i, 60), "xx", "web", 0) for i in range(3)],
    "labels": [(0, 1, 0)],
    "benchmark": [(0, random_text(0, 12))],
    "conversations": [(i, 0, "user", "hello") for i in range(3)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in TABLES.items():
        df = create_small_table(spark, rows, CORPUS_TABLES[name]).coalesce(1)
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return corpus_dir


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("group-near-duplicates --min-percent 90", {"groups": 3}),
        ("find-contamination --window-words 5", {"contamination": 3}),
        ("remove-repeats --min-words 5", {"without_repeats": 3}),
        ("remove-personal-data --protected some words", {"sanitised": 3}),
        ("redact-secrets", {"redacted": 3}),
        ("tag-toxicity", {"toxicity": 3}),
        ("judge-quality --strata lang source", {"cutoffs": 0, "verdicts": 3}),
        ("format-chats", {"chats": 3}),
        ("encode --tokenizer {}", {"tokens": 3}),
        ("count-tokens --tokenizer {}", {"token_counts": 3}),
    ],
)
def test_job_reports_expected_row_counts(data_dir, tmp_path, capsys, command, rows):
    args = [arg.format(tokenizer_path(BYTE_TOKENIZER)) for arg in command.split()]
    main([*args, f"--data-dir={data_dir}", f"--output={tmp_path}"])
    assert json.loads(capsys.readouterr().out)["rows"] == rows
