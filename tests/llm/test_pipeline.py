"""The pipeline removes the bad content injected into a corpus and keeps the rest.

The insult and the credential in these tests are synthetic.
"""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import replace_random_words, random_text, with_clashing_columns
from tillframe.llm.queries import BYTE_TOKENIZER, tokenizer_path
from tillframe.llm.tables import load_documents


@pytest.fixture
def data_folder(corpus_table, tmp_path):
    def write_tables(**tables):
        for name, rows in tables.items():
            corpus_table(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(
    spark, data_folder, odd_rows, tmp_path
):
    clean = [(i, random_text(i, 60)) for i in range(100)]
    toxic = [(i, f"grubwit {random_text(i, 60)} grubwit") for i in range(100, 130)]
    # This row's toxic near-duplicate has the smaller id, but is filtered out before deduplication.
    clean_variant = (200, random_text(100, 60))
    duplicates = [
        (201, random_text(1, 60)),
        (202, replace_random_words(random_text(2, 60), "copy", 1)),
    ]
    contaminated = (203, f"{random_text('leak', 30)} {random_text('item', 12)}")
    secret = (204, "é token=abcdefgh end")
    rows = [*clean, *toxic, clean_variant, *duplicates, contaminated, secret, *odd_rows]
    data_dir = data_folder(
        documents=[
            (i, text, None, "web", text and len(text) or None) for i, text in rows
        ],
        labels=[(i, 1, int(i >= 100)) for i in range(130)],
        benchmark=[(1, random_text("item", 20))],
    )

    docs_df = with_clashing_columns(load_documents(spark, data_dir))
    all_duplicates = [*duplicates, (903, random_text("twice", 70))]
    removed_by_stage = {
        "toxicity": toxic,
        "near_duplicates": all_duplicates,
        "decontamination": [contaminated],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        previous_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        for row in removed_by_stage.get(name, []):
            rows.remove(row)
        if name == "secrets":
            rows[rows.index(secret)] = (204, "é [SECRET] end")
        assert docs_df.dtypes == previous_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars", "score", "spans"),
            [
                (i, text, text and len(text) or None, "extra", "extra")
                for i, text in rows
            ],
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert_same_rows(
        corpus_pipeline.tokenize(spark, docs_df, data_dir).select(
            "doc_id", "token_ids", "round_trips"
        ),
        [(i, tokenizer.encode(text or "").ids, True) for i, text in rows],
    )


def test_empty_corpus_returns_no_rows(spark, data_folder):
    result_df = corpus_pipeline.run(
        spark, data_folder(documents=[], labels=[], benchmark=[])
    )
    assert "token_ids" in result_df.columns and to_rows(result_df) == []
