"""Batch jobs that run each corpus operator on a data directory and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillframe.llm import (
    bpe,
    chat,
    decontamination,
    quality,
    repeats,
    secrets,
    token_counts,
)
from tillframe.llm.near_duplicates import Similarity, find_near_duplicates
from tillframe.llm.personal_data import DisclosurePolicy, sanitise
from tillframe.llm.tables import load_corpus_table, load_documents
from tillframe.llm.toxicity import score_toxicity, train_toxicity_tagger
from tillframe.sources.exports import ExportSummary, write_results
from tillframe.sources.tables import get_table_path
from tillframe.workspace import checkpoint


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    output: str,
    similarity: Similarity = Similarity(),
) -> ExportSummary:
    """Write each document's near-duplicate group and whether it is the copy to keep."""
    groups_df = find_near_duplicates(load_documents(spark, data_dir), similarity)
    return write_results({"groups": groups_df}, output)


def find_contamination(
    spark: SparkSession,
    data_dir: str,
    output: str,
    window_words: int = decontamination.WINDOW_WORDS,
) -> ExportSummary:
    """Write the spans of each document that overlap the benchmark, and the matching items."""
    docs_df = load_documents(spark, data_dir)
    benchmark_df = load_corpus_table(spark, data_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        docs_df, benchmark_df, window_words
    )
    return write_results({"contamination": contamination_df}, output)


def remove_repeats(
    spark: SparkSession, data_dir: str, output: str, min_words: int = repeats.MIN_WORDS
) -> ExportSummary:
    """Write the documents with repeated passages removed."""
    anchor_words = min(repeats.ANCHOR_WORDS, min_words)
    deduplicated_df = repeats.remove_repeats(
        load_documents(spark, data_dir), min_words, anchor_words
    )
    return write_results({"without_repeats": deduplicated_df.drop("text")}, output)


def remove_personal_data(
    spark: SparkSession,
    data_dir: str,
    output: str,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> ExportSummary:
    """Write the documents with PII and the terms that disclose it removed."""
    sanitised_df = sanitise(load_documents(spark, data_dir), policy)
    return write_results({"sanitised": sanitised_df.drop("text")}, output)


def redact_secrets(
    spark: SparkSession, data_dir: str, output: str, max_gap: int = secrets.MAX_GAP
) -> ExportSummary:
    """Write the documents with credentials redacted."""
    redacted_df = secrets.scan_secrets(load_documents(spark, data_dir), max_gap)
    return write_results({"redacted": redacted_df.drop("text")}, output)


def tag_toxicity(spark: SparkSession, data_dir: str, output: str) -> ExportSummary:
    """Train a tagger on the labels and write each document's toxicity score and toxic spans."""
    docs_df = load_documents(spark, data_dir)
    tagger = train_toxicity_tagger(
        docs_df, load_corpus_table(spark, data_dir, "labels")
    )
    return write_results(
        {"toxicity": score_toxicity(docs_df, tagger).drop("text")}, output
    )


def judge_quality(
    spark: SparkSession,
    data_dir: str,
    output: str,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> ExportSummary:
    """Write the certified quality cutoffs per stratum and the resulting verdict per document."""
    signals_df = checkpoint(
        quality.with_signals(load_documents(spark, data_dir)).drop("text")
    )
    labels_df = load_corpus_table(spark, data_dir, "labels")
    cutoffs_df = quality.select_cutoffs(
        signals_df, labels_df, strata, max_false_rejection, confidence
    )
    verdicts_df = quality.apply_cutoffs(signals_df, cutoffs_df, strata)
    return write_results({"cutoffs": cutoffs_df, "verdicts": verdicts_df}, output)


def format_chats(spark: SparkSession, data_dir: str, output: str) -> ExportSummary:
    """Write the conversations as training text. Turns may contain typed parts or plain text."""
    turns_df = spark.read.parquet(get_table_path(data_dir, "conversations"))
    typed_turns_df = (
        turns_df if "parts" in turns_df.columns else chat.with_text_parts(turns_df)
    )
    return write_results({"chats": chat.format_chats(typed_turns_df)}, output)


def encode(
    spark: SparkSession, data_dir: str, output: str, tokenizer: str
) -> ExportSummary:
    """Encode each document with a byte-level BPE tokenizer and write its token ids."""
    docs_df = load_documents(spark, data_dir)
    encoded_df = bpe.encode(docs_df, bpe.compile_lexicon(docs_df, tokenizer))
    return write_results({"tokens": encoded_df.drop("text")}, output)


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tokenizer: str,
    limit: int = token_counts.CONTEXT_TOKENS,
) -> ExportSummary:
    """Write each document's token count."""
    counts_df = token_counts.count_tokens(
        load_documents(spark, data_dir), tokenizer, limit
    )
    return write_results({"token_counts": counts_df.drop("text")}, output)


JOBS = (
    group_near_duplicates,
    find_contamination,
    remove_repeats,
    remove_personal_data,
    redact_secrets,
    tag_toxicity,
    judge_quality,
    format_chats,
    encode,
    count_tokens,
)
