"""Run each corpus operator on a data directory, reporting counts and digests instead of texts."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm import bpe, chat, quality
from tillframe.llm.decontamination import find_contamination
from tillframe.llm.near_duplicates import find_near_duplicates
from tillframe.llm.personal_data import sanitise
from tillframe.llm.repeats import remove_repeats
from tillframe.llm.secrets import scan_secrets
from tillframe.llm.tables import load_corpus_table, load_documents
from tillframe.llm.token_counts import count_tokens
from tillframe.llm.toxicity import score_toxicity, train_toxicity_tagger
from tillframe.workspace import checkpoint

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def is_held_out() -> Column:
    """Return true for the 20 % of ids whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return find_near_duplicates(load_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal data and of terms that could re-identify it."""
    return _build_span_report(
        sanitise(load_documents(spark, data_dir)), ("email", "ip", "card", "phone")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of credentials and of fragments that combine into one."""
    return _build_span_report(
        scan_secrets(load_documents(spark, data_dir)), ("assign", "access", "hex")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    docs = load_documents(spark, data_dir)
    lexicon = bpe.compile_lexicon(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, lexicon).select(
        "doc_id",
        _size_as_long("token_ids").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    single_spaced = F.regexp_replace(
        "kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(load_documents(spark, data_dir), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training excludes held-out labels."""
    docs = load_documents(spark, data_dir)
    tagger = train_toxicity_tagger(docs, read_training_labels(spark, data_dir))
    spans = F.transform(
        "toxic_spans", lambda span: span.withField("kind", F.lit("toxic"))
    )
    return score_toxicity(docs, tagger).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        _format_spans(spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs for its language."""
    docs = load_documents(spark, data_dir).select("doc_id", "lang", "text")
    signals = checkpoint(quality.with_signals(docs).drop("text"))
    cutoffs = quality.select_cutoffs(
        signals, load_corpus_table(spark, data_dir, "labels")
    )
    return quality.apply_cutoffs(signals, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse them back, and hash the turns and the loss text.

    Hashing needs the complete text, so the segments of a long conversation are formatted and
    parsed in parallel, then shuffled to a single task for this last step.
    """
    formatted = F.col("formatted")
    parsed = chat.format_chats(chat.with_text_parts(turns)).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    segment = F.struct(
        "segment",
        _size_as_long("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss_text"),
        F.length(formatted).cast("long").alias("chars"),
    )
    single_segment = parsed.filter(F.col("n_segments") == 1).select(
        "conv_id", F.array(segment).alias("parts")
    )
    multi_segment = parsed.filter(F.col("n_segments") > 1).groupBy("conv_id")
    conversations = single_segment.union(
        multi_segment.agg(F.sort_array(F.collect_list(segment)))
    )

    def sum_field(field: str) -> Column:
        return F.aggregate(
            f"parts.{field}", F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    loss_text = F.array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        sum_field("n_turns").alias("n_turns"),
        F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        sum_field("chars").alias("formatted_chars"),
    )


def _build_span_report(annotated: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return annotated.select(
        "doc_id",
        *(_size_as_long(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _size_as_long(array: Column | str) -> Column:
    return F.size(array).cast("long")
