"""Remove repeated passages from a corpus using seed-and-extend exact substring matching.

Each window of the threshold length selects an anchor: its minimizer, the k-gram with the smallest
hash. Identical windows select the same anchor and adjacent windows usually do, so about one word in
fifteen is an anchor. Anchors that occur at least twice are the seeds.

A seed is extended in both directions over the windows that selected it (its ``stretch``). Inside a
repeat the entire stretch matches, so one hash comparison is enough. Where occurrences diverge, at
the ends of a repeat, they are extended word by word. Overlapping matches are then merged into
maximal repeats.

Extensions are compared by grouping rather than pairwise, so a passage shared by a million documents
costs a million rows. Nor does it skew a single task: duplicates within a slice of the corpus are
detected locally, so only each slice's first occurrence (lane 0) is compared across slices.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.corpus import (
    DOC_KEY_FIELD,
    doc_key,
    select_keyed_texts,
    apply_kernel,
    with_kernel_columns,
    join_on_doc_key,
)
from tillframe.llm.groups import with_group_aggregates
from tillframe.llm.kernels.anchors import cut_repeats, extend_seeds, find_anchors
from tillframe.llm.spans import merge_spans
from tillframe.operators.joins import union_all
from tillframe.workspace import checkpoint

MIN_WORDS = 35
ANCHOR_WORDS = 8

_OCCURRENCE = ("doc_key", "start")
_COMMON_FIELDS = f"{DOC_KEY_FIELD}, start int, anchor long, recurs boolean, lane int"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Add ``repeats``, ``n_words``, ``n_removed`` and ``kept_text`` to each document.

    A word is removed if it is part of ``min_words`` consecutive words that also occur at another
    position, in the same document or another. All occurrences are removed, including the first.
    Words are split on ASCII whitespace and compared without normalisation. ``repeats`` holds the
    maximal removed spans as word offsets, and ``kept_text`` is the remaining text with its
    formatting preserved. ``anchor_words`` affects performance only.

    A null text has no words and yields an empty ``kept_text``. Ids do not affect matching, so
    duplicate rows count as repeats like any other copy.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    matches = _find_repeated_spans(
        docs.select("doc_id", "text"), min_words, anchor_words
    )
    with_repeats = join_on_doc_key(docs, _merge_spans_by_document(matches, "repeats"))
    return with_kernel_columns(
        with_repeats.withColumn("repeats", F.coalesce("repeats", F.array())),
        ["text", "repeats"],
        cut_repeats,
        "n_words long, n_removed long, kept_text string",
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows."""
    kernel_args = {"min_words": min_words, "anchor_words": anchor_words}
    schema = f"{_COMMON_FIELDS}, end int, stretch long, forks boolean"
    anchors = apply_kernel(
        _sort_deterministically(select_keyed_texts(docs)),
        partial(find_anchors, **kernel_args),
        schema,
    )
    seeds = checkpoint(_find_seed_anchors(anchors))

    occurrence_hash = F.xxhash64(*_OCCURRENCE)
    divergent = with_group_aggregates(
        seeds.filter("forks"),
        ["anchor", "stretch"],
        _OCCURRENCE,
        copies=F.count("*"),
        delegate=F.min(occurrence_hash),
    )
    is_representative = (occurrence_hash == F.col("delegate")).alias("is_delegate")
    divergent = checkpoint(
        divergent.select("doc_key", "start", "end", "copies", is_representative)
    )

    seed_docs = join_on_doc_key(
        docs,
        _merge_spans_by_document(divergent.filter("is_delegate"), "spans"),
        "inner",
    )
    extensions = apply_kernel(
        _sort_deterministically(
            seed_docs.select("text", "spans", doc_key(seed_docs).alias("doc_key"))
        ),
        partial(extend_seeds, **kernel_args),
        f"{_COMMON_FIELDS}, extension long",
    )
    has_duplicate = (
        F.count("*").over(Window.partitionBy("extension", "anchor", "lane")) > 1
    )
    extended = extensions.withColumns(
        {"meets": has_duplicate, "end": F.col("start") + min_words}
    )
    matches = [
        seeds.filter("whole"),
        divergent.filter("copies > 1"),
        extended.filter("recurs OR meets"),
    ]
    return union_all(match.select("doc_key", "start", "end") for match in matches)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a task retried after executor loss assigns the same lanes."""
    return texts.sortWithinPartitions("doc_key.text_hash", "doc_key.doc_id")


def _find_seed_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once.

    ``whole`` flags stretches known to match in full; ``forks`` flags anchors whose stretches differ.
    """
    window = Window.partitionBy("anchor", "lane")
    diverges = F.max("forks").over(window) | (
        F.min("stretch").over(window) < F.max("stretch").over(window)
    )
    flags = {
        "is_seed": F.col("recurs") | (F.count("*").over(window) > 1),
        "whole": ~diverges | F.col("recurs") & ~F.col("forks"),
        "forks": diverges,
    }
    return (
        anchors.withColumns(flags).filter("is_seed").drop("is_seed", "recurs", "lane")
    )


def _merge_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    doc_spans = spans.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )
    return doc_spans.withColumn(output_col, merge_spans(F.col(output_col)))
