"""Detect benchmark contamination in training documents.

Both sides are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the
k-gram with the minimum hash in each sliding window. Identical windows select the same k-gram, so
every shared window is guaranteed to produce a shared fingerprint. After joining on fingerprints,
each match is extended word by word in both directions and kept if it covers a full window.

The corpus is scanned once and its text is never shuffled. A bounded-size Bloom filter removes most
corpus fingerprints before the join, which supports benchmarks of any size. The join is salted to
handle skew, since many documents may quote the same passage.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillframe.llm.corpus import (
    DOC_KEY_FIELD,
    select_keyed_texts,
    apply_kernel,
    without,
)
from tillframe.llm.groups import build_bloom_filter, join_salted
from tillframe.llm.kernels.fingerprints import mark_documents, mark_items
from tillframe.llm.spans import merge_spans, total_length
from tillframe.workspace import checkpoint

WINDOW_WORDS = 10
GRAM_WORDS = 7

_FINGERPRINTS_FIELD = (
    "marks array<struct<fingerprint: long, window: int, position: int,"
    " behind: array<long>, ahead: array<long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``hits``, ``n_hit``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the entire item if it is shorter. Words are runs of digits, letters and non-ASCII
    characters, with A to Z lowercased. ``hits`` are the merged word spans covered by matching
    windows, ``n_hit`` is their total length, and ``item_ids`` are the distinct matching items.
    ``gram_words`` only affects performance.

    Documents and items with null text or no words never match. Items with a null id produce hits
    but are omitted from ``item_ids``. Duplicate items count once, and duplicate documents each get
    the same result.
    """
    word_counts, matches = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words
    )
    hits = F.coalesce("hits", F.array())
    return word_counts.join(checkpoint(matches), "doc_key", "left").select(
        "doc_key.doc_id",
        "n_words",
        hits.alias("hits"),
        total_length(hits).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(hits) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_words, gram_words)
    return without(docs, matches)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and the hits and item ids of each matching document."""
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be at least 1")
    items = benchmark.select("text", "item_id")
    kernel = partial(mark_items, window_words=window_words, gram_words=gram_words)
    fingerprinted_items = apply_kernel(
        items, kernel, f"item_id {dict(items.dtypes)['item_id']}, {_FINGERPRINTS_FIELD}"
    )
    item_fingerprints = checkpoint(
        fingerprinted_items.select("item_id", F.inline("marks"))
        .drop("position")
        .distinct()
    )

    # Collects at most window_words lengths: the full window size and those of shorter items.
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    kernel = partial(
        mark_documents,
        windows=window_sizes or [window_words],
        gram_words=gram_words,
        bloom=build_bloom_filter(item_fingerprints, "fingerprint"),
    )
    fingerprinted_docs = checkpoint(
        apply_kernel(
            select_keyed_texts(docs),
            kernel,
            f"{DOC_KEY_FIELD}, n_words long, {_FINGERPRINTS_FIELD}",
        )
    )

    item_side = item_fingerprints.withColumnsRenamed(
        {"behind": "item_behind", "ahead": "item_ahead"}
    )
    doc_side = fingerprinted_docs.select("doc_key", F.inline("marks"))
    matches = (
        join_salted(doc_side, item_side, ["fingerprint", "window"], ["doc_key"])
        .withColumn(
            "start", F.col("position") - _common_prefix_length("behind", "item_behind")
        )
        .withColumn(
            "end", F.col("position") + _common_prefix_length("ahead", "item_ahead")
        )
        .filter(F.col("end") - F.col("start") >= F.col("window"))
        .groupBy("doc_key")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return fingerprinted_docs.drop("marks"), matches.withColumn(
        "hits", merge_spans(F.col("hits"))
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
