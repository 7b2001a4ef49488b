"""Redact personal data (PII) from texts, along with terms that could re-identify it.

Patterns detect the protected entities: email and IP addresses, card and phone numbers. Redacting
one is not enough if the text still contains a surname that only ever co-occurs with it. So,
following Sánchez and Batet (2016), a term's *disclosure* of an entity is their pointwise mutual
information as a fraction of the entity's information content:

    log(p(entity | term) / p(entity)) / -log p(entity)

Probabilities are document frequencies, where documents that repeat the pair in the same context
count once. Disclosure is 0 for an unrelated term and 1 for one that identifies the entity. A term
above the threshold is generalised to its stem everywhere, or removed if the stem is also above it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.corpus import (
    DOC_KEY_FIELD,
    select_keyed_texts,
    apply_kernel,
    join_on_doc_key,
)
from tillframe.llm.groups import build_bloom_filter, join_salted
from tillframe.llm.kernels.mentions import (
    KINDS,
    count_terms,
    find_mentions,
    locate_terms,
)
from tillframe.llm.spans import replace_spans
from tillframe.workspace import checkpoint

SPAN_KINDS = (*KINDS, "generalised", "removed")

_LOCATION_FIELDS = f"{DOC_KEY_FIELD}, start int, end int"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for treating a term as a disclosure risk for an entity.

    A term and an entity co-occur if they are at most ``context_words`` apart. A single chance
    co-occurrence would make any rare word look risky, so they must co-occur in at least
    ``min_contexts`` documents and as many distinct contexts; copies of a passage are one context.
    ``protected`` lists additional words or phrases to treat as entities.
    """

    max_disclosure: float = 0.9
    context_words: int = 5
    min_contexts: int = 3
    protected: Sequence[str] = ()


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` to each document.

    Each span has ``start``, ``end``, ``kind`` and ``replacement``. Spans are sorted by start, then
    in ``SPAN_KINDS`` order. Matches of the same pattern never overlap; overlapping matches of
    different patterns are replaced as one. An IP address needs octets up to 255, a card number 12
    to 19 digits that pass the Luhn check, and a phone number 9 to 15 digits.

    A null text has no spans and stays null. Duplicate rows are each counted and get the same
    result; ids do not affect it. An entity that appears in every document carries no information,
    so no term discloses it.
    """
    texts = select_keyed_texts(docs)
    kernel = partial(
        find_mentions, protected=policy.protected, context_words=policy.context_words
    )
    schema = (
        f"{_LOCATION_FIELDS}, rank int, entity long, context long, terms array<long>"
    )
    mentions = checkpoint(apply_kernel(texts, kernel, schema))
    risky_terms = checkpoint(_find_risky_terms(texts, mentions, policy))

    spans = mentions.select(
        "doc_key", "start", "rank", "end", _redaction_label("rank").alias("replacement")
    )
    if not risky_terms.isEmpty():
        spans = spans.unionByName(_find_term_spans(texts, risky_terms))
    annotated = join_on_doc_key(docs, _group_spans_by_document(spans))
    annotated = annotated.withColumn("spans", F.coalesce("spans", F.array()))
    return annotated.withColumn(
        "sanitised_text", replace_spans(F.col("text"), F.col("spans"))
    )


def _find_risky_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` (word or stem) that exceeds the disclosure threshold for any entity."""
    # Identical mentions at the same location can only come from duplicate rows.
    unique_mentions = checkpoint(
        mentions.groupBy(*mentions.columns).agg(F.count("*").alias("copies"))
    )
    cooccurrences = unique_mentions.withColumn(
        "term", F.explode(F.array_distinct("terms"))
    )
    contexts = cooccurrences.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("wordings")
    )
    pairs = checkpoint(
        _count_documents(cooccurrences, ["entity", "term"], "together")
        .join(contexts, ["entity", "term"])
        .filter(F.least("different_docs", "wordings") >= policy.min_contexts)
        .select("entity", "term", "together", "wordings")
    )
    if pairs.isEmpty():
        return pairs.select("term")

    kernel = partial(count_terms, bloom=build_bloom_filter(pairs, "term"))
    partial_counts = apply_kernel(texts.select("text"), kernel, "term long, docs long")
    term_docs = partial_counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))
    entity_docs = _count_documents(unique_mentions, ["entity"], "entity_docs")
    pair_stats = checkpoint(join_salted(pairs, entity_docs, ["entity"], ["term"]))
    pair_stats = join_salted(pair_stats, term_docs, ["term"], ["entity"])

    support = F.least("together", "wordings")
    n_duplicates = F.col("together") - support
    prior = (F.col("entity_docs") - n_duplicates) / (texts.count() - n_duplicates)
    posterior = support / (F.col("term_docs") - n_duplicates)
    disclosure = F.try_divide(F.log(posterior / prior), -F.log(prior))
    return (
        pair_stats.filter(disclosure > policy.max_disclosure).select("term").distinct()
    )


def _count_documents(mentions: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Count the corpus rows (``count_col``) and distinct documents (``different_docs``) per key."""
    by_key = mentions.select(*keys, "doc_key", "copies").distinct().groupBy(*keys)
    return by_key.agg(
        F.sum("copies").alias(count_col), F.count("*").alias("different_docs")
    )


def _find_term_spans(texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return a span for every occurrence of a risky word."""
    kernel = partial(locate_terms, bloom=build_bloom_filter(risky_terms, "term"))
    schema = f"{_LOCATION_FIELDS}, term long, stem_term long, stem string"
    salt_cols = ["doc_key", "start"]
    matches = join_salted(
        checkpoint(apply_kernel(texts, kernel, schema)),
        risky_terms,
        ["term"],
        salt_cols,
    )
    risky_stems = risky_terms.select(
        F.col("term").alias("stem_term"), F.lit(True).alias("must_go")
    )
    flagged = join_salted(
        checkpoint(matches), risky_stems, ["stem_term"], salt_cols, "left"
    )
    rank = F.when(F.col("must_go"), SPAN_KINDS.index("removed"))
    replacement = F.when(F.col("must_go"), _redaction_label("rank")).otherwise(
        F.concat("stem", F.lit("*"))
    )
    ranked = flagged.withColumn("rank", rank.otherwise(SPAN_KINDS.index("generalised")))
    return ranked.select(
        "doc_key", "start", "rank", "end", replacement.alias("replacement")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order, dropping term spans contained in an entity span."""
    window = Window.partitionBy("doc_key").orderBy("start", "rank")
    max_entity_end = F.max(
        F.when(F.col("rank") < len(KINDS), F.col("end")).otherwise(0)
    ).over(window)
    filtered = (
        spans.distinct()
        .withColumn("hidden_to", max_entity_end)
        .filter((F.col("rank") < len(KINDS)) | (F.col("end") > F.col("hidden_to")))
    )
    span = F.struct(
        "start", "rank", "end", _span_kind("rank").alias("kind"), "replacement"
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("rank")
    )
    return filtered.groupBy("doc_key").agg(sorted_spans.alias("spans"))


def _span_kind(rank_col: str) -> Column:
    return F.get(F.lit(list(SPAN_KINDS)), rank_col)


def _redaction_label(rank_col: str) -> Column:
    return F.concat(F.lit("["), F.upper(_span_kind(rank_col)), F.lit("]"))
