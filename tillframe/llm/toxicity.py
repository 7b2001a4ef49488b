"""Tag toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels are available, word labels
are inferred: in each toxic document, words that are far more frequent in toxic documents than in
clean ones are tagged. The forward-backward algorithm then computes each word's probability of being
toxic. These are aggregated into the document score, and runs of high-probability words form its
toxic spans.

A document's score depends only on its text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillframe.llm.corpus import doc_key, with_kernel_columns, join_on_doc_key
from tillframe.llm.kernels.arrays import releasing_memory
from tillframe.llm.kernels.tagger import Tagger
from tillframe.llm.tagger_fitting import fit_tagger

SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 4 * 2**20

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@releasing_memory()
def train_toxicity_tagger(
    docs: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Tagger:
    """Train a tagger from ``labels``, which has columns ``doc_id`` and ``toxic`` (1 or 0).

    ``spans_column`` optionally names a column of ``labels`` with annotated character spans, null
    for unannotated documents.

    The tagger is fitted to a bounded, hash-based sample of whole texts: at most
    ``sample_documents`` texts and ``sample_bytes`` bytes per class. Texts are deduplicated, null
    labels and ids are ignored, and a document with conflicting labels is treated as toxic. Without
    toxic examples, the tagger flags nothing as toxic.
    """
    spans = (F.col(spans_column) if spans_column else F.lit(None)).cast(_SPANS_TYPE)
    spans = F.filter(spans, lambda span: span["start"].between(0, span["end"]))
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic"), F.max(spans).alias("toxic_spans")
    )
    doc_sizes = docs.select(
        "doc_id", doc_key(docs).alias("doc_key"), F.octet_length("text").alias("n")
    )
    deduplicated = (
        doc_sizes.filter(F.col("n").between(1, sample_bytes))
        .join(doc_labels.filter(F.col("is_toxic").isNotNull()), "doc_id")
        .groupBy("doc_key.text_hash")
        .agg(F.max(F.struct("is_toxic", "toxic_spans", "doc_key", "n")).alias("chosen"))
        .select("text_hash", "chosen.*")
    )
    class_samples = [
        deduplicated.filter(F.col("is_toxic") == label)
        .orderBy("text_hash")
        .limit(sample_documents)
        for label in (True, False)
    ]
    cumulative_bytes = F.sum("n").over(
        Window.partitionBy("is_toxic").orderBy("text_hash")
    )
    sample = (
        class_samples[0]
        .union(class_samples[1])
        .withColumn("n", cumulative_bytes)
        .filter(F.col("n") <= sample_bytes)
    )

    texts = join_on_doc_key(docs.select("doc_id", "text"), sample, "inner")
    return fit_tagger(_collect_sample(texts.dropDuplicates(["text_hash"])))


def _collect_sample(sample: DataFrame) -> pa.RecordBatch:
    """Collect the sample into one Arrow batch, in an order independent of partitioning."""
    table = sample.toArrow().sort_by("text_hash")
    columns = ("text", "is_toxic", "toxic_spans")
    return pa.record_batch({name: table[name].combine_chunks() for name in columns})


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_spans`` and ``predicted`` (1 if the score is at least 0.5).

    A text that is null or has no words scores 0. Duplicate rows are all scored.
    """
    scored = with_kernel_columns(
        docs, ["text"], tagger, f"score double, toxic_spans {_SPANS_TYPE}"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
