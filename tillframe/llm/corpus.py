"""Apply kernels to documents and join the results back to the input rows.

The join key is ``doc_key``, a struct of the document id and a hash of the text. Unlike the id alone,
it is never null and distinguishes rows with the same id but different text.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillframe.llm.kernels.arrays import Kernel, run_in_slices
from tillframe.llm.sieve import MAX_SIEVE_BITS, prefilter_by_keys
from tillframe.sources.schemas import as_schema
from tillframe.workspace import checkpoint

DOC_KEY_FIELD = "doc_key struct<doc_id: long, text_hash: long>"
# Kernels need about 30 times the size of their input text in working memory.
SLICE_BYTES = 2 * 2**20
MAX_BROADCAST_BYTES = 32 * 2**20
# Spark's default is several times larger, and both the JVM and Python hold copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 12 * 2**20


def doc_key(docs: DataFrame) -> Column:
    """Build the join key for ``docs`` from the document id and a hash of the text."""
    doc_id = docs["doc_id"].cast("long")
    text_hash = F.xxhash64(docs["text"])
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``text`` and ``doc_key`` of each document."""
    return docs.select("text", doc_key(docs).alias("doc_key"))


def apply_kernel(
    rows: DataFrame, kernel: Kernel, output_ddl: str, slice_size: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``. The first column of ``rows`` must be the text."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = as_schema(output_ddl)
    kwargs = {
        "kernel": kernel,
        "schema": to_arrow_schema(schema),
        "slice_size": slice_size,
    }
    return rows.mapInArrow(partial(run_in_slices, **kwargs), schema)


def with_kernel_columns(
    rows: DataFrame,
    input_cols: list[str],
    kernel: Kernel,
    output_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes per row. Only ``input_cols`` are sent to Python."""
    _limit_arrow_batch_size(rows.sparkSession)
    schema = as_schema(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, struct_arrays)
        for result in run_in_slices(batches, kernel, arrow_schema, slice_size):
            yield result.to_struct_array()

    output = compute(F.struct(*input_cols))
    return rows.withColumns({name: output[name] for name in schema.names})


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which has one row per ``doc_key``, to the documents.

    ``results`` is checkpointed and measured first. If small, it is broadcast to avoid shuffling the
    text. Otherwise the documents are prefiltered by key so that only candidate matches are
    shuffled, unless there are enough keys to saturate the filter.
    """
    results = checkpoint(results)
    result_cols = [name for name in results.columns if name != "doc_key"]
    docs = docs.drop(*result_cols)

    def join_results(rows: DataFrame, strategy: str) -> DataFrame:
        joined = rows.join(
            results.hint(strategy), doc_key(rows) == results["doc_key"], how
        )
        return joined.select(rows["*"], *(results[name] for name in result_cols))

    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    row_count, total_bytes = results.agg(F.count("*"), F.sum(row_bytes)).first()
    if not row_count or total_bytes <= MAX_BROADCAST_BYTES:
        return join_results(docs, "broadcast")
    if row_count > MAX_SIEVE_BITS:
        return join_results(docs, "merge")
    candidates, unmatched = prefilter_by_keys(
        docs, doc_key(docs), results.select("doc_key"), row_count
    )
    if how in ("inner", "semi"):
        return join_results(candidates, "merge")
    return join_results(candidates, "merge").union(
        unmatched.withColumns(dict.fromkeys(result_cols, F.lit(None)))
    )


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is in ``keys`` (semi join)."""
    return join_on_doc_key(docs, keys.select("doc_key").distinct(), "semi")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in ``keys`` (anti join)."""
    return join_on_doc_key(docs, keys.select("doc_key").distinct(), "anti")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. It is not restored, as Spark reads it at execution time."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
