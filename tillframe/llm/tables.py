"""Schemas and loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources import paths
from tillframe.sources.schemas import as_schema
from tillframe.sources.tables import read_table, get_table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Spark's minimum file split size, even though this much text is substantial work for one core.
_MIN_SPLIT_BYTES = 4 * 2**20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table from ``data_dir`` using its declared schema."""
    return read_table(
        spark, get_table_path(data_dir, name), as_schema(CORPUS_TABLES[name])
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning if there are multiple input splits but fewer than cores."""
    docs = load_corpus_table(spark, data_dir, "documents")
    filesystem, path = paths.get_fs_and_path(
        spark, get_table_path(data_dir, "documents")
    )
    n_splits = filesystem.getContentSummary(path).getLength() / _MIN_SPLIT_BYTES
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if 1 < n_splits < n_cores else docs
