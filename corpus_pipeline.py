"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, encode.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the previous stage's output and the data directory from which it loads any other
tables. Null or empty text is never flagged as toxic, duplicate or contaminated, so it reaches the
output with zero tokens. Extra columns are preserved, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm import bpe
from tillframe.llm.decontamination import drop_contaminated
from tillframe.llm.near_duplicates import drop_near_duplicates
from tillframe.llm.queries import BYTE_TOKENIZER, tokenizer_path, read_training_labels
from tillframe.llm.secrets import scan_secrets
from tillframe.llm.tables import load_corpus_table, load_documents
from tillframe.llm.toxicity import score_toxicity, train_toxicity_tagger
from tillframe.session import build_session
from tillframe.sources import paths
from tillframe.workspace import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger and drop the documents it flags. Without labels, keep all rows."""
    tagger = train_toxicity_tagger(docs, read_training_labels(spark, sf_dir))
    return (
        score_toxicity(_pack_rows(docs), tagger)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps a benchmark item."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    text = F.col("redacted_text")
    n_chars = F.when(F.size("spans") > 0, F.length(text)).otherwise(
        F.col("row.n_chars")
    )
    redacted = F.col("row").withField("text", text).withField("n_chars", n_chars)
    return scan_secrets(_pack_rows(docs)).select(redacted.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, and flag whether it round-trips."""
    lexicon = bpe.compile_lexicon(docs, tokenizer_path(BYTE_TOKENIZER))
    encoded_df = bpe.round_trip(docs, lexicon)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded_text") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, materializing each stage as Parquet on shared storage."""
    docs = load_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(paths.join(scratch_dir, name))
        docs = spark.read.parquet(paths.join(scratch_dir, name))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder of documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
