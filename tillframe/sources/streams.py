"""Streaming sources: files in a landing folder, Kafka topics, and replays of stored tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillframe.functions.clock import epoch_micros, floor_to_window, from_instant
from tillframe.sources import paths
from tillframe.sources.schemas import ORTHOPHOTO_FILES, TABLES, check_schema
from tillframe.sources.tables import get_read_options, get_table_path
from tillframe.sources.tiffs import TIFF, read_tiff_uploads
from tillframe.workspace import create_scratch_folder

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
BYTES_PER_BATCH = 512 * 2**30


def file_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in a folder, or one existing file, with a declared schema.

    Existing Parquet files are validated against the schema.
    """
    if fmt == "parquet":
        _check_source_schema(spark, location, schema)
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if paths.is_file(spark, location):
        # The file source accepts only folders and globs, so convert the file path to a glob.
        location = f"{paths.escape_glob(location[:-1])}[{location[-1]}]"
    if fmt == TIFF and schema == ORTHOPHOTO_FILES:
        return read_tiff_uploads(reader, location)
    return (
        reader.schema(schema)
        .options(**get_read_options(fmt))
        .format(fmt)
        .load(location)
    )


def _check_source_schema(
    spark: SparkSession, location: str, schema: StructType
) -> None:
    try:
        check_schema(spark.read.parquet(location).schema, schema, location)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a declared table from ``data_dir``. File order is not guaranteed."""
    return file_stream(spark, get_table_path(data_dir, name), TABLES[name])


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic as broker messages. Requires the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return normalize_kafka_records(reader.options(subscribe=topic, **options).load())


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema, with arrival times in UTC."""
    return records.select(
        F.col("offset").alias("broker_offset"),
        F.col("partition").alias("broker_shard"),
        from_instant("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


class TableReplay:
    """Replays a stored table as a stream for jobs that depend on arrival order.

    The table is staged once in scratch storage, partitioned by ``arrived_at`` into ``periods``:
    tumbling windows of ``span_seconds``. Rows are therefore batched by timestamp alone, regardless
    of data volume. A period is published by renaming its folder, so the scratch storage must
    support atomic renames.
    """

    def __init__(self, df: DataFrame, span_seconds: int):
        self.spark = df.sparkSession
        self._waiting = create_scratch_folder(self.spark, "history")
        self._landing = create_scratch_folder(self.spark, "landing")
        period = epoch_micros(floor_to_window("arrived_at", span_seconds))
        df.withColumn("period", period).write.parquet(self._waiting, "append", "period")
        partition_names = paths.list_subfolders(self.spark, self._waiting)
        self.periods = sorted(
            int(name.removeprefix("period=")) for name in partition_names
        )
        reader = self.spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._landing, recursiveFileLookup=True)

    def land(self, period: int) -> None:
        """Move one period's partition to the landing folder that ``stream`` reads."""
        staged_path = paths.join(self._waiting, f"period={period}")
        paths.move(self.spark, staged_path, paths.join(self._landing, str(period)))
