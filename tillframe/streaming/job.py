"""Shared lifecycle for streaming jobs: start, stop, resume and read the result."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillframe.operators.joins import union_all
from tillframe.session import SHUFFLE_PARTITIONS, get_parallelism, temporary_settings
from tillframe.sources import paths
from tillframe.sources.exports import ExportSummary, write_results
from tillframe.sources.schemas import as_schema
from tillframe.sources.sinks import AppendTable, DeduplicatedTable, UpsertTable

log = logging.getLogger(__name__)

RUN_SECONDS = 300

# Most jobs accept arbitrarily late sales, so their state is unbounded. RocksDB keeps it on disk
# instead of the heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive query execution for the streaming plan. Queries inside foreachBatch need
# it to split skewed joins, avoid writing many small files, and coalesce small cached results, as
# each cached partition costs one task per read.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables under ``output``.

    Progress is checkpointed after every micro-batch. A job recreated with the same source, output
    and checkpoint resumes where it stopped. Table writes are idempotent, so no input is lost or
    counted twice.
    """

    output_mode = "update"
    interval = "10 seconds"

    def __init__(self, stream: DataFrame, output: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = output

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent when the latest batch is retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, checkpoint: str | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Run in the background until stopped, triggering a micro-batch every ``interval``."""
        return self._start(checkpoint, processingTime=interval or self.interval)

    def run_for(
        self,
        seconds: float | None = RUN_SECONDS,
        checkpoint: str | None = None,
        interval: str | None = None,
    ) -> Self:
        """Run for ``seconds`` (indefinitely if ``None``), then stop between micro-batches."""
        return self._finish(self.start(checkpoint, interval), seconds)

    def catch_up(self, checkpoint: str | None = None) -> Self:
        """Process all currently available input, then stop."""
        return self._finish(self._start(checkpoint, availableNow=True), None)

    def keep_up(self, producers: Iterable[Callable[[], None]]) -> Self:
        """Call each producer in turn and process the input it adds, then stop."""
        query = self.start(interval="0 seconds")
        try:
            for produce in producers:
                produce()
                query.processAllAvailable()
        finally:
            query.stop()
        return self

    def snapshot(self, folder: str) -> ExportSummary:
        """Write the current result to ``folder`` as a plain Parquet table named ``result``."""
        return write_results({"result": self.result()}, folder)

    def report(self) -> dict[str, int]:
        """Return the operational metrics to report at the end of a run."""
        return {"rows": self.result().count()}

    def conclude(self) -> dict[str, object]:
        """Finalize the run, then log and return its metrics."""
        metrics = self.report()
        log.info("%s finished: %s", type(self).__name__, metrics)
        return metrics

    def keyed_table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> UpsertTable:
        """Return an upsert table under this job's output path."""
        return UpsertTable(
            self.spark, paths.join(self.output, name), as_schema(schema), key
        )

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        """Return an append-only table under this job's output path."""
        return AppendTable(self.spark, paths.join(self.output, name), as_schema(schema))

    def distinct_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> DeduplicatedTable:
        """Return a table deduplicated by ``key`` under this job's output path."""
        return DeduplicatedTable(self.spark, paths.join(self.output, name), schema, key)

    def _start(self, checkpoint: str | None, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_adaptively)
            .option(
                "checkpointLocation",
                checkpoint or paths.join(self.output, "checkpoint"),
            )
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with temporary_settings(self.spark, self._query_settings()):
            return writer.start()

    def _query_settings(self) -> dict[str, str]:
        return _get_missing_defaults(self.spark)

    def _store_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(batch_df.sparkSession, BATCH_SETTINGS):
            self.store(batch_df, batch_id)
        log.info("%s stored micro-batch %d", type(self).__name__, batch_id)

    def _finish(self, query: StreamingQuery, timeout_seconds: float | None) -> Self:
        try:
            query.awaitTermination(timeout_seconds)
            _await_current_batch(query)
        finally:
            query.stop()
        return self


class AggregateTable(StreamJob):
    """Materializes a streaming aggregation, upserting only the keys that each batch changed."""

    def __init__(self, aggregation: DataFrame, output: str, key: Sequence[str]):
        super().__init__(aggregation, output)
        self.table = self.keyed_table("table", aggregation.schema, key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def combine_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams derived from one source so that they commit together."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def select_stream_rows(batch_df: DataFrame, name: str) -> DataFrame:
    """Select a micro-batch's rows from the stream passed to :func:`combine_streams` as ``name``."""
    return batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch, so that stopping leaves all job tables at the same offset."""

    def get_last_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    initial_timestamp = get_last_progress_timestamp()
    while query.isActive and get_last_progress_timestamp() == initial_timestamp:
        if query.status["message"].startswith("Waiting"):
            return
        query.awaitTermination(0.05)


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults for config keys that are not set on the session."""
    defaults = {**STATE_STORE_SETTINGS, SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
