"""Idempotent Parquet sinks that store each numbered batch exactly once, even when it is retried.

Each batch is written to its own folder, so a retry overwrites the earlier attempt and a failed
write leaves the previous contents readable. Each table supports one writer at a time. Only plain
Parquet is required; a deployment that supports ``MERGE INTO`` can replace these sinks with it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillframe.functions.clock import epoch_micros, from_epoch_micros
from tillframe.functions.columns import any_of
from tillframe.sources import paths
from tillframe.sources.tables import create_empty_table

# Beyond this many keys, a scan reads most pages anyway, so a key filter is not worthwhile.
MAX_LISTED_KEYS = 1000
# Spark pushes down IN lists up to this size as equality predicates, which Parquet's page index can use.
_KEYS_PER_PREDICATE = 10

_TOMBSTONE_COLUMN = "_removed"


class AppendTable:
    """An append-only Parquet table, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its own partition."""
        folder = paths.join(self.location, f"batch_id={batch_id}")
        df.select(*self.schema.names).write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        if not paths.exists(self.spark, self.location):
            return create_empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location)
            .select(*self.schema.names)
        )


class DeduplicatedTable:
    """An append-only Parquet table, deduplicated by key and partitioned by arrival date and batch.

    Rows with the same key must be exact duplicates, including ``arrived_at``, so each batch only
    needs to be compared with stored rows in its arrival time range. This catches arbitrarily late
    duplicates without keeping every key in a state store.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._stored_schema = StructType(
            [*schema, *StructType.fromDDL("arrived_on date, batch_id bigint")]
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the rows with new keys. Cache ``df`` if it is expensive to compute."""
        arrival_date = F.col("arrived_at").cast("date").alias("arrived_on")
        incoming_df = df.select(*self.schema.names, arrival_date)
        days, min_micros, max_micros = incoming_df.agg(
            F.collect_set("arrived_on").cast("array<string>"),
            epoch_micros(F.min("arrived_at")),
            epoch_micros(F.max("arrived_at")),
        ).first()
        if not days:
            return create_empty_table(self.spark, self.schema)
        in_time_range = F.col("arrived_at").between(
            from_epoch_micros(F.lit(min_micros)), from_epoch_micros(F.lit(max_micros))
        )
        existing_df = self._read_days(days).filter(
            (F.col("batch_id") < batch_id) & in_time_range
        )
        new_df = incoming_df.distinct().join(
            existing_df.select(*self.key), self.key, "left_anti"
        )
        (
            new_df.withColumn("batch_id", F.lit(batch_id))
            .write.partitionBy("arrived_on", "batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self.location)
        )
        inserted_df = self._read_days(days).filter(F.col("batch_id") == batch_id)
        return inserted_df.select(*self.schema.names)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._read_folders([self.location]).select(*self.schema.names)

    def _read_days(self, days: Sequence[str]) -> DataFrame:
        return self._read_folders(
            [paths.join(self.location, f"arrived_on={day}") for day in days]
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        existing_folders = [
            folder for folder in folders if paths.exists(self.spark, folder)
        ]
        if not existing_folders:
            return create_empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.location
        )
        return reader.parquet(*existing_folders)


class UpsertTable:
    """A merge-on-read table with one current row per key, updated by upserts.

    Each batch writes only its changed rows, to a subfolder named ``<first batch>-<last batch>``,
    and reads return the latest row per key. Every ``merge_every`` subfolders of one tier are
    compacted into one of the next tier, so both read and write amplification are logarithmic in
    the number of batches. Batch IDs are consecutive and start at 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        merge_every: int = 8,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.merge_every = merge_every
        self._stored_schema = StructType(
            [*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        self._made_in_this_run: set[range] = set()

    def next_batch_id(self) -> int:
        """Return the ID after the last stored batch, or 0 if there is none."""
        return max(
            (batch_range.stop for batch_range in self._stored_ranges()), default=0
        )

    def upsert(
        self, df: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in ``remove`` and upsert the rows in ``df``."""
        if self.next_batch_id() > batch_id + 1:
            raise ValueError(
                f"{self.location} is already past batch {batch_id}; "
                "a new checkpoint needs a new output location"
            )
        self._merge_finished(batch_id)
        changes = df.select(*self.schema.names, F.lit(False).alias(_TOMBSTONE_COLUMN))
        if remove is not None:
            changes = changes.union(remove.select(*self.schema.names, F.lit(True)))
        self._write(changes, range(batch_id, batch_id + 1))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding the in-progress batch ``before``.

        A batch that depends on the table's contents passes its own ID, so that a retry does not
        read the output of its earlier attempt.
        """
        return _drop_tombstones(self._combined(self._covering(before)))

    def lookup(
        self, keys_df: DataFrame, before: int, where: Column | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match the non-null key columns in ``keys_df``.

        ``where`` is an additional predicate on key columns that enables file skipping.
        """
        segments = self._parts(self._covering(before))
        current_df = _drop_tombstones(self._newest(segments))
        if where is not None:
            current_df = current_df.filter(where)
        return current_df.join(keys_df.distinct(), keys_df.columns, "left_semi")

    def _merge_finished(self, batch_id: int) -> None:
        """If compaction is due, compact batches before ``batch_id``, which cannot be retried."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        compaction_range = range(batch_id - num_batches, batch_id)
        if num_batches == 1 or compaction_range in self._stored_ranges():
            return
        active_ranges = self._covering(batch_id)
        self._discard_own_folders(keep=active_ranges)
        changes = self._combined(
            [r for r in active_ranges if r.start in compaction_range]
        )
        if compaction_range.start == 0:
            changes = changes.filter(~F.col(_TOMBSTONE_COLUMN))
        self._write(changes.orderBy(*self.key), compaction_range)

    def _discard_own_folders(self, keep: Sequence[range]) -> None:
        """Delete this run's folders that an earlier compaction replaced and readers no longer use."""
        for batch_range in self._made_in_this_run.difference(keep):
            filesystem, path = paths.get_fs_and_path(
                self.spark, self._folder(batch_range)
            )
            filesystem.delete(path, True)
            self._made_in_this_run.remove(batch_range)

    def _combined(self, ranges: Sequence[range]) -> DataFrame:
        """Return the latest change per key.

        The oldest segment holds most of the data, so it is anti-joined rather than sorted.
        """
        *deltas, base_df = self._parts(ranges)
        if not deltas:
            return base_df
        changes = reduce(DataFrame.union, deltas).alias("changed")
        join_condition = [
            base_df[name].eqNullSafe(F.col(f"changed.{name}")) for name in self.key
        ]
        return base_df.join(changes, join_condition, "left_anti").union(
            self._newest(deltas)
        )

    def _newest(self, segments: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change per key, allowing pushdown of key filters and semi joins."""
        if len(segments) == 1:
            return segments[0]
        segments_with_age = [
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(segments)
        ]
        rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("_age", _TOMBSTONE_COLUMN)
        )
        ranked_df = reduce(DataFrame.union, segments_with_age).withColumn(
            "_place", rank
        )
        return ranked_df.filter(F.col("_place") == 1).drop("_age", "_place")

    def _parts(self, ranges: Sequence[range]) -> list[DataFrame]:
        reader = self.spark.read.schema(self._stored_schema)
        segments = [reader.parquet(self._folder(batch_range)) for batch_range in ranges]
        return segments or [create_empty_table(self.spark, self._stored_schema)]

    def _covering(self, before: int | None) -> list[range]:
        """Return the fewest stored ranges covering all batch IDs below ``before``, newest first."""
        covering_ranges = []
        for batch_range in sorted(
            self._stored_ranges(), key=lambda r: (-r.stop, r.start)
        ):
            if before is None or batch_range.stop <= before:
                covering_ranges.append(batch_range)
                before = batch_range.start
        return covering_ranges

    def _stored_ranges(self) -> list[range]:
        names = paths.list_committed_subfolders(self.spark, self.location)
        return [
            range(int(first), int(last) + 1)
            for first, last in (n.split("-") for n in names)
        ]

    def _folder(self, batch_range: range) -> str:
        return paths.join(self.location, f"{batch_range[0]:09d}-{batch_range[-1]:09d}")

    def _write(self, changes: DataFrame, batch_range: range) -> None:
        folder = self._folder(batch_range)
        if not paths.exists(self.spark, folder):
            self._made_in_this_run.add(batch_range)
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(folder)


def build_time_range_filter(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> Column:
    """Build a filter for timestamps or intervals that overlap the time range of ``df``."""
    end_col = end_col or start_col
    min_ts = df.agg(F.min(start_col)).scalar()
    max_ts = df.agg(F.max(end_col)).scalar()
    return (F.col(end_col) >= min_ts) & (F.col(start_col) <= max_ts)


def build_key_filter(df: DataFrame, key: str) -> Column:
    """Build a pushdown filter that keeps the keys in ``df``, for a table sorted by that key.

    The scan skips files and pages that contain none of the keys, so looking up a small batch is
    cheap regardless of table size.
    """
    keys = [
        row[0] for row in df.select(key).distinct().limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(keys) > MAX_LISTED_KEYS:
        return F.lit(True)
    chunk_offsets = range(0, len(keys), _KEYS_PER_PREDICATE)
    return any_of(
        F.col(key).isin(keys[i : i + _KEYS_PER_PREDICATE]) for i in chunk_offsets
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
