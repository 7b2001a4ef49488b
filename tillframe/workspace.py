"""Checkpointing, caching and scratch storage for intermediate results that survive executor loss.

Checkpoints and scratch files are written to the shared folder set by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillframe.session import is_local
from tillframe.sources import paths

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = _create_folder(spark, tempfile.gettempdir(), "local")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), label)


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = paths.join(parent, f"tillframe-{label}-{uuid.uuid4().hex}")
    filesystem, path = paths.get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` to shared storage and truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` inside the block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
