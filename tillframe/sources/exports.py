"""Write a job's named results as tables under a single output folder."""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillframe.session import run_concurrently
from tillframe.sources import paths
from tillframe.sources.tables import get_read_options, write_table

log = logging.getLogger(__name__)

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
OWNERSHIP_MARKER_DIR = "_editions"


@dataclass(frozen=True)
class ExportSummary:
    """Metadata for the results written to ``folder``, each in its own subfolder."""

    spark: SparkSession
    folder: str
    row_counts: dict[str, int]
    schemas: dict[str, StructType]
    fmt: str

    def path(self, name: str) -> str:
        """Return the output path of the named result."""
        return paths.join(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """Read the named result from its output files."""
        reader = self.spark.read.schema(self.schemas[name]).options(
            **get_read_options(self.fmt)
        )
        return (
            reader.format(self.fmt)
            .load(self.path(name))
            .select(*self.schemas[name].names)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all results into DataFrames keyed by name."""
        return {name: self.read(name) for name in self.schemas}

    def report(self) -> dict[str, object]:
        """Return the output folder and the row count of each result."""
        return {"folder": self.folder, "rows": self.row_counts}


def write_results(
    results: Mapping[str, DataFrame],
    folder: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> ExportSummary:
    """Write each result to ``folder/<name>``, replacing any previous version.

    Unrelated data in ``folder`` is never modified, even if it has the same name as a result.
    A rerun writes to a staging folder and swaps the results in once all writes succeed, so a
    failed write raises and leaves the previous version intact. Replaced versions are archived
    under ``_editions``; the folder's owner is responsible for cleaning them up.
    """
    spark = next(iter(results.values())).sparkSession
    output_paths = {
        name: _claim_output_path(spark, folder, _validate_folder_name(name))
        for name in results
    }
    existing_names = [
        name for name in results if paths.exists(spark, output_paths[name])
    ]
    version_dir = paths.join(
        folder,
        OWNERSHIP_MARKER_DIR,
        f"{datetime.now():{RUN_ID_FORMAT}}_{uuid.uuid4().hex[:8]}",
    )
    staging_dir = paths.join(version_dir, "new") if existing_names else folder

    def write_result(name: str) -> int:
        return write_table(
            results[name], paths.join(staging_dir, name), fmt, partition_by
        )

    row_counts = run_concurrently(
        spark, **{name: partial(write_result, name) for name in results}
    )
    for name, output_path in output_paths.items():
        if name in existing_names:
            paths.move(spark, output_path, paths.join(version_dir, "replaced", name))
        if existing_names:
            paths.move(spark, paths.join(staging_dir, name), output_path)
        log.info("Wrote %d rows to %s", row_counts[name], output_path)
    schemas = {name: df.schema for name, df in results.items()}
    return ExportSummary(spark, folder, row_counts, schemas, fmt)


def export_results(
    results: Mapping[str, DataFrame], base_dir: str, run_id: str | None = None
) -> ExportSummary:
    """Write results as CSV with headers under ``base_dir/<run_id>``.

    ``run_id`` defaults to the current timestamp. Exporting again with the same run ID replaces
    that run's results without affecting other runs.
    """
    run_id = run_id or datetime.now().strftime(RUN_ID_FORMAT)
    return write_results(
        results, paths.join(base_dir, _validate_folder_name(run_id)), "csv"
    )


def _claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Create a result's ownership marker and return its output path.

    Raise ``FileExistsError`` if the path exists without a marker, to protect unrelated data.
    """
    output_path = paths.join(folder, name)
    marker_path = paths.join(folder, f"_{name}.delivered")
    if paths.exists(spark, output_path) and not paths.exists(spark, marker_path):
        raise FileExistsError(
            f"{output_path} exists and is not an earlier edition of this result"
        )
    paths.touch(spark, marker_path)
    return output_path


def _validate_folder_name(name: str) -> str:
    """Reject names that allow path traversal or that Spark's readers treat as hidden."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(f"{name!r} is not a plain folder name")
    return name
