"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillframe.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in to_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of input records read by its file scans."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Evaluate a DataFrame and return the total shuffle bytes written."""
    action = df.write.format("noop").mode("overwrite").save
    return sum(
        stage.shuffleWriteBytes()
        for stage in _run_and_get_stages(df.sparkSession, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages first at its retention limit. They did no work, so ignore them.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual, to_rows(expected))


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order."""
    actual_rows = sorted(to_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_estimates_quantiles(
    estimates: Sequence[float], values: Iterable[float], probabilities: Sequence[float]
) -> None:
    """Assert that quantile estimates are non-decreasing and within 0.5% rank error."""
    sorted_values = sorted(values)
    last_index = len(sorted_values) - 1
    assert list(estimates) == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        low = math.floor((p - 0.005) * last_index)
        high = math.ceil((p + 0.005) * last_index)
        assert sorted_values[low] <= estimate <= sorted_values[high]


def _sort_key(row: tuple) -> tuple:
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(exact), rounded


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
