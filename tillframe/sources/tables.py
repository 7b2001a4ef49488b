"""Read and write Parquet, CSV and JSON tables with lossless round trips."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillframe.sources import paths
from tillframe.sources.schemas import (
    ORTHOPHOTO_FILES,
    RAW_LINE,
    TABLES,
    TRANSACTIONS,
    as_schema,
    check_schema,
)
from tillframe.sources.tiffs import TIFF, read_tiff_uploads

FORMATS = ("parquet", "csv", "json")

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}


def get_read_options(fmt: str) -> dict[str, str]:
    """Return reader options that match :func:`write_table` and fail on malformed records."""
    if fmt not in FORMATS:
        raise ValueError(f"Unknown format {fmt!r}; choose from {', '.join(FORMATS)}")
    if fmt != "csv":
        return {"mode": "FAILFAST"}
    # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them
    # only if nullValue is non-empty, so use a random sentinel that will not occur in the data.
    return {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    }


def read_table(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a file or folder with a declared schema.

    Parquet is validated against the schema eagerly, and text formats at scan time. Use the
    ``tiff`` format to read uploaded images directly from a folder.
    """
    if fmt == TIFF and schema == ORTHOPHOTO_FILES:
        return read_tiff_uploads(spark.read, location)
    options = get_read_options(fmt)
    if fmt == "parquet":
        check_schema(spark.read.parquet(location).schema, schema, location)
    return spark.read.schema(schema).options(**options).format(fmt).load(location)


def read_sales(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read sales and normalize them to the transactions schema.

    Requires ``user_id``, ``product_id``, ``amount``, ``region`` and a ``ts`` or ``timestamp``
    column, which may hold ISO 8601 strings. ``txn_id`` and ``arrived_at`` are null if missing.
    """
    types = {field.name: field.dataType for field in TRANSACTIONS}
    types["timestamp"] = types["ts"]
    source_types = {}
    if fmt != "json":
        source_types = dict(
            spark.read.options(**get_read_options(fmt))
            .format(fmt)
            .load(location)
            .dtypes
        )
        optional = {
            "txn_id",
            "arrived_at",
            "ts" if "timestamp" in source_types else "timestamp",
        }
        types = {
            n: dtype
            for n, dtype in types.items()
            if n in source_types or n not in optional
        }
    ts_cols = [name for name in ("ts", "timestamp") if name in types]
    if fmt == "parquet":
        types |= {
            name: StringType() for name in ts_cols if source_types.get(name) == "string"
        }
    elif fmt == "csv":
        # CSV columns are matched by position, so the schema must include the extra columns too.
        types = dict.fromkeys(source_types, StringType()) | types
    schema = StructType([StructField(name, dtype) for name, dtype in types.items()])
    event_time = F.coalesce(*(F.col(name).cast("timestamp_ntz") for name in ts_cols))
    sales = read_table(spark, location, schema, fmt).withColumn("ts", event_time)
    missing_fields = [
        field for field in TRANSACTIONS if field.name not in sales.columns
    ]
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return sales.withColumns(null_cols).select(*TRANSACTIONS.names)


def read_table_permissive(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read like :func:`read_table`, but keep malformed CSV or JSON records in ``raw_line``."""
    if fmt == "parquet":
        return read_table(spark, location, schema)
    options = get_read_options(fmt) | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RAW_LINE,
    }
    reader = spark.read.schema(
        StructType([*schema, StructField(RAW_LINE, StringType())])
    )
    return reader.options(**options).format(fmt).load(location)


def write_table(
    df: DataFrame, location: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> int:
    """Write ``df`` to ``location`` and return the row count."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    writer = observed_df.write.options(
        **_WRITE_OPTIONS[fmt], partitionOverwriteMode="static"
    )
    writer.save(location, fmt, "error", list(partition_by))
    return observation.get["rows"]


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return paths.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` with its declared schema."""
    return read_table(spark, get_table_path(data_dir, name), TABLES[name])


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters, without a Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view and return the lazy result of ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
