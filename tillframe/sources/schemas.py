"""Schema definitions and schema validation for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEATURES = (
    "rain_mm",
    "soil_moisture",
    "fertilizer",
    "sun_hours",
    "input_cost",
    "labor_cost",
)
# Tonnes of cane harvested per hectare.
LABEL = "tch"
# Red, green, blue, near infrared, red edge and alpha.
BANDS = ("b1", "b2", "b3", "b4", "b5", "b6")
# Corrupt record column: holds a CSV or JSON line that does not match the schema, otherwise null.
RAW_LINE = "raw_line"

# (actual, expected) type pairs that Spark's Parquet reader converts losslessly.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = _build_schema(
    txn_id=LongType(),
    ts=TimestampNTZType(),
    user_id=StringType(),
    product_id=StringType(),
    amount=DoubleType(),
    region=StringType(),
    arrived_at=TimestampNTZType(),
)

RECORDS = _build_schema(
    record_id=LongType(),
    txn_id=LongType(),
    event_time=StringType(),
    user_id=StringType(),
    product_id=StringType(),
    amount=StringType(),
    region=StringType(),
    source_file=StringType(),
)

MESSAGES = _build_schema(
    broker_offset=LongType(),
    broker_shard=IntegerType(),
    arrived_at=TimestampNTZType(),
    msg_key=StringType(),
    payload=StringType(),
)
# JSON payload schema. The amount is a variant to preserve its JSON type, so "12" differs from 12.
PAYLOAD_FIELDS = (
    "timestamp string, user_id string, product_id string, amount variant, region string"
)

PLOTS = _build_schema(
    plot_id=LongType(),
    farm_id=LongType(),
    **dict.fromkeys((*FEATURES, LABEL), DoubleType()),
)

PLANNED_PLOTS = _build_schema(
    plot_id=LongType(),
    revision=IntegerType(),
    farm_id=LongType(),
    **dict.fromkeys(FEATURES, DoubleType()),
    budget=DoubleType(),
    price_per_ton=DoubleType(),
    fertilizer_price=DoubleType(),
    sun_hour_price=DoubleType(),
)

SCENES = _build_schema(
    scene_id=LongType(),
    input_file=StringType(),
    crs=StringType(),
    geo_transform=ArrayType(DoubleType()),
    captured_at=TimestampNTZType(),
)

PIXELS = _build_schema(
    scene_id=LongType(),
    y=IntegerType(),
    x=IntegerType(),
    **dict.fromkeys(BANDS, IntegerType()),
)

ORTHOPHOTO_FILES = _build_schema(
    file_id=LongType(),
    file_path=StringType(),
    uploaded_at=TimestampNTZType(),
    file_bytes=BinaryType(),
)

TABLES = {
    "shop_transactions": TRANSACTIONS,
    "txn_records": RECORDS,
    "txn_messages": MESSAGES,
    "plots": PLOTS,
    "planned_plots": PLANNED_PLOTS,
    "scenes": SCENES,
    "pixels": PIXELS,
    "orthophoto_files": ORTHOPHOTO_FILES,
}


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing schema unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise :class:`SchemaError` listing any missing or mistyped columns. Ignore extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(
            f"{source} does not match its declared schema: {'; '.join(errors)}"
        )
