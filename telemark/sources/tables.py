"""Declared schemas of the telemetry, sales, profile and ledger tables.

Reading with a declared schema skips footer-based inference and fixes column
types, so every job sees the same types whatever the files say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEVICE_READING_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("cca2", T.StringType()),
        T.StructField("cca3", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("temp", T.LongType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("battery_level", T.LongType()),
        T.StructField("c02_level", T.LongType()),
        T.StructField("lcd", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

READING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

ACTIVITY_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Arrival_Time", T.LongType()),
        T.StructField("Creation_Time", T.LongType()),
        T.StructField("Device", T.StringType()),
        T.StructField("Index", T.LongType()),
        T.StructField("Model", T.StringType()),
        T.StructField("User", T.StringType()),
        T.StructField("gt", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

PRODUCT_SALE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("num_pieces_sold", T.LongType()),
        T.StructField("bill_raw_text", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("languages", T.ArrayType(T.StringType(), True)),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType(), True)),
    ]
)

VALUE_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("temp_deltas", T.ArrayType(T.IntegerType(), True)),
        T.StructField("levels", T.ArrayType(T.DoubleType(), True)),
    ]
)

ACCOUNT_TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("booked_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "device_readings": DEVICE_READING_SCHEMA,
    "reading_lines": READING_LINE_SCHEMA,
    "activity_events": ACTIVITY_EVENT_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "product_sales": PRODUCT_SALE_SCHEMA,
    "profiles": PROFILE_SCHEMA,
    "value_batches": VALUE_BATCH_SCHEMA,
    "account_txns": ACCOUNT_TXN_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table under ``root`` with its declared schema.

    Column pruning and filter pushdown still apply: later ``select`` and
    ``where`` calls reach the scan as ``ReadSchema`` and ``PushedFilters``.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a record schema by column name, refusing silent changes.

    ``DataFrame.to`` would fill a missing column with nulls and narrow types
    without complaint, so names and types are checked first. The result has
    exactly the schema's columns, in its order.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"columns missing for the record schema: {missing}")
    wrong = [
        (f.name, have[f.name].simpleString(), f.dataType.simpleString())
        for f in schema.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise ValueError(f"columns with other types than declared: {wrong}")
    return df.to(schema)
