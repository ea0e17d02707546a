"""JSON files as tables: read with a declared schema, or infer one and bind it to a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    corrupt_col: str | None = None,
) -> DataFrame:
    """Read JSON-lines files under ``path``.

    With ``schema`` no inference pass runs over the files: Spark parses each
    line straight into the declared types. Without it Spark first scans the
    files to infer a schema, which costs a full extra read on large folders.
    With ``corrupt_col`` (and a schema) lines that do not parse keep their
    text in that column instead of failing the job.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        if corrupt_col:
            schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
            reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
        reader = reader.schema(schema)
    return reader.json(path)


#: Whole numbers up to this size are the same as a double.
EXACT_DOUBLE = 1 << 53


def _lost(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """Whether type ``want`` can't hold a value that was read as ``have``."""
    whole = F.abs(value) <= EXACT_DOUBLE
    if isinstance(have, T.LongType) and isinstance(want, T.DoubleType):
        return value.isNotNull() & ~whole
    if isinstance(have, T.DoubleType) and isinstance(want, T.LongType):
        return value.isNotNull() & ~(whole & (value == F.floor(value)))
    return value.isNotNull()


def load_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON files with an inferred schema and bind them to a record schema, or refuse them.

    Fields match by exact name. What counts is whether the declared type can hold the values:
    a coordinate column of whole numbers is fine, and so is a field that is null everywhere,
    which inference takes for text. A field that never occurs, or that holds a value its type
    would change, raises ``ValueError`` with its name; a line that isn't JSON fails the read.
    Files without any line give no rows.
    """
    found = spark.read.option("mode", "FAILFAST").json(path)
    if not found.columns:
        return spark.createDataFrame([], schema)
    have = {f.name: f.dataType for f in found.schema}
    missing = [f.name for f in schema if f.name not in have]
    if missing:
        raise ValueError(f"fields that no object has: {missing}")
    others = [f for f in schema if have[f.name] != f.dataType]
    if others:
        lost = found.agg(*(F.bool_or(_lost(F.col(f"`{f.name}`"), have[f.name], f.dataType)).alias(f.name) for f in others)).first()
        wrong = [f"{f.name}: {have[f.name].simpleString()} for {f.dataType.simpleString()}" for f in others if lost[f.name]]
        if wrong:
            raise ValueError(f"fields with values that their types can't hold: {wrong}")
    # A field that is null everywhere may have been read as any type, so it is written anew.
    return found.select(*(_bound(f, have[f.name]).alias(f.name) for f in schema))


def _bound(field: T.StructField, have: T.DataType) -> Column:
    numbers = (T.LongType, T.DoubleType)
    if have == field.dataType or isinstance(have, numbers) and isinstance(field.dataType, numbers):
        return F.col(f"`{field.name}`").cast(field.dataType)
    return F.lit(None).cast(field.dataType)
