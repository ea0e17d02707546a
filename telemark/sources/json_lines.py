"""Strict ingestion of JSON text lines under a declared record schema.

Each line is parsed once into a ``VARIANT`` (``try_parse_json``), which keeps
every JSON value's own kind: integer, decimal or double number, string,
boolean, null, object or array. The declared schema then decides, field by
field and without an inference pass, whether the line is a valid record:

- the trimmed line must be exactly one JSON object;
- a ``BIGINT`` field holds null or a JSON integer within range (not a
  fraction, not text such as ``"21"``);
- a ``DOUBLE`` field holds null or any JSON number;
- a ``STRING`` field holds null or a JSON string;
- missing fields are null and unknown fields are ignored.

Valid lines become typed rows, read by Spark's JSON reader under the declared
schema; every other line is kept, verbatim, for a quarantine table. All checks
are Spark expressions evaluated on the executors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = logging.getLogger(__name__)

# Variant type names that ``schema_of_variant`` gives JSON integers within BIGINT range.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# White space trimmed from both ends of a line: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trimmed(line: str | Column) -> Column:
    """The line without surrounding white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c, F.lit(WHITE_SPACE))


def kind_of_type(type_name: Column, value: Column | None = None) -> Column:
    """Kind for a ``schema_of_variant`` type name: integer, number, string, boolean, null or nested.

    A missing value (null type name) gives SQL null. Fractions, exponents and
    integers beyond BIGINT parse as decimals or doubles, hence ``number``.
    """
    s = type_name
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s.isin(*INTEGER_TYPES), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "STRING", "string")
        .otherwise("nested")
    )


def json_kind(value: Column) -> Column:
    """Kind of a variant value; see :func:`kind_of_type`."""
    return kind_of_type(F.schema_of_variant(value))


def _allowed(dtype: T.DataType) -> tuple[str, ...]:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return ("integer",)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return ("integer", "number")
    if isinstance(dtype, T.BooleanType):
        return ("boolean",)
    if isinstance(dtype, T.StringType):
        return ("string",)
    raise TypeError(f"unsupported field type for JSON lines: {dtype.simpleString()}")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _sealed(text: Column) -> Column:
    """The variant of ``[text, hash of the text]``.

    The parser stops after the first value, so trailing text would go unnoticed;
    here it keeps the hash from being the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _object_check(text: Column, sealed: Column) -> Column:
    whole = F.try_variant_get(sealed, "$[1]", "long") == F.xxhash64(text)
    return F.coalesce(whole & text.startswith("{"), F.lit(False))


def is_json_object(line: str | Column) -> Column:
    """True when the trimmed line is one complete JSON object."""
    text = trimmed(line)
    return _object_check(text, _sealed(text))


def _parsed(lines: DataFrame, line_col: str) -> DataFrame:
    """``lines`` with the trimmed text, its variant and whether it is one object, each computed once per line."""
    sealed = lines.withColumn("_text", trimmed(line_col)).withColumn("_sealed", _sealed(F.col("_text")))
    return sealed.select(
        *lines.columns,
        "_text",
        F.try_variant_get("_sealed", "$[0]", "variant").alias("_v"),
        _object_check(F.col("_text"), F.col("_sealed")).alias("_object"),
    )


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add ``valid`` and one typed column per schema field to ``lines``.

    Field values are null on invalid lines. Names match exactly, case included.
    Each variant expression is computed once per line in its own projection,
    and the checks read those columns.
    """
    names = schema.fieldNames()
    kinds = [f"_kind_{i}" for i in range(len(names))]
    staged = _parsed(lines, line_col).select(
        *lines.columns,
        "_text",
        "_object",
        *[
            F.schema_of_variant(F.try_variant_get(F.col("_v"), _path(n), "variant")).alias(k)
            for n, k in zip(names, kinds)
        ],
    )
    staged = staged.select(
        *lines.columns, "_text", "_object", *[kind_of_type(F.col(k)).alias(k) for k in kinds]
    )
    ok = F.col("_object")
    for field, k in zip(schema.fields, kinds):
        kind = F.col(k)
        ok = ok & (kind.isNull() | (kind == "null") | kind.isin(*_allowed(field.dataType)))
    keep = [c for c in lines.columns if c not in names]
    checked = staged.select(*keep, "_text", F.coalesce(ok, F.lit(False)).alias("valid"))
    # On a valid line every present field already holds its declared JSON type,
    # so Spark's JSON reader under the declared schema gives the same values,
    # faster than one variant lookup per field.
    record = F.when(F.col("valid"), F.from_json(F.col("_text"), schema))
    return checked.withColumn("_record", record).select(
        *keep, "valid", *[F.col("_record").getField(n).alias(n) for n in names]
    )


@dataclass
class IngestResult:
    """Valid records, quarantined lines and their counts from one ingestion run."""

    records: DataFrame
    quarantine: DataFrame
    valid_lines: int
    quarantined_lines: int


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    schema: T.StructType,
    folder: str,
    key_col: str = "line_id",
    file_col: str = "source_file",
    line_col: str = "line",
    view_name: str | None = None,
) -> IngestResult:
    """Validate ``lines`` once and write records and quarantine to ``folder``.

    ``folder`` must not hold an earlier ingestion: nothing is overwritten.

    One pass writes a table partitioned by ``valid``: valid lines carry their
    typed fields (the raw text is not kept twice), invalid ones their key,
    source file and text. Records and quarantine are read back from the two
    partitions; the counts come from the written table. With ``view_name``
    the records are also registered as a SQL view.
    """
    parsed = parse_lines(lines.select(key_col, file_col, line_col), schema, line_col)
    table = parsed.withColumn(line_col, F.when(~F.col("valid"), F.col(line_col))).withColumn(
        file_col, F.when(~F.col("valid"), F.col(file_col))
    )
    path = f"{folder.rstrip('/')}/lines"
    table.write.mode("errorifexists").partitionBy("valid").parquet(path)
    written = spark.read.schema(table.schema).parquet(path)
    counts = {bool(r["valid"]): int(r["count"]) for r in written.groupBy("valid").count().collect()}
    records = written.where(F.col("valid")).select(key_col, *schema.fieldNames())
    quarantine = written.where(~F.col("valid")).select(key_col, file_col, line_col)
    if view_name:
        records.createOrReplaceTempView(view_name)
    result = IngestResult(records, quarantine, counts.get(True, 0), counts.get(False, 0))
    LOG.info(
        "ingested %d valid lines and quarantined %d into %s",
        result.valid_lines,
        result.quarantined_lines,
        path,
    )
    return result


def infer_line_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each top-level field of the JSON-object lines and the narrowest type for it.

    ``bigint`` when every non-null value is a JSON integer within range;
    ``double`` when all are numbers and one is not such an integer;
    ``boolean`` when all are true or false; otherwise (strings, mixed kinds,
    nested values, or only nulls) ``string``. Lines that are not JSON objects
    are ignored. Kinds are combined per field with map-side partial
    aggregation, so the result depends only on the set of objects.
    """
    staged = _parsed(lines, line_col)
    objects = staged.where(F.col("_object")).select(
        F.col("_v").cast("map<string,variant>").alias("m")
    )
    kinds = objects.select(F.explode("m").alias("field", "value")).select(
        "field", json_kind(F.col("value")).alias("kind")
    )
    seen = kinds.groupBy("field").agg(
        *[F.bool_or(F.col("kind") == k).alias(k) for k in ("integer", "number", "boolean", "string", "nested")],
        F.bool_or(F.col("kind") != "null").alias("any_value"),
    )
    numeric = F.col("integer") | F.col("number")
    kind = (
        F.when(~F.col("any_value"), "string")
        .when(F.col("string") | F.col("nested"), "string")
        .when(F.col("boolean") & numeric, "string")
        .when(F.col("boolean"), "boolean")
        .when(F.col("number"), "double")
        .otherwise("bigint")
    )
    return seen.select("field", kind.alias("type"))
