"""Raw device JSON lines: strict ingestion with quarantine, and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.operators.asof import latest_before
from telemark.sources.json_lines import infer_line_schema, ingest_lines, parse_lines
from telemark.sources.storage import new_run_folder
from telemark.sources.tables import DEVICE_READING_SCHEMA, read_table
from telemark.streaming.latest import NewestTable
from telemark.streaming.sinks import committed_epochs, write_epoch
from telemark.streaming.sources import stream_table

INGESTED_VIEW = "ingested_device_readings"
#: Files that one micro-batch takes at most.
INGEST_FILES_PER_TRIGGER = 10


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_lines")


def device_json_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed readings from the valid JSON lines; other lines go to a quarantine table.

    Records and quarantine are written under ``folder`` (a fresh folder under
    the shared checkpoint folder if not given) and the records are registered
    as the view ``ingested_device_readings``.
    """
    result = ingest_lines(
        spark,
        reading_lines(spark, root),
        DEVICE_READING_SCHEMA,
        folder or new_run_folder(spark, "device_json_ingest"),
        view_name=INGESTED_VIEW,
    )
    return result.records


#: Columns of a device's newest reading, with the line it came from.
LATEST_COLUMNS = ("device_id", "line_id", "timestamp", "cca3", "temp", "humidity", "battery_level", "c02_level")


def latest_readings(lines: DataFrame, folder: str) -> DataFrame:
    """Keep each device's newest valid reading in a table under ``folder``, from a stream of JSON lines.

    Of readings at one time the one with the greatest line_id counts. Invalid lines go to a quarantine
    table beside it. Runs until the lines present are read; call it with the same folder again to go on.
    """
    spark = lines.sparkSession
    schema = T.StructType([T.StructField("line_id", T.LongType()) if c == "line_id" else DEVICE_READING_SCHEMA[c] for c in LATEST_COLUMNS])
    newest = NewestTable(f"{folder}/newest", schema, "device_id", ("timestamp", "line_id"))
    quarantine = write_epoch(f"{folder}/quarantine")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = parse_lines(batch, DEVICE_READING_SCHEMA).persist()
        quarantine(batch.where(~F.col("valid")).select("line_id", "line"), epoch)
        newest.merge(batch.where(F.col("valid") & F.col("timestamp").isNotNull()), epoch)
        batch.unpersist()

    stream = lines.select("line_id", "line").writeStream.foreachBatch(merge)
    stream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return newest.read(spark)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid lines that :func:`latest_readings` set aside under ``folder``."""
    written = committed_epochs(spark, f"{folder}/quarantine")
    empty = spark.createDataFrame([], "line_id long, line string")
    return spark.read.schema(empty.schema).parquet(*written.values()) if written else empty


def device_latest_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each device's newest valid reading, kept up to date from the raw JSON lines as a stream."""
    lines = stream_table(spark, root, "reading_lines", max_files_per_trigger=INGEST_FILES_PER_TRIGGER)
    return latest_readings(lines, folder or new_run_folder(spark, "device_latest_readings"))


_OBJECTS_CTE = (
    "WITH l AS (SELECT line_id, trim(line) AS s FROM reading_lines), "
    "o AS (SELECT line_id, s FROM l WHERE json_valid(s) AND json_type(s) = 'OBJECT')"
)

_INT_FIELDS = ("device_id", "temp", "humidity", "battery_level", "c02_level", "timestamp")
_FLOAT_FIELDS = ("latitude", "longitude")


def _field_check(name: str, dtype: str) -> str:
    kind = f"coalesce(json_type(s, '$.{name}'), 'NULL')"
    if dtype == "bigint":
        return (
            f"({kind} IN ('NULL', 'BIGINT') OR ({kind} = 'UBIGINT' AND "
            f"CAST(s ->> '$.{name}' AS HUGEINT) <= 9223372036854775807))"
        )
    allowed = {
        "double": "('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')",
        "string": "('NULL', 'VARCHAR')",
    }[dtype]
    return f"{kind} IN {allowed}"


def _field_value(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"s ->> '$.{name}' AS {name}"
    if dtype == "bigint":
        return f"CAST(s ->> '$.{name}' AS BIGINT) AS {name}"
    return f"CAST(s -> '$.{name}' AS DOUBLE) AS {name}"


def _ingest_sql() -> str:
    fields = []
    for f in DEVICE_READING_SCHEMA.fields:
        if f.name in _INT_FIELDS:
            fields.append((f.name, "bigint"))
        elif f.name in _FLOAT_FIELDS:
            fields.append((f.name, "double"))
        else:
            fields.append((f.name, "string"))
    checks = " AND ".join(_field_check(n, t) for n, t in fields)
    values = ", ".join(_field_value(f'"{n}"' if n == "timestamp" else n, t) for n, t in fields)
    return _OBJECTS_CTE + f" SELECT line_id, {values} FROM o WHERE {checks}"


DEVICE_JSON_INGEST_SQL = _ingest_sql()

DEVICE_LATEST_READINGS_SQL = (
    f"WITH valid AS ({DEVICE_JSON_INGEST_SQL}) "
    f"SELECT {', '.join(LATEST_COLUMNS)} FROM valid WHERE device_id IS NOT NULL AND \"timestamp\" IS NOT NULL "
    'QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, line_id DESC) = 1'
)


def incoming_reading_changes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each valid incoming reading beside its device's last stored temperature before it, to catch sudden jumps.

    The lines are ingested under ``folder`` first (a new one if not given), invalid ones into its quarantine.
    """
    folder = folder or new_run_folder(spark, "incoming_reading_changes")
    incoming = ingest_lines(spark, reading_lines(spark, root), DEVICE_READING_SCHEMA, folder).records
    incoming = incoming.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    stored = read_table(spark, root, "device_readings").select("device_id", "timestamp", "temp")
    found = latest_before(incoming.select("line_id", "device_id", "timestamp", "temp"), stored, "device_id", "timestamp", "temp")
    before = F.col("previous.temp")
    return found.select(
        "line_id", "device_id", "timestamp", "temp",
        F.col("previous.timestamp").alias("previous_timestamp"), before.alias("previous_temp"), (F.col("temp") - before).alias("temp_change"),
    )


INCOMING_READING_CHANGES_SQL = f"""
WITH valid AS ({DEVICE_JSON_INGEST_SQL}),
stored AS (SELECT device_id, "timestamp" AS t, max(temp) AS v FROM device_readings WHERE temp IS NOT NULL GROUP BY ALL)
SELECT line_id, i.device_id, "timestamp", temp, t AS previous_timestamp, v AS previous_temp, temp - v AS temp_change
FROM valid i ASOF LEFT JOIN stored s ON i.device_id = s.device_id AND i."timestamp" > s.t
WHERE i.device_id IS NOT NULL AND "timestamp" IS NOT NULL
"""


def device_json_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each top-level field of the raw JSON objects with the narrowest type holding it."""
    return infer_line_schema(reading_lines(spark, root))


DEVICE_JSON_SCHEMA_SQL = (
    _OBJECTS_CTE
    + ", k AS (SELECT unnest(json_keys(s)) AS field, s FROM o), "
    "t AS (SELECT field, json_type(json_extract(s, '$.\"' || field || '\"')) AS tp, "
    "json_extract_string(s, '$.\"' || field || '\"') AS raw FROM k) "
    "SELECT field, CASE WHEN bool_and(tp = 'NULL') THEN 'string' "
    "WHEN bool_or(tp IN ('VARCHAR', 'OBJECT', 'ARRAY')) THEN 'string' "
    "WHEN bool_or(tp = 'BOOLEAN') AND bool_or(tp IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) THEN 'string' "
    "WHEN bool_or(tp = 'BOOLEAN') THEN 'boolean' "
    "WHEN bool_or(tp IN ('HUGEINT', 'DOUBLE') OR (tp = 'UBIGINT' AND "
    "TRY_CAST(raw AS HUGEINT) > 9223372036854775807)) THEN 'double' "
    "ELSE 'bigint' END AS type FROM t GROUP BY field"
)
