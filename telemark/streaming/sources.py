"""Streaming sources over folders of table files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.functions.time import int_div, nanos_to_timestamp
from telemark.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of ``path`` with a schema declared up front.

    ``path`` is a folder whose new files become new input, or a single file,
    which is then read from its folder through a file-name filter. All files
    present enter one micro-batch, so a watermark drops none of their rows as
    late. ``max_files_per_trigger`` splits them up, for streams without one.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` under ``root`` with its declared schema."""
    return stream_files(spark, table_path(root, name), SCHEMAS[name], fmt, max_files_per_trigger)


def with_event_time(df: DataFrame, nanos_col: str = "Creation_Time", out: str = "event_time") -> DataFrame:
    """Add the event time: epoch nanoseconds ``div 1000`` as a timestamp."""
    return df.withColumn(out, nanos_to_timestamp(nanos_col))


def with_event_micros(df: DataFrame, nanos_col: str = "Creation_Time", out: str = "t_us") -> DataFrame:
    """Add the event time as epoch microseconds (a long), for pandas state functions."""
    return df.withColumn(out, int_div(nanos_col, 1000))


def timed_events(df: DataFrame) -> DataFrame:
    """Activity events with event time, rows without a creation time left out."""
    return with_event_time(df.where(F.col("Creation_Time").isNotNull()))
