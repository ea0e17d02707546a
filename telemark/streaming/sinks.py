"""Streaming sinks that keep their results in shared storage and survive restarts.

Every sink writes a table under a folder of the caller's choice and keeps its
progress in a checkpoint beside it, so a stopped query resumes where it left
off. The memory sink is avoided: it lives in the driver and would have to hold
the whole result there. No sink deletes or overwrites anything:

- append: Spark's file sink, which commits each micro-batch exactly once;
- complete and update: each micro-batch is written to a new attempt folder
  under ``batch_epoch=N``; a batch replayed after a failure writes another
  attempt, and readers use one committed attempt (one with ``_SUCCESS``) per
  epoch. Complete mode reads the latest epoch; update mode reads every epoch
  and keeps each key's latest version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EPOCH = "batch_epoch"


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming query writes its table and keeps its checkpoint."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamTarget":
        folder = folder.rstrip("/")
        return cls(table=f"{folder}/table", checkpoint=f"{folder}/checkpoint")


def write_epoch(path: str, *partition_by: str):
    """A writer of micro-batches, each to an attempt folder of its own under ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        attempt = f"{path}/{EPOCH}={epoch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt)

    return write


def start(
    df: DataFrame,
    target: StreamTarget,
    mode: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` writing to ``target`` in output mode ``mode``.

    With ``available_now`` the query processes every file present at start,
    in micro-batches, and stops; otherwise it runs on ``processing_time``.
    """
    writer = df.writeStream.option("checkpointLocation", target.checkpoint).outputMode(mode)
    if mode == "append":
        writer = writer.format("parquet").option("path", target.table)
    elif mode in ("complete", "update"):
        writer = writer.foreachBatch(write_epoch(target.table))
    else:
        raise ValueError(f"unknown output mode {mode!r}")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(df: DataFrame, target: StreamTarget, mode: str, query_name: str | None = None) -> None:
    """Process all available input to ``target`` and wait until the query stops."""
    query = start(df, target, mode, available_now=True, query_name=query_name)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    root, fs = _fs(spark, path)
    return fs.exists(root)


def committed_epochs(spark: SparkSession, table: str) -> dict[int, str]:
    """Each epoch written by a complete- or update-mode sink, with one committed attempt."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(f"{EPOCH}=")):
            continue
        epoch = int(name.split("=", 1)[1])
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(status.getPath())
            if a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if attempts:
            found[epoch] = attempts[0]
    return found


def read_result(spark: SparkSession, target: StreamTarget, like: DataFrame, mode: str = "append") -> DataFrame:
    """The sink's table, or an empty table of the stream's schema if nothing was written.

    For ``complete`` the latest committed epoch; for ``update`` every committed
    epoch with its ``batch_epoch`` number; for ``append`` the file sink's table.
    """
    empty = spark.createDataFrame([], like.schema)
    if mode == "append":
        root, fs = _fs(spark, target.table)
        return spark.read.parquet(target.table) if fs.exists(root) else empty
    epochs = committed_epochs(spark, target.table)
    if not epochs:
        return empty if mode == "complete" else empty.withColumn(EPOCH, F.lit(0).cast("long")).limit(0)
    if mode == "complete":
        return spark.read.schema(like.schema).parquet(epochs[max(epochs)])
    schema = T.StructType([*like.schema, T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(schema).option("basePath", target.table).parquet(*epochs.values())
    return rows.select(*like.columns, EPOCH)


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key's latest epoch from an update-mode table."""
    keys = list(keys)
    values = [c for c in versions.columns if c not in keys and c != EPOCH]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(EPOCH)).alias("_v")
    )
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])
