"""A stored table that each micro-batch brings up to date: one row per key, its newest one.

Keys are dealt to hash buckets. A micro-batch merges its rows with the stored rows of the
buckets it touches and writes those buckets under its own number; other buckets stay as they
are. Readers take each bucket's newest version. Nothing is overwritten or deleted, and a
micro-batch that is replayed after a failure merges with the versions before it, to the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.streaming.sinks import committed_epochs, write_epoch

BUCKET = "key_bucket"


@dataclass(frozen=True)
class NewestTable:
    """One row per ``key`` under ``path``: the one that is last by the columns of ``order``."""

    path: str
    schema: T.StructType
    key: str
    order: tuple[str, ...]
    buckets: int = 64

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Each key's last row, taken whole; map tasks compare before rows travel."""
        values = F.struct(*self.schema.names)
        newest = rows.groupBy(BUCKET, self.key).agg(F.max_by(values, F.struct(*self.order)).alias("_row"))
        return newest.select(BUCKET, "_row.*")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _versions(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest version, of micro-batches ``before`` one if given."""
        found: dict[int, str] = {}
        for epoch, attempt in sorted(committed_epochs(spark, self.path).items()):
            if before is None or epoch < before:
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt)
                files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                names = [status.getPath().getName() for status in files.listStatus(folder)]
                found |= {int(n.split("=")[1]): f"{attempt}/{n}" for n in names if n.startswith(f"{BUCKET}=")}
        return found

    def _stored(self, spark: SparkSession, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*versions.values())

    def merge(self, rows: DataFrame, epoch: int) -> None:
        """Bring the table up to date with the rows of micro-batch ``epoch``; rows without key stay out."""
        spark = rows.sparkSession
        new = self._newest(rows.where(F.col(self.key).isNotNull()).select(self._bucket().alias(BUCKET), *self.schema.names)).persist()
        touched = {row[0] for row in new.select(BUCKET).distinct().collect()}
        versions = {b: path for b, path in self._versions(spark, epoch).items() if b in touched}
        stored = self._stored(spark, versions).withColumn(BUCKET, self._bucket())
        merged = self._newest(stored.unionByName(new)).repartition(BUCKET)
        write_epoch(self.path, BUCKET)(merged, epoch)
        new.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it stands."""
        return self._stored(spark, self._versions(spark))
