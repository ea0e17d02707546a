"""Shared storage folders for checkpoints, stream sinks and written tables.

Jobs that cut lineage, checkpoint a stream or write a table put their files
under the shared folder that the cluster names in ``spark.checkpoint.dir``. A
machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    ``spark.checkpoint.dir`` comes first; a checkpoint folder set on the
    SparkContext at run time (``setCheckpointDir``) is used when it is absent.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/telemark/{job}-{uuid.uuid4().hex[:12]}"
