"""Session-level helpers: where jobs keep the files they write.

Jobs that persist tables, models, stream checkpoints or refresh marks need a
folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (raises when it is unset)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder shared by all executors"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/candlewick/{job}/{uuid.uuid4().hex}"

