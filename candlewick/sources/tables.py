"""Reading the stored tables a deployment provides as Parquet.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Reads are
lazy; callers select the columns they need so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
