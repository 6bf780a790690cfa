"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.session import run_dir

#: Row order is resolved inside buckets of about this many rows.
ROWS_PER_BUCKET = 20_000


def settled(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    This cuts the lineage, lets several later steps reuse the rows, and gives
    the planner their real size, so that it broadcasts them only when small.
    What was shuffled for them is removed from the executors' disks at once.
    """
    path = run_dir(df.sparkSession, job)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Jobs that run inside have ``name`` set to ``value``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 2_500) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` rows at a time to Python workers.

    Each task keeps whole batches outside the JVM's heap, several times over.
    With long texts and Spark's usual 10,000 rows that takes 150 MB a task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with setting(spark, name, before if 0 < int(before) <= rows else str(rows)):
        yield


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns can't clash with them."""
    return F.struct(*(df[f"`{c.replace('`', '``')}`"] for c in df.columns))


def unpacked(df: DataFrame, row: str, **added: Column) -> DataFrame:
    """The columns inside struct ``row``, then ``added``; an added column replaces one of its name."""
    names = {name.lower() for name in added}
    kept = [f for f in df.schema[row].dataType.names if f.lower() not in names]
    return df.select(*(F.col(row).getField(f).alias(f) for f in kept), *(c.alias(n) for n, c in added.items()))


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each distinct combination of values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def with_running_totals(
    df: DataFrame, within: list[str], spread: str, order: list[str], rows: int, **values: Column
) -> DataFrame:
    """Add, under each given name, the sum of a value over all earlier rows, for groups of any size.

    ``spread`` is a number in [0, 1) that never falls along ``order``.  Rows
    are cut into buckets by it, so that no task sorts a whole group: the sums
    of earlier buckets come from a small table, the rest from a window inside
    the bucket.  ``within`` columns must not be NULL.  ``rows`` is the size of
    ``df``, which sets the number of buckets.
    """
    n_buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    keys = [*within, "_bucket"]
    cut = df.withColumn("_bucket", F.least(F.floor(F.col(spread) * n_buckets), F.lit(n_buckets - 1)))
    sums = cut.groupBy(*keys).agg(*(F.sum(v).alias(f"_sum_{n}") for n, v in values.items()))
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    sums = sums.select(*keys, *(F.coalesce(F.sum(f"_sum_{n}").over(earlier), zero).alias(f"_before_{n}") for n in values))
    summed = cut.withColumns({n: F.coalesce(F.sum(v).over(inside), zero) for n, v in values.items()}).join(sums, keys)
    summed = summed.withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in values})
    return summed.drop("_bucket", *(f"_before_{n}" for n in values))
