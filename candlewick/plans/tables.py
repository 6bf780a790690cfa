"""Jobs that persist tables: the feature table, quarantines, exports and the merged bar table.

Writes go through Spark's file commit protocol: task output is staged and
only a successful job commit makes it visible, so a run that stops midway
leaves no partial table, and ``mode("overwrite")`` makes a rerun replace
content instead of appending duplicates.  Output folders are arguments;
when a job is called without one it uses a fresh folder under the shared
``spark.checkpoint.dir`` (see :mod:`candlewick.session`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import session
from candlewick.operators import cleaning, features
from candlewick.operators.prints import daily_bars
from candlewick.plans import bars as bar_jobs
from candlewick.plans.prints import dedupe_prints
from candlewick.sources import bucketed
from candlewick.sources.bar_files import BAR_NUMBERS, LOADED_COLUMNS, load_bar_lines, read_bar_csv

FEATURE_TABLE_COLUMNS = ("year",) + features.SUMMARY_COLUMNS


def write_feature_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled feature table partitioned by year and return it as read back.

    Rows with a NULL date land in the NULL-year partition.  Overwrite mode
    replaces earlier content on rerun.
    """
    output_dir = output_dir or session.run_dir(spark, "write_feature_table")
    path = os.path.join(output_dir, "bar_features")
    table = bar_jobs.bar_features(spark, tables_dir).select(
        F.year("date").alias("year"), *features.SUMMARY_COLUMNS
    )
    table.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(
        F.col("year").cast("int").alias("year"), *features.SUMMARY_COLUMNS
    )


def quarantine_bad_bar_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines cleaning drops or damages, with the reason, and return that table."""
    output_dir = output_dir or session.run_dir(spark, "quarantine_bad_bar_lines")
    path = os.path.join(output_dir, "quarantine")
    bar_jobs.quarantine_candidates(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def strict_bar_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Strict load: rejected lines go to a quarantine table with a reason, accepted lines to typed bars.

    Returns every line with its reason (``ok`` for accepted lines), read back
    from the two written tables.
    """
    output_dir = output_dir or session.run_dir(spark, "strict_bar_load")
    lines = bar_jobs.bar_lines(spark, tables_dir)
    reasons = lines.withColumn("reason", cleaning.strict_reason(lines))
    rejected_path = os.path.join(output_dir, "rejected")
    accepted_path = os.path.join(output_dir, "bars")
    reasons.filter(F.col("reason") != "ok").select(
        bar_jobs.symbol_from_path("file_path").alias("symbol"), "file_path", "line_no", "reason"
    ).write.mode("overwrite").parquet(rejected_path)
    accepted = cleaning.clean_bars(load_bar_lines(reasons.filter(F.col("reason") == "ok")))
    accepted.write.mode("overwrite").parquet(accepted_path)
    # Accepted lines have a non-empty symbol with no spaces (the loader writes
    # them as %20), so the trimmed symbol of the typed bars is the loader's.
    ok = spark.read.parquet(accepted_path).select("file_path", "line_no", "symbol", F.lit("ok").alias("reason"))
    bad = spark.read.parquet(rejected_path)
    cols = ["file_path", "line_no", "symbol", "reason"]
    return bad.select(*cols).unionByName(ok.select(*cols))


# --- exporting bars as CSV files ---------------------------------------------------

# Header of a daily-bar file, in the positional layout the loader reads.
BAR_FILE_HEADER = ("Date", "Low", "Open", "Volume", "High", "Close", "Adjusted Close")


def write_bar_files(spark: SparkSession, daily: DataFrame, folder: str) -> None:
    """Write daily bars as ``<folder>/<symbol>.csv``, one file per symbol, dates ascending.

    Spark writes one partition folder per symbol (each symbol's rows in one
    task, sorted by date, so one part file with one header); the part files
    are then renamed to ``<symbol>.csv`` with the Hadoop file-system API,
    which works on any store Spark writes to.  Overwrite mode replaces the
    folder on rerun.
    """
    out = daily.select(
        "symbol",
        F.date_format("date", "dd-MM-yyyy").alias("Date"),
        F.col("low").cast("double").alias("Low"),
        F.col("open").cast("double").alias("Open"),
        F.col("volume").alias("Volume"),
        F.col("high").cast("double").alias("High"),
        F.col("close").cast("double").alias("Close"),
        F.col("close").cast("double").alias("Adjusted Close"),
        F.col("date").alias("_date"),
    )
    (
        out.repartition("symbol")
        .sortWithinPartitions("symbol", "_date")
        .drop("_date")
        .write.mode("overwrite")
        .partitionBy("symbol")
        .option("header", True)
        .csv(folder)
    )
    _rename_partition_files(spark, folder)


def _rename_partition_files(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("symbol=")):
            continue
        symbol = unescape(name[len("symbol="):])
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {symbol}, found {len(parts)}")
        fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(root, f"{symbol}.csv"))
        fs.delete(status.getPath(), True)


def export_bar_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily bars from trade prints written as per-symbol CSV files, then loaded and cleaned back."""
    output_dir = output_dir or session.run_dir(spark, "export_bar_files")
    folder = os.path.join(output_dir, "bars")
    write_bar_files(spark, daily_bars(dedupe_prints(spark, tables_dir)), folder)
    back = cleaning.clean_bars(read_bar_csv(spark, os.path.join(folder, "*.csv")))
    return back.select("symbol", "date", "low", "open", "volume", "high", "close", "adj_close")


# --- merging deliveries into one bar per symbol and day ------------------------------

MERGED_COLUMNS = LOADED_COLUMNS
MERGED = (
    "symbol string, date date, low double, open double, volume double, high double, close double, adj_close double, "
    "file_path string, line_no int, file_mtime timestamp_ntz"
)


def delivered_bars(lines: DataFrame) -> DataFrame:
    """Clean, dated, symbol-bearing bars of delivered lines, with their file's ``file_mtime``."""
    clean = cleaning.clean_bars(load_bar_lines(lines, carry=("file_mtime",)), carry=("file_mtime",))
    return clean.filter(F.col("date").isNotNull() & (F.col("symbol") != F.lit("")))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (symbol, date): latest ``file_mtime``, then larger ``file_path``, then larger ``line_no``.

    ``max_by`` has a partial aggregate, so repeated keys collapse before the shuffle.
    """
    order = F.struct("file_mtime", "file_path", "line_no")
    payload = [c for c in rows.columns if c not in ("symbol", "date")]
    best = rows.groupBy("symbol", "date").agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return best.select("symbol", "date", *[F.col(f"_row.{c}").alias(c) for c in payload])


def read_bar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged bar table as last committed; empty before the first merge."""
    version = bucketed.latest_version(spark, table_dir)
    return bucketed.read_buckets(spark, f"{table_dir}/bars", version, MERGED).select(*MERGED_COLUMNS)


def merge_bar_deliveries(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge one run's delivered lines into the bar table kept in ``table_dir``.

    The table holds one row per (symbol, date), the latest delivery winning.
    Only the buckets of delivered symbols are written anew, and the run takes
    effect as a whole (:mod:`candlewick.sources.bucketed`).  Merging the same
    files again gives the same content.
    """
    _merge_lines(spark, table_dir, lines, latest_per_key)
    return read_bar_table(spark, table_dir)


def touched_buckets(lines: DataFrame) -> DataFrame:
    """Buckets that the delivered files may change, with their latest ``file_mtime``; only paths and times are read."""
    files = lines.select("file_path", F.col("file_mtime").cast("timestamp_ntz").alias("mtime")).distinct()
    named = files.withColumn("symbol", F.trim(bar_jobs.symbol_from_path("file_path"))).where("symbol != ''")
    return named.groupBy(bucketed.bucket_of(F.col("symbol")).alias("bucket")).agg(F.max("mtime").alias("mtime"))


def _merge_lines(spark: SparkSession, table_dir: str, lines: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> None:
    """Store what ``choose`` keeps of the stored and the delivered bars together, bucket by bucket."""
    incoming = delivered_bars(lines).select(*MERGED_COLUMNS, F.col("file_mtime").cast("timestamp_ntz").alias("file_mtime"))
    bucket = bucketed.bucket_of(F.col("symbol"))
    arrived = touched_buckets(lines).collect()
    if arrived:
        base = bucketed.latest_version(spark, table_dir)
        buckets, folder = [r.bucket for r in arrived], bucketed.new_folder(base)
        current = bucketed.read_buckets(spark, f"{table_dir}/bars", base, MERGED, buckets)
        merged = choose(current.unionByName(incoming)).withColumn("bucket", bucket)
        bucketed.write_buckets(merged, f"{table_dir}/bars", folder)
        version = base.updated(buckets, folder, max(r.mtime for r in arrived))
        bucketed.commit(spark, table_dir, version)


# --- every version of a bar, with the time it was valid --------------------------------


def one_per_delivery(rows: DataFrame) -> DataFrame:
    """One row per (symbol, date, file_mtime): the larger ``file_path``, then the larger ``line_no``."""
    payload = [c for c in rows.columns if c not in ("symbol", "date", "file_mtime")]
    best = F.max_by(F.struct(*payload), F.struct("file_path", "line_no")).alias("_row")
    return rows.groupBy("symbol", "date", "file_mtime").agg(best).select("symbol", "date", "file_mtime", "_row.*")


def bar_versions(deliveries: DataFrame) -> DataFrame:
    """Versions of each bar from its deliveries; one that changes no value opens none.

    ``valid_to`` is when the next version began, NULL for the latest.
    """
    by_time = Window.partitionBy("symbol", "date").orderBy("file_mtime")
    values = F.struct(*BAR_NUMBERS)
    opens = F.lag(values).over(by_time).isNull() | (F.lag(values).over(by_time) != values)
    versions = deliveries.withColumn("_opens", opens).filter("_opens").withColumnRenamed("file_mtime", "valid_from")
    ends = F.lead("valid_from").over(Window.partitionBy("symbol", "date").orderBy("valid_from"))
    return versions.select("symbol", "date", "valid_from", ends.alias("valid_to"), *BAR_NUMBERS)


def merge_bar_history(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Add delivered lines to the history kept in ``table_dir`` and return all versions.

    The table keeps every delivery of a bar, also those that repeat its
    values: an older file that arrives later may have to come between them.
    So files may be merged in any order, and again.
    """
    _merge_lines(spark, table_dir, lines, one_per_delivery)
    return read_bar_history(spark, table_dir)


def read_bar_history(spark: SparkSession, table_dir: str) -> DataFrame:
    version = bucketed.latest_version(spark, table_dir)
    return bar_versions(bucketed.read_buckets(spark, f"{table_dir}/bars", version, MERGED))


def bars_known_at(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The bars as they were known at a time, one per symbol and date."""
    at = F.lit(when).cast("timestamp_ntz")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.filter(known).drop("valid_from", "valid_to")


def bar_version_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of every daily bar, stored with the time it was valid."""
    return merge_bar_history(spark, table_dir or session.run_dir(spark, "bar_version_history"), bar_jobs.bar_lines(spark, tables_dir))
