"""Data-quality reports over clean bars and the feature table.

Cleaning keeps repeated keys, inconsistent prices and undated rows; these
reports find them.  Each is an aggregation with map-side partial aggregates
(counts, sums, min/max), so the shuffled data is one row per group and task,
not one row per bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.features import MODEL_FEATURES
from candlewick.sources.bar_files import BAR_NUMBERS


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


def duplicate_bar_keys(clean: DataFrame) -> DataFrame:
    """Symbol-and-date groups holding more than one clean bar (all NULL dates form one group).

    ``identical`` is true when every row of the group has the same six values,
    tested as min == max per column so no set of rows is materialized.

    Nearly every bar is a group of its own, so aggregating before the shuffle
    would hold a whole file split in memory.  The bars are dealt out first, in
    parts of bounded size; file and close keep a large group from one task.
    """
    identical = F.lit(True)
    for c in BAR_NUMBERS:
        identical = identical & (F.min(c) == F.max(c))
    return (
        clean.repartition("symbol", "date", "file_path", "close")
        .groupBy("symbol", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
            F.count_distinct("close").alias("n_closes"),
            identical.alias("identical"),
        )
        .filter(F.col("n_rows") > 1)
    )


def sanity_flags(clean: DataFrame) -> DataFrame:
    """Clean bars whose prices or volume are inconsistent, with one flag per check.

    A narrow filter: no shuffle.  ``flat`` alone is enough to be reported.
    """
    low, opn, high, close, vol = (F.col(c) for c in ("low", "open", "high", "close", "volume"))
    flags = {
        "bad_range": high < low,
        "open_outside": (opn < low) | (opn > high),
        "close_outside": (close < low) | (close > high),
        "non_positive": (low <= 0) | (opn <= 0) | (high <= 0) | (close <= 0),
        "negative_volume": vol < 0,
        "flat": (low == opn) & (opn == high) & (high == close),
    }
    any_flag = F.lit(False)
    for cond in flags.values():
        any_flag = any_flag | cond
    return clean.filter(any_flag).select(
        "symbol", "date", "file_path", "line_no", *[cond.alias(name) for name, cond in flags.items()]
    )


def symbol_coverage(clean: DataFrame) -> DataFrame:
    """Per symbol: rows, files, date span, undated and repeated rows, longest gap.

    Two aggregations keyed by symbol: the row statistics, and the longest gap
    between consecutive distinct dates (a lag over the distinct dates, which
    are far fewer than the rows).
    """
    stats = clean.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_path").alias("n_files"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull()).alias("n_null_dates"),
        (F.count("date") - F.count_distinct("date")).alias("n_repeated"),
    )
    days = clean.select("symbol", "date").filter(F.col("date").isNotNull()).distinct()
    step = F.datediff(F.col("date"), F.lag("date").over(Window.partitionBy("symbol").orderBy("date")))
    gaps = days.select("symbol", step.alias("gap")).groupBy("symbol").agg(F.max("gap").alias("max_gap_days"))
    return stats.join(gaps, "symbol", "left").select(
        "symbol",
        "n_rows",
        "n_files",
        "first_date",
        "last_date",
        "n_null_dates",
        "n_repeated",
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def label_balance(features: DataFrame) -> DataFrame:
    """Per symbol: rows, up days and their share."""
    return (
        features.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label").cast("long")).alias("n_up"))
        .select("symbol", "n_rows", "n_up", (F.col("n_up") / F.col("n_rows")).alias("up_share"))
    )


def feature_null_profile(features: DataFrame, feature_names: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Per symbol and feature: row count and missing (NULL or NaN) count.

    The pseudo-feature ``all`` counts rows with any feature missing, the rows
    vector assembly drops.  One aggregation computes every count; ``unpivot``
    then turns the columns into rows.
    """
    any_missing = F.lit(False)
    for c in feature_names:
        any_missing = any_missing | _missing(c)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(_missing(c)).alias(c) for c in feature_names]
    aggs.append(F.count_if(any_missing).alias("all"))
    wide = features.groupBy("symbol").agg(*aggs)
    return wide.unpivot(
        ["symbol", "n_rows"], list(feature_names) + ["all"], "feature", "n_missing"
    ).select("symbol", "feature", "n_rows", "n_missing")
