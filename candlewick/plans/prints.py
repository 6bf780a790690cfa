"""Trade-print jobs over the stored ``trade_prints`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.series import SeriesSpec
from candlewick.operators import features, prints
from candlewick.sources.tables import read_table

MINUTE_SERIES = SeriesSpec(keys=("symbol",), order=("minute_start",))

MINUTE_FEATURE_COLUMNS = ("symbol", "minute_start", "close") + (
    "label",
) + features.MODEL_FEATURES


def trade_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_prints")


def dedupe_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.dedupe_prints(trade_prints(spark, tables_dir))


def daily_bars_from_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.daily_bars(prints.dedupe_prints(trade_prints(spark, tables_dir), upto="size"))


def minute_bars_from_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.minute_bars(prints.dedupe_prints(trade_prints(spark, tables_dir), upto="size"))


def intraday_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.daily_vwap(prints.dedupe_prints(trade_prints(spark, tables_dir), upto="size"))


def venue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.venue_share(prints.dedupe_prints(trade_prints(spark, tables_dir), upto="venue"))


def late_print_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.late_print_report(trade_prints(spark, tables_dir))


def approx_distinct_prints_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.approx_distinct_prints(trade_prints(spark, tables_dir))


def approx_print_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prints.approx_size_quantiles(prints.dedupe_prints(trade_prints(spark, tables_dir), upto="size"))


def minute_bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label and the ten model features over one-minute bars, frames counting bars.

    A symbol has at most one bar per minute, however heavily it is traded, so
    its series stays in one task.
    """
    bars = minute_bars_from_prints(spark, tables_dir).select(
        "symbol",
        "minute_start",
        "low",
        "open",
        F.col("volume").cast("double").alias("volume"),
        "high",
        "close",
        F.col("close").alias("adj_close"),
    )
    return features.add_features(bars, MINUTE_SERIES).select(*MINUTE_FEATURE_COLUMNS)
