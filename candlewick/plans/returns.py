"""Risk, return and market sensitivity over the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import returns
from candlewick.plans.bars import bar_lines
from candlewick.plans.tables import delivered_bars, latest_per_key
from candlewick.sources.tables import read_table


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns from one bar per symbol and date, the latest delivery winning."""
    bars = delivered_bars(bar_lines(spark, tables_dir))
    return returns.daily_returns(latest_per_key(bars.select("symbol", "date", "adj_close", "file_mtime", "file_path", "line_no")))


def risk_return_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.risk_return(daily_returns(spark, tables_dir))


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.market_beta(daily_returns(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def merged_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per symbol and date (``close`` only), the latest delivery winning."""
    bars = delivered_bars(bar_lines(spark, tables_dir))
    return latest_per_key(bars.select("symbol", "date", "close", "file_mtime", "file_path", "line_no"))


def longest_price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.price_runs(merged_bars(spark, tables_dir))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.level_shifts(merged_bars(spark, tables_dir))
