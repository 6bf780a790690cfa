"""Report jobs over the stored tables: bar quality, cross-sections and the symbol master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import market, quality
from candlewick.plans.bars import bar_features, clean_bars
from candlewick.sources.tables import read_table


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")


def duplicate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_bar_keys(clean_bars(spark, tables_dir))


def bar_sanity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sanity_flags(clean_bars(spark, tables_dir))


def symbol_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.symbol_coverage(clean_bars(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_balance(bar_features(spark, tables_dir))


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feature_null_profile(bar_features(spark, tables_dir))


def cross_sectional_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.cross_sectional_rank(bar_features(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return market.top_movers(clean_bars(spark, tables_dir), k)


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_breadth(bar_features(spark, tables_dir), instruments(spark, tables_dir))


def features_with_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.with_instruments(bar_features(spark, tables_dir), instruments(spark, tables_dir))


def orphan_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = clean_bars(spark, tables_dir).select("symbol")
    prints = read_table(spark, tables_dir, "trade_prints").select("symbol")
    return market.orphan_symbols(bars, prints, instruments(spark, tables_dir))


def bars_outside_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bars_outside_listing(clean_bars(spark, tables_dir), instruments(spark, tables_dir))


def date_cutoff_split(spark: SparkSession, tables_dir: str, cutoff: str = "2016-01-04") -> DataFrame:
    """Dated feature rows tagged ``train`` before the cut-off date and ``test`` from it on."""
    rows = bar_features(spark, tables_dir).filter(F.col("date").isNotNull())
    side = F.when(F.col("date") < F.to_date(F.lit(cutoff)), F.lit("train")).otherwise(F.lit("test"))
    return rows.select("file_path", "line_no", "symbol", "date", side.alias("side"))
