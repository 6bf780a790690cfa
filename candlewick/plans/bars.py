"""Daily-bar jobs over the stored tables: load, clean, label and featurize.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  They
compose: every indicator job starts from :func:`clean_bars`, which starts
from :func:`load_bar_files`, so a caller asking for one indicator gets a plan
that prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.cells import dmy_date
from candlewick.operators import cleaning, features, recursive
from candlewick.sources.bar_files import decoded_symbol, load_bar_lines, symbol_from_path
from candlewick.sources.etf_files import load_etf_lines
from candlewick.sources.tables import read_table

KEYS = ["symbol", "date", "file_path", "line_no"]


def bar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_lines")


def load_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bar rows, one per line, tagged with the symbol of the file name."""
    return load_bar_lines(bar_lines(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_bars(load_bar_files(spark, tables_dir))


def drop_incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(load_bar_files(spark, tables_dir))


def drop_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_bad_dates(clean_bars(spark, tables_dir))


def parse_bar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's date text and its ``dd-MM-yyyy`` date (NULL when it does not fit)."""
    return bar_lines(spark, tables_dir).select(
        "file_path", "line_no", F.col("date").alias("date_text"), dmy_date(F.col("date")).alias("date")
    )


def _file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct file, with its line count (a partial aggregate per task)."""
    return bar_lines(spark, tables_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))


def symbol_from_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the symbol the loader derives and the file's line count."""
    return _file_paths(spark, tables_dir).select(
        "file_path", symbol_from_path("file_path").alias("symbol"), "n_lines"
    )


def trim_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the derived symbol before and after trimming spaces."""
    files = bar_lines(spark, tables_dir).select("file_path").distinct()
    raw = symbol_from_path("file_path")
    return files.select("file_path", raw.alias("raw_symbol"), F.trim(raw).alias("symbol"))


def percent_decode_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the symbol from the plain file name (spaces kept, trimmed) and the loader's symbol."""
    files = bar_lines(spark, tables_dir).select("file_path").distinct()
    return files.select(
        "file_path",
        decoded_symbol("file_path").alias("symbol"),
        symbol_from_path("file_path").alias("legacy_symbol"),
    )


def bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.bar_features(clean_bars(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, close, label and the ten model features of every clean bar."""
    return bar_features(spark, tables_dir).select(*features.SUMMARY_COLUMNS)


def first_bars(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return features.first_bars(feature_summary(spark, tables_dir), n)


def indicator_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.indicator_bundle(clean_bars(spark, tables_dir))


def load_etf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_etf_lines(read_table(spark, tables_dir, "etf_lines"))


def etf_bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.bar_features(load_etf_files(spark, tables_dir)).select(*features.SUMMARY_COLUMNS)


def union_bar_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily bars and fund bars in one table, tagged ``eod`` or ``etf``."""
    eod = clean_bars(spark, tables_dir).select(F.lit("eod").alias("source"), "*")
    etf = load_etf_files(spark, tables_dir).select(F.lit("etf").alias("source"), "*")
    return eod.unionByName(etf)


# --- single indicators ------------------------------------------------------


def _indicators(spark: SparkSession, tables_dir: str, keep: list[str], columns, lookback: int = 1) -> DataFrame:
    return features.with_indicators(clean_bars(spark, tables_dir), (*KEYS, *keep), columns, lookback)


def previous_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir, ["close"], lambda series, mean: {"prev_close": F.col("prev_close")})


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir, ["close"], lambda series, mean: {"label": ind.direction_label()})


def forward_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = features.with_next_close(clean_bars(spark, tables_dir))
    return df.select(*KEYS, "close", "next_close", ind.forward_label("close", "next_close").alias("label_next"))


def sma_close(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return _indicators(spark, tables_dir, ["close"], lambda series, mean: {f"sma_{n}": ind.sma(n, series=series)}, n)


def blend_ema(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return _indicators(spark, tables_dir, ["close"], lambda series, mean: {f"ema_{n}": ind.blend(mean, "prev_close", n)})


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    chg = ind.change()
    return _indicators(
        spark, tables_dir, [], lambda series, mean: {"change": chg, "gain": ind.gain(chg), "loss": ind.loss(chg)}
    )


def rsi_simple(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return _indicators(spark, tables_dir, ["close"], lambda series, mean: {f"rsi_{n}": ind.rsi(n, series=series)}, n)


def rsi_full_range(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return _indicators(
        spark, tables_dir, ["close"], lambda series, mean: {f"rsi_{n}": ind.rsi_full_range(n, series=series)}, n
    )


def rolling_vwap(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return _indicators(
        spark, tables_dir, ["close", "volume"], lambda series, mean: {f"vwap_{n}": ind.vwap(n, series=series)}, n
    )


def macd_line(spark: SparkSession, tables_dir: str, short: int = 12, long: int = 26) -> DataFrame:
    def columns(series, mean):
        s, lg = (ind.blend(mean, "prev_close", n) for n in (short, long))
        return {f"ema_{short}": s, f"ema_{long}": lg, f"macd_{short}_{long}": s - lg}

    return _indicators(spark, tables_dir, ["close"], columns)


def macd_histogram(spark: SparkSession, tables_dir: str, short: int = 12, long: int = 26, signal: int = 9) -> DataFrame:
    def columns(series, mean):
        s, lg, g = (ind.blend(mean, "prev_close", n) for n in (short, long, signal))
        return {
            f"ema_{short}": s,
            f"ema_{long}": lg,
            f"macd_{short}_{long}": s - lg,
            f"ema_{signal}": g,
            f"macd_hist_{short}_{long}_{signal}": (s - lg) - g,
        }

    return _indicators(spark, tables_dir, ["close"], columns)


def rolling_stddev(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return _indicators(
        spark, tables_dir, ["close"], lambda series, mean: {"bb_stddev": ind.rolling_stddev(n, series=series)}, n
    )


def bollinger_bands(spark: SparkSession, tables_dir: str, n: int = 20, k: float = 2) -> DataFrame:
    def columns(series, mean):
        mid, sd = ind.sma(n, series=series), ind.rolling_stddev(n, series=series)
        return {
            "bb_mid": mid,
            "bb_stddev": sd,
            "upper_band": ind.band(mid, sd, k, upper=True),
            "lower_band": ind.band(mid, sd, k, upper=False),
        }

    return _indicators(spark, tables_dir, ["close"], columns, n)


def rate_of_change(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return _indicators(
        spark,
        tables_dir,
        ["close"],
        lambda series, mean: {f"roc_{n}": ind.rate_of_change("close", ind.lagged("close", n, series))},
        n,
    )


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(
        spark, tables_dir, ["high", "low", "close"], lambda series, mean: {"true_range": ind.true_range()}
    )


def average_true_range(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return _indicators(
        spark, tables_dir, [], lambda series, mean: {f"atr_{n}": ind.average_true_range(n, series=series)}, n
    )


def rolling_high_low(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return _indicators(
        spark,
        tables_dir,
        [],
        lambda series, mean: {"highest_high": ind.highest(n, series=series), "lowest_low": ind.lowest(n, series=series)},
        n,
    )


def stochastic_oscillator(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    return _indicators(
        spark, tables_dir, ["close"], lambda series, mean: {f"stochastic_{n}": ind.stochastic(n, series=series)}, n
    )


def quarantine_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quarantined_lines(load_bar_files(spark, tables_dir))


def strict_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with the first reason it cannot be a bar, or ``ok``."""
    lines = bar_lines(spark, tables_dir)
    return lines.select(
        symbol_from_path("file_path").alias("symbol"),
        "file_path",
        "line_no",
        cleaning.strict_reason(lines).alias("reason"),
    ).select("file_path", "line_no", "symbol", "reason")



def recursive_ema(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return recursive.recursive_ema(clean_bars(spark, tables_dir), n)


def textbook_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recursive.textbook_macd(clean_bars(spark, tables_dir))
