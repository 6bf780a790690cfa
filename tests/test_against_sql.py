"""Each job compared value by value with independent SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from candlewick.plans import bars, bars_sql, reports, returns, returns_sql, tables, training
from tests.conftest import assert_same_rows

LINE = ["file_path", "line_no"]

CASES = [
    ("load_bar_files", bars.load_bar_files, bars_sql.LOAD_BAR_FILES, LINE),
    ("clean_bars", bars.clean_bars, bars_sql.CLEAN_BARS, LINE),
    ("drop_incomplete_bars", bars.drop_incomplete_bars, bars_sql.DROP_INCOMPLETE_BARS, LINE),
    ("drop_bad_dates", bars.drop_bad_dates, bars_sql.DROP_BAD_DATES, LINE),
    ("parse_bar_dates", bars.parse_bar_dates, bars_sql.PARSE_BAR_DATES, LINE),
    ("symbol_from_path", bars.symbol_from_path_report, bars_sql.SYMBOL_FROM_PATH, ["file_path"]),
    ("trim_symbols", bars.trim_symbols, bars_sql.TRIM_SYMBOLS, ["file_path"]),
    ("percent_decode_symbol", bars.percent_decode_symbol, bars_sql.PERCENT_DECODE_SYMBOL, ["file_path"]),
    ("previous_close", bars.previous_close, bars_sql.PREVIOUS_CLOSE, LINE),
    ("direction_label", bars.direction_label, bars_sql.DIRECTION_LABEL, LINE),
    ("forward_label", bars.forward_label, bars_sql.FORWARD_LABEL, LINE),
    ("sma_close", bars.sma_close, bars_sql.SMA_CLOSE, LINE),
    ("blend_ema", bars.blend_ema, bars_sql.BLEND_EMA, LINE),
    ("price_change", bars.price_change, bars_sql.PRICE_CHANGE, LINE),
    ("rsi_simple", bars.rsi_simple, bars_sql.RSI_SIMPLE, LINE),
    ("rsi_full_range", bars.rsi_full_range, bars_sql.RSI_FULL_RANGE, LINE),
    ("rolling_vwap", bars.rolling_vwap, bars_sql.ROLLING_VWAP, LINE),
    ("macd_line", bars.macd_line, bars_sql.MACD_LINE, LINE),
    ("macd_histogram", bars.macd_histogram, bars_sql.MACD_HISTOGRAM, LINE),
    ("rolling_stddev", bars.rolling_stddev, bars_sql.ROLLING_STDDEV, LINE),
    ("bollinger_bands", bars.bollinger_bands, bars_sql.BOLLINGER_BANDS, LINE),
    ("rate_of_change", bars.rate_of_change, bars_sql.RATE_OF_CHANGE, LINE),
    ("true_range", bars.true_range, bars_sql.TRUE_RANGE, LINE),
    ("average_true_range", bars.average_true_range, bars_sql.AVERAGE_TRUE_RANGE, LINE),
    ("rolling_high_low", bars.rolling_high_low, bars_sql.ROLLING_HIGH_LOW, LINE),
    ("stochastic_oscillator", bars.stochastic_oscillator, bars_sql.STOCHASTIC_OSCILLATOR, LINE),
    ("bar_features", bars.bar_features, bars_sql.BAR_FEATURES, LINE),
    ("indicator_bundle", bars.indicator_bundle, bars_sql.INDICATOR_BUNDLE, LINE),
    ("first_bars", bars.first_bars, bars_sql.FIRST_BARS, LINE),
    ("load_etf_files", bars.load_etf_files, bars_sql.LOAD_ETF_FILES, LINE),
    ("etf_bar_features", bars.etf_bar_features, bars_sql.ETF_BAR_FEATURES, LINE),
    ("union_bar_sources", bars.union_bar_sources, bars_sql.UNION_BAR_SOURCES, LINE),
    ("duplicate_bar_keys", reports.duplicate_bar_keys, bars_sql.DUPLICATE_BAR_KEYS, ["symbol", "date"]),
    ("bar_sanity_checks", reports.bar_sanity_checks, bars_sql.BAR_SANITY_CHECKS, LINE),
    ("symbol_coverage_report", reports.symbol_coverage_report, bars_sql.SYMBOL_COVERAGE_REPORT, ["symbol"]),
    ("label_balance", reports.label_balance, bars_sql.LABEL_BALANCE, ["symbol"]),
    ("feature_null_profile", reports.feature_null_profile, bars_sql.FEATURE_NULL_PROFILE, ["symbol", "feature"]),
    ("cross_sectional_rank", reports.cross_sectional_rank, bars_sql.CROSS_SECTIONAL_RANK, LINE),
    ("top_movers", reports.top_movers, bars_sql.TOP_MOVERS, ["date", "rank"]),
    ("market_breadth", reports.market_breadth, bars_sql.MARKET_BREADTH, ["date", "market"]),
    ("features_with_instruments", reports.features_with_instruments, bars_sql.FEATURES_WITH_INSTRUMENTS, LINE),
    ("orphan_symbols", reports.orphan_symbols, bars_sql.ORPHAN_SYMBOLS, ["symbol", "source"]),
    ("bars_outside_listing", reports.bars_outside_listing, bars_sql.BARS_OUTSIDE_LISTING, LINE),
    ("date_cutoff_split", reports.date_cutoff_split, bars_sql.DATE_CUTOFF_SPLIT, LINE),
    ("auc_hard", training.auc_hard, bars_sql.AUC_HARD, ["n_rows"]),
    ("write_feature_table", tables.write_feature_table, bars_sql.WRITE_FEATURE_TABLE, LINE),
    ("quarantine_bad_bar_lines", tables.quarantine_bad_bar_lines, bars_sql.QUARANTINE_BAD_BAR_LINES, LINE),
    ("assemble_features", training.assemble_features, bars_sql.ASSEMBLE_FEATURES, LINE),
    ("feature_summary_stats", training.feature_summary_stats, bars_sql.FEATURE_SUMMARY_STATS, ["feature"]),
    ("risk_return_report", returns.risk_return_report, returns_sql.RISK_RETURN_REPORT, ["symbol"]),
    ("market_beta", returns.market_beta, returns_sql.MARKET_BETA, ["symbol"]),
    ("strict_bar_load", tables.strict_bar_load, bars_sql.STRICT_BAR_LOAD, LINE),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql, key):
    n = assert_same_rows(job(spark, sf_mid), sql, sf_mid, key)
    assert n > 0 or name in ("bars_outside_listing",)


ODD_CASES = [c for c in CASES if c[0] in ("clean_bars", "bar_features", "duplicate_bar_keys", "symbol_coverage_report", "top_movers", "forward_label", "risk_return_report", "market_beta")]


@pytest.mark.parametrize("name,job,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, name, job, sql, key):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert assert_same_rows(job(spark, odd), sql, odd, key) > 0
