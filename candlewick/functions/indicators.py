"""Technical indicators as Column expressions over a series window.

Every function returns a ``Column``; none of them touches a DataFrame, so any
set of indicators goes into one ``select``/``withColumns`` and shares the
series' exchange and sort.  Window functions cannot nest, so the few
indicators that need the previous close take it as a column name: callers
first add ``prev_close`` (and, for the rate of change, the close ``n`` rows
back) with :func:`lagged`, then add the rest.

Divisions use ``try_divide`` so a zero divisor gives NULL under ANSI mode as
well as without it.  The formulas are the ones the direction model was built
with, including its non-textbook parts:

* the "EMA" (:func:`blend_ema`) blends the expanding mean close with the
  previous close; it is not recursive and never decays;
* the MACD signal (:func:`macd_histogram`) is a blend EMA of close, not of
  the MACD line;
* RSI (:func:`rsi`) uses simple means and is NULL when the frame has no loss.

Textbook variants are offered next to them (:func:`rsi_full_range` here,
recursive EMAs in :mod:`candlewick.operators.recursive`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.series import DAILY, SeriesSpec, check_period


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lagged(col: str = "close", n: int = 1, series: SeriesSpec = DAILY) -> Column:
    """Value of ``col`` ``n`` rows earlier in the series; NULL on the first ``n`` rows."""
    check_period(n)
    return F.lag(col, n).over(series.ordered())


def leading(col: str = "close", n: int = 1, series: SeriesSpec = DAILY) -> Column:
    """Value of ``col`` ``n`` rows later in the series; NULL on the last ``n`` rows."""
    check_period(n)
    return F.lead(col, n).over(series.ordered())


def direction_label(close: str | Column = "close", prev: str | Column = "prev_close") -> Column:
    """1 when close rose from the previous bar, else 0 (first row and flat close give 0)."""
    return F.when(_c(close) > _c(prev), F.lit(1)).otherwise(F.lit(0)).cast("int")


def forward_label(close: str | Column = "close", nxt: str | Column = "next_close") -> Column:
    """1 when the next bar closes higher, 0 when not, NULL on the series' last row."""
    return F.when(_c(nxt).isNull(), F.lit(None)).when(_c(nxt) > _c(close), F.lit(1)).otherwise(F.lit(0)).cast("int")


def sma(n: int, col: str = "close", series: SeriesSpec = DAILY) -> Column:
    """Mean of ``col`` over the last ``n`` rows (shorter frame at a series' start)."""
    return F.avg(col).over(series.last_rows(n))


def expanding_mean(col: str = "close", series: SeriesSpec = DAILY) -> Column:
    """Mean of ``col`` over every row of the series dated on or before this row (ties included)."""
    return F.avg(col).over(series.up_to_date())


def blend(mean: str | Column, prev: str | Column, n: int) -> Column:
    """``a * mean + (1 - a) * prev`` with ``a = 2 / (n + 1)``."""
    check_period(n)
    alpha = 2.0 / (n + 1)
    return _c(mean) * F.lit(alpha) + _c(prev) * F.lit(1 - alpha)


def blend_ema(n: int, col: str = "close", prev: str = "prev_close", series: SeriesSpec = DAILY) -> Column:
    """``a * m + (1 - a) * prev`` with ``a = 2 / (n + 1)``.

    ``m`` is the mean of every row of the series dated on or before this
    row's date (ties included).  NULL on a series' first row.
    """
    return blend(expanding_mean(col, series), prev, n)


def change(close: str = "close", prev: str = "prev_close") -> Column:
    """Close minus previous close; NULL on a series' first row."""
    return _c(close) - _c(prev)


def gain(chg: Column) -> Column:
    """Positive part of a change; 0 when the change is NULL."""
    return F.when(chg > 0, chg).otherwise(F.lit(0.0))


def loss(chg: Column) -> Column:
    """Size of the negative part of a change; 0 when the change is NULL."""
    return F.when(chg < 0, -chg).otherwise(F.lit(0.0))


def gain_loss_means(n: int, close: str = "close", prev: str = "prev_close", series: SeriesSpec = DAILY) -> tuple[Column, Column]:
    """Simple means ``G`` and ``L`` of gain and loss over the last ``n`` rows."""
    chg = change(close, prev)
    frame = series.last_rows(n)
    return F.avg(gain(chg)).over(frame), F.avg(loss(chg)).over(frame)


def rsi_from(g: str | Column, lo: str | Column) -> Column:
    """``100 - 100 / (1 + G / L)``; NULL when ``L = 0``."""
    rs = F.try_divide(_c(g), _c(lo))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def rsi_full_range_from(g: str | Column, lo: str | Column) -> Column:
    """As :func:`rsi_from`, but 100 when ``L = 0 < G`` and NULL when both are 0."""
    return (
        F.when(_c(lo) > 0, rsi_from(g, lo))
        .when(_c(g) > 0, F.lit(100.0))
        .otherwise(F.lit(None).cast("double"))
    )


def rsi(n: int, close: str = "close", prev: str = "prev_close", series: SeriesSpec = DAILY) -> Column:
    """``100 - 100 / (1 + G / L)`` from simple means; NULL when ``L = 0``."""
    return rsi_from(*gain_loss_means(n, close, prev, series))


def rsi_full_range(n: int, close: str = "close", prev: str = "prev_close", series: SeriesSpec = DAILY) -> Column:
    """RSI that is 100 when the frame has gains but no losses, NULL when it has neither."""
    return rsi_full_range_from(*gain_loss_means(n, close, prev, series))


def weighted_sums(n: int, price: str = "close", volume: str = "volume", series: SeriesSpec = DAILY) -> tuple[Column, Column]:
    """Sum of ``price * volume`` and sum of ``volume`` over the last ``n`` rows."""
    frame = series.last_rows(n)
    return F.sum(_c(price) * _c(volume)).over(frame), F.sum(volume).over(frame)


def vwap_from(pv: str | Column, v: str | Column) -> Column:
    return F.try_divide(_c(pv), _c(v))


def vwap(n: int, price: str = "close", volume: str = "volume", series: SeriesSpec = DAILY) -> Column:
    """Volume-weighted mean of ``price`` over the last ``n`` rows; NULL on zero volume."""
    return vwap_from(*weighted_sums(n, price, volume, series))


def macd_line(short: int, long: int, col: str = "close", prev: str = "prev_close", series: SeriesSpec = DAILY) -> Column:
    """Difference of two blend EMAs of close."""
    return blend_ema(short, col, prev, series) - blend_ema(long, col, prev, series)


def rolling_stddev(n: int, col: str = "close", series: SeriesSpec = DAILY) -> Column:
    """Sample standard deviation over the last ``n`` rows; NULL on a one-row frame."""
    return F.stddev_samp(col).over(series.last_rows(n))


def band(mid: str | Column, sd: str | Column, k: float, upper: bool) -> Column:
    """Bollinger band ``mid +/- k * sd``."""
    width = F.lit(k) * _c(sd)
    return _c(mid) + width if upper else _c(mid) - width


def rate_of_change(close: str = "close", back: str = "close_back") -> Column:
    """Percent change from the close ``n`` rows earlier (given as a column)."""
    return F.try_divide(_c(close) - _c(back), _c(back)) * F.lit(100.0)


def true_range(high: str = "high", low: str = "low", prev: str = "prev_close") -> Column:
    """Largest of the bar's range and the gaps from the previous close; skips NULL terms."""
    return F.greatest(
        _c(high) - _c(low),
        F.abs(_c(high) - _c(prev)),
        F.abs(_c(low) - _c(prev)),
    )


def average_true_range(n: int, high: str = "high", low: str = "low", prev: str = "prev_close", series: SeriesSpec = DAILY) -> Column:
    """Simple mean of the true range over the last ``n`` rows."""
    return F.avg(true_range(high, low, prev)).over(series.last_rows(n))


def highest(n: int, col: str = "high", series: SeriesSpec = DAILY) -> Column:
    return F.max(col).over(series.last_rows(n))


def lowest(n: int, col: str = "low", series: SeriesSpec = DAILY) -> Column:
    return F.min(col).over(series.last_rows(n))


def stochastic_from(close: str | Column, hh: str | Column, ll: str | Column) -> Column:
    return F.try_divide(_c(close) - _c(ll), _c(hh) - _c(ll)) * F.lit(100.0)


def stochastic(n: int, close: str = "close", high: str = "high", low: str = "low", series: SeriesSpec = DAILY) -> Column:
    """Fast %K: position of close between the lowest low and highest high, in percent."""
    return stochastic_from(close, highest(n, high, series), lowest(n, low, series))
