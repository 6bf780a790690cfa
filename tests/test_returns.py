"""Returns, forecasting power of indicators, and scoring of newly traded days, on small made-up bars."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from candlewick.operators import returns


def _daily(spark, closes: dict[str, list[float]]):
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(i), c) for s, values in closes.items() for i, c in enumerate(values)]
    return returns.daily_returns(spark.createDataFrame(rows, "symbol string, date date, adj_close double"))


def test_risk_and_return_of_one_symbol(spark):
    row = returns.risk_return(_daily(spark, {"A": [10.0, 12.0, float("inf"), 9.0, -1.0, 12.0]})).first()
    assert (row["n_days"], row["total_return"], row["max_drawdown"]) == (4, pytest.approx(0.2), pytest.approx(0.25))
    single = returns.risk_return(_daily(spark, {"A": [10.0]})).first()
    assert (single["total_return"], single["volatility"], single["max_drawdown"]) == (0.0, None, 0.0)


def test_beta_against_the_other_symbols_of_the_market(spark):
    closes = {"A": [100.0, 101.0, 104.03], "B": [100.0, 102.0, 105.06], "C": [5.0, 5.0, 5.0], "D": [7.0, 7.0, 7.0]}
    markets = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y"), ("D", "Y")], "symbol string, market string")
    rows = {r["symbol"]: r for r in returns.market_beta(_daily(spark, closes), markets).collect()}
    assert (rows["A"]["beta"], rows["A"]["correlation"]) == (pytest.approx(2), pytest.approx(1))
    assert (rows["C"]["n_days"], rows["C"]["beta"], rows["C"]["correlation"]) == (2, None, None)
