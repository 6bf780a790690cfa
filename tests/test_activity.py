"""Price runs, level shifts, earlier closes, activity summaries and yearly replays on small made-up data."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import activity, returns
from candlewick.plans import backtests

DAY = dt.date(2020, 1, 1)


def _closes(spark, closes: dict[str, list[float]]):
    rows = [(s, DAY + dt.timedelta(i), float(c)) for s, values in closes.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_longest_runs(spark):
    rng = random.Random(3)
    closes = {"A": [5, 6, 7, 7, 8, 4], "B": [1], "C": [2, 2], "D": [rng.randint(1, 5) for _ in range(300)]}
    got = {r.symbol: r for r in returns.price_runs(_closes(spark, closes)).collect()}
    a = got["A"]
    assert (a.up_days, a.up_start, a.up_end, a.down_days) == (2, DAY + dt.timedelta(1), DAY + dt.timedelta(2), 1)
    assert (got["B"].up_days, got["B"].up_start, got["C"].down_days, got["C"].down_end) == (0, None, 0, None)
    for name, sign in (("up", 1), ("down", -1)):
        best, length = (0, None), 0
        for i in range(1, 300):
            length = length + 1 if sign * (closes["D"][i] - closes["D"][i - 1]) > 0 else 0
            best = max(best, (length, DAY + dt.timedelta(i - length + 1)), key=lambda x: x[0])
        assert (got["D"][f"{name}_days"], got["D"][f"{name}_start"]) == best


def test_level_shifts_equal_the_recurrence(spark):
    rng = random.Random(4)
    split = [100 * math.exp(rng.gauss(0, 0.01)) / (10 if i >= 120 else 1) for i in range(200)]
    closes = {"FLAT": [3.0] * 50, "SPLIT": split, "WALK": [50 + 9 * math.sin(i / 9) + rng.random() for i in range(300)]}
    got = {(r.symbol, r.direction, r.date): r for r in returns.level_shifts(_closes(spark, closes)).collect()}
    want = {}
    for symbol, c in closes.items():
        r = [math.log(b / a) for a, b in zip(c, c[1:])]
        mean = sum(r) / len(r)
        usual = sum(abs(x - mean) for x in r) / len(r)
        for name, sign in (("up", 1), ("down", -1)) if usual >= 1e-12 else ():
            level, onset = 0.0, 1
            for i, x in enumerate(r, 1):
                before, level = level, max(0.0, level + sign * (x - mean) / usual - 1)
                onset = i if before == 0 else onset
                if level > 10 >= before:
                    want[symbol, name, DAY + dt.timedelta(i)] = (DAY + dt.timedelta(onset), c[i] / c[onset - 1])
    assert {k: (r.onset_date, pytest.approx(r.factor)) for k, r in got.items()} == want
    assert ("SPLIT", "down", DAY + dt.timedelta(120)) in got


def test_moves_equal_looking_up_every_close(spark):
    rng = random.Random(5)
    closes = [(s, DAY + dt.timedelta(rng.randrange(60)), c) for s in "AB" for c in (10.0, 12.0, float("inf"), 0.0, 15.0)]
    closes = list({(s, d): (s, d, c) for s, d, c in closes}.values())
    at = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 70))
    prints = [(k, rng.choice("AAAAABC"), at(), rng.choice([9.0, 11.5, None, 0.0])) for k in range(300)]
    got = activity.moves_from_close(
        spark.createDataFrame(prints, "print_id long, symbol string, trade_ts timestamp_ntz, price double"),
        spark.createDataFrame(closes, "symbol string, date date, close double"),
    )
    want = []
    for k, s, ts, price in prints:
        day, close = max(((d, c) for x, d, c in closes if x == s and d < ts.date() and 0 < c < math.inf), default=(None, None))
        want.append((k, s, ts, price, day, close, (price - close) / close * 100 if price and close else None))
    assert sorted(map(tuple, got.collect())) == want


def test_rollups_of_stored_summaries(spark):
    start = dt.datetime(2020, 1, 30)
    prints = [(k % 3000, f"S{k % 3000 % 40}", start + dt.timedelta(days=k % 3000 % 4)) for k in range(4000)]
    instruments = spark.createDataFrame([(f"S{k}", "xy"[k % 2]) for k in range(30)], "symbol string, market string")
    summaries = activity.daily_summaries(spark.createDataFrame(prints, "print_id long, symbol string, trade_ts timestamp_ntz"), instruments)
    got = {(r.period, r.start, r.scope, r.market): (r.approx_trades, r.approx_symbols) for r in activity.activity_rollup(summaries).collect()}
    market = {f"S{k}": "xy"[k % 2] for k in range(30)}
    want = {}
    for k, s, ts in prints:
        for period, first in (("day", ts.date()), ("month", ts.date().replace(day=1)), ("all", None)):
            for scope, m in (("market", market.get(s)), ("total", None)):
                trades, symbols = want.setdefault((period, first, scope, m), (set(), set()))
                trades.add(k)
                symbols.add(s)
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert all(abs(n - len(x)) <= max(1, 0.05 * len(x)) for n, x in zip(got[key], exact))


def test_replayed_years_learn_only_from_known_outcomes(spark):
    rng = random.Random(6)
    rows = [
        (s, dt.date(2018, 11, 1) + dt.timedelta(d), f"{s}.csv", d, 50 + 5 * math.sin(d / 3) + rng.random(), 100.0 + d % 7)
        for s in ("A", "B")
        for d in range(480)
    ]
    bars = spark.createDataFrame(rows, "symbol string, date date, file_path string, line_no int, close double, volume double")
    bars = bars.withColumns({"low": F.col("close") - 1, "high": F.col("close") + 1, "open": F.col("close"), "adj_close": F.col("close")})
    stored = backtests.forecasting_rows(bars).cache()
    last = stored.where("line_no = 60").first()  # 31 December: its outcome lies in the next year
    assert (last.year, last.outcome_year) == (2018, 2019)
    got = {r.year: r for r in backtests.backtest(spark, bars).collect()}
    assert sorted(got) == [2018, 2019, 2020] and got[2018].n_train == 0 and got[2018].n_picked is None
    for year in got:
        assert got[year].n_train == stored.where(F.col("outcome_year") < year).count()
        assert got[year].n_scored == stored.where(F.col("year") == year).count()
        assert got[year].market_return == pytest.approx(stored.where(F.col("year") == year).agg(F.avg("gain")).first()[0])
    assert got[2020].auc_hard > 0.6 and got[2020].pick_return > got[2020].market_return
