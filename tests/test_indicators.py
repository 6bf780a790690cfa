"""Indicator values on a small hand-made series, edge cases and invariance laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.series import SeriesSpec
from candlewick.operators import features

# Three made-up series: AAA has a gap up, a gap down, a flat run without volume
# and calendar gaps; BBB has one row; ZZZ starts at price 0 and only rises.
ROWS = [
    ("AAA", "2020-01-29", 10, 11, 9, 10, 100),
    ("AAA", "2020-01-30", 12, 13, 12, 12, 200),
    ("AAA", "2020-01-31", 12, 12, 10, 11, 100),
    ("AAA", "2020-02-03", 9, 9, 8, 8, 400),
    ("AAA", "2020-02-04", 8, 8, 8, 8, 0),
    ("AAA", "2020-02-05", 8, 8, 8, 8, 0),
    ("AAA", "2020-02-06", 8, 8, 8, 8, 0),
    ("AAA", "2020-02-10", 9, 10, 9, 10, 300),
    ("BBB", "2020-01-29", 5, 6, 4, 5, 10),
    ("ZZZ", "2020-01-29", 0, 0, 0, 0, 10),
    ("ZZZ", "2020-01-30", 1, 1, 1, 1, 10),
    ("ZZZ", "2020-01-31", 2, 2, 2, 2, 10),
]

N = None
# label, sma_3, ema_3, rsi_3, vwap_3, macd_2_4, hist_2_4_3, upper, lower, roc_2, atr_3, stochastic_3
EXPECTED = {
    ("AAA", "2020-01-29"): (0, 10, N, N, 10, N, N, N, N, N, 2, 50),
    ("AAA", "2020-01-30"): (1, 11, 10.5, N, 11.333333, 0.266667, -10.233333, 13.828427, 8.171573, N, 2.5, 75),
    ("AAA", "2020-01-31"): (0, 11, 11.5, 66.666667, 11.25, -0.266667, -11.766667, 13, 9, 10, 2.333333, 50),
    ("AAA", "2020-02-03"): (0, 10.333333, 10.625, 33.333333, 9.571429, -0.2, -10.825, 14.496665, 6.170001, -33.333333, 2.666667, 0),
    ("AAA", "2020-02-04"): (0, 9, 8.9, 0, 8.6, 0.48, -8.42, 12.464102, 5.535898, -27.272727, 1.666667, 0),
    ("AAA", "2020-02-05"): (0, 8, 8.75, 0, 8, 0.4, -8.35, 8, 8, 0, 1, 0),
    ("AAA", "2020-02-06"): (0, 8, 8.642857, N, N, 0.342857, -8.3, 8, 8, 0, 0, N),
    ("AAA", "2020-02-10"): (1, 8.666667, 8.6875, N, 10, 0.366667, -8.320833, 10.976068, 6.357266, 25, 0.666667, 100),
    ("BBB", "2020-01-29"): (0, 5, N, N, 5, N, N, N, N, N, 2, 50),
    ("ZZZ", "2020-01-29"): (0, 0, N, N, 0, N, N, N, N, N, 0, N),
    ("ZZZ", "2020-01-30"): (1, 0.5, 0.25, N, 0.5, 0.133333, -0.116667, 1.914214, -0.914214, N, 0.5, 100),
    ("ZZZ", "2020-01-31"): (1, 1, 1, N, 1, 0, -1, 3, -1, N, 0.666667, 100),
}


@pytest.fixture(scope="module")
def bars(spark):
    data = [
        (s, dt.date.fromisoformat(d), float(lo), float(o), float(v), float(h), float(c), float(c), f"/x/{s}.csv", i + 2)
        for i, (s, d, o, h, lo, c, v) in enumerate(ROWS)
    ]
    schema = (
        "symbol string, date date, low double, open double, volume double, high double, close double, "
        "adj_close double, file_path string, line_no int"
    )
    return spark.createDataFrame(data, schema)


def _approx(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_golden_values(bars):
    x = bars.withColumns({"prev_close": ind.lagged("close"), "back": ind.lagged("close", 2)})
    mid, sd = ind.sma(3), ind.rolling_stddev(3)
    out = x.select(
        "symbol",
        F.col("date").cast("string").alias("d"),
        ind.direction_label().alias("label"),
        ind.sma(3),
        ind.blend_ema(3),
        ind.rsi(3),
        ind.vwap(3),
        ind.macd_line(2, 4),
        (ind.macd_line(2, 4) - ind.blend_ema(3)),
        ind.band(mid, sd, 2, True),
        ind.band(mid, sd, 2, False),
        ind.rate_of_change("close", "back"),
        ind.average_true_range(3),
        ind.stochastic(3),
    ).collect()
    assert len(out) == len(EXPECTED)
    for r in out:
        want = EXPECTED[(r[0], r[1])]
        assert r[2] == want[0]
        for got, exp in zip(r[3:], want[1:]):
            assert _approx(got, exp), (r[0], r[1], got, exp)


def test_feature_table_keeps_rows_and_columns(bars):
    f = features.bar_features(bars)
    assert f.count() == bars.count()
    assert f.columns[:4] == ["symbol", "date", "file_path", "line_no"]
    assert "prev_close" not in f.columns
    row = f.filter("symbol = 'AAA' AND date = '2020-02-03'").first()
    assert row["label"] == 0 and _approx(row["sma_15"], 10.25)


def test_rsi_full_range_is_100_without_losses(spark, bars):
    x = bars.withColumn("prev_close", ind.lagged("close")).select(
        "symbol", "date", ind.rsi_full_range(3).alias("r"), ind.rsi(3).alias("plain")
    )
    zzz = {r["date"].isoformat(): (r["r"], r["plain"]) for r in x.filter("symbol = 'ZZZ'").collect()}
    assert zzz["2020-01-29"] == (None, None)
    assert zzz["2020-01-30"][0] == 100.0 and zzz["2020-01-30"][1] is None


def test_period_must_be_positive():
    with pytest.raises(ValueError):
        ind.sma(0)
    with pytest.raises(ValueError):
        ind.blend_ema(-1)


def test_order_and_partitioning_do_not_matter(bars):
    a = features.bar_features(bars)
    b = features.bar_features(bars.repartition(7).orderBy(F.rand(3)))
    cols = a.columns
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)


def test_symbols_do_not_affect_each_other(bars):
    alone = features.bar_features(bars.filter("symbol = 'AAA'")).orderBy("date").collect()
    together = features.bar_features(bars).filter("symbol = 'AAA'").orderBy("date").collect()
    assert alone == together


def test_appending_later_rows_keeps_earlier_values(spark, bars):
    extra = spark.createDataFrame(
        [("AAA", dt.date(2020, 3, 1), 1.0, 1.0, 5.0, 30.0, 30.0, 30.0, "/x/AAA.csv", 99)], bars.schema
    )
    before = features.bar_features(bars).collect()
    after = {(r["file_path"], r["line_no"]): r for r in features.bar_features(bars.unionByName(extra)).collect()}
    for r in before:
        assert after[(r["file_path"], r["line_no"])] == r


def test_rsi_stays_in_range(bars):
    x = bars.withColumn("prev_close", ind.lagged("close")).select(ind.rsi(3).alias("r")).dropna()
    assert all(0 <= r["r"] <= 100 for r in x.collect())


def test_minute_series_spec(spark):
    rows = [("Q", dt.datetime(2026, 11, 2, 9, m), float(10 + m), 100.0) for m in range(5)]
    df = spark.createDataFrame(rows, "symbol string, minute_start timestamp_ntz, close double, volume double")
    df = df.withColumns({"low": F.col("close"), "high": F.col("close"), "open": F.col("close"), "adj_close": F.col("close")})
    out = features.add_features(df, SeriesSpec(order=("minute_start",))).orderBy("minute_start").collect()
    assert [r["label"] for r in out] == [0, 1, 1, 1, 1]
    assert out[-1]["sma_15"] == pytest.approx(12.0)


@pytest.mark.parametrize("chunk_rows", [1, 2, 5])
def test_chunked_series_give_the_same_features(spark, bars, chunk_rows):
    # Repeated lines and an undated line make ties and a NULL-date group.
    extra = bars.filter("symbol = 'AAA'").limit(3).withColumn("line_no", F.col("line_no") + 100)
    undated = bars.filter("symbol = 'AAA'").limit(1).withColumns({"date": F.lit(None).cast("date"), "line_no": F.lit(200)})
    data = bars.unionByName(extra).unionByName(undated)
    whole = features.add_features(data)
    split = features.add_features_split(data, chunk_rows=chunk_rows).select(*whole.columns)
    a = {(r["file_path"], r["line_no"]): r.asDict() for r in whole.collect()}
    b = {(r["file_path"], r["line_no"]): r.asDict() for r in split.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c, v in a[k].items():
            w = b[k][c]
            assert (v is None and w is None) or v == w or (isinstance(v, float) and math.isclose(v, w, rel_tol=1e-12)), (k, c)


def test_long_periods_reach_across_chunks(spark):
    rows = [("A", i, float(50 + (i * 37) % 23), 100.0 + i % 5) for i in range(120)]
    data = spark.createDataFrame(rows, "symbol string, line_no int, close double, volume double").selectExpr(
        "symbol", "date_add(date'2020-01-01', line_no) AS date", "close - 1 AS low", "close AS open", "volume",
        "close + 2 AS high", "close", "close AS adj_close", "'a.csv' AS file_path", "line_no",
    )
    periods = {"roc_n": 30, "atr_n": 25, "stoch_n": 28}
    whole = features.add_features(data, **periods).orderBy("line_no").select("roc_30", "atr_25", "stochastic_28").collect()
    split = features.add_features_split(data, chunk_rows=50, **periods).orderBy("line_no").select("roc_30", "atr_25", "stochastic_28").collect()
    for a, b in zip(whole, split, strict=True):
        assert tuple(a) == pytest.approx(tuple(b), nan_ok=True)


@pytest.mark.parametrize("chunk_rows", [1, 3, 1000])
def test_the_series_of_files_without_a_symbol_can_be_cut_anywhere(spark, bars, chunk_rows):
    named = bars.filter("symbol = 'AAA'")
    twice = named.unionByName(named.withColumn("line_no", F.col("line_no") + 100))
    nameless = twice.withColumn("symbol", F.lit(""))
    sma = lambda series, mean: {"sma": ind.sma(4, series=series), "mean": mean, "back": F.col("prev_close")}
    jobs = [
        lambda data: features.with_indicators(data, ("line_no",), sma, 4, chunk_rows),
        lambda data: features.with_next_close(data, chunk_rows).select("line_no", "close", "next_close"),
        lambda data: features.indicator_bundle(data, chunk_rows).drop("symbol", "date", "file_path"),
    ]
    for job in jobs:
        whole, cut = (job(data).orderBy("line_no").collect() for data in (twice, nameless))
        assert len(whole) == twice.count()
        for a, b in zip(whole, cut, strict=True):
            for v, w in zip(a, b, strict=True):
                assert v == w or math.isclose(v, w, rel_tol=1e-12)
