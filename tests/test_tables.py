"""Persisted tables: reruns, merges, incremental refresh, CSV export and streaming bars."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from candlewick.operators import cleaning
from candlewick.operators.prints import daily_bars, dedupe_prints, minute_bars
from candlewick.plans import tables
from candlewick.sources.bar_files import read_bar_csv
from candlewick.streaming import prints as stream_prints

LINE_SCHEMA = (
    "file_path string, file_mtime timestamp_ntz, line_no int, date string, low string, open string, "
    "volume string, high string, close string, adj_close string"
)


def _line(path, mtime, n, date, close, volume="100"):
    c = str(close)
    return (path, mtime, n, date, c, c, volume, c, c, c)


T1 = dt.datetime(2026, 1, 1, 10, 0)
T2 = dt.datetime(2026, 1, 2, 10, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_merge_keeps_latest_delivery_and_is_idempotent(spark):
    first = _lines(
        spark,
        [
            _line("/a/nyse/csv/AAA.csv", T1, 2, "02-01-2020", 10),
            _line("/a/nyse/csv/AAA.csv", T1, 3, "03-01-2020", 11),
            _line("/a/nyse/csv/AAA.csv", T1, 4, "03-01-2020", 12),
            _line("/a/nyse/csv/AAA.csv", T1, 5, "bad", 13),
        ],
    )
    second = _lines(spark, [_line("/a/amex/csv/AAA.csv", T2, 2, "02-01-2020", 20)])
    table_dir = tempfile.mkdtemp(prefix="merged-")
    tables.merge_bar_deliveries(spark, table_dir, first)
    out = tables.merge_bar_deliveries(spark, table_dir, second)
    got = {r["date"].isoformat(): r["close"] for r in out.collect()}
    assert got == {"2020-01-02": 20.0, "2020-01-03": 12.0}
    again = tables.merge_bar_deliveries(spark, table_dir, first.unionByName(second))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_history_gives_the_bars_known_at_any_time(spark):
    a, b = "/a/nyse/csv/AAA.csv", "/b/amex/csv/AAA.csv"
    times = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    deliveries = [
        [_line(a, times[0], 2, "02-01-2020", 10), _line(a, times[0], 3, "02-01-2020", 11), _line(a, times[0], 4, "bad", 1)],
        [_line(b, times[1], 2, "02-01-2020", 12), _line(b, times[1], 3, "03-01-2020", 7)],
        [_line(a, times[2], 2, "02-01-2020", 11), _line(a, times[2], 3, "03-01-2020", 7)],
        [_line(a, times[3], 2, "02-01-2020", 11), _line(b, times[3], 2, "02-01-2020", 15)],
    ]
    history_dir = tempfile.mkdtemp(prefix="history-")
    for k in (3, 0, 2, 1, 3):  # out of order, one of them twice
        history = tables.merge_bar_history(spark, history_dir, _lines(spark, deliveries[k]))
    opened = [(r.date.day, r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in history.collect()]
    assert sorted(opened) == [(2, 1, 2, 11.0), (2, 2, 3, 12.0), (2, 3, 4, 11.0), (2, 4, None, 15.0), (3, 2, None, 7.0)]
    columns = ["symbol", "date", "low", "open", "volume", "high", "close", "adj_close"]
    for k, at in enumerate(times[:4]):
        so_far = _lines(spark, [line for lines in deliveries[: k + 1] for line in lines])
        merged = tables.latest_per_key(tables.delivered_bars(so_far))
        known = tables.bars_known_at(history, at)
        assert sorted(known.select(*columns).collect()) == sorted(merged.select(*columns).collect())


def test_history_of_all_files_ends_with_the_merged_bars(spark, sf_small):
    history = tables.bar_version_history(spark, sf_small)
    columns = [c for c in history.columns if not c.startswith("valid")]
    merged = tables.latest_per_key(tables.delivered_bars(spark.read.parquet(f"{sf_small}/bar_lines.parquet"))).select(*columns)
    latest = history.filter("valid_to IS NULL").select(*columns)
    assert latest.count() == merged.count() and latest.exceptAll(merged).isEmpty()


def test_feature_table_rerun_replaces_content(spark, sf_small):
    out_dir = tempfile.mkdtemp(prefix="ft-")
    a = tables.write_feature_table(spark, sf_small, out_dir)
    n = a.count()
    b = tables.write_feature_table(spark, sf_small, out_dir)
    assert b.count() == n
    assert b.select("file_path", "line_no").distinct().count() == n
    assert b.filter(F.col("date").isNull() != F.col("year").isNull()).count() == 0


def test_exported_files_read_back_equal(spark, sf_small):
    bars = daily_bars(dedupe_prints(spark.read.parquet(os.path.join(sf_small, "trade_prints.parquet"))))
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "bars")
    tables.write_bar_files(spark, bars, folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".csv") and not n.startswith("."))
    assert names and not any(n.startswith("symbol=") for n in os.listdir(folder))
    back = cleaning.clean_bars(read_bar_csv(spark, os.path.join(folder, "*.csv")))
    want = bars.select(
        "symbol", "date", "low", "open", F.col("volume").cast("double").alias("volume"), "high", "close",
        F.col("close").alias("adj_close"),
    )
    got = back.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with open(os.path.join(folder, names[0])) as fh:
        assert fh.readline().strip() == "Date,Low,Open,Volume,High,Close,Adjusted Close"


PRINT_SCHEMA = (
    "print_id bigint, symbol string, trade_ts timestamp_ntz, price double, size bigint, venue string, "
    "cond string, received_ts timestamp_ntz"
)


def _print(pid, minute, price, size=100, delay_s=1, symbol="AAA"):
    ts = dt.datetime(2026, 11, 2, 10, 0) + dt.timedelta(minutes=minute)
    return (pid, symbol, ts, price, size, "Q", None, ts + dt.timedelta(seconds=delay_s))


def test_minute_bar_stream_matches_batch(spark):
    # Made-up prints: a replay, a NULL price, and a late print within the allowance.
    rows = [
        _print(1, 0, 10.0),
        _print(2, 0.5, 11.0),
        _print(2, 0.5, 11.0, delay_s=30),
        _print(3, 1, None),
        _print(4, 2, 9.0, size=None),
        _print(5, 1.2, 12.0, delay_s=300),
        _print(6, 3, 8.0),
    ]
    beat = [(99, None, dt.datetime(2026, 11, 3, 10, 0), None, None, None, None, dt.datetime(2026, 11, 3, 10, 0))]
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "src")
    spark.createDataFrame(rows, PRINT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(beat, PRINT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(PRINT_SCHEMA).parquet(os.path.join(src, "*"))
    q = stream_prints.start_minute_bars(stream, os.path.join(root, "sink"), os.path.join(root, "ckpt"))
    q.awaitTermination()
    got = stream_prints.read_minute_bars(spark, os.path.join(root, "sink"))
    want = minute_bars(dedupe_prints(spark.createDataFrame(rows, PRINT_SCHEMA)))
    assert got.count() == want.count() == 4
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_daily_bar_stream_matches_batch(spark):
    rows = [_print(i, i * 7, 10.0 + i, symbol="AAA" if i % 2 else "BBB") for i in range(1, 40)]
    rows.append(rows[3])
    root = tempfile.mkdtemp(prefix="dstream-")
    src = os.path.join(root, "src")
    spark.createDataFrame(rows, PRINT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    stream = spark.readStream.schema(PRINT_SCHEMA).parquet(os.path.join(src, "*"))
    stream_prints.start_daily_bars(stream, os.path.join(root, "sink"), os.path.join(root, "ckpt")).awaitTermination()
    got = stream_prints.read_daily_bars(spark, os.path.join(root, "sink"))
    want = daily_bars(dedupe_prints(spark.createDataFrame(rows, PRINT_SCHEMA)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


@pytest.mark.parametrize("bad", ["/nowhere/svmModel"])
def test_missing_model_folder(bad):
    from candlewick.plans.training import load_svm

    with pytest.raises(FileNotFoundError):
        load_svm(bad)
