"""Loading bar lines and CSV files, typing cells, deriving symbols, and cleaning."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from candlewick.functions.cells import decimal_cell, dmy_date
from candlewick.operators import cleaning
from candlewick.sources.bar_files import decoded_symbol, read_bar_csv, symbol_from_path
from candlewick.sources.etf_files import etf_symbol

# A made-up dirty bar file: junk, NaN, an ISO date, a short line and a surplus cell.
DIRTY_CSV = """Date,Low,Open,Volume,High,Close,Adjusted Close
03-02-2020,9,10,100,11,10.5,10.4
31-01-2020,8,9,200,10,9.5,9.4
04-02-2020,9,10,100,11,10.5,
05-02-2020,9,abc,100,11,10.5,10.4
06-02-2020,9,10,100,11,NaN,10.4
07-02-2020,9,10
2020-02-10,9,10,100,11,10.5,10.4
11-02-2020,9,10,100,11,10.5,10.4,extra
"""


def test_cell_typing(spark):
    cells = ["1", "-2.5", "+.5", "1e3", "1.", "NaN", "Inf", "-Infinity", "+Inf", "", "n/a", "#N/A", "-", "null", "abc", None, "nan"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(decimal_cell("c")).collect()]
    assert got[:5] == [1.0, -2.5, 0.5, 1000.0, 1.0]
    assert math.isnan(got[5])
    assert got[6:9] == [math.inf, -math.inf, math.inf]
    assert got[9:] == [None] * 8


def test_dmy_dates(spark):
    texts = ["03-02-2020", "30-02-2011", "2011-03-04", "", "Date", " 03-02-2020", "3-2-2020", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dmy_date("t")).collect()]
    assert got == [dt.date(2020, 2, 3)] + [None] * 7


def test_symbols_from_paths(spark):
    paths = [
        "/mnt/eod/nyse/csv/ABCDE.B.csv",
        "/mnt/eod/nyse/csv/AB CD.csv",
        "/mnt/eod/nyse/csv/ JVNFO.csv",
        "/mnt/eod/nyse/csv/JVNFO.CSV",
        "/mnt/eod/nyse/csv/readme.txt",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(symbol_from_path("p"), decoded_symbol("p")).collect()
    assert [r[0] for r in rows] == ["ABCDE.B", "AB%20CD", "%20JVNFO", "", ""]
    assert [r[1] for r in rows] == ["ABCDE.B", "AB CD", "JVNFO", "", ""]
    etf = spark.createDataFrame([("/mnt/etf/xqvt.us.txt",)], "p string").select(etf_symbol("p")).first()[0]
    assert etf == "XQVT"


def test_dirty_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="bars-")
    with open(os.path.join(folder, "BRK.B.csv"), "w") as fh:
        fh.write(DIRTY_CSV)
    loaded = read_bar_csv(spark, folder)
    rows = loaded.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(2, 10))
    assert {r["symbol"] for r in rows} == {"BRK.B"}
    assert rows[5]["adj_close"] is None and rows[5]["high"] is None
    clean = cleaning.clean_bars(loaded).orderBy("line_no").collect()
    assert [r["date"] for r in clean] == [dt.date(2020, 2, 3), dt.date(2020, 1, 31), None, dt.date(2020, 2, 11)]
    assert all(r["symbol"] == "BRK.B" for r in clean)


def test_cleaning_laws(spark, sf_small):
    from candlewick.plans import bars

    loaded = bars.load_bar_files(spark, sf_small)
    clean = bars.clean_bars(spark, sf_small)
    incomplete = cleaning.quarantined_lines(loaded).filter("reason = 'incomplete'")
    assert clean.count() + incomplete.count() == loaded.count()
    once = cleaning.drop_incomplete(loaded)
    assert cleaning.drop_incomplete(once).count() == once.count()
    nums = ["low", "open", "volume", "high", "close", "adj_close"]
    bad = clean.filter(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in nums)).count()
    assert bad == 0
    assert bars.drop_bad_dates(spark, sf_small).count() == clean.filter(F.col("date").isNotNull()).count()


def test_strict_reasons_agree_with_cleaning(spark, sf_small):
    from candlewick.plans import bars

    ok = bars.strict_reasons(spark, sf_small).filter("reason = 'ok'").select("file_path", "line_no")
    kept = bars.clean_bars(spark, sf_small).filter("date IS NOT NULL AND symbol != ''").select("file_path", "line_no")
    assert ok.exceptAll(kept).count() == 0 and kept.exceptAll(ok).count() == 0
