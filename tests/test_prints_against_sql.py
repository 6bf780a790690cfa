"""Trade-print jobs compared with independent SQL in DuckDB, and the approximate jobs checked against exact counts."""

from __future__ import annotations

import math

import pytest

from candlewick.plans import prints, prints_sql, tables
from tests.conftest import assert_same_rows, duck

CASES = [
    ("dedupe_prints", prints.dedupe_prints, prints_sql.DEDUPE_PRINTS, ["print_id"]),
    ("daily_bars_from_prints", prints.daily_bars_from_prints, prints_sql.DAILY_BARS_FROM_PRINTS, ["symbol", "date"]),
    ("minute_bars_from_prints", prints.minute_bars_from_prints, prints_sql.MINUTE_BARS_FROM_PRINTS, ["symbol", "minute_start"]),
    ("intraday_vwap", prints.intraday_vwap, prints_sql.INTRADAY_VWAP, ["symbol", "date"]),
    ("venue_share", prints.venue_share, prints_sql.VENUE_SHARE, ["symbol", "date", "venue"]),
    ("late_print_report", prints.late_print_report, prints_sql.LATE_PRINT_REPORT, ["symbol", "date"]),
    ("export_bar_files", tables.export_bar_files, prints_sql.EXPORT_BAR_FILES, ["symbol", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_print_job_matches_sql(spark, sf_mid, name, job, sql, key):
    assert assert_same_rows(job(spark, sf_mid), sql, sf_mid, key) > 0


def test_approx_distinct_within_error(spark, sf_mid):
    got = {(r["symbol"], r["date"]): r["approx_prints"] for r in prints.approx_distinct_prints_per_day(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute(
        "SELECT symbol, CAST(trade_ts AS DATE), count(DISTINCT print_id) FROM trade_prints GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    errors = [abs(got[(s, d)] - n) / n for s, d, n in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_size_quantiles_within_rank_error(spark, sf_mid):
    got = {r["symbol"]: r for r in prints.approx_print_size_quantiles(spark, sf_mid).collect()}
    sizes = duck(sf_mid).execute(
        f"WITH {prints_sql.DEDUPED_CTE} SELECT symbol, list(size ORDER BY size) FROM deduped WHERE size IS NOT NULL GROUP BY symbol"
    ).fetchall()
    for symbol, values in sizes:
        n = len(values)
        row = got[symbol]
        assert row["n"] == n and row["p50"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
