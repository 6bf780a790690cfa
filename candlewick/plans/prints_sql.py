"""SQL (DuckDB dialect) stating what the trade-print jobs return,
for the jobs in :mod:`candlewick.plans.prints`.

Tests run each statement in DuckDB over the stored tables and compare it
with the Spark job of the same name.
"""

from __future__ import annotations

DEDUPED_CTE = """deduped AS (
  SELECT * FROM trade_prints
  QUALIFY row_number() OVER (PARTITION BY print_id
                             ORDER BY received_ts, symbol, trade_ts, price, size, venue, cond) = 1
)"""

TRADABLE_CTE = f"""{DEDUPED_CTE},
tradable AS (
  SELECT print_id, symbol, trade_ts, CAST(trade_ts AS DATE) AS date, price, coalesce(size, 0) AS size, venue
  FROM deduped WHERE price IS NOT NULL AND price > 0
)"""

DEDUPE_PRINTS = f"""WITH {DEDUPED_CTE}
SELECT print_id, symbol, trade_ts, price, size, venue, cond, received_ts FROM deduped"""

DAILY_BARS_FROM_PRINTS = f"""WITH {TRADABLE_CTE}
SELECT symbol, date,
       first(price ORDER BY trade_ts, print_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_ts, print_id) AS close, sum(size) AS volume, count(*) AS n_prints
FROM tradable GROUP BY symbol, date"""

MINUTE_BARS_FROM_PRINTS = f"""WITH {TRADABLE_CTE}
SELECT symbol, date_trunc('minute', trade_ts) AS minute_start,
       first(price ORDER BY trade_ts, print_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_ts, print_id) AS close, sum(size) AS volume,
       sum(price * size) / NULLIF(sum(size), 0) AS vwap, count(*) AS n_prints
FROM tradable GROUP BY symbol, date_trunc('minute', trade_ts)"""

INTRADAY_VWAP = f"""WITH {TRADABLE_CTE}
SELECT symbol, date, sum(price * size) / NULLIF(sum(size), 0) AS vwap, sum(size) AS volume
FROM tradable GROUP BY symbol, date"""

VENUE_SHARE = f"""WITH {TRADABLE_CTE}, v AS (SELECT symbol, date, venue, sum(size) AS volume FROM tradable GROUP BY ALL)
SELECT symbol, date, venue, volume,
       volume / NULLIF(sum(volume) OVER (PARTITION BY symbol, date), 0) AS share
FROM v"""

LATE_PRINT_REPORT = f"""WITH {DEDUPED_CTE},
copies AS (SELECT print_id, count(*) - 1 AS extra FROM trade_prints GROUP BY print_id)
SELECT d.symbol, CAST(d.trade_ts AS DATE) AS date, count(*) AS n_prints,
       count(*) FILTER (WHERE (epoch_us(d.received_ts) - epoch_us(d.trade_ts)) / 1e6 > 60) AS n_late,
       max((epoch_us(d.received_ts) - epoch_us(d.trade_ts)) / 1e6) AS max_delay_seconds,
       sum(c.extra) AS n_replayed
FROM deduped d JOIN copies c USING (print_id)
GROUP BY d.symbol, CAST(d.trade_ts AS DATE)"""

EXPORT_BAR_FILES = f"""WITH bars AS ({DAILY_BARS_FROM_PRINTS})
SELECT symbol, date, low, open, CAST(volume AS DOUBLE) AS volume, high, close, close AS adj_close FROM bars"""
