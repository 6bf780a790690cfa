"""DuckDB SQL stating the results of the return reports and of the indicators' forecasting power."""

from __future__ import annotations

from candlewick.operators.features import MODEL_FEATURES
from candlewick.plans.bars_sql import ASSEMBLABLE, CLEAN_CTE, FEATURES_CTE, SERIES

RETURNS_CTE = f"""{CLEAN_CTE},
latest AS (
  SELECT c.* FROM clean c JOIN bar_lines b USING (file_path, line_no) WHERE c.date IS NOT NULL AND c.symbol <> ''
  QUALIFY row_number() OVER (PARTITION BY c.symbol, c.date ORDER BY b.file_mtime DESC, file_path DESC, line_no DESC) = 1),
returns AS (
  SELECT symbol, date, adj_close, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
  FROM latest WHERE adj_close > 0 AND NOT isinf(adj_close))"""

RISK_RETURN_REPORT = f"""WITH {RETURNS_CTE},
peaks AS (SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM returns)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_return,
       stddev_samp(r) AS volatility, max(1 - adj_close / peak) AS max_drawdown
FROM peaks GROUP BY symbol"""

MARKET_BETA = f"""WITH {RETURNS_CTE},
m AS (SELECT symbol, date, r, market FROM returns JOIN instruments USING (symbol) WHERE r IS NOT NULL),
p AS (SELECT a.symbol, a.market, a.date, any_value(a.r) AS r, avg(b.r) AS p
      FROM m a JOIN m b ON a.market = b.market AND a.date = b.date AND a.symbol <> b.symbol GROUP BY ALL)
SELECT symbol, market, count(*) AS n_days,
       CASE WHEN min(p) < max(p) THEN covar_pop(r, p) / var_pop(p) END AS beta,
       CASE WHEN min(p) < max(p) AND min(r) < max(r) THEN corr(r, p) END AS correlation
FROM p GROUP BY symbol, market"""

INDICATOR_FORECAST_AUC = f"""WITH {FEATURES_CTE},
n AS (SELECT file_path, line_no, lead(close) OVER ({SERIES}) > close AS up FROM clean),
a AS (SELECT * FROM features JOIN n USING (file_path, line_no) WHERE {ASSEMBLABLE} AND up IS NOT NULL),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value, up FROM a" for c in MODEL_FEATURES)}),
ranked AS (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                     + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS mean_rank FROM v),
s AS (SELECT feature, count(*) FILTER (up) AS n_up, count(*) FILTER (NOT up) AS n_down,
             sum(mean_rank) FILTER (up) AS ranks FROM ranked GROUP BY feature)
SELECT feature, n_up, n_down, (ranks - n_up * (n_up + 1) / 2.0) / (CAST(n_up AS DOUBLE) * n_down) AS auc FROM s"""
