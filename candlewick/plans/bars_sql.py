"""SQL (DuckDB dialect) stating what the daily-bar jobs return, for the jobs in :mod:`candlewick.plans.bars`.

Each constant states in plain SQL what the job of the same name returns, over
the stored tables registered as views under their names.  The tests run these
statements in DuckDB and compare the results with the Spark jobs, an
independent check of the typing rules, the series order and the window
frames.  Shared steps are written once as CTE fragments.
"""

from __future__ import annotations

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _cell(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) "
        f"WHEN {c} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match({c}, '\\+?Inf(inity)?') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match({c}, '-Inf(inity)?') THEN '-Infinity'::DOUBLE END AS {c}"
    )


SYMBOL = r"regexp_extract(replace(file_path, ' ', '%20'), '.*/([^/]+)\.csv', 1)"
DMY = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"

LOADED_CTE = f"""loaded AS (
  SELECT {SYMBOL} AS symbol, date,
         {_cell('low')}, {_cell('open')}, {_cell('volume')}, {_cell('high')}, {_cell('close')}, {_cell('adj_close')},
         file_path, line_no
  FROM bar_lines
)"""

COMPLETE = " AND ".join(
    ["symbol IS NOT NULL", "date IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("low", "open", "volume", "high", "close", "adj_close")]
)

CLEAN_CTE = f"""{LOADED_CTE},
clean AS (
  SELECT trim(symbol, ' ') AS symbol, {DMY.format(c='date')} AS date,
         low, open, volume, high, close, adj_close, file_path, line_no
  FROM loaded WHERE {COMPLETE}
)"""

SERIES = "PARTITION BY symbol ORDER BY date ASC NULLS FIRST, file_path, line_no"
TO_DATE = "PARTITION BY symbol ORDER BY date ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _rows(n: int) -> str:
    return f"({SERIES} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


KEYS = "symbol, date, file_path, line_no"

LOAD_BAR_FILES = f"""WITH {LOADED_CTE}
SELECT symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM loaded"""

CLEAN_BARS = f"""WITH {CLEAN_CTE}
SELECT symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM clean"""

DROP_INCOMPLETE_BARS = f"""WITH {LOADED_CTE}
SELECT symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM loaded WHERE {COMPLETE}"""

DROP_BAD_DATES = f"""WITH {CLEAN_CTE}
SELECT symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM clean WHERE date IS NOT NULL"""

PARSE_BAR_DATES = f"""SELECT file_path, line_no, date AS date_text, {DMY.format(c='date')} AS date FROM bar_lines"""

SYMBOL_FROM_PATH = f"""SELECT file_path, {SYMBOL} AS symbol, count(*) AS n_lines FROM bar_lines GROUP BY file_path"""

TRIM_SYMBOLS = f"""SELECT file_path, {SYMBOL} AS raw_symbol, trim({SYMBOL}, ' ') AS symbol
FROM (SELECT DISTINCT file_path FROM bar_lines)"""

PERCENT_DECODE_SYMBOL = f"""SELECT file_path,
       trim(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^(.*)\\.csv$', 1), ' ') AS symbol,
       {SYMBOL} AS legacy_symbol
FROM (SELECT DISTINCT file_path FROM bar_lines)"""

PREVIOUS_CLOSE = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close, lag(close) OVER ({SERIES}) AS prev_close FROM clean"""

DIRECTION_LABEL = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close, CAST(CASE WHEN close > lag(close) OVER ({SERIES}) THEN 1 ELSE 0 END AS INTEGER) AS label FROM clean"""

FORWARD_LABEL = f"""WITH {CLEAN_CTE}, n AS (SELECT *, lead(close) OVER ({SERIES}) AS next_close FROM clean)
SELECT {KEYS}, close, next_close,
       CAST(CASE WHEN next_close IS NULL THEN NULL WHEN next_close > close THEN 1 ELSE 0 END AS INTEGER) AS label_next
FROM n"""

SMA_CLOSE = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close, avg(close) OVER {_rows(15)} AS sma_15 FROM clean"""

BLEND_EMA = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close,
       avg(close) OVER ({TO_DATE}) * (2e0 / 16) + lag(close) OVER ({SERIES}) * (1 - 2e0 / 16) AS ema_15
FROM clean"""

PRICE_CHANGE = f"""WITH {CLEAN_CTE}, c AS (SELECT *, close - lag(close) OVER ({SERIES}) AS change FROM clean)
SELECT {KEYS}, change,
       CASE WHEN change > 0 THEN change ELSE 0e0 END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0e0 END AS loss
FROM c"""

RSI_SIMPLE = f"""WITH {CLEAN_CTE}, c AS (SELECT *, close - lag(close) OVER ({SERIES}) AS change FROM clean),
m AS (SELECT *, avg(CASE WHEN change > 0 THEN change ELSE 0e0 END) OVER {_rows(14)} AS g,
               avg(CASE WHEN change < 0 THEN -change ELSE 0e0 END) OVER {_rows(14)} AS l FROM c)
SELECT {KEYS}, close, 100e0 - 100e0 / (1e0 + g / NULLIF(l, 0)) AS rsi_14 FROM m"""

RSI_FULL_RANGE = f"""WITH {CLEAN_CTE}, c AS (SELECT *, close - lag(close) OVER ({SERIES}) AS change FROM clean),
m AS (SELECT *, avg(CASE WHEN change > 0 THEN change ELSE 0e0 END) OVER {_rows(14)} AS g,
               avg(CASE WHEN change < 0 THEN -change ELSE 0e0 END) OVER {_rows(14)} AS l FROM c)
SELECT {KEYS}, close,
       CASE WHEN l > 0 THEN 100e0 - 100e0 / (1e0 + g / l) WHEN g > 0 THEN 100e0 END AS rsi_14 FROM m"""

ROLLING_VWAP = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close, volume,
       sum(close * volume) OVER {_rows(15)} / NULLIF(sum(volume) OVER {_rows(15)}, 0) AS vwap_15
FROM clean"""

ROLLING_STDDEV = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, close, stddev_samp(close) OVER {_rows(20)} AS bb_stddev FROM clean"""

BOLLINGER_BANDS = f"""WITH {CLEAN_CTE}, b AS (
  SELECT *, avg(close) OVER {_rows(20)} AS bb_mid, stddev_samp(close) OVER {_rows(20)} AS bb_stddev FROM clean)
SELECT {KEYS}, close, bb_mid, bb_stddev, bb_mid + 2e0 * bb_stddev AS upper_band, bb_mid - 2e0 * bb_stddev AS lower_band
FROM b"""

RATE_OF_CHANGE = f"""WITH {CLEAN_CTE}, p AS (SELECT *, lag(close, 10) OVER ({SERIES}) AS back FROM clean)
SELECT {KEYS}, close, (close - back) / NULLIF(back, 0) * 100e0 AS roc_10 FROM p"""

TRUE_RANGE = f"""WITH {CLEAN_CTE}, p AS (SELECT *, lag(close) OVER ({SERIES}) AS prev FROM clean)
SELECT {KEYS}, high, low, close,
       greatest(high - low, coalesce(abs(high - prev), high - low), coalesce(abs(low - prev), high - low)) AS true_range
FROM p"""

AVERAGE_TRUE_RANGE = f"""WITH {CLEAN_CTE}, p AS (SELECT *, lag(close) OVER ({SERIES}) AS prev FROM clean),
t AS (SELECT *, greatest(high - low, coalesce(abs(high - prev), high - low), coalesce(abs(low - prev), high - low)) AS tr FROM p)
SELECT {KEYS}, avg(tr) OVER {_rows(14)} AS atr_14 FROM t"""

ROLLING_HIGH_LOW = f"""WITH {CLEAN_CTE}
SELECT {KEYS}, max(high) OVER {_rows(14)} AS highest_high, min(low) OVER {_rows(14)} AS lowest_low FROM clean"""

STOCHASTIC_OSCILLATOR = f"""WITH {CLEAN_CTE}, h AS (
  SELECT *, max(high) OVER {_rows(14)} AS hh, min(low) OVER {_rows(14)} AS ll FROM clean)
SELECT {KEYS}, close, (close - ll) / NULLIF(hh - ll, 0) * 100e0 AS stochastic_14 FROM h"""

DUPLICATE_BAR_KEYS = f"""WITH {CLEAN_CTE}
SELECT symbol, date, count(*) AS n_rows, count(DISTINCT file_path) AS n_files, count(DISTINCT close) AS n_closes,
       (min(low) = max(low) AND min(open) = max(open) AND min(volume) = max(volume)
        AND min(high) = max(high) AND min(close) = max(close) AND min(adj_close) = max(adj_close)) AS identical
FROM clean GROUP BY symbol, date HAVING count(*) > 1"""

BAR_SANITY_CHECKS = f"""WITH {CLEAN_CTE}, f AS (
  SELECT symbol, date, file_path, line_no,
         high < low AS bad_range,
         open < low OR open > high AS open_outside,
         close < low OR close > high AS close_outside,
         low <= 0 OR open <= 0 OR high <= 0 OR close <= 0 AS non_positive,
         volume < 0 AS negative_volume,
         low = open AND open = high AND high = close AS flat
  FROM clean)
SELECT * FROM f WHERE bad_range OR open_outside OR close_outside OR non_positive OR negative_volume OR flat"""

SYMBOL_COVERAGE_REPORT = f"""WITH {CLEAN_CTE},
days AS (SELECT DISTINCT symbol, date FROM clean WHERE date IS NOT NULL),
gaps AS (SELECT symbol, max(date - prev) AS max_gap_days
         FROM (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM days)
         GROUP BY symbol),
stats AS (SELECT symbol, count(*) AS n_rows, count(DISTINCT file_path) AS n_files, min(date) AS first_date,
                 max(date) AS last_date, count(*) FILTER (WHERE date IS NULL) AS n_null_dates,
                 count(date) - count(DISTINCT date) AS n_repeated
          FROM clean GROUP BY symbol)
SELECT s.symbol, n_rows, n_files, first_date, last_date, n_null_dates, n_repeated, CAST(max_gap_days AS INTEGER) AS max_gap_days
FROM stats s LEFT JOIN gaps g ON s.symbol = g.symbol"""

TOP_MOVERS = f"""WITH {CLEAN_CTE},
p AS (SELECT date, symbol, file_path, line_no, close,
             (close - lag(close) OVER ({SERIES})) / NULLIF(lag(close) OVER ({SERIES}), 0) * 100e0 AS pct_change
      FROM clean),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY pct_change DESC, symbol, file_path, line_no) AS rank
      FROM p WHERE date IS NOT NULL AND pct_change IS NOT NULL)
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, file_path, line_no, close, pct_change FROM r WHERE rank <= 10"""

ORPHAN_SYMBOLS = f"""WITH {CLEAN_CTE},
b AS (SELECT symbol, 'bars' AS source, count(*) AS n_rows FROM clean GROUP BY symbol),
p AS (SELECT symbol, 'prints' AS source, count(*) AS n_rows FROM trade_prints GROUP BY symbol)
SELECT * FROM (SELECT * FROM b UNION ALL SELECT * FROM p) x
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = x.symbol)"""

BARS_OUTSIDE_LISTING = f"""WITH {CLEAN_CTE}, j AS (
  SELECT c.file_path, c.line_no, c.symbol, c.date, i.listed_on, i.delisted_on,
         CASE WHEN i.listed_on IS NOT NULL AND c.date < i.listed_on THEN 'before_listing'
              WHEN i.delisted_on IS NOT NULL AND c.date > i.delisted_on THEN 'after_delisting' END AS reason
  FROM clean c JOIN instruments i ON c.symbol = i.symbol WHERE c.date IS NOT NULL)
SELECT * FROM j WHERE reason IS NOT NULL"""

QUARANTINE_BAD_BAR_LINES = f"""WITH {LOADED_CTE}, q AS (
  SELECT file_path, line_no, trim(symbol, ' ') AS symbol, date AS date_text,
         CASE WHEN NOT coalesce({COMPLETE}, false) THEN 'incomplete'
              WHEN {DMY.format(c='date')} IS NULL THEN 'bad_date'
              WHEN trim(symbol, ' ') = '' THEN 'no_symbol' END AS reason
  FROM loaded)
SELECT * FROM q WHERE reason IS NOT NULL"""

LOAD_ETF_FILES = """SELECT upper(regexp_extract(file_path, '([^/]+)\\.us\\.txt$', 1)) AS symbol,
       CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
       low, open, CAST(volume AS DOUBLE) AS volume, high, close, close AS adj_close, file_path, line_no
FROM etf_lines
WHERE low IS NOT NULL AND NOT isnan(low) AND open IS NOT NULL AND NOT isnan(open)
  AND high IS NOT NULL AND NOT isnan(high) AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL"""


def _features_cte(source: str) -> str:
    """CTE ``features``: the labelled feature table over the CTE named ``source``."""

    def blend(n: int) -> str:
        return f"(m * (2e0 / {n + 1}) + prev * (1 - 2e0 / {n + 1}))"

    tr = "greatest(high - low, coalesce(abs(high - prev), high - low), coalesce(abs(low - prev), high - low))"
    return f"""p AS (SELECT *, lag(close) OVER ({SERIES}) AS prev, lag(close, 10) OVER ({SERIES}) AS back FROM {source}),
w AS (SELECT *,
        avg(close) OVER {_rows(15)} AS sma_15,
        avg(close) OVER ({TO_DATE}) AS m,
        avg(CASE WHEN close - prev > 0 THEN close - prev ELSE 0e0 END) OVER {_rows(14)} AS g,
        avg(CASE WHEN close - prev < 0 THEN -(close - prev) ELSE 0e0 END) OVER {_rows(14)} AS l,
        sum(close * volume) OVER {_rows(15)} AS pv, sum(volume) OVER {_rows(15)} AS v,
        avg(close) OVER {_rows(20)} AS bb_mid, stddev_samp(close) OVER {_rows(20)} AS bb_stddev,
        avg({tr}) OVER {_rows(14)} AS atr_14,
        max(high) OVER {_rows(14)} AS hh, min(low) OVER {_rows(14)} AS ll
      FROM p),
features AS (
  SELECT symbol, date, file_path, line_no, low, open, volume, high, close, adj_close,
         CAST(CASE WHEN close > prev THEN 1 ELSE 0 END AS INTEGER) AS label,
         sma_15, {blend(15)} AS ema_15, close - prev AS change,
         100e0 - 100e0 / (1e0 + g / NULLIF(l, 0)) AS rsi_14, pv / NULLIF(v, 0) AS vwap_15,
         {blend(12)} AS ema_12, {blend(26)} AS ema_26, {blend(12)} - {blend(26)} AS macd_12_26,
         {blend(9)} AS ema_9, ({blend(12)} - {blend(26)}) - {blend(9)} AS macd_hist_12_26_9,
         bb_mid, bb_stddev, bb_mid + 2e0 * bb_stddev AS upper_band, bb_mid - 2e0 * bb_stddev AS lower_band,
         (close - back) / NULLIF(back, 0) * 100e0 AS roc_10, atr_14,
         (close - ll) / NULLIF(hh - ll, 0) * 100e0 AS stochastic_14
  FROM w)"""


FEATURES_CTE = f"{CLEAN_CTE},\n{_features_cte('clean')}"

SUMMARY = (
    "symbol, date, file_path, line_no, close, label, sma_15, ema_15, rsi_14, vwap_15, macd_hist_12_26_9, "
    "upper_band, lower_band, roc_10, atr_14, stochastic_14"
)

BAR_FEATURES = f"""WITH {FEATURES_CTE}
SELECT * FROM features"""

INDICATOR_BUNDLE = f"""WITH {FEATURES_CTE}
SELECT symbol, date, file_path, line_no, close, sma_15, ema_15, change, rsi_14, vwap_15, ema_12, ema_26, macd_12_26,
       ema_9, macd_hist_12_26_9, bb_mid, bb_stddev, upper_band, lower_band
FROM features"""

MACD_LINE = f"""WITH {FEATURES_CTE}
SELECT symbol, date, file_path, line_no, close, ema_12, ema_26, macd_12_26 FROM features"""

MACD_HISTOGRAM = f"""WITH {FEATURES_CTE}
SELECT symbol, date, file_path, line_no, close, ema_12, ema_26, macd_12_26, ema_9, macd_hist_12_26_9 FROM features"""

FIRST_BARS = f"""WITH {FEATURES_CTE}
SELECT {SUMMARY} FROM features
ORDER BY symbol, date ASC NULLS FIRST, file_path, line_no LIMIT 20"""

ETF_BAR_FEATURES = f"""WITH etf AS ({LOAD_ETF_FILES}),
{_features_cte('etf')}
SELECT {SUMMARY} FROM features"""

UNION_BAR_SOURCES = f"""WITH {CLEAN_CTE}, etf AS ({LOAD_ETF_FILES})
SELECT 'eod' AS source, symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM clean
UNION ALL
SELECT 'etf' AS source, symbol, date, low, open, volume, high, close, adj_close, file_path, line_no FROM etf"""

_MODEL = "sma_15, ema_15, rsi_14, vwap_15, macd_hist_12_26_9, upper_band, lower_band, roc_10, atr_14, stochastic_14"
ASSEMBLABLE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _MODEL.split(", "))

LABEL_BALANCE = f"""WITH {FEATURES_CTE}
SELECT symbol, count(*) AS n_rows, sum(label) AS n_up, sum(label) / count(*) AS up_share FROM features GROUP BY symbol"""

_NULL_COUNTS = ",\n       ".join(
    [f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}" for c in _MODEL.split(", ")]
    + [f"count(*) FILTER (WHERE NOT ({ASSEMBLABLE})) AS all_features"]
)

FEATURE_NULL_PROFILE = f"""WITH {FEATURES_CTE}, wide AS (
  SELECT symbol, count(*) AS n_rows,
       {_NULL_COUNTS}
  FROM features GROUP BY symbol)
""" + "\nUNION ALL\n".join(
    [f"SELECT symbol, '{c}' AS feature, n_rows, {c} AS n_missing FROM wide" for c in _MODEL.split(", ")]
    + ["SELECT symbol, 'all' AS feature, n_rows, all_features AS n_missing FROM wide"]
)

CROSS_SECTIONAL_RANK = f"""WITH {FEATURES_CTE}, r AS (SELECT * FROM features WHERE date IS NOT NULL AND roc_10 IS NOT NULL)
SELECT date, symbol, file_path, line_no, roc_10,
       CAST(rank() OVER (PARTITION BY date ORDER BY roc_10 DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY date) AS n,
       percent_rank() OVER (PARTITION BY date ORDER BY roc_10 DESC) AS pct_rank
FROM r"""

MARKET_BREADTH = f"""WITH {FEATURES_CTE}
SELECT f.date, i.market, count(*) AS n_rows,
       count(*) FILTER (WHERE change > 0) AS n_up, count(*) FILTER (WHERE change < 0) AS n_down,
       count(*) FILTER (WHERE change = 0) AS n_unchanged, count(*) FILTER (WHERE change IS NULL) AS n_first
FROM features f LEFT JOIN instruments i ON f.symbol = i.symbol
WHERE f.date IS NOT NULL GROUP BY f.date, i.market"""

FEATURES_WITH_INSTRUMENTS = f"""WITH {FEATURES_CTE}
SELECT f.file_path, f.line_no, f.symbol, f.date, f.close, f.label, f.roc_10, i.market, i.asset_class, i.sector, i.listed_on
FROM features f LEFT JOIN instruments i ON f.symbol = i.symbol"""

DATE_CUTOFF_SPLIT = f"""WITH {FEATURES_CTE}
SELECT file_path, line_no, symbol, date, CASE WHEN date < DATE '2016-01-04' THEN 'train' ELSE 'test' END AS side
FROM features WHERE date IS NOT NULL"""

WRITE_FEATURE_TABLE = f"""WITH {FEATURES_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, {SUMMARY} FROM features"""

AUC_HARD = f"""WITH {FEATURES_CTE}, s AS (
  SELECT count(*) FILTER (WHERE close > sma_15 AND label = 1) AS tp,
         count(*) FILTER (WHERE NOT close > sma_15 AND label = 1) AS fn,
         count(*) FILTER (WHERE NOT close > sma_15 AND label = 0) AS tn,
         count(*) FILTER (WHERE close > sma_15 AND label = 0) AS fp, count(*) AS n_rows
  FROM features WHERE {ASSEMBLABLE})
SELECT CASE WHEN tp + fn = 0 THEN 0e0 WHEN tn + fp = 0 THEN 1e0 ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2e0 END AS auc_hard,
       n_rows
FROM s"""

ASSEMBLE_FEATURES = f"""WITH {FEATURES_CTE}
SELECT file_path, line_no, symbol, date, label, [{_MODEL}] AS features FROM features WHERE {ASSEMBLABLE}"""

FEATURE_SUMMARY_STATS = f"""WITH {FEATURES_CTE}, a AS (SELECT * FROM features WHERE {ASSEMBLABLE})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({i + 1} AS INTEGER) AS position, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM a"
    for i, c in enumerate(_MODEL.split(", "))
)

_CELLS = ("low", "open", "volume", "high", "close", "adj_close")
_TYPED = {c: _cell(c).rsplit(" AS ", 1)[0] for c in _CELLS}

STRICT_BAR_LOAD = f"""SELECT file_path, line_no, {SYMBOL} AS symbol,
       CASE WHEN {SYMBOL} = '' THEN 'bad_file_name'
            WHEN date = 'Date' THEN 'header_line'
            WHEN {" OR ".join(f"{c} IS NULL" for c in _CELLS)} THEN 'short_line'
            WHEN {" OR ".join(f"({_TYPED[c]}) IS NULL OR isnan({_TYPED[c]})" for c in _CELLS)} THEN 'bad_number'
            WHEN {DMY.format(c='date')} IS NULL THEN 'bad_date'
            ELSE 'ok' END AS reason
FROM bar_lines"""
