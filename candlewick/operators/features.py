"""The labelled feature table: clean bars plus the direction label and indicators.

All columns are window expressions over one series spec, added in two
``withColumns`` steps (lags first, because window functions cannot nest),
then finished in one projection.  Every distinct window aggregate appears
once, all windows share one exchange and one sort, and every step stays in
built-in, code-generated expressions.

:func:`add_features` partitions the windows by series.
:func:`add_features_split` first cuts each series into chunks of consecutive
positions with exact halo rows, so that a series of any length is spread over
many tasks.  The jobs on daily bars use the first for named symbols and the
second for the empty symbol.

Indicators are computed before any row filter: filtering first would change
the frames and therefore the values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.series import DAILY, SeriesSpec

PREV = "prev_close"
KEY_COLUMNS = ("symbol", "date", "file_path", "line_no")
NEXT_COLUMNS = ("next_close", "next_date")
BAR_COLUMNS = ("low", "open", "volume", "high", "close", "adj_close")

# The ten model features, in the order the model's vector uses.
MODEL_FEATURES = (
    "sma_15",
    "ema_15",
    "rsi_14",
    "vwap_15",
    "macd_hist_12_26_9",
    "upper_band",
    "lower_band",
    "roc_10",
    "atr_14",
    "stochastic_14",
)

BUNDLE_COLUMNS = (
    "sma_15",
    "ema_15",
    "change",
    "rsi_14",
    "vwap_15",
    "ema_12",
    "ema_26",
    "macd_12_26",
    "ema_9",
    "macd_hist_12_26_9",
    "bb_mid",
    "bb_stddev",
    "upper_band",
    "lower_band",
)

FEATURE_COLUMNS = ("label",) + BUNDLE_COLUMNS + ("roc_10", "atr_14", "stochastic_14")

# Compact view of the feature table: keys, close, label and the model features.
SUMMARY_COLUMNS = KEY_COLUMNS + ("close", "label") + MODEL_FEATURES


def with_previous_close(df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    return df.withColumn(PREV, ind.lagged("close", 1, series))


def _staged_columns(
    series: SeriesSpec,
    *,
    sma_n: int = 15,
    ema_n: int = 15,
    rsi_n: int = 14,
    vwap_n: int = 15,
    macd: tuple[int, int, int] = (12, 26, 9),
    bands: tuple[int, float] = (20, 2),
    roc_n: int | None = None,
    atr_n: int | None = None,
    stoch_n: int | None = None,
    mean_to_date=None,
) -> tuple[dict, dict, dict]:
    """Three column stages: lags, window aggregates, and the finishing projection.

    Each distinct window aggregate appears once (the expanding mean feeds all
    four blend EMAs, one mean and one deviation feed the bands), so Spark
    evaluates it once per row.  Names of the finished columns carry the
    periods, except the period-free Bollinger columns.  ``mean_to_date``
    replaces the expanding-mean window when the caller has it precomputed.
    """
    short, long, signal = macd
    bb_n, bb_k = bands
    lags = {PREV: ind.lagged("close", 1, series)}
    if roc_n is not None:
        lags[f"_back_{roc_n}"] = ind.lagged("close", roc_n, series)
    g, lo = ind.gain_loss_means(rsi_n, "close", PREV, series)
    pv, v = ind.weighted_sums(vwap_n, series=series)
    aggs = {
        f"sma_{sma_n}": ind.sma(sma_n, series=series),
        "_mean_to_date": ind.expanding_mean(series=series) if mean_to_date is None else mean_to_date,
        "_gain": g,
        "_loss": lo,
        "_pv": pv,
        "_v": v,
        "bb_mid": ind.sma(bb_n, series=series),
        "bb_stddev": ind.rolling_stddev(bb_n, series=series),
    }
    if atr_n is not None:
        aggs[f"atr_{atr_n}"] = ind.average_true_range(atr_n, prev=PREV, series=series)
    if stoch_n is not None:
        aggs["_hh"] = ind.highest(stoch_n, series=series)
        aggs["_ll"] = ind.lowest(stoch_n, series=series)

    m = F.col("_mean_to_date")
    ema_s, ema_l, ema_g = (ind.blend(m, PREV, p) for p in (short, long, signal))
    finish = {
        "label": ind.direction_label("close", PREV),
        f"sma_{sma_n}": F.col(f"sma_{sma_n}"),
        f"ema_{ema_n}": ind.blend(m, PREV, ema_n),
        "change": ind.change("close", PREV),
        f"rsi_{rsi_n}": ind.rsi_from("_gain", "_loss"),
        f"vwap_{vwap_n}": ind.vwap_from("_pv", "_v"),
        f"ema_{short}": ema_s,
        f"ema_{long}": ema_l,
        f"macd_{short}_{long}": ema_s - ema_l,
        f"ema_{signal}": ema_g,
        f"macd_hist_{short}_{long}_{signal}": (ema_s - ema_l) - ema_g,
        "bb_mid": F.col("bb_mid"),
        "bb_stddev": F.col("bb_stddev"),
        "upper_band": ind.band("bb_mid", "bb_stddev", bb_k, upper=True),
        "lower_band": ind.band("bb_mid", "bb_stddev", bb_k, upper=False),
    }
    if roc_n is not None:
        finish[f"roc_{roc_n}"] = ind.rate_of_change("close", f"_back_{roc_n}")
    if atr_n is not None:
        finish[f"atr_{atr_n}"] = F.col(f"atr_{atr_n}")
    if stoch_n is not None:
        finish[f"stochastic_{stoch_n}"] = ind.stochastic_from("close", "_hh", "_ll")
    return lags, aggs, finish


def apply_stages(df: DataFrame, series: SeriesSpec, keep: tuple[str, ...], **params) -> DataFrame:
    lags, aggs, finish = _staged_columns(series, **params)
    staged = df.withColumns(lags).withColumns(aggs)
    return staged.select(*keep, *[c.alias(name) for name, c in finish.items()])


# Rows that the bundle's frames and lags reach back: the widest frame is 20 rows (19 before).
LOOKBACK = 19
CHUNK_ROWS = 200_000


def _chunked(clean: DataFrame, series: SeriesSpec, chunk_rows: int, lookback: int) -> tuple[DataFrame, SeriesSpec]:
    """Rows of each series cut into chunks of about ``chunk_rows`` positions, with halos.

    Positions come from per-(series, first order value) counts, so a series
    of any length is cut without sorting it in one task: per-date aggregates
    are bounded by the calendar, not by the rows sharing a symbol.  A date's
    rows stay in one chunk, and chunk ``j`` holds the dates whose first
    position lies in ``[j * chunk_rows, (j + 1) * chunk_rows)``.

    A date is also copied, as halo rows (``_halo``), into every later chunk
    ``j`` whose range starts less than ``lookback`` positions after the
    date's last row.  Those copies are a contiguous run of rows just before
    the chunk and cover at least the ``lookback`` rows before its first row,
    so each frame and lag of a non-halo row sees exactly the rows it would
    see in the whole series; a date lands in at most ``lookback`` extra
    chunks.  Also attaches ``_mean_to_date``, the mean close of all rows
    dated on or before the row's date, and ``_last_part``, the series' last
    chunk.
    """
    keys = list(series.keys)
    t = series.order[0]
    # NULL first-order values form one group that sorts first; the key is
    # made non-NULL so joins on it are plain equi-joins.
    placeholder = F.lit("1970-01-01").cast(clean.schema[t].dataType)
    marked = clean.withColumns({"_tnull": F.col(t).isNull(), "_tkey": F.coalesce(F.col(t), placeholder)})
    group = keys + ["_tnull", "_tkey"]
    per_t = marked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.sum("close").alias("_s"))
    along = Window.partitionBy(*keys).orderBy(F.col("_tnull").desc(), F.col("_tkey").asc())
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    per_t = per_t.select(
        *group,
        (F.sum("_n").over(upto) - F.col("_n")).alias("_before"),
        F.sum("_n").over(upto).alias("_end"),
        (F.sum("_s").over(upto) / F.sum("_n").over(upto)).alias("_mean_to_date"),
    ).withColumn("_chunk", F.floor(F.col("_before") / F.lit(chunk_rows)))
    per_t = per_t.withColumn("_chunks", F.collect_set("_chunk").over(Window.partitionBy(*keys)))
    last = F.floor((F.col("_end") + F.lit(lookback - 1)) / F.lit(chunk_rows))
    later = F.when(last > F.col("_chunk"), F.array_intersect(F.sequence(F.col("_chunk") + 1, last), F.col("_chunks")))
    parts = per_t.select(
        *group,
        "_mean_to_date",
        "_chunk",
        F.array_max("_chunks").alias("_last_part"),
        F.explode(F.concat(F.array("_chunk"), F.coalesce(later, F.array().cast("array<bigint>")))).alias("_part"),
    ).withColumn("_halo", F.col("_part") != F.col("_chunk"))
    rows = marked.join(parts.drop("_chunk"), group).drop("_tnull", "_tkey")
    return rows, SeriesSpec(keys=tuple(keys) + ("_part",), order=series.order)


def add_features_split(
    clean: DataFrame,
    series: SeriesSpec = DAILY,
    *,
    roc_n: int = 10,
    atr_n: int = 14,
    stoch_n: int = 14,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """:func:`add_features` with long series cut into chunks, for skewed inputs.

    Same rows and values as :func:`add_features` (up to floating-point
    rounding of the expanding mean, which is summed per date first); the
    window work of one series is spread over ``ceil(rows / chunk_rows)``
    tasks instead of one.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    # the mean true range reads one close more than its frame has rows
    rows, chunk_series = _chunked(clean, series, chunk_rows, max(LOOKBACK, roc_n, atr_n, stoch_n))
    out = apply_stages(
        rows,
        chunk_series,
        tuple(clean.columns) + ("_halo",),
        roc_n=roc_n,
        atr_n=atr_n,
        stoch_n=stoch_n,
        mean_to_date=F.col("_mean_to_date"),
    )
    return out.filter(~F.col("_halo")).drop("_halo")


def named_and_shared(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars of named symbols, and bars of the empty symbol.

    A named symbol is one instrument, whose history the trading calendar
    bounds.  The empty symbol collects every file whose name yields no symbol,
    so only its series grows with the number of files and has to be cut.
    """
    shared = F.col("symbol").eqNullSafe("")
    return clean.filter(~shared), clean.filter(shared)


def with_indicators(
    clean: DataFrame,
    keep: tuple[str, ...],
    columns: Callable[[SeriesSpec, Column], dict[str, Column]],
    lookback: int = 1,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """The columns ``keep`` and the indicators that ``columns`` builds.

    ``columns`` gets the series to window over and the mean close to date, and
    may also use ``prev_close``.  ``lookback`` is the number of earlier rows
    that its frames and lags reach.
    """

    def apply(rows: DataFrame, series: SeriesSpec, mean_to_date: Column, *extra: str) -> DataFrame:
        built = columns(series, mean_to_date)
        return with_previous_close(rows, series).select(*keep, *extra, *[c.alias(name) for name, c in built.items()])

    named, shared = named_and_shared(clean)
    rows, chunks = _chunked(shared, DAILY, chunk_rows, lookback)
    cut = apply(rows, chunks, F.col("_mean_to_date"), "_halo").filter(~F.col("_halo")).drop("_halo")
    return apply(named, DAILY, ind.expanding_mean()).unionByName(cut)


def with_next_close(clean: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every bar with the close and date of the next bar in its series, NULL on the last one.

    In a cut series, the chunk that holds a row's successor also holds the row
    itself, as a halo row at the chunk's start.  That copy is the one kept.
    """
    named, shared = _followed(*named_and_shared(clean), chunk_rows)
    return named.unionByName(shared)


def _followed(named: DataFrame, shared: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    rows, chunks = _chunked(shared, DAILY, chunk_rows, 1)
    followed = rows.withColumns(
        {f"next_{c}": ind.leading(c, 1, chunks) for c in ("close", "date")} | {"_next_halo": F.lead("_halo").over(chunks.ordered())}
    )
    ends_series = F.col("_next_halo").isNull() & (F.col("_part") == F.col("_last_part"))
    cut = followed.filter(ends_series | ~F.col("_next_halo")).select(*shared.columns, *NEXT_COLUMNS)
    return named.withColumns({f"next_{c}": ind.leading(c, 1) for c in ("close", "date")}), cut


def indicator_bundle(clean: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Keys, close and the standard bundle (no label, ROC, ATR or stochastic)."""
    keep = KEY_COLUMNS + ("close",)
    named, shared = named_and_shared(clean)
    rows, chunks = _chunked(shared, DAILY, chunk_rows, LOOKBACK)
    cut = apply_stages(rows, chunks, keep + ("_halo",), mean_to_date=F.col("_mean_to_date")).filter(~F.col("_halo"))
    both = apply_stages(named, DAILY, keep).unionByName(cut.drop("_halo"))
    return both.select(*keep, *BUNDLE_COLUMNS)


def add_features(
    clean: DataFrame,
    series: SeriesSpec = DAILY,
    *,
    roc_n: int = 10,
    atr_n: int = 14,
    stoch_n: int = 14,
) -> DataFrame:
    """Append the label, the bundle, ROC, ATR and stochastic to every row.

    No row is added or removed.  The helper ``prev_close`` is dropped;
    ``change`` and the three blend EMAs stay, as the model job keeps them.
    """
    return apply_stages(
        clean, series, tuple(clean.columns), roc_n=roc_n, atr_n=atr_n, stoch_n=stoch_n
    )


def bar_features(clean: DataFrame, chunk_rows: int = CHUNK_ROWS, following: bool = False) -> DataFrame:
    """The labelled feature table of daily bars, in its documented column order.

    Named symbols take one shuffle and one sort; the series of the empty
    symbol is cut into chunks (:func:`named_and_shared`).  With ``following``,
    the columns of :func:`with_next_close` come from the same sorted series.
    """
    named, shared = named_and_shared(clean)
    if following:
        named, shared = _followed(named, shared, chunk_rows)
    out = add_features(named).unionByName(add_features_split(shared, chunk_rows=chunk_rows))
    return out.select(*KEY_COLUMNS, *BAR_COLUMNS, *FEATURE_COLUMNS, *(NEXT_COLUMNS if following else ()))


def first_bars(features: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by symbol and series order, for inspection.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps its best ``n`` rows and only those reach the final merge, so
    nothing is sorted globally.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    return features.orderBy(
        F.col("symbol").asc(),
        F.col("date").asc_nulls_first(),
        F.col("file_path").asc(),
        F.col("line_no").asc(),
    ).limit(n)
