"""Trade prints: de-duplication, daily and minute bars, and feed reports.

A feed replays messages (exact copies with the same ``print_id``), delivers
some prints late, and concentrates a large share of prints on a few symbols.
The operators are built so that none of that puts a hot group into one task:

* de-duplication is an aggregation by ``print_id`` whose partial aggregate
  runs before the shuffle, and ``print_id`` values are spread evenly;
* bars are aggregations by (symbol, day) or (symbol, minute) made only of
  functions with partial aggregates (min/max, ``min_by``/``max_by``, sums,
  counts), so each task ships one row per group, however hot the symbol;
* approximate counts and quantiles use mergeable sketches
  (HyperLogLog++ and the percentile sketch) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRINT_COLUMNS = ("print_id", "symbol", "trade_ts", "price", "size", "venue", "cond", "received_ts")


def trade_date(ts: str = "trade_ts") -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(F.col(ts))


def minute_start(ts: str = "trade_ts") -> Column:
    """The timestamp truncated to its minute, staying without time zone.

    Built from the fields so no session time zone is involved.
    """
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: str = "trade_ts") -> Column:
    """A timestamp without time zone as the instant with the same UTC wall clock.

    Event-time watermarks and windows need a TIMESTAMP; reading the wall
    clock as UTC keeps days and minutes aligned with the wall clock and
    involves no session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col(ts))
    return F.timestamp_micros(micros)


def instant_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: back to a timestamp without time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def instant_date(instant: Column) -> Column:
    """Calendar date of an instant made by :func:`wall_clock_instant`."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def dedupe_prints(prints: DataFrame, with_copies: bool = False, upto: str = "cond") -> DataFrame:
    """One row per ``print_id``: the copy received first (ties broken by the other columns).

    ``min`` over a struct led by ``received_ts`` picks that copy and has a
    partial aggregate, so replays collapse map-side.  ``with_copies`` adds
    ``n_copies``, the number of rows that shared the id.  ``upto`` names the
    last of ``PRINT_COLUMNS`` that the caller needs; later ones are neither
    read nor returned.  Ties are broken in column order, so this doesn't change
    the values of the others.
    """
    wanted = PRINT_COLUMNS[: PRINT_COLUMNS.index(upto) + 1] + ("received_ts",)
    rest = wanted[1:-1]
    first = F.min(F.struct("received_ts", *rest)).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias("n_copies")] if with_copies else [])
    out = prints.groupBy("print_id").agg(*aggs)
    cols = [F.col("print_id")] + [F.col(f"_first.{c}").alias(c) for c in wanted[1:]]
    if with_copies:
        cols.append(F.col("n_copies"))
    return out.select(*cols)


def tradable(prints: DataFrame) -> DataFrame:
    """Prints that count toward bars: a positive price; a NULL size counts as 0."""
    return prints.filter(F.col("price").isNotNull() & (F.col("price") > 0)).withColumn(
        "size", F.coalesce(F.col("size"), F.lit(0).cast("long"))
    )


def _ohlcv(with_vwap: bool) -> list[Column]:
    seq = F.struct("trade_ts", "print_id")
    aggs = [
        F.min_by("price", seq).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", seq).alias("close"),
        F.sum("size").alias("volume"),
    ]
    if with_vwap:
        aggs.append(F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"))
    aggs.append(F.count(F.lit(1)).alias("n_prints"))
    return aggs


def daily_bars(deduped: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and print count per symbol and trade date."""
    return (
        tradable(deduped)
        .withColumn("date", trade_date())
        .groupBy("symbol", "date")
        .agg(*_ohlcv(with_vwap=False))
    )


def minute_bars(deduped: DataFrame) -> DataFrame:
    """One-minute bars with volume-weighted price; minutes without prints have no row."""
    return (
        tradable(deduped)
        .withColumn("minute_start", minute_start())
        .groupBy("symbol", "minute_start")
        .agg(*_ohlcv(with_vwap=True))
    )


def daily_vwap(deduped: DataFrame) -> DataFrame:
    """Volume-weighted average price and volume per symbol and date."""
    return (
        tradable(deduped)
        .withColumn("date", trade_date())
        .groupBy("symbol", "date")
        .agg(
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"),
            F.sum("size").alias("volume"),
        )
    )


def venue_share(deduped: DataFrame) -> DataFrame:
    """Each venue's share of a symbol's daily volume (a NULL venue is its own group).

    Volume is summed per (symbol, date, venue) first; the day total is then a
    window over those few rows per (symbol, date).
    """
    per_venue = (
        tradable(deduped)
        .withColumn("date", trade_date())
        .groupBy("symbol", "date", "venue")
        .agg(F.sum("size").alias("volume"))
    )
    day_total = F.sum("volume").over(Window.partitionBy("symbol", "date"))
    return per_venue.select(
        "symbol",
        "date",
        "venue",
        "volume",
        F.try_divide(F.col("volume").cast("double"), F.when(day_total != 0, day_total.cast("double"))).alias("share"),
    )


def late_print_report(prints: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per symbol and date: prints, late prints, worst delay and replayed copies.

    Delay is ``received_ts - trade_ts`` of the first-received copy.
    """
    first = dedupe_prints(prints, with_copies=True, upto="trade_ts")
    delay = F.timestamp_diff("MICROSECOND", F.col("trade_ts"), F.col("received_ts")) / F.lit(1e6)
    return (
        first.withColumn("delay", delay)
        .withColumn("date", trade_date())
        .groupBy("symbol", "date")
        .agg(
            F.count(F.lit(1)).alias("n_prints"),
            F.count_if(F.col("delay") > F.lit(threshold_seconds)).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
            F.sum(F.col("n_copies") - F.lit(1)).alias("n_replayed"),
        )
    )


def approx_distinct_prints(prints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``print_id`` count per symbol and date, without de-duplicating.

    HyperLogLog++ sketches merge across tasks; replays add nothing to a sketch.
    """
    return (
        prints.withColumn("date", trade_date())
        .groupBy("symbol", "date")
        .agg(F.approx_count_distinct("print_id", rsd).alias("approx_prints"))
    )


def approx_size_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of trade size per symbol."""
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return (
        deduped.filter(F.col("size").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )
