"""Trades against earlier closes, and trading activity from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.prints import trade_date

#: Size of the distinct-count sketches: 2**13 registers, about 1.2% standard error.
SKETCH_BITS = 13
INFINITE = float("inf")


def moves_from_close(deduped: DataFrame, closes: DataFrame) -> DataFrame:
    """Each print with the latest close (``symbol``, ``date``, ``close``) of its symbol before the print's day.

    All prints of a symbol and day share that close.  So it is looked up once
    for each such pair, in a series that the trading calendar bounds, and the
    prints are then joined to it by symbol and day.
    """
    prints = deduped.select("print_id", "symbol", "trade_ts", "price", trade_date().alias("day"))
    valid = closes.where((F.col("close") > 0) & (F.col("close") < F.lit(INFINITE)))
    known = valid.select("symbol", F.col("date").alias("day"), F.struct("date", "close").alias("bar"))
    asked = prints.select("symbol", "day").distinct().withColumn("bar", F.lit(None).cast(known.schema["bar"].dataType))
    earlier = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    both = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    found = both.withColumn("last", F.max("bar").over(earlier)).where("asked").select("symbol", "day", "last")
    price, close = F.col("price"), F.col("last.close")
    move = F.when((price > 0) & (price < F.lit(INFINITE)), (price - close) / close * 100)
    return prints.join(found, ["symbol", "day"], "left").select(
        "print_id", "symbol", "trade_ts", "price", F.col("last.date").alias("close_date"), close.alias("prev_close"), move.alias("pct_move")
    )


def daily_summaries(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per day and market, sketches of the different trades and symbols; repeated messages change nothing."""
    rows = prints.select(trade_date().alias("day"), "symbol", "print_id").join(instruments.select("symbol", "market"), "symbol", "left")
    return rows.groupBy("day", "market").agg(
        F.hll_sketch_agg("print_id", SKETCH_BITS).alias("trades"), F.hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols")
    )


def activity_rollup(summaries: DataFrame) -> DataFrame:
    """Different trades and symbols per day, month and overall, by market and in total, from daily summaries alone."""
    starts = (("day", F.col("day")), ("month", F.trunc("day", "month")), ("all", F.lit(None).cast("date")))
    groups = [
        F.struct(F.lit(period).alias("period"), start.alias("start"), F.lit(scope).alias("scope"), market.alias("market"))
        for period, start in starts
        for scope, market in (("market", F.col("market")), ("total", F.lit(None).cast("string")))
    ]
    merged = summaries.withColumn("g", F.explode(F.array(*groups))).groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("approx_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
    )
    return merged.select("g.*", "approx_trades", "approx_symbols")
