"""Cross-sectional views and joins with the symbol master.

Joins with ``instruments`` are plain equi-joins on the exact symbol.  The
symbol master is one row per listed instrument; Spark broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (statically
from file statistics, or at run time under adaptive execution) and falls
back to a sort-merge join when it is not, so nothing is broadcast on an
unchecked assumption.  Where a report needs only per-symbol counts, it
aggregates before joining so the join sees one row per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.features import with_indicators


def cross_sectional_rank(features: DataFrame, signal: str = "roc_10") -> DataFrame:
    """Rank instruments against each other per date by ``signal`` (descending; ties share a rank).

    ``pct_rank = (rank - 1) / (n - 1)`` and 0 when a date has one row.
    """
    rows = features.filter(F.col("date").isNotNull() & F.col(signal).isNotNull())
    by_date = Window.partitionBy("date").orderBy(F.col(signal).desc())
    return rows.select(
        "date",
        "symbol",
        "file_path",
        "line_no",
        signal,
        F.rank().over(by_date).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("date")).alias("n"),
        F.percent_rank().over(by_date).alias("pct_rank"),
    )


def top_movers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bars per date with the largest percent gain over the previous close.

    The previous close comes from the whole series (undated rows included),
    then undated rows and rows without a change are left out.  The per-date
    limit is a ``row_number() <= k`` filter, which Spark plans as a
    window-group limit: each task keeps at most ``k`` rows per date before the
    shuffle by date.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pct = F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * F.lit(100.0)
    moves = with_indicators(
        clean, ("date", "symbol", "file_path", "line_no", "close"), lambda series, mean: {"pct_change": pct}
    ).filter(F.col("date").isNotNull() & F.col("pct_change").isNotNull())
    order = Window.partitionBy("date").orderBy(
        F.col("pct_change").desc(), F.col("symbol"), F.col("file_path"), F.col("line_no")
    )
    ranked = moves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "date", F.col("rank").cast("int").alias("rank"), "symbol", "file_path", "line_no", "close", "pct_change"
    )


def market_breadth(features: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per date and listing market: advancing, declining, unchanged and first bars.

    The market is joined first, so that partial aggregation reduces each
    task's rows to one per date and market before the shuffle.
    """
    chg = F.col("change")
    master = instruments.select("symbol", "market")
    rows = features.filter(F.col("date").isNotNull()).select("date", "symbol", "change").join(master, "symbol", "left")
    return rows.groupBy("date", "market").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(chg > 0).alias("n_up"),
        F.count_if(chg < 0).alias("n_down"),
        F.count_if(chg == 0).alias("n_unchanged"),
        F.count_if(chg.isNull()).alias("n_first"),
    )


def with_instruments(features: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every feature row with its instrument's market, asset class, sector and listing date."""
    master = instruments.select("symbol", "market", "asset_class", "sector", "listed_on")
    return features.join(master, "symbol", "left").select(
        "file_path",
        "line_no",
        "symbol",
        "date",
        "close",
        "label",
        "roc_10",
        "market",
        "asset_class",
        "sector",
        "listed_on",
    )


def orphan_symbols(bar_symbols: DataFrame, print_symbols: DataFrame, instruments: DataFrame) -> DataFrame:
    """Symbols of bars and prints that the symbol master does not know, with row counts.

    Each source is counted per symbol first, so the anti-join sees one row per symbol.
    """
    master = instruments.select("symbol")
    bars = bar_symbols.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("bars"))
    prints = print_symbols.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("prints"))
    both = bars.unionByName(prints)
    return both.join(master, "symbol", "left_anti").select("symbol", "source", "n_rows")


def bars_outside_listing(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Dated clean bars before the instrument's listing or after its delisting."""
    master = instruments.select("symbol", "listed_on", "delisted_on")
    rows = clean.filter(F.col("date").isNotNull()).join(master, "symbol", "inner")
    reason = (
        F.when(F.col("listed_on").isNotNull() & (F.col("date") < F.col("listed_on")), F.lit("before_listing"))
        .when(F.col("delisted_on").isNotNull() & (F.col("date") > F.col("delisted_on")), F.lit("after_delisting"))
    )
    return (
        rows.select("file_path", "line_no", "symbol", "date", "listed_on", "delisted_on", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
