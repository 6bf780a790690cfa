"""Returns, risk and market sensitivity of instruments.

The operators take one bar per symbol and date, so a symbol's series is
bounded by the trading calendar and a market's day by the symbol master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_returns(daily: DataFrame) -> DataFrame:
    """Adjusted close and its relative change from the symbol's previous bar.

    Bars whose adjusted close is infinite or not positive are left out.
    ``daily_return`` is NULL on a symbol's first bar.
    """
    valid = daily.filter((F.col("adj_close") > 0) & (F.col("adj_close") < F.lit(float("inf"))))
    previous = F.lag("adj_close").over(Window.partitionBy("symbol").orderBy("date"))
    return valid.select("symbol", "date", "adj_close", (F.col("adj_close") / previous - 1).alias("daily_return"))


def risk_return(returns: DataFrame) -> DataFrame:
    """Per symbol: total return, volatility of daily returns and deepest fall from a peak."""
    to_date = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    fall = 1 - F.col("adj_close") / F.max("adj_close").over(to_date)
    return (
        returns.withColumn("_fall", fall)
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("n_days"),
            (F.max_by("adj_close", "date") / F.min_by("adj_close", "date") - 1).alias("total_return"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max("_fall").alias("max_drawdown"),
        )
    )


def market_beta(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Beta and correlation of each symbol with the mean return of its market's other symbols.

    The others' sum adds up the symbols before and after this one.  Taking the
    symbol's own return off the market's total would leave rounding errors,
    which look like movement where the others never move.  Symbols without a
    market are left out.
    """
    markets = instruments.groupBy("symbol").agg(F.min("market").alias("market")).filter(F.col("market").isNotNull())
    rows = returns.filter(F.col("daily_return").isNotNull()).join(markets, "symbol")
    day = Window.partitionBy("market", "date")
    before, after = (
        F.coalesce(F.sum("daily_return").over(day.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        for order in (F.col("symbol").asc(), F.col("symbol").desc())
    )
    others = F.count(F.lit(1)).over(day) - 1
    pairs = rows.select("symbol", "market", "daily_return", F.try_divide(before + after, others).alias("peers"))
    peers_vary = F.min("peers") < F.max("peers")
    both_vary = peers_vary & (F.min("daily_return") < F.max("daily_return"))
    # corr() fails under ANSI rules where a side never varies
    spread = F.stddev_pop("daily_return") * F.stddev_pop("peers")
    ratio = F.try_divide(F.covar_pop("daily_return", "peers"), spread)
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return (
        pairs.filter(F.col("peers").isNotNull())
        .groupBy("symbol", "market")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.when(peers_vary, F.try_divide(F.covar_pop("daily_return", "peers"), F.var_pop("peers"))).alias("beta"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def price_runs(daily: DataFrame) -> DataFrame:
    """Per symbol: its longest run of rising closes and its longest run of falling ones, the earliest of equal ones.

    An unchanged close ends a run and belongs to none.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    before = F.lag("close").over(by_date)
    move = F.when(F.col("close") > before, 1).when(F.col("close") < before, -1).otherwise(0)
    rows = daily.select("symbol", "date", move.alias("move"), before.alias("before"))
    turn = (F.col("move") != F.coalesce(F.lag("move").over(by_date), F.lit(0))).cast("int")
    rows = rows.withColumn("turn", turn).withColumn("run", F.sum("turn").over(by_date))
    runs = rows.groupBy("symbol", "run", "move").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("start"), F.max("date").alias("end")
    )
    columns, best = [F.col("symbol")], {}
    for name, sign in (("up", 1), ("down", -1)):
        longest = F.min(F.when(F.col("move") == sign, F.struct((-F.col("days")).alias("n"), "start", "end")))
        best[name] = longest.alias(name)
        columns += [F.coalesce(-F.col(f"{name}.n"), F.lit(0)).cast("long").alias(f"{name}_days")]
        columns += [F.col(f"{name}.{x}").alias(f"{name}_{x}") for x in ("start", "end")]
    return runs.groupBy("symbol").agg(*best.values()).select(*columns)


def level_shifts(daily: DataFrame, slack: float = 1.0, limit: float = 10.0) -> DataFrame:
    """Days on which a symbol's price level has shifted far beyond its usual moves.

    Two sums of standardised log returns, one for each direction, lose
    ``slack`` a day and never fall below 0; a shift is where one passes
    ``limit``.  Such a sum is the running total less its least value so far,
    so windows find it without a loop.  ``onset_date`` is the first day since
    the sum was last 0 and ``factor`` the change of price since the day before.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    so_far, whole = by_date.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("symbol")
    rows = daily.where((F.col("close") > 0) & (F.col("close") < F.lit(float("inf")))).select("symbol", "date", "close")
    rows = rows.withColumn("r", F.log(F.col("close") / F.lag("close").over(by_date)))
    rows = rows.withColumn("off", F.col("r") - F.avg("r").over(whole))
    rows = rows.withColumn("usual", F.avg(F.abs("off")).over(whole)).withColumn("next_date", F.lead("date").over(by_date))
    found = []
    for name, sign in (("up", 1), ("down", -1)):
        step = F.coalesce(sign * F.col("off") / F.col("usual") - slack, F.lit(0.0))
        sums = rows.where("usual >= 1e-12").withColumn("total", F.sum(step).over(so_far))
        sums = sums.withColumn("level", F.col("total") - F.min("total").over(so_far))
        zero = F.when(F.col("level") == 0, F.struct("close", "next_date"))
        sums = sums.withColumns({"base": F.last(zero, ignorenulls=True).over(so_far), "before": F.lag("level").over(by_date)})
        shifts = sums.where((F.col("level") > limit) & (F.col("before") <= limit))
        factor = F.col("close") / F.col("base.close")
        found.append(
            shifts.select("symbol", F.lit(name).alias("direction"), "date", F.col("base.next_date").alias("onset_date"), factor.alias("factor"))
        )
    return found[0].unionByName(found[1])
