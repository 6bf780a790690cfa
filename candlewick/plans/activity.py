"""Jobs that set trades against daily closes and report trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import session
from candlewick.operators import activity
from candlewick.operators.prints import daily_bars, dedupe_prints
from candlewick.plans.returns import merged_bars
from candlewick.sources.tables import read_table


def trade_moves_from_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade's move from the latest earlier close; days without a bar file take the close of their trades."""
    # dealt out first, so that no task sorts a whole file split to drop the few replays in it
    prints = dedupe_prints(read_table(spark, tables_dir, "trade_prints").repartition("print_id"))
    delivered = merged_bars(spark, tables_dir).select("symbol", "date", "close")
    traded = daily_bars(prints).select("symbol", "date", "close").join(delivered, ["symbol", "date"], "left_anti")
    return activity.moves_from_close(prints, delivered.unionByName(traded))


def trading_activity_rollup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one summary per day and market in ``output_dir`` and answer all periods from these."""
    output_dir = output_dir or session.run_dir(spark, "trading_activity")
    prints, instruments = (read_table(spark, tables_dir, t) for t in ("trade_prints", "instruments"))
    activity.daily_summaries(prints, instruments).write.parquet(output_dir)
    return activity.activity_rollup(spark.read.parquet(output_dir))
