"""Daily and one-minute bars maintained from the trade feed with Structured Streaming.

Both jobs put an event-time watermark on ``trade_ts`` before anything else,
drop replayed messages with ``dropDuplicatesWithinWatermark`` (state per
``print_id`` is kept only while the watermark can still admit a copy), and
aggregate with the same partial-aggregate functions as the batch bars.

* Daily bars use update mode: every micro-batch emits the days it changed,
  and the sink keeps, per (symbol, date), the row from the latest batch.  Rows
  lie in buckets of days (:mod:`candlewick.sources.bucketed`), so a batch
  rewrites the few days that can still change and no others.  A batch that
  is replayed after a restart replaces its own rows.
* Minute bars use append mode: a minute is emitted once, when the watermark
  passes its end, and never revised; the file sink's commit log makes the
  output exactly-once across restarts.

Offsets and state live in the checkpoint folder, which must be on storage
every executor reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.prints import PRINT_COLUMNS, _ohlcv, instant_date, instant_wall_clock, tradable, wall_clock_instant
from candlewick.sources import bucketed

DAILY = "symbol string, date date, open double, high double, low double, close double, volume long, n_prints long"
DAILY_COLUMNS = tuple(c.split()[0] for c in DAILY.split(", "))
MINUTE_COLUMNS = ("symbol", "minute_start", "open", "high", "low", "close", "volume", "vwap", "n_prints")


def _deduped(prints: DataFrame, lateness: str) -> DataFrame:
    """Prints with an event-time column, a watermark on it, and replays dropped."""
    return (
        prints.select(*PRINT_COLUMNS, wall_clock_instant("trade_ts").alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["print_id"])
    )


def daily_bar_stream(prints: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming daily bars (update mode) from a streaming DataFrame of prints."""
    bars = (
        tradable(_deduped(prints, lateness))
        .groupBy("symbol", F.window("event_time", "1 day").alias("day"))
        .agg(*_ohlcv(with_vwap=False))
    )
    return bars.select("symbol", instant_date(F.col("day.start")).alias("date"), *DAILY_COLUMNS[2:])


def minute_bar_stream(prints: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Streaming one-minute bars (append mode) from a streaming DataFrame of prints."""
    bars = (
        tradable(_deduped(prints, lateness))
        .groupBy("symbol", F.window("event_time", "1 minute").alias("minute"))
        .agg(*_ohlcv(with_vwap=True))
    )
    return bars.select(
        "symbol", instant_wall_clock(F.col("minute.start")).alias("minute_start"), *MINUTE_COLUMNS[2:]
    )


def start_daily_bars(prints: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`daily_bar_stream` into the table in ``sink_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = bucketed.latest_version(spark, sink_dir)
        # written first, as the bars come from the stream's state and are read several times
        folder = bucketed.new_folder(base)
        batch.write.parquet(f"{sink_dir}/batches/{folder}")
        batch = spark.read.schema(DAILY).parquet(f"{sink_dir}/batches/{folder}")
        bucket = bucketed.bucket_of(F.col("date"))
        buckets = [r[0] for r in batch.select(bucket).distinct().collect()]
        if buckets:
            stored = bucketed.read_buckets(spark, f"{sink_dir}/bars", base, DAILY, buckets)
            changed = batch.select(F.col("symbol").alias("s"), F.col("date").alias("d"))
            same = F.col("symbol").eqNullSafe(F.col("s")) & (F.col("date") == F.col("d"))
            rows = stored.join(changed, same, "left_anti").unionByName(batch)
            bucketed.write_buckets(rows.withColumn("bucket", bucket), f"{sink_dir}/bars", folder)
            bucketed.commit(spark, sink_dir, base.updated(buckets, folder))

    writer = (
        daily_bar_stream(prints)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_bars(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current daily bars in a sink written by :func:`start_daily_bars`; none before its first batch."""
    return bucketed.read_buckets(spark, f"{sink_dir}/bars", bucketed.latest_version(spark, sink_dir), DAILY)


def start_minute_bars(prints: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run :func:`minute_bar_stream` into a Parquet file sink in append mode."""
    writer = (
        minute_bar_stream(prints)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_minute_bars(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).select(*MINUTE_COLUMNS)
