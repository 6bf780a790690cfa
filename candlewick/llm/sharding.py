"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import packed, settled, unit_hash, unpacked, with_running_totals


def interleaved_shards(docs: DataFrame, n_shards: int, seed: int = 17, stratum: str = "source") -> DataFrame:
    """Deal the rows of ``docs`` into shards by proportional stratified interleaving.

    The rows of each source are shuffled by a seeded hash and ranked.  Sorting
    all rows by rank divided by source size spreads every source evenly over
    the whole order, and cutting that order into ``n_shards`` equal runs gives
    shards whose row counts differ by one at most and whose mixture of sources
    matches the whole.

    Adds ``shard`` (from 0) and ``slot``, the gapless position within the
    shard.  They replace columns of the same names.  Every row is placed: a
    NULL source is a source of its own, rows with NULL ids or texts count like
    others, and repeated rows take a place each.  Reruns over the same rows
    give the same shards.
    """
    spark = docs.sparkSession
    rows = docs.select(
        packed(docs).alias("row"),
        F.col(stratum).alias("stratum"),
        unit_hash(F.lit(seed), *(docs[c] for c, kind in docs.dtypes if "map<" not in kind)).alias("draw"),
    )
    sizes = settled(rows.groupBy("stratum").agg(F.count("*").alias("n")), "shard_sources")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    sizes = spark.createDataFrame([], "stratum string, n long") if not total else sizes
    keyed = sizes.select(F.col("stratum").alias("s"), "n", F.xxhash64("stratum", F.col("stratum").isNull()).alias("source_key"))
    rows = rows.join(keyed, F.col("stratum").eqNullSafe(F.col("s"))).drop("s", "stratum")
    rows = with_running_totals(rows, ["source_key"], "draw", ["draw"], total, rank=F.lit(1))
    rows = rows.withColumn("share", (F.col("rank") + 0.5) / F.col("n")).drop("rank", "n")
    rows = with_running_totals(rows, [], "share", ["share", "source_key"], total, place=F.lit(1))
    shard = F.expr(f"(place * {n_shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    placed = rows.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
    return unpacked(placed, "row", shard=F.col("shard").cast("int"), slot=F.col("slot").cast("long"))
