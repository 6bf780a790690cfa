"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import settled


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) is connected to.

    Alternates two steps until the edges stop changing.  The large-star step
    links each node's larger neighbours to its smallest one; the small-star
    step does so with its smaller neighbours.  Every component ends as a star
    around its smallest node, after a number of rounds that grows with the
    logarithm of its size.  Each round is written to the shared folder.

    Returns ``node`` and ``component``, a row per node that has an edge to
    another node.  Edges with a NULL end or from a node to itself don't count.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    down = settled(down, job)
    before = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = settled(small.union(least).distinct(), job)
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select("b", "b").distinct()
    )
