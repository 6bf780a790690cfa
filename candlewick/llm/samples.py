"""Bounded, repeatable samples of texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_sample(docs: DataFrame, by: str, per_value: int, labels: DataFrame | None = None, longest: int | None = None) -> DataFrame:
    """Up to ``per_value`` different texts for each value of ``by``.

    ``by`` is a column of ``docs``, or of ``labels``, which is then matched by
    ``doc_id``.  The texts of a value fall into ``per_value`` buckets by hash,
    and each bucket gives the text with the smallest hash, so copies count
    once and the choice doesn't depend on how rows are stored.  Only hashes
    are joined and aggregated; the chosen texts are then fetched by their
    hashes, which are at most ``per_value`` for each value and so may be
    broadcast.  Texts of more than ``longest`` characters are taken only where
    a bucket has no other.  Rows with a NULL text or value are left out.  Returns ``by``
    and ``text``.
    """
    hashed = docs.where(F.col("text").isNotNull()).withColumn("h", F.xxhash64("text"))
    hashed = hashed.withColumn("long", F.length("text") > longest if longest else F.lit(False))
    marked = hashed.select("doc_id", "h", "long").join(labels.select("doc_id", by), "doc_id") if labels else hashed.select("h", "long", by)
    marked = marked.where(F.col(by).isNotNull())
    chosen = marked.groupBy(by, F.pmod("h", F.lit(per_value)).alias("bucket")).agg(F.min(F.struct("long", "h")).alias("first")).select(by, "first.h")
    return hashed.select("h", "text").join(F.broadcast(chosen), "h").dropDuplicates([by, "h"]).select(by, "text")
