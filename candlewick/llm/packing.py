"""Packing documents into training sequences of one length with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.cutting_stock import whole_patterns
from candlewick.llm.frames import settled, unit_hash, with_running_totals
from candlewick.llm.vocabulary import token_ids

#: Lengths are rounded up to this part of a sequence, so the linear program is small for any corpus.
UNITS = 256
#: Documents of fewer units aren't worth a place in a pattern.
LEAST_UNITS = 4


def tail_starts(length: int) -> list[int]:
    """Where sequences begin that hold the last ``length`` tokens without padding: their sizes are powers of two."""
    sizes = [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]
    return np.cumsum([0, *sizes]).tolist()


def placed_lengths(lengths: DataFrame, capacity: int, padding: float) -> DataFrame:
    """Cut and place documents, given as ``row`` (unique) and ``n`` tokens (1 at least).

    Returns ``row``, ``start``, ``length`` and ``sequence_id`` per piece.
    """
    rows = lengths.select("row", "n", F.floor((F.col("n") - 1) / capacity).alias("full"), unit_hash("row").alias("spread"))
    rows = rows.withColumn("length", F.col("n") - F.col("full") * capacity)
    unit = -(-capacity // UNITS)
    width = F.ceil(F.col("length") / unit)
    rows = rows.withColumn("width", F.when(width >= LEAST_UNITS, width).otherwise(0))
    histogram = rows.groupBy("width").agg(F.count("*").alias("n"), F.sum("full").alias("full")).orderBy("width").collect()
    if not histogram:
        return rows.select("row", F.lit(0).cast("long").alias("start"), "length", F.lit(0).cast("long").alias("sequence_id"))
    widths, demand = (np.array([r[c] for r in histogram]) for c in ("width", "n"))
    total, n_full = int(demand.sum()), sum(r.full for r in histogram)
    slots, n_patterns = [], n_full
    before = np.zeros(len(widths), int)
    for pattern, uses in whole_patterns(widths, np.where(widths > 0, demand, 0), capacity // unit, padding):
        for k in np.flatnonzero(pattern).tolist():
            slots.append((int(widths[k]), int(before[k]), int(before[k] + uses * pattern[k]), int(pattern[k]), n_patterns))
            before[k] += uses * pattern[k]
        n_patterns += uses

    spark = lengths.sparkSession
    ranked = with_running_totals(rows, ["width"], "spread", ["spread", "row"], total, rank=F.lit(1))
    slots = spark.createDataFrame(slots, "w long, first long, past long, each long, sequence long")
    # at most a few hundred patterns of a few widths each, however many documents there are
    fits = (F.col("width") == F.col("w")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    ranked = settled(ranked.join(F.broadcast(slots), fits, "left"), "packing_ranks")
    start = F.col("full") * capacity
    in_pattern = F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))
    whole = ranked.where("sequence is not null").select("row", start.alias("start"), "length", in_pattern.alias("sequence_id"))

    # documents longer than a sequence fill whole ones first
    long = with_running_totals(ranked.where("full > 0").select("row", "full", "spread"), [], "spread", ["spread", "row"], total, sequence=F.col("full"))
    long = long.select("row", F.col("sequence"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("k"))
    whole = whole.union(long.select("row", F.col("k") * capacity, F.lit(capacity).cast("long"), F.col("sequence") + F.col("k")))

    # the others lie end to end and are cut where a sequence ends
    rest = ranked.where("sequence is null").select("row", "length", "spread", start.alias("start"))
    n_rest = rest.agg(F.sum("length")).first()[0] or 0
    rest = with_running_totals(rest, [], "spread", ["spread", "row"], total, at=F.col("length"))
    n_whole = n_rest // capacity
    starts = F.array(*(F.lit(n_whole * capacity + s).cast("long") for s in tail_starts(n_rest % capacity)))
    sequence_at = lambda at: F.when(at < n_whole * capacity, F.floor(at / capacity)).otherwise(
        n_whole - 1 + F.size(F.filter(starts, lambda s: s <= at))
    )
    begin_of = lambda k: F.when(k <= n_whole, k * capacity).otherwise(F.get(starts, (k - n_whole).cast("int")))
    end = F.col("at") + F.col("length")
    parts = rest.withColumn("k", F.explode(F.sequence(sequence_at(F.col("at")).cast("long"), sequence_at(end - 1).cast("long"))))
    first, past = F.greatest("at", begin_of(F.col("k"))), F.least(end, begin_of(F.col("k") + 1))
    parts = parts.select("row", F.col("start") + first - F.col("at"), past - first, F.col("k") + n_patterns)
    return whole.union(parts)


def packed_sequences(docs: DataFrame, vocabulary_file: str, capacity: int = 4096, end: int = 2, padding: float = 0.02) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    A document is the ids of its text and then ``end``; a NULL text is empty.
    What exceeds a sequence fills whole sequences first.  For the remainders,
    a linear program over a histogram of their lengths finds patterns, that
    is, lengths that fill a sequence together, and documents take the places
    of the patterns by rank.  Very short documents, and the few that fit into
    no good pattern, are laid end to end and cut where a sequence ends.
    ``padding`` is the share of a sequence that may stay empty to keep
    documents whole.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Every
    token lies in exactly one piece.  Sequences that aren't full are to be
    padded to ``capacity``, but for those whose size is a power of two.
    Repeated rows and rows without an id are documents like any other.
    """
    ids = token_ids(F.col("text"), vocabulary_file, end)
    tokens = settled(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", ids.alias("ids")), "packing_tokens", "zstd")
    lengths = settled(tokens.select("row", (F.octet_length("ids") / 4).cast("long").alias("n")), "packing_lengths")
    before = Window.partitionBy("sequence_id").orderBy("row", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed_lengths(lengths, capacity, padding)
    pieces = pieces.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    places = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("p"))
    both = tokens.join(places, "row").select("doc_id", "ids", F.explode("p").alias("p"))
    part = F.substring(F.col("ids"), (F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return both.select(
        "doc_id",
        "p.start",
        "p.length",
        part.alias("ids"),
        (F.octet_length("ids") / 4).cast("long").alias("doc_tokens"),
        "p.sequence_id",
        "p.offset",
    )
