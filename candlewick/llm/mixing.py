"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import packed, settled, unit_hash, unpacked, with_running_totals

#: The words of a text are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Share the words of all sources by weight, at most ``max_copies`` times a source's own.

    ``sizes`` has a row per source: ``source``, ``n`` rows, ``source_size``
    words.  Sources take the weights in turn by code point, NULL last.  What a
    capped source can't take goes to the others by weight.  With the sources
    sorted by cap over weight, those that reach their cap come first, so
    running sums find the common level of the rest.

    Windows here run over one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    table = table.withColumn("cap", F.col("source_size") * max_copies)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    table = table.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    capped = F.col("cap") <= F.col("weight") * F.col("level")
    level = F.min(F.when(~capped, F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"]
    target = F.when(capped, F.col("cap").cast("double")).otherwise(F.col("weight") * level)
    return table.select(*sizes.columns, target.alias("target"))


def _with_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 23,
    preference: str | None = None,
    size: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` packed as ``row``, with the columns that ``mixture_copies`` adds."""
    words = word_count() if size is None else size
    rows = docs.select(
        packed(docs).alias("row"),
        F.col("source"),
        words.alias("size"),
        F.col("doc_id").alias("id"),
        unit_hash(F.lit(seed), *(docs[c] for c, kind in docs.dtypes if "map<" not in kind)).alias("draw"),
        (F.col(preference).cast("double") if preference else F.log2(words + 2)).alias("liking"),
    )
    rows = rows.withColumn("liking", F.when(F.col("liking") > 0, F.col("liking")).otherwise(1.0))
    liked = F.sum(F.col("size") * F.col("liking")).alias("liked")
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"), liked)
    targets = settled(source_targets(sizes, weights, max_copies), "mixing_targets")
    total = targets.agg(F.sum("n")).first()[0] or 0
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    # a ratio of 3 may come out as 2.9999999999999996
    whole = F.floor(ratio + 1e-9)
    targets = targets.select(
        F.col("source").alias("s"),
        "source_size",
        "target",
        "liked",
        F.xxhash64("source", F.col("source").isNull()).alias("source_key"),
        whole.alias("whole"),
        F.greatest(F.lit(0.0), ratio - whole).alias("fraction"),
    )
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")

    # scaled so that the words expected from a source are its missing ones
    liking = F.coalesce(F.try_divide(F.col("liking") * F.col("source_size"), "liked"), F.lit(1.0))
    chance = F.least(F.greatest(F.col("fraction") * liking, F.lit(1e-9)), F.lit(1 - 1e-6))
    draw = F.greatest(F.col("draw"), F.lit(1e-17))
    odds = draw / (1 - draw)
    rows = rows.withColumn("rank", odds / (chance / (1 - chance)))
    # near the draw itself, so buckets are about even
    level = F.least(F.greatest(F.col("fraction"), F.lit(1e-9)), F.lit(1 - 1e-9))
    scaled = F.col("rank") * (level / (1 - level))
    rows = rows.withColumn("spread", scaled / (1 + scaled)).drop("draw", "liking", "liked")
    order = ["spread", "rank", "id", "size"]
    rows = with_running_totals(rows, ["source_key"], "spread", order, total, before=F.col("size"))
    missing = F.col("fraction") * F.col("source_size")
    fits = (F.col("before") + F.col("size") <= missing) & (F.col("fraction") > 0)
    rows = rows.withColumn("fits", fits)
    closing = settled(_closing(rows.where(~fits & (F.col("fraction") > 0)), missing), "mixing_closing")
    rows = rows.join(closing, ["source_key"], "left")
    taken = F.col("fits") | F.coalesce((F.col("before") == F.col("closes_at")) & (F.col("size") > 0), F.lit(False))
    return rows.withColumn("copies", (F.col("whole") + taken.cast("int")).cast("int"))


def mixture_copies(docs: DataFrame, **options) -> DataFrame:
    """How many copies of each document a mixture with the target source weights takes.

    A source whose target is ``r`` times its size takes ``floor(r)`` whole
    copies of each document.  The fraction ``f`` that is left is a sample by
    Pareto order sampling: documents rank by the odds of a random draw over
    the odds of their inclusion, and the first ones that fit into the missing
    words are taken.  One more document per source, the one whose size comes
    nearest to the gap that is left, closes it.  Longer documents are likelier:
    inclusion probabilities grow with the logarithm of the number of words, or
    with the positive numbers in the column that the option ``preference``
    names, and are ``f`` for the average word of a source.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source)
    and ``copies``; they replace columns of the same names.  Every row stays,
    with 0 copies if it isn't taken.  A NULL source is a source of its own, a
    NULL text has no words, and a NULL or non-positive preference counts as 1.
    Reruns over the same rows agree.

    Options: ``weights`` (5, 2, 1), ``max_copies`` (3), ``seed``,
    ``preference``, and ``size``, a column that gives the words of a document
    where they are known already.
    """
    added = {name: F.col(name) for name in ("size", "source_size", "target", "copies")}
    return unpacked(_with_copies(docs, **options), "row", **added)


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as ``mixture_copies`` says, with its own columns only."""
    rows = _with_copies(docs, **options).where("copies > 0")
    return unpacked(rows.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")), "row")


def _closing(left_out: DataFrame, missing: Column) -> DataFrame:
    """Per source, the running total at the document that best closes the gap, if one narrows it."""
    # stored, so that Spark knows how small it is and doesn't move the documents to join it
    gap = settled(left_out.groupBy("source_key").agg(F.max(missing - F.col("before")).alias("gap")), "mixing_gaps")
    off = F.abs(F.col("size") - F.col("gap"))
    best = F.min(F.when(off < F.col("gap"), F.struct(off.alias("off"), F.col("before"))))
    return left_out.join(gap, "source_key").groupBy("source_key").agg(best["before"].alias("closes_at"))
