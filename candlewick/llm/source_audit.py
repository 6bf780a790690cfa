"""How far the vocabulary of each source lies from that of the other sources of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import settled
from candlewick.llm.terms import WORDS_ONLY, term_pieces

#: A task counts this many different terms before it passes the counts on.
HELD_TERMS = 500_000
#: Sources times terms that are compared in one piece.
CELLS = 250_000
#: Every term counts this often more than it occurs, and shares are in billionths.
SMOOTHING, BILLION = 5, 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: the number of texts that hold it and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, times = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in times.items():
                held = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                terms = pa.array(list(n), pa.binary()).cast(pa.string())
                docs_ = pa.array(map(texts[lang, source].__getitem__, n), pa.int64())
                yield pa.RecordBatch.from_arrays([*held, terms, docs_, pa.array(n.values(), pa.int64())], names)
            texts.clear()
            times.clear()

        names = ["lang", "source", "term", "n_docs", "n"]
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen: set[bytes] = set()
                for terms in term_pieces(text, WORDS_ONLY):
                    times[lang, source].update(terms)
                    seen.update(terms)
                texts[lang, source].update(seen)
            if sum(map(len, times.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    parts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n_docs long, n long"
    )
    return parts.groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """Smoothed shares of terms with these counts; whole numbers of any size stay exact."""
    values, back = np.unique(counts, return_inverse=True)
    exact = [1 + BILLION * (c + SMOOTHING) // (total + SMOOTHING * kinds) for c in values.tolist()]
    return np.array(exact, np.int64)[back]


def clustered(grid: np.ndarray) -> np.ndarray:
    """An order of the terms (columns) that brings equal counts together, in the steadiest sources above all."""
    changes = [len(np.unique(row)) for row in grid]
    return np.lexsort([grid[i] for i in np.argsort(changes, kind="stable")[::-1]])


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of absolute differences of two columns, each given by the starts and the values of its runs."""
    starts = np.union1d(a[0], b[0])
    x, y = (values[np.searchsorted(first, starts, "right") - 1] for first, values in (a, b))
    return int(np.abs(x - y) @ np.diff(starts, append=size))


def compare_sources(counts: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Distances of all sources over some terms of a language, and the terms each source uses most above average."""
    groups = groups.sort_by("source")
    names, totals, kinds = groups["source"].to_pylist(), groups["total"].to_pylist(), groups["kinds"][0].as_py()
    terms = pc.unique(counts["term"]).sort()
    grid = np.zeros((len(names), len(terms)), np.int64)
    where = [pc.index_in(counts[c], value_set=v).to_numpy() for c, v in (("source", pa.array(names)), ("term", terms))]
    grid[where[0], where[1]] = counts["n"].to_numpy()
    place = clustered(grid) if len(terms) else np.zeros(0, int)
    grid = grid[:, place]

    rows, runs = [], []
    overall = shares(grid.sum(axis=0), sum(totals), kinds) if len(terms) else place
    for name, total, line in zip(names, totals, grid):
        starts = np.flatnonzero(np.diff(line, prepend=-1))
        runs.append((starts, shares(line[starts], total, kinds)) if len(terms) else None)
        if len(terms):
            above = np.repeat(runs[-1][1], np.diff(starts, append=len(line))) - overall
            used = np.flatnonzero((line > 0) & (above > 0))
            used = used[np.lexsort((place[used], -above[used]))][:top]
            rows += [(name, "term", terms[place[i]].as_py(), int(above[i])) for i in used.tolist()]
    for i, j in combinations(range(len(names)), 2):
        far = run_distance(runs[i], runs[j], len(terms)) if len(terms) else 0
        rows += [(names[i], "pair", names[j], far), (names[j], "pair", names[i], far)]
    columns = list(zip(*rows)) or [()] * 4
    kept = [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))]
    lang = pa.array([groups["lang"][0].as_py()] * len(rows), pa.string())
    return pa.Table.from_arrays([lang, *kept], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Each language keeps the terms that occur in at least ``min_docs`` of its
    documents.  A source's share of a term is smoothed and in billionths.
    Rows of part ``pair`` give the distance to each other source of the
    language: the sum of the absolute differences of all shares.  Rows of part
    ``term`` give the ``top_terms`` terms whose share lies furthest above that
    in the whole language.  ``rank`` orders the rows of a source and part,
    largest value first, then by item.

    Terms are dealt into pieces.  Within a piece they are ordered so that
    equal counts lie together; each source is then a few runs, and two sources
    are compared run by run.  NULL texts, languages and sources count as
    empty.  Sources without any kept term take part, with equal shares.
    Repeated rows count as often as they occur.
    """
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = settled(count_terms(texts), "source_terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("found_in")).where(F.col("found_in") >= min_docs)
    kept = settled(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n"), "source_kept_terms")

    kinds = kept.groupBy("lang").agg(F.count_distinct("term").alias("kinds"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
    groups = settled(groups.fillna(0, ["total", "kinds"]), "source_groups")
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kinds")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    n_pieces = 1 + cells // CELLS

    piece = F.pmod(F.xxhash64("term"), F.lit(n_pieces)).alias("piece")
    everywhere = groups.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_pieces - 1).cast("long"))))
    both = kept.select("*", piece).groupBy("lang", "piece").cogroup(everywhere.groupBy("lang", "piece"))
    found = both.applyInArrow(
        lambda a, b: compare_sources(a, b, top_terms), "lang string, source string, part string, item string, value long"
    )
    found = settled(found, "source_differences")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(terms)
