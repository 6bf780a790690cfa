"""Ranked search of whole texts for many items at once, one group of terms after another."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import settled
from candlewick.llm.terms import WITH_DIGITS, term_pieces

#: Documents whose scores are kept side by side, and items that travel together.
BLOCK_DOCS, BUNDLE_ITEMS = 10_000, 256
#: Owners of terms: those in up to 1% of the documents, in up to 10%, and in more.
OWNER_SHARES = (0.01, 0.1)
#: Bits of the filter of searched terms; 4 MB however many there are.
FILTER_BITS = 1 << 25
#: Looked-up words that a worker remembers.
REMEMBERED = 1_000_000
BUNDLE = "block long, bundle long, item array<long>, term array<long>, weight array<long>, most array<long>, owner array<int>"
SCORES = "s_item array<long>, s_row array<long>, s_doc array<long>, s_score array<long>, closed array<long>"


def code(term: bytes) -> int:
    """A term as a signed 64-bit hash."""
    h = xxhash.xxh3_64_intdigest(term)
    return h - (1 << 64) if h >> 63 else h


class SearchedTerms(dict):
    """Codes of terms that items may hold; None for all other terms."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks

    def __missing__(self, term: bytes) -> int | None:
        if len(self) >= REMEMBERED:
            self.clear()
        c = code(term)
        slot = c % FILTER_BITS
        self[term] = found = c if self.marks[slot >> 3] >> (slot & 7) & 1 else None
        return found


def item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item, as ``item_id`` and ``term`` (a code)."""

    @F.arrow_udf("array<long>")
    def codes(texts: pa.Array) -> pa.Array:
        found = [sorted({code(t) for part in term_pieces(x, WITH_DIGITS) for t in part}) for x in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.int64()))

    terms = F.explode(codes(F.col("text").cast("binary"))).alias("term")
    return items.where("item_id is not null").select(F.col("item_id").cast("long"), terms).distinct()


def searched_counts(text: Column, marks: "pyspark.Broadcast") -> Column:
    """Struct of ``n``, the number of terms in a text, and which searched terms it holds how often."""
    known: dict[int, SearchedTerms] = {}

    @F.arrow_udf("n long, terms array<long>, times array<long>")
    def counts(texts: pa.Array) -> pa.Array:
        look = known.setdefault(0, SearchedTerms(marks.value)).__getitem__
        n, terms, times = [], [], []
        for text in texts.to_pylist():
            found: Counter = Counter()
            for part in term_pieces(text, WITH_DIGITS):
                found.update(map(look, part))
            n.append(found.total())
            found.pop(None, None)
            terms.append(list(found))
            times.append(list(found.values()))
        lists = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(terms, lists), pa.array(times, lists)], ["n", "terms", "times"])

    return counts(text.cast("binary"))


def visit(owner: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundle, postings: add_scores(bundle, postings, owner, top) if len(bundle) else bundle


def add_scores(bundle: pa.Table, postings: pa.Table, owner: int, top: int) -> pa.Table:
    """Pass a bundle of items through one owner of terms.

    Adds what the owner's terms contribute to the scores of the documents in a
    block.  ``most`` bounds what a term can add to any document.  A document
    is dropped only when all terms still to come can't bring it among the
    ``top`` of its block; the item is then closed to new documents.
    """
    column = lambda name: bundle[name].combine_chunks().flatten().to_numpy()
    item, weight, mine = column("item"), column("weight"), column("owner") == owner
    to_come = np.where(column("owner") > owner, column("most"), 0)
    closed = set(column("closed").tolist())
    posted = postings.sort_by("term")
    terms, rows, docs, parts = (posted[c].to_numpy() for c in ("term", "row", "doc_id", "part"))
    old = {c: column(c) for c in ("s_item", "s_row", "s_doc", "s_score")}
    all_rows, first, back = np.unique(np.concatenate((old["s_row"], rows)), return_index=True, return_inverse=True)
    all_docs = np.concatenate((old["s_doc"], docs))[first]
    at_old, at = back[: len(old["s_row"])], back[len(old["s_row"]) :]
    begins, ends = (np.searchsorted(terms, column("term"), side) for side in ("left", "right"))

    out: dict[str, list[np.ndarray]] = {"s_item": [], "s_row": [], "s_doc": [], "s_score": []}
    now_closed = []
    for one in np.unique(item).tolist():
        score = np.zeros(len(all_rows), np.int64)
        before = old["s_item"] == one
        score[at_old[before]] = old["s_score"][before]
        allowed = score > 0
        of_item = item == one
        for k in np.flatnonzero(of_item & mine).tolist():
            score[at[begins[k] : ends[k]]] += weight[k] * parts[begins[k] : ends[k]]
        found = np.flatnonzero((score > 0) & allowed if one in closed else score > 0)
        if len(found) > top:
            least, rest = np.partition(score[found], -top)[-top], int(to_come[of_item].sum())
            if rest < least:
                found = found[score[found] + rest >= least]
                now_closed.append(one)
        elif one in closed:
            now_closed.append(one)
        for name, values in zip(out, (np.full(len(found), one), all_rows[found], all_docs[found], score[found])):
            out[name].append(values)
    lists = {name: np.concatenate(values) if values else np.zeros(0, np.int64) for name, values in out.items()}
    lists["closed"] = np.array(now_closed, np.int64)
    carried = bundle.drop_columns(list(lists))
    for name, values in lists.items():
        carried = carried.append_column(name, pa.array([values], pa.list_(pa.int64())))
    return carried


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Terms are runs of letters and digits, ASCII letters in lower case.  A term
    weighs more the fewer documents hold it, and adds less for each further
    occurrence and in longer texts.  Scores are whole numbers, so they don't
    depend on the order of the additions.

    Terms belong to owners by how frequent they are.  Bundles of items visit
    the owners in turn, rare terms first, once for every block of documents,
    and carry the scores so far.  Nothing is cut off but documents that can no
    longer reach the top of their block.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by ``doc_id``.  Documents without a searched term aren't
    returned, NULL and empty texts have no terms.  Every row is a document of
    its own, so repeated rows appear as often as they occur.  A row without
    ``doc_id`` counts in the statistics but isn't returned.  Rows of ``items``
    that share an ``item_id`` are one item, those without one are left out.
    """
    wanted = settled(item_terms(items), "searched_terms")
    slots = wanted.select(F.pmod("term", F.lit(FILTER_BITS)).alias("slot"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    bits = F.bit_or(F.pow(F.lit(2), F.col("slot") % 8).cast("int"))
    for byte, some in slots.groupBy((F.shiftright("slot", 3)).alias("byte")).agg(bits).toLocalIterator():
        marks[byte] = some
    counts = searched_counts(F.col("text"), docs.sparkSession.sparkContext.broadcast(marks))
    held = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), counts.alias("c"))
    held = settled(held.select("row", "doc_id", "c.*").where("n > 0"), "searched_documents")
    n_docs, n_terms = held.agg(F.count("*"), F.sum("n")).first()
    n_terms = n_terms or 1

    length = F.expr(f"100 - 90 + (90 * n * {n_docs}L) div {n_terms}L")
    posted = held.select("row", "doc_id", length.alias("m"), F.explode(F.arrays_zip("terms", "times")).alias("t"))
    part = F.expr("(1000000000L * t.times) div (1000 * t.times + 8 * m)")
    posted = posted.select("row", "doc_id", F.col("t.terms").alias("term"), part.alias("part"))
    used = posted.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("most"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    terms = used.join(wanted.select("term").distinct(), "term").withColumns({"weight": weight, "owner": owner})
    terms = settled(terms.select("term", "weight", (F.col("most") * F.col("weight")).alias("most"), "owner"), "searched_weights")

    n_blocks = 1 + n_docs // BLOCK_DOCS
    n_bundles = 1 + wanted.select("item_id").distinct().count() // BUNDLE_ITEMS
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    row = F.struct(F.col("item_id").alias("item"), "term", "weight", "most", "owner")
    carried = wanted.join(terms, "term").groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).alias("bundle"))
    carried = settled(carried.agg(F.collect_list(row).alias("q")), "item_bundles").select(numbers(n_blocks).alias("block"), "bundle", "q")
    empty = {x.split()[0]: F.array().cast("array<long>") for x in SCORES.split(", ")}
    carried = carried.select("block", "bundle", *(F.col(f"q.{c}").alias(c) for c in ("item", "term", "weight", "most", "owner")))
    carried = carried.withColumns(empty)
    posted = posted.where("doc_id is not null").join(terms.select("term", "owner"), "term")
    posted = posted.select(F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"), numbers(n_bundles).alias("bundle"), "*")
    for k in range(len(OWNER_SHARES) + 1):
        own = posted.where(F.col("owner") == k).drop("owner").groupBy("block", "bundle")
        carried = carried.groupBy("block", "bundle").cogroup(own).applyInArrow(visit(k, top), f"{BUNDLE}, {SCORES}")
    scored = carried.select(F.explode(F.arrays_zip("s_item", "s_doc", "s_score")).alias("s")).select(
        F.col("s.s_item").alias("item_id"), F.col("s.s_doc").alias("doc_id"), F.col("s.s_score").alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
