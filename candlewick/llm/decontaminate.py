"""Finding benchmark items inside training documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import settled
from candlewick.llm.simhash import BITS

SHINGLE = 5
#: Fingerprints are cut into this many blocks of 16 bits.
BLOCKS = 4
BLOCK_BITS = BITS // BLOCKS
#: Size of the filter of benchmark shingles; 4 MB however many there are.
FILTER_BITS = 1 << 25
#: Upper case to lower case, ASCII punctuation and control characters to spaces.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed_bits(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of every run of five words; none where there are fewer."""
    words = (text or b"").translate(PLAIN).split()
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = total * MIX + codes[k : k + n]
    return mixed_bits(total)


def filter_slots(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places in the filter for shingles that occur in an item of ``width`` shingles; 0 for any width."""
    return (mixed_bits(hashes + np.uint64(width * int(MIX) % (1 << 64))) % np.uint64(FILTER_BITS)).astype(np.int64)


def window_prints(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the runs of ``width`` shingles at ``starts``; repeated shingles weigh as often as they occur."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    sums = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    ones = 2 * (sums[starts + width] - sums[starts]) > width
    return np.packbits(ones, axis=1, bitorder="little").view("<i8")[:, 0]


def suspicious_windows(hashes: np.ndarray, known: np.ndarray, widths: list[int], similarity: float) -> list[dict]:
    """Item-sized windows that hold enough benchmark shingles to reach ``similarity`` with an item.

    Two sets of ``m`` and ``w`` shingles with that weighted similarity ``s``
    share at least ``s * (m + w) / (1 + s)``.  The filter never misses a
    shingle of the benchmark, so no window that matches an item is lost.
    """
    has = lambda h, width: (known[(slot := filter_slots(h, width)) >> 3] >> (slot & 7)) & 1 == 1
    at = np.flatnonzero(has(hashes, 0))
    found = []
    if len(at) == 0:
        return found
    for width in widths:
        size = min(width, len(hashes))
        need = similarity * (width + size) / (1 + similarity) - 1e-9
        hits = at[has(hashes[at], width)]
        if len(hits) < need:
            continue
        counts = np.zeros(len(hashes) + 1, np.int32)
        counts[hits + 1] = 1
        counts = np.cumsum(counts)
        starts = np.flatnonzero(counts[size:] - counts[:-size] >= need)
        if len(starts) == 0:
            continue
        # fingerprints need only the stretch that the windows cover
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
            base = run[0]
            prints = window_prints(hashes[base : run[-1] + size], run - base, size)
            for start, fingerprint in zip(run.tolist(), prints.tolist()):
                window = hashes[start : start + size].view(np.int64)
                found.append({"start": start, "fingerprint": fingerprint, "shingles": window})
    return found


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight of two lists of shingles, each shingle weighing as often as it occurs."""
    values, back = np.unique(np.concatenate((a, b)), return_inverse=True)
    x = np.bincount(back[: len(a)], minlength=len(values))
    y = np.bincount(back[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def similarity_of(a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right)
        return pa.array([weighted_similarity(x.values.to_numpy(), y.values.to_numpy()) for x, y in pairs], pa.float64())

    return similarity(a, b)


def block_keys(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each with its position."""
    parts = [
        F.lit(b << BLOCK_BITS).bitwiseOR(F.shiftrightunsigned(fingerprint, b * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1))
        for b in range(BLOCKS)
    ]
    return F.array(*(p.cast("int") for p in parts))


def flips(bits: int) -> list[int]:
    """All ways to change at most ``bits`` bits of a block."""
    return [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(BLOCK_BITS), n)]


def _items(benchmark: DataFrame) -> DataFrame:
    @F.arrow_udf("fingerprint long, shingles array<long>, slots array<long>")
    def item(texts: pa.Array) -> pa.Array:
        rows = []
        for hashes in map(shingles, texts.to_pylist()):
            if len(hashes):
                slots = np.concatenate((filter_slots(hashes, 0), filter_slots(hashes, len(hashes))))
                print_ = int(window_prints(hashes, np.array([0]), len(hashes))[0])
                rows.append({"fingerprint": print_, "shingles": hashes.view(np.int64), "slots": slots})
            else:
                rows.append(None)
        lists = pa.list_(pa.int64())
        return pa.array(rows, pa.struct([("fingerprint", pa.int64()), ("shingles", lists), ("slots", lists)]))

    return benchmark.select("item_id", item(F.lower("text").cast("binary")).alias("i")).where("i is not null").select("item_id", "i.*")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, max_bits: int = 19
) -> DataFrame:
    """Documents that contain a benchmark item, or nearly so.

    Texts are compared as words in lower case without punctuation, in
    overlapping runs of five (shingles).  Windows of the size of an item slide
    over each whole document.  Those that hold enough benchmark shingles get a
    SimHash fingerprint; the others can't reach ``similarity``.  An index over
    blocks of the items' fingerprints finds every window within ``max_bits``
    bits of an item: some block then differs in at most ``max_bits // 4``
    bits, and the index holds each block with all such changes.  The exact
    weighted similarity of the shingles decides.  Copies of an item have its
    fingerprint and are always found.  Fingerprints of texts that only just
    reach ``similarity`` can lie further apart than ``max_bits``; under one in
    a thousand does.

    Returns the best window per document and item: ``doc_id``, ``item_id``,
    ``similarity``, ``start_word``, ``n_words``.  Items and documents with
    fewer than five words, NULL texts and rows with a NULL ``doc_id`` match
    nothing.  Repeated rows count once.
    """
    items = settled(_items(benchmark), "benchmark_items")
    marks = items.select(F.explode("slots").alias("slot")).groupBy(F.shiftright("slot", 3).alias("byte"))
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for byte, bits in marks.agg(F.bit_or(F.pow(F.lit(2), F.col("slot") % 8).cast("int"))).toLocalIterator():
        known[byte] = bits
    widths = sorted(r[0] for r in items.select(F.size("shingles")).distinct().collect())
    filter_ = docs.sparkSession.sparkContext.broadcast(known)

    window = pa.struct([("start", pa.int64()), ("fingerprint", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    @F.arrow_udf("array<struct<start: long, fingerprint: long, shingles: array<long>>>")
    def windows(texts: pa.Array) -> pa.Array:
        found = [suspicious_windows(shingles(t), filter_.value, widths, similarity) for t in (t.as_py() for t in texts)]
        return pa.array(found, pa.list_(window))

    candidates = docs.where("doc_id is not null").select("doc_id", windows(F.lower("text").cast("binary")).alias("w"))
    candidates = settled(candidates.select("doc_id", F.explode("w").alias("w")).select("doc_id", "w.*"), "benchmark_windows")

    changes = F.explode(F.array(*map(F.lit, flips(max_bits // BLOCKS))))
    index = items.select("item_id", "fingerprint", F.explode(block_keys("fingerprint")).alias("key"))
    index = index.select("item_id", F.col("fingerprint").alias("item_print"), "key", changes.alias("change"))
    index = index.withColumn("key", F.col("key").bitwiseXOR(F.col("change"))).drop("change")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= max_bits
    # the index is far larger than the items it comes from, by which Spark would judge it, so it is never broadcast
    keyed = candidates.select("fingerprint").distinct().withColumn("key", F.explode(block_keys("fingerprint")))
    found = keyed.join(index.hint("merge"), "key").where(near).select("fingerprint", "item_id").distinct()
    pairs = candidates.select("doc_id", "start", "fingerprint").join(found, "fingerprint")
    both = pairs.join(candidates, ["doc_id", "start", "fingerprint"]).join(
        items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id"
    )
    scored = both.select(
        "doc_id", "item_id", "start", F.size("shingles").alias("n"), similarity_of(F.col("shingles"), F.col("item_shingles")).alias("s")
    ).where(F.col("s") >= similarity - 1e-12)
    best = F.max(F.struct("s", (-F.col("start")).alias("back"), "n")).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        F.col("best.s").alias("similarity"),
        (-F.col("best.back")).alias("start_word"),
        (F.col("best.n") + SHINGLE - 1).alias("n_words"),
    )
