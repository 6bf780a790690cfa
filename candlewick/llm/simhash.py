"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.frames import settled

BITS = 64
#: Texts are cut into words in pieces of about this many bytes, so that long ones need little memory.
PIECE = 1 << 20
WHITE = b" \t\n\r\x0b\x0c"


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` (runs of anything but ASCII white space), a piece of the text at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end] not in WHITE:
            end += 1
        if words := text[start:end].split():
            yield words
        start = end


def shingle_hashes(text: bytes, length: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``length`` words joined by spaces; of all words where there are fewer."""
    digest = xxhash.xxh64_intdigest
    tail: list[bytes] = []
    any_full = False
    for words in word_pieces(text):
        words = tail + words
        tail = words[-(length - 1) :] if length > 1 else []
        if len(words) < length:
            tail = words
            continue
        any_full = True
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1])).tolist()
        shingles = (joined[a : b - 1] for a, b in zip(starts, ends[length - 1 :].tolist()))
        yield np.fromiter((digest(s, seed) for s in shingles), np.uint64, len(words) - length + 1)
    if tail and not any_full:
        yield np.array([digest(b" ".join(tail), seed)], np.uint64)


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, the lowest bit first."""
    total = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little")
        total += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return total


def fingerprint(text: bytes | None, length: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles."""
    sums, n = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes((text or b"").lower(), length):
        sums += bit_sums(hashes)
        n += len(hashes)
    return int(np.packbits(2 * sums > n, bitorder="little").view("<i8")[0]) if n else 0


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text as a long; ASCII letters in lower case; 0 for a text without a word or NULL."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # idle workers keep what they hold
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree on all bits of at least one.

    Bit position ``i`` gets the vector ``i mod 2**(radius + 1)``.  There is a
    mask for each non-zero vector ``v``: it holds the positions whose vector
    has an odd inner product with ``v``.  At most ``radius`` differing
    positions can't span all dimensions, so some ``v`` is orthogonal to all of
    them, and its mask avoids every difference.
    """
    size = 1 << (radius + 1)
    return [sum(1 << i for i in range(BITS) if ((i % size) & v).bit_count() % 2) for v in range(1, size)]


def group_links(fingerprints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is connected within ``radius`` bits, one per member at most.

    Grows a component from one member at a time and compares its new members
    with those not placed yet, so a dense group takes few comparisons.
    """
    froms, tos, rest = [], [], fingerprints
    while len(rest) > 1:
        root, front, rest = rest[:1], rest[:1], rest[1:]
        while len(front) and len(rest):
            step = max(1, (1 << 21) // len(rest))
            near = (np.bitwise_count(front[:step, None] ^ rest[None, :]) <= radius).any(axis=0)
            new, rest = rest[near], rest[~near]
            front = np.concatenate((front[step:], new))
            tos.append(new)
            froms.append(np.repeat(root, len(new)))
    return froms, tos


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal keys; the rows come sorted by key."""
    held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        froms, tos = [prints[near]], [prints[near + 1]]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            f, t = group_links(prints[start : start + size], radius)
            froms += f
            tos += t
        a, b = (np.concatenate(x).view(np.int64) for x in (froms, tos))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
        prints = np.concatenate((held_prints, batch.column(1).to_numpy().view(np.uint64)))
        if not len(keys):
            continue
        whole = np.searchsorted(keys, keys[-1])  # the last run may go on in the next batch
        held_keys, held_prints = keys[whole:], prints[whole:]
        if whole:
            yield links(keys[:whole], prints[:whole])
    if len(held_keys):
        yield links(held_keys, held_prints)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Each fingerprint enters one table per covering mask, under the bits that
    the mask keeps.  A task compares the fingerprints of one table that share
    those bits; they are distinct, eight bytes each.  Only links that join
    something new leave the task, not all pairs.
    """
    masks = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(m - (1 << 64) if m >> 63 else m).alias("m")) for k, m in enumerate(covering_masks(radius))))
    tables = prints.select("fingerprint", F.explode(masks).alias("table"))
    keyed = tables.select(
        F.xxhash64(F.col("table.k"), F.col("fingerprint").bitwiseAND(F.col("table.m"))).alias("key"), "fingerprint"
    )
    sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
    return sorted_keys.mapInArrow(lambda batches: _bucket_links(batches, radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Groups are closed under linking: two documents share a group if a chain of
    links joins them.  Returns ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` of the group, for every row of
    ``docs``.  Texts without words and NULL texts have fingerprint 0 and are
    linked like any other.  A NULL ``doc_id`` keeps its row and its links but
    never names a group, unless no member has an id.
    """
    prints = settled(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash_distinct")
    found = connected_components(fingerprint_links(distinct, max_bits), "simhash_components")
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("component", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = settled(rooted.join(named, "root").select("fingerprint", "component_id"), "simhash_groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
