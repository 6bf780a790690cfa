"""SimHash groups and benchmark passages against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from candlewick.llm import simhash
from candlewick.llm.components import connected_components
from candlewick.llm.decontaminate import benchmark_passages
from tests.llm.rows import SCHEMA, documents, sentence


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_every_close_pair_shares_a_masked_value():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(1)
    for _ in range(3000):
        change = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(change & m == 0 for m in masks)


def test_fingerprints_do_not_depend_on_how_texts_are_cut(monkeypatch):
    text = sentence(random.Random(2), "en", 500)
    whole = simhash.fingerprint(text.encode(), 4) % (1 << 64)
    monkeypatch.setattr(simhash, "PIECE", 37)
    assert simhash.fingerprint(text.encode(), 4) % (1 << 64) == whole == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    rows = documents()
    rng = random.Random(3)
    for k in range(30):  # copies with one changed word
        words = rows[k % 5][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((2000 + k, " ".join(words), "en", "s0", 1, "x", "y", "z"))
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 4).collect()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    parent = {k: k for k in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == root(r.doc_id)


def test_links_reach_through_a_chain_and_across_batches():
    chain = np.array([0, 0b1111, 0b11111111, 0xFFFF << 40], np.uint64)
    froms, tos = simhash.group_links(chain, 4)
    assert sorted(np.concatenate(tos).tolist()) == [0b1111, 0b11111111]


def test_components_of_a_long_path(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 20")
    got = {r.node: r.component for r in connected_components(path).collect()}
    assert got == {k: 0 if k <= 20 else 21 for k in range(61)}
    assert connected_components(path.where("a < 0")).count() == 0


def test_passages_are_found_and_near_misses_left(spark):
    rng = random.Random(4)
    item, short = sentence(rng, "en", 40), "the and the"
    changed = item.split()
    changed[20] = "other"
    filler = lambda: sentence(rng, "fr", 60)
    rows = [
        (1, f"{filler()} {item.upper()}! {filler()}"),
        (2, f"{filler()} {' '.join(changed)} {filler()}"),  # 31 of 41 shingles: 0.76
        (3, " ".join(item.split()[1:])),  # one word less than the item
        (4, filler()),
        (5, None),
        (None, item),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, short), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, items).collect()}
    assert set(got) == {(1, 7), (3, 7)}
    assert got[1, 7].similarity == 1 and got[1, 7].start_word == 60 and got[1, 7].n_words == 40
    assert benchmark_passages(docs, items.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), items).count() == 0


def test_nearly_all_passages_near_the_limit_are_found(spark):
    """Made-up items, each in one document with a changed word near both ends: 49 of 61 shingles are shared."""
    rng = random.Random(9)
    items = [[f"w{rng.randrange(10**9)}" for _ in range(59)] for _ in range(1500)]
    texts = [" ".join([*w[:2], "changed", *w[3:56], "changed", *w[57:]]) for w in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    right = {(k, k) for k in range(len(items))}
    assert {(r.doc_id, r.item_id) for r in found} <= right and len(found) >= 0.995 * len(right)
