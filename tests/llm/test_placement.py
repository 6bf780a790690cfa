"""Sharding and mixing against their laws and plain recomputation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.llm import frames
from candlewick.llm.mixing import mixture, mixture_copies, source_targets
from candlewick.llm.sharding import interleaved_shards
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_running_totals_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_BUCKET", 3)
    df = spark.range(50).select((F.col("id") % 2).alias("g"), (F.col("id") / 50).alias("at"), "id")
    got = frames.with_running_totals(df, ["g"], "at", ["at"], 50, n=F.lit(1), s=F.col("id")).collect()
    for r in got:
        before = [i for i in range(50) if i % 2 == r.g and i < r.id]
        assert (r.n, r.s) == (len(before), sum(before))


def test_shards_hold_all_rows_and_the_same_mixture(docs, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_BUCKET", 7)
    rows = interleaved_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in documents())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r.source for r in rows).items():
        per_shard = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(per_shard[k] - n / 4) <= 1.5 for k in range(4))
    assert rows[0].size == "x" and Counter(map(tuple, rows)) == Counter(map(tuple, interleaved_shards(docs, 4).collect()))


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 1, 10), ("b", 1, 500), ("c", 1, 90), (None, 1, 0)], "source string, n long, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 3).collect()}
    # a stops at 30; b and c share 570 by 2 to 1, so c takes 190
    assert got == pytest.approx({"a": 30, "b": 380, "c": 190, None: 0})


def test_mixture_comes_near_its_targets(docs):
    rows = mixture_copies(docs).collect()
    assert len(rows) == len(documents()) and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(30, 0.05 * own[0].target) or source is None
    repeated = mixture(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(k, "s", "w " * 10, 20.0 if k % 2 else 1.0) for k in range(400)] + [(1000, "t", "w " * 8000, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, liked double")
    taken = mixture_copies(df, weights=(1, 7), preference="liked").where("source = 's' and copies > 0").collect()
    assert sum(r.doc_id % 2 for r in taken) > 0.7 * len(taken)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert interleaved_shards(none, 4).count() == 0
    assert mixture(none).count() == 0


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    rows = [(k, "s", 10, 3.0 if k % 2 else 1.0) for k in range(400)] + [(1000, "t", 1000, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words long, liked double").cache()
    shares = {0: [], 1: []}
    for seed in range(8):
        options = {"weights": (1, 2), "preference": "liked", "size": F.col("words"), "seed": seed}
        taken = mixture_copies(df, **options).where("source = 's'").collect()
        assert taken[0].target == 2000
        for odd in (0, 1):
            own = [r.copies for r in taken if r.doc_id % 2 == odd]
            shares[odd].append(sum(own) / len(own))
    # half of the words, and three times the odds for every other document
    assert sum(shares[0]) / 8 == pytest.approx(0.25, abs=0.05)
    assert sum(shares[1]) / 8 == pytest.approx(0.75, abs=0.05)
