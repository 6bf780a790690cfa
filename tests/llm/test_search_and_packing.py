"""Sequence packing, ranked search and the vocabulary audit against plain recomputation."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm import lexical_search, source_audit
from candlewick.llm.cutting_stock import whole_patterns
from candlewick.llm.lexical_search import ranked_documents
from candlewick.llm.packing import packed_sequences
from candlewick.llm.source_audit import source_divergence
from candlewick.llm.vocabulary import WordEncoder
from tests.llm.rows import SCHEMA, documents

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A made-up vocabulary: every character is a token, and so are a few pairs of letters."""
    signs = [chr(c) for c in [*range(33, 127), *range(161, 173), *range(174, 256), *range(256, 324)]]
    merges = [("t", "h"), ("th", "e</w>"), ("i", "n"), ("in", "g</w>")]
    tokens = [s + end for s in signs for end in ("", "</w>")] + ["".join(m) for m in merges]
    tokenizer = {
        "version": "1.0",
        "added_tokens": [],
        "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Lowercase"}]},
        "pre_tokenizer": {
            "type": "Sequence",
            "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
            ],
        },
        "model": {"type": "BPE", "end_of_word_suffix": "</w>", "vocab": {t: k for k, t in enumerate(tokens)}, "merges": [" ".join(m) for m in merges]},
    }
    path = tmp_path_factory.mktemp("vocabulary") / "words.json"
    path.write_text(json.dumps(tokenizer))
    return str(path)


def test_words_are_encoded_as_in_their_text(vocabulary):
    with open(vocabulary, "rb") as f:
        encoder = WordEncoder(f.read())
    for text in ("The thing, the\n\n thing.", "it's 12,5 a\x01b \x01 .,.", "é ́x  ß\x85y", "", " \t "):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode().lower()) == np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("capacity", [64, 1000])
def test_sequences_hold_every_token_once(docs, vocabulary, capacity):
    with open(vocabulary, "rb") as f:
        encoder = WordEncoder(f.read())
    want = Counter((r[0], encoder.encode((r[1] or "").encode().lower()) + (2).to_bytes(4, "little")) for r in documents())
    pieces = packed_sequences(docs, vocabulary, capacity).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append(p)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    for (doc_id, ids), n in want.items():
        own = [p for p in texts[doc_id] if p.doc_tokens == len(ids) // 4]
        assert sum(p.length for p in own) == n * len(ids) // 4
        assert all(bytes(p.ids) == ids[4 * p.start : 4 * (p.start + p.length)] for p in own)
    used = [sum(n for _, n in parts) for parts in sequences.values()]
    padding = sum(capacity - n for n in used if n & (n - 1))
    assert padding <= 0.03 * sum(used)


def test_no_documents_to_pack(docs, vocabulary):
    assert packed_sequences(docs.limit(0), vocabulary).count() == 0


def test_patterns_fit_and_use_no_piece_twice():
    rng = np.random.default_rng(3)
    widths = np.arange(4, 101)
    demand = rng.integers(0, 40, len(widths)) * (100 // widths)
    patterns = whole_patterns(widths, demand, 100, 0.02)
    used = sum(n * p for p, n in patterns)
    assert (used <= demand).all() and all(0 < p @ widths <= 100 for p, _ in patterns)
    assert used @ widths >= 0.9 * demand @ widths  # few pieces are left to be cut
    assert used @ widths >= 0.97 * 100 * sum(n for _, n in patterns)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 20)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 3)
    rows = documents()
    items = [(k, rows[3 * k][1][:120]) for k in range(8)] + [(50, None), (51, "none of nothing"), (None, "the"), (0, rows[0][1][:120])]
    got = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top=5).collect()

    terms = lambda text: [t.translate(SMALL) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    want = []
    for item, text in {i: t for i, t in items if i is not None}.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        want += [(item, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "the and")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0


def test_audit_equals_comparing_every_term(docs, monkeypatch):
    monkeypatch.setattr(source_audit, "CELLS", 40)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 50)
    got = source_divergence(docs, min_docs=6, top_terms=7).collect()
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in documents():
        terms = [t.translate(SMALL) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    want = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in found[lang].items() if n >= 6]
        sources = sorted(s for other, s in counts if other == lang)
        own = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        own[None] = {t: sum(own[s][t] for s in sources) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()} for s, c in own.items()}
        for s in sources:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s]
            above = [(share[None][t] - share[s][t], t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(above)[:7])):
                want += [(lang, s, part, item, -v, k) for k, (v, item) in enumerate(rows, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert source_divergence(docs.limit(0)).count() == 0
