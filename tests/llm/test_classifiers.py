"""Language, toxicity, line quality and perplexity on small texts."""

from __future__ import annotations

import random
import time
import tracemalloc
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from candlewick.llm import ngram_quality
from candlewick.llm.frames import settled
from candlewick.llm.language import BREAK, CrossParser, SuffixAutomaton, learn_languages
from candlewick.llm.line_quality import best_labels, learn_line_quality, repeated_words, text_statistics
from candlewick.llm.ngram_quality import ORDER, WIDE, kneser_ney, ngrams, with_perplexity
from candlewick.llm.token_lengths import SPLIT, count_tokens
from candlewick.llm.toxicity import learn_toxicity, slots_by_label
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_automaton_accepts_exactly_the_substrings():
    text = b"abcabbcab"
    steps = SuffixAutomaton(text).next

    def accepts(word):
        at = 0
        for c in word:
            if (at := steps[at].get(c)) is None:
                return False
        return True

    for n in range(1, 5):
        for word in product(b"abc", repeat=n):
            assert accepts(word) == (bytes(word) in text)


def test_phrases_equal_greedy_parsing():
    reference, text = b"the cat sat on the mat", b"that hat sat xx on a mat the"
    parser = CrossParser((reference,))
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in reference:
            end += 1
        phrases, at = phrases + 1, end
    assert parser.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0, 0] == phrases
    assert BREAK == 0


def test_languages(docs):
    model = learn_languages(docs.where("doc_id < 30"))
    got = docs.select("doc_id", "lang", "text", model(F.col("text")).alias("p")).collect()
    for r in got:
        if r.doc_id in (1000, 1001, 1002):
            assert (r.p.lang, r.p.score) == ("und", 0)
        elif r.doc_id is not None:
            assert r.p.lang == r.lang and 0 <= r.p.score <= 1
    assert {r.p.lang for r in docs.limit(3).select(learn_languages(docs.limit(0))(F.col("text")).alias("p")).collect()} == {"und"}


def test_slots_of_long_texts_come_as_arrays(spark):
    rows = spark.range(200).selectExpr("cast(id % 2 as int) toxic", "sequence(cast(id as int) + 1000, cast(id as int) + 5999) slots")
    tracemalloc.start()
    texts = slots_by_label(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(texts[k]) for k in (0, 1)] == [100, 100] and peak < 12e6  # a million Python numbers take 36 MB
    assert sorted(t[0] for t in texts[1]) == list(range(1001, 1200, 2)) and all(len(t) == 5000 for t in texts[0])


def test_toxic_words_are_learned_from_positive_texts(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, "en", 40) + (" nastyword vileword" if k % 5 == 0 else "")) for k in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.s for r in docs.select("doc_id", learn_toxicity(docs.where("doc_id < 300"), labels)(F.col("text")).alias("s")).collect()}
    assert all((got[k] >= 0.3) == (k % 5 == 0) for k in range(300, 600))
    assert got[900] == got[901] < 0.3
    assert docs.select(learn_toxicity(docs, labels.limit(0))(F.col("text")).alias("s")).where("s > 0").count() == 0


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores, moves = rng.normal(size=6), rng.normal(size=(2, 2))
        value = lambda y: sum(s * l for s, l in zip(scores, y)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        assert value(best_labels(scores, moves)) == pytest.approx(max(map(value, product((0, 1), repeat=6))))


def test_text_statistics():
    text = "one two\none two\n \nthree #é|\n"
    assert text_statistics(text, None) == (6, 20, 2, 1, 0, 1.0)
    assert text_statistics(None, None) == text_statistics(" \n", None) == (0, 0, 0, 0, 0, 0.0)
    words = "a b c d e f g h x a b c d e f g h y".split()
    codes = np.array([ord(w) * 7919 for w in words], np.uint64)
    assert repeated_words(codes) == 16 and repeated_words(codes[:10]) == 0


def _labelled(spark):
    rng = random.Random(7)
    lines = lambda: "\n".join(sentence(rng, "en", 12).capitalize() + "." for _ in range(6))
    junk = lambda: "\n".join(" ".join(w.upper() + "###" for w in sentence(rng, "en", 12).split()) for _ in range(6))
    rows = [(k, junk() if k % 4 == 0 else lines(), "en") for k in range(200)] + [(900, None, "en"), (901, "", None)]
    labels = [(k, int(k % 4 > 0)) for k in range(100)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_line_labels_and_perplexity_tell_junk(spark):
    docs, labels = _labelled(spark)
    shares = docs.select("doc_id", learn_line_quality(docs, labels)(F.col("text"))["content_share"].alias("s")).where("doc_id < 900")
    assert all((r.s < 0.5) == (r.doc_id % 4 == 0) for r in shares.collect())
    judged = {r.doc_id: r for r in with_perplexity(docs, labels).collect()}
    assert all(judged[k].kept == (k % 4 > 0) for k in range(200))
    assert not judged[900].kept and judged[901].perplexity is None
    assert with_perplexity(docs, labels.limit(0)).where("kept").count() == docs.count()


def test_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(2)
    grams = ["".join(g).encode("utf-32-le") for g in product("abcdeж字😀", repeat=ORDER)]
    counts = rng.integers(1, 9, len(grams)) * (rng.random(len(grams)) < 0.4)
    table = spark.createDataFrame([("x", bytearray(g), int(n)) for g, n in zip(grams, counts)], "lang string, gram binary, n long")
    sums = kneser_ney(table).groupBy(F.substring("gram", 1, (ORDER - 1) * WIDE)).agg(F.sum(F.pow(F.lit(2.0), -F.col("bits"))).alias("p"))
    assert np.allclose([r.p for r in sums.collect()], 1, atol=1e-3)


def test_ngrams_keep_every_character():
    texts = ["añ字😀 b", "x", "字字"]
    grams, which = ngrams(texts)
    expected = [("   " + t)[k : k + ORDER] for t in texts for k in range(len(t))]
    assert [grams[int(k)].as_py().decode("utf-32-le") for k in which] == expected


def test_perplexity_tells_junk_in_a_rare_script(spark):
    """Made-up words: many in Latin letters, few in Cyrillic ones, and junk of the same Cyrillic letters."""
    rng = random.Random(8)
    latin, cyrillic = "abcdefghijklmnopqrstuvwxyzàâäçéèêëîïôöùûüß", "абвгдежзиклмнопрсту"
    words = {k: ["".join(rng.choices(a, k=6)) for _ in range(30)] for k, a in (("la", latin), ("cy", cyrillic))}
    junk = lambda: " ".join("".join(rng.choices(cyrillic, k=6)) for _ in range(60))
    rows = [(k, " ".join(rng.choices(words["la"], k=60)), "la") for k in range(400)]
    rows += [(k, " ".join(rng.choices(words["cy"], k=60)) if k % 2 else junk(), "cy") for k in range(400, 520)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k < 400 or k % 2)) for k in range(500)], "doc_id long, quality int")
    kept = {r.doc_id for r in with_perplexity(docs, labels).where("kept and lang = 'cy'").collect()}
    assert kept == set(range(401, 520, 2))


def test_texts_of_a_language_share_their_parts(spark, monkeypatch):
    """Each part sends its n-grams once, so parts that mix languages send many more."""
    stored = {}
    monkeypatch.setattr(ngram_quality, "PART_CHARS", 4_000)
    monkeypatch.setattr(ngram_quality, "settled", lambda df, job: stored.setdefault(job, settled(df, job)))
    rng = random.Random(10)
    rows = [(k, sentence(rng, ("en", "fr")[k % 2], 60), ("en", "fr")[k % 2]) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert with_perplexity(docs, docs.selectExpr("doc_id", "1 as quality")).count() == 200
    langs = [r.n for r in stored["ngram_counts"].groupBy("part").agg(F.countDistinct("lang").alias("n")).collect()]
    assert len(langs) > 5 and sum(n > 1 for n in langs) <= 1


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f and f.endswith(".data")}
    before = files()
    rows = settled(spark.range(1000).repartition(3, "id"), "test")
    for _ in range(50):  # they are removed in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == 1000


def test_languages_learn_from_whole_texts_of_any_length(spark):
    """Texts that open with a header in another language, and a language of one long text."""
    rng = random.Random(9)
    header = sentence(rng, "en", 200)
    rows = [(header + " " + sentence(rng, "fr", 900), "fr") for _ in range(5)] + [(sentence(rng, "en", 20_000), "en")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(sentence(rng, lang, 40), lang) for lang in ("en", "fr") for _ in range(5)]
    got = spark.createDataFrame(texts, "text string, lang string").select("lang", model(F.col("text"))["lang"].alias("p")).collect()
    assert all(r.lang == r.p for r in got)


def test_long_white_space_is_counted_exactly():
    """A made-up vocabulary of all bytes and runs of two, four and eight spaces."""
    ranks = {bytes([b]): b for b in range(256)} | {b" " * n: 256 + k for k, n in enumerate((2, 4, 8))}
    encoding = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for n in (1, 7, 9_999, 10_000, 10_001, 20_008):
        for text in (" " * n, "a" + " " * n + "b", "\n" + " " * n + "\tb", "a" + " " * n):
            assert count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    # all but one of the spaces in eights and the rest, and that one with the letter
    assert count_tokens(encoding, "a" + " " * 1_000_000 + "b") == 1 + 999_999 // 8 + 3 + 2
