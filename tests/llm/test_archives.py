"""Web archives read back what was written; token totals equal plain sums."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from candlewick.llm.token_lengths import length_histogram
from candlewick.llm.warc import read_archives, write_archives
from candlewick.session import run_dir


def pages() -> list[tuple]:
    large = "<p>" + "é" * 600 + "</p>"
    # one payload holds the bytes that begin a gzip member
    return [(k, f"http://a.test/{k} x", f"<p>{k}</p>" * k) for k in range(80)] + [
        (101, "http://a.test/a", large),
        (102, "http://a.test/b", large),
        (103, None, large),
        (104, "http://a.test/c\r\nWARC-Type: x", None),
        (105, "http://a.test/d", "\x1f\u008b\x08" * 500),
        (None, "http://a.test/e", "no id"),
    ]


@pytest.mark.parametrize("range_bytes", [97, 5000, 1 << 20])
def test_round_trip(spark, range_bytes):
    df = spark.createDataFrame(pages(), "page_id long, url string, html string").repartition(3)
    files = write_archives(df, run_dir(spark, "warc_test"))
    got = {r.page_id: r for r in read_archives(files, range_bytes).collect()}
    assert len(got) == len(pages()) and files.count() == 3
    for page_id, _, html in pages():
        r, payload = got[page_id], (html or "").encode()
        assert r.payload_bytes == len(payload) and r.payload_digest == hashlib.sha1(payload).hexdigest() and r.intact
        if page_id in (101, 102):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 103, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    with gzip.open(files.first().path.removeprefix("file:")) as f:  # any gzip reader can read the files
        assert f.read(8) == b"WARC/1.1"


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, run_dir(spark, "warc_test"))).count() == 0


def test_token_totals(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    texts = ["one", "one two three", "one two three", "", None, "a b c d e f g"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = length_histogram(df, os.path.join(folder, "byte_bpe_50k.tiktoken")).orderBy("n_tokens").collect()
    lengths = [1, 3, 3, 0, 0, 7]
    assert [r.n_tokens for r in rows] == sorted(set(lengths))
    for r in rows:
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.n_tokens)
        assert r.n_longer == sum(n > r.n_tokens for n in lengths)
    assert length_histogram(df.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
