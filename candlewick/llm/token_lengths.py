"""Exact token totals for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import settled, with_running_totals

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space (as the pattern above understands it) that are too long for the library to split.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Built once per worker process from the lines of a rank file."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text.

    A run of white space is split off without its last character, which
    belongs to what follows, so long runs can be encoded on their own.
    """
    n, start = 0, 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : gap.start()])) + len(encoding._encode_single_piece(text[gap.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def token_count(text: Column, rank_file: str) -> Column:
    """Tokens of a whole text under a byte-level BPE vocabulary; 0 if it is NULL.

    ``rank_file`` is read here, on the driver, and sent along with the tasks.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([count_tokens(encoding, t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """What a corpus holds at every context limit.

    One row per encoded length that occurs, ``n_tokens``, with ``n_docs`` of
    that length.  The other columns answer questions about a context limit of
    ``n_tokens``: ``n_longer`` documents exceed it, ``share_within`` is the
    share of documents that fit (so the first row at or above q is the
    q-quantile of the lengths), ``tokens_within`` the tokens of those that
    fit, and ``truncated_total`` the tokens left when longer ones are cut.
    They come from suffix sums over the histogram, so they are exact.

    NULL and empty texts have length 0.  No documents give no rows.
    """
    lengths = docs.select(token_count(F.col("text"), rank_file).alias("n_tokens"))
    counts = settled(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "token_lengths")
    n, longest, docs_total, tokens_total = counts.agg(
        F.count("*"), F.max("n_tokens"), F.sum("n_docs"), F.sum(F.col("n_docs") * F.col("n_tokens"))
    ).first()
    down = counts.withColumn("down", 1 - F.col("n_tokens") / F.lit((longest or 0) + 1) - F.lit(1 / (2 * (longest or 0) + 4)))
    summed = with_running_totals(
        down, [], "down", ["down"], n, n_longer=F.col("n_docs"), tokens_longer=F.col("n_docs") * F.col("n_tokens")
    )
    within = F.lit(tokens_total or 0) - F.col("tokens_longer")
    return summed.select(
        "n_tokens",
        "n_docs",
        "n_longer",
        (1 - F.col("n_longer") / F.lit(docs_total or 1)).alias("share_within"),
        within.alias("tokens_within"),
        (within + F.col("n_longer") * F.col("n_tokens")).alias("truncated_total"),
    )
