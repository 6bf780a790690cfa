"""The corpus operators applied to stored tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontaminate import benchmark_passages
from candlewick.llm.frames import settled
from candlewick.llm.language import learn_languages
from candlewick.llm.lexical_search import ranked_documents
from candlewick.llm.line_quality import learn_line_quality
from candlewick.llm.mixing import mixture_copies, word_count
from candlewick.llm.ngram_quality import with_perplexity
from candlewick.llm.packing import packed_sequences
from candlewick.llm.sharding import interleaved_shards
from candlewick.llm.simhash import near_duplicates
from candlewick.llm.source_audit import source_divergence
from candlewick.llm.token_lengths import length_histogram
from candlewick.llm.toxicity import learn_toxicity
from candlewick.llm.warc import read_archives, write_archives
from candlewick.session import run_dir
from candlewick.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def is_held_out() -> Column:
    """A quarter of the documents, which no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), model(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = interleaved_shards(docs, n_shards)
    nothing = F.lit(None).cast("int")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", nothing.alias("grown_shard"), "source"
    )


def document_line_quality(spark: SparkSession, tables_dir: str, min_content: float = 0.5) -> DataFrame:
    """Text statistics of every document, and whether rules and line labels keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_line_quality(docs, read_table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", model(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~failed & (F.col("content_share") >= min_content)
    return found.select("doc_id", *statistics, failed.alias("base_failed"), kept.alias("kept"), "content_share")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted text, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = with_perplexity(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "lang", "perplexity", "threshold", "kept")


def web_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that reading them back finds."""
    files = write_archives(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc"))
    records = read_archives(files, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def context_limits(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of the corpus at every context limit.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(read_table(spark, tables_dir, "documents"), rank_file)


def document_toxicity(spark: SparkSession, tables_dir: str, limit: float = 0.3) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs.where(~is_held_out()), read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), model(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    taken = mixture_copies(settled(docs, "document_words"), weights=(5, 2, 1), max_copies=3, size=F.col("words"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def training_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in training sequences of 4096 tokens.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    pieces = packed_sequences(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in the terms they use, and which terms set each one apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
