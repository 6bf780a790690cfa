"""From raw documents to training shards, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.
``run`` writes each stage's result to the shared folder and hands it to the
next one, so a stage reads its input once and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontaminate import benchmark_passages
from candlewick.llm.frames import packed, settled, short_batches, unpacked
from candlewick.llm.mixing import mixture
from candlewick.llm.ngram_quality import fluent_documents
from candlewick.llm.sharding import interleaved_shards
from candlewick.llm.simhash import near_duplicates
from candlewick.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    with short_batches(spark):
        return settled(fluent_documents(docs, read_table(spark, tables_dir, "labels")), "fluent_documents", "zstd")


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` packed as ``document``, each with a ``row`` number, so that missing or repeated ids don't matter."""
    return settled(docs.select(F.monotonically_increasing_id().alias("row"), packed(docs).alias("document")), job)


def without(rows: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """The documents of ``rows`` whose number isn't in ``dropped``."""
    kept = rows.join(settled(dropped.select("row").distinct(), job), "row", "left_anti")
    return unpacked(kept, "document")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop near-duplicates; of each group one row stays, that with the smallest id (rows without an id come last)."""
    rows = numbered(docs, "near_duplicate_rows")
    order = F.struct(F.col("document.doc_id").isNull(), F.col("document.doc_id").alias("id"), "row")
    with short_batches(spark):
        groups = near_duplicates(rows.select(order.alias("doc_id"), "document.text"), shingle_words=4, max_bits=4)
        return without(rows, groups.where("doc_id != component_id").select("doc_id.row"), "near_duplicate_numbers")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    rows = numbered(docs, "contaminated_rows")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    with short_batches(spark):
        leaks = benchmark_passages(texts, read_table(spark, tables_dir, "benchmark"))
        return without(rows, leaks.select(F.col("doc_id").alias("row")), "contaminated_numbers")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources reach their target weights."""
    return mixture(docs, weights=(5, 2, 1), max_copies=3)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and the slot in it; every shard holds the same mixture of sources."""
    return interleaved_shards(docs, n_shards=8)


STAGES = [
    ("quality classifier", keep_fluent),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
