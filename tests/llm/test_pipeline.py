"""Every stage of the corpus pipeline on small tables with odd rows; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(4)
    item = sentence(rng, "en", 60)
    rows = documents() + [(None, f"{sentence(rng, 'en', 50)} {item} more", "en", "s0", 1, "x", "y", "z")]
    rows += [(3, f"{sentence(rng, 'en', 50)}", "en", "s0", 1, "x", "y", "z")]  # another text under a used id
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_one_row_of_each_group_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = pipeline.keep_one_of_each_group(spark, docs, tables)
    assert kept.columns == docs.columns
    before, after = (Counter(r.text or "" for r in df.collect()) for df in (docs, kept))
    # NULL, empty and letterless texts have their own fingerprints; each different text stays once
    assert set(after.values()) == {1} and set(before) - set(after) <= {""}


def test_contaminated_rows_go_whatever_their_id(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = pipeline.keep_uncontaminated(spark, docs, tables)
    assert kept.count() == docs.count() - 1 and kept.where("text like '% more'").count() == 0


def test_stages_keep_columns_and_pass_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_whole_pipeline(spark, tables):
    rows = pipeline.run(spark, tables).collect()
    slots = Counter((r.shard, r.slot) for r in rows)
    assert rows and max(slots.values()) == 1 and {r.shard for r in rows} == set(range(8))
    assert all(r.text for r in rows)
