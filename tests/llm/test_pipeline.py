"""The corpus pipeline over small tables."""

import os
from collections import defaultdict

import corpus_pipeline
from tidewire.llm import near_copies
from tidewire.llm.decontamination import leaks
from tidewire.llm.storage import stored


def test_stages_keep_their_promises(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept["repeated lines"] == kept["quality"] > kept["near copies"] >= kept["benchmark leaks"]
    assert docs.where("n_chars <> char_length(text)").count() == 0
    found = near_copies.near_copies(docs)
    assert found.select("component_id").distinct().count() == docs.count()
    assert leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).count() == 0


def test_the_run_packs_every_document_left(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lengths = defaultdict(int)
    for r in corpus_pipeline.run(spark, tables).collect():
        assert len(r["ids"]) == 4 * r["length"]
        lengths[r["sequence_id"]] += r["length"]
    assert lengths and max(lengths.values()) <= 2048


def test_stages_take_null_and_repeated_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "stage")
    assert docs.groupBy("doc_id", "text").count().where("count > 1").count() == 0
    assert near_copies.near_copies(docs).where("NOT kept").count() == 0
    assert corpus_pipeline.run(spark, odd).where("piece = 0").count() == docs.count() > 0
