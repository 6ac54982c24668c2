"""Stages of the corpus pipeline on hand-made documents."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerflow.llm.mixing import mix_sources


def test_dropping_copies_leaves_whole_texts_where_they_are(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "en", "web"), (2, "ab", "en", "web"), (3, "c", "en", "web"), (None, "c", "en", "web")],
        "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [(0, "c"), (1, "a b"), (3, "c")]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("places", [corpus_pipeline.PLACES_PER_DOC, 1])
def test_mixing_takes_every_copy_and_leaves_whole_texts_where_they_are(spark, tmp_path, monkeypatch, places):
    monkeypatch.setattr(corpus_pipeline, "PLACES_PER_DOC", places)
    rows = [(n * 7919, "word " * (n % 9), "en", [None, "books", "code", "web"][min(n % 7, 3)]) for n in range(8000)]
    spark.createDataFrame([*rows, (None, "no id", "en", "web"), (0, "same id", "en", None)],
                          "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        mixed = corpus_pipeline.mix(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        found = Counter(tuple(row) for row in mixed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    copies = {(row.doc_id, row.source): row.copies for row in mix_sources(docs).collect()}
    assert len(set(copies.values())) > 2
    assert found == +Counter({tuple(row): copies[row.doc_id, row.source] for row in docs.collect()})
    if places > 1:
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
