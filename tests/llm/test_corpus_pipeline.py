"""Stages of the corpus pipeline on small tables built here."""

from __future__ import annotations

import corpus_pipeline


def test_copies_that_share_four_fifths_of_their_shingles_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:94] + [f"v{i}" for i in range(10)]  # 90 of 110 shingles in common
    far = words[:84] + [f"u{i}" for i in range(20)]  # 80 of 120 with the first
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, near, far))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_mix_keeps_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "no id here", "s"), (1, "one more text", "s"), (None, None, "s")],
                                 "doc_id long, text string, source string")
    out = corpus_pipeline.mix_sources(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(r["text"] or "" for r in out.collect()) == ["", "no id here", "one more text"]


def test_a_document_delivered_twice_stays_once(spark):
    rows = [(1, "the same text", "a"), (1, "the same text", "b"), (2, "another text", "a"), (None, "no id", "a"), (None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(r["text"] for r in out.collect()) == ["another text", "no id", "the same text"]
