"""Stages of the corpus pipeline. All texts are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_documents_stay_without_any_language_label(spark):
    rows = [(1, "some words", None), (2, "ещё слова", None), (3, "12 34", None), (4, "", None), (5, None, None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_missing_language_labels_are_filled_in(spark):
    letters = {"aa": "abcde ", "bb": "vwxyz "}
    rows = [(k, "".join(random.Random(k).choices(letters[lang], k=150)), lang if k < 90 else None)
            for k in range(120) for lang in [list(letters)[k % 2]]]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {k: list(letters)[k % 2] for k in range(120)}
