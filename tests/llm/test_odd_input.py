"""Operators on tables without rows, without labels and with columns named like the operators' own."""

from __future__ import annotations

import os

import pytest

from churnwatch.llm import embedding_links, quality_classifier, quality_rules

LABELS = "doc_id long, quality int"


@pytest.mark.parametrize("operator", [quality_classifier.score_quality, quality_rules.apply_quality_rules])
def test_documents_without_labels_have_equal_scores(spark, operator):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "a b c"), (1, None), (None, "word " * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([], LABELS)
    assert operator(none, labels).count() == 0
    rows = operator(docs, labels).collect()
    assert len(rows) == 3 and len({r["score"] for r in rows}) == 1


def test_repeated_embeddings_give_a_row_each(spark):
    a, b, c = [1.0, 0.0, 0.1], [1.0, 0.0, 0.2], [0.0, 1.0, 0.0]
    # Equal rows, one id with two different vectors, and rows that link with nothing.
    rows = [(5, a, 1), (5, a, 1), (7, b, 1), (3, c, 1), (3, a, 1), (9, None, 1), (9, None, 1), (None, a, 1), (4, [None, 1.0, 0.0], 1), (8, a, None)]
    got = embedding_links.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (5, 3, 3, False), (5, 3, 3, False), (3, 3, 3, True), (7, 3, 3, False), (3, 0, 3, True), (9, 0, 9, True), (9, 0, 9, True),
        (None, 0, None, None), (4, 0, 4, True), (8, 0, 8, True)]))
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_links.embedding_components(none).count() == 0
