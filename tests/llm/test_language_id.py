"""Language identification: accuracy on texts not learned from, rejection, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from churnwatch.llm.jobs import document_languages
from churnwatch.llm.language_id import cluster, fit_languages, identify_languages
from churnwatch.sources.tables import read_table

# Made up for the test: simple sentences in two languages, the second partly in capitals.
ENGLISH = [f"the {a} is in the {b} with the other {c}" for a in ("house", "garden", "winter") for b in ("morning", "street") for c in ("thing", "water")]
GERMAN = [f"der {a} ist nicht in dem {b} und auch nicht {c}" for a in ("Garten", "Winter", "Schlüssel") for b in ("Haus", "Zimmer") for c in ("hier", "dort")]
GERMAN = [x.upper() if k % 3 == 0 else x for k, x in enumerate(GERMAN)]


def _model(spark, **options):
    rows = [(t, "en", 1) for t in ENGLISH] + [(t, "de", 1) for t in GERMAN] + [("le jardin", None, 1), (None, "fr", 1), ("12", "xx", 1)]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string, vector int"), **options)


def test_held_out_documents_get_their_language(spark, sf001):
    stated = read_table(spark, sf001, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(stated, "doc_id").where("held_out")
    right, total, low, high = rows.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 250 and right >= 0.98 * total and 0 <= low <= high <= 1


def test_near_texts_are_named_and_far_ones_rejected(spark):
    texts = ["the water is in the garden with the house", "der Garten ist auch nicht in dem Haus", "қазақ тілі бүгін", None, "", "12 + 3!", "x" * 300_000]
    docs = spark.createDataFrame([(k % 6, t, "odd") for k, t in enumerate([*texts, texts[0]])], "doc_id int, text string, nearest string")
    rows = [tuple(r)[:3] for r in identify_languages(docs, _model(spark)).collect()]
    assert rows[:2] == [(0, "en", "en"), (1, "de", "de")] and rows[2][1] == "und" and rows[2][2] in ("en", "de")
    assert rows[3:6] == [(k, "und", "und") for k in (3, 4, 5)] and rows[6][1] == "und" and rows[7] == (1, "en", "en")


def test_equal_rows_give_equal_models(spark):
    one, two = _model(spark, clusters=2), _model(spark, clusters=2)
    assert one.languages == ["de", "de", "en", "en"] and np.array_equal(one.centroids, two.centroids)
    nearest, cosines = one.nearest(pa.array(ENGLISH))
    assert {one.languages[k] for k in nearest} == {"en"} and (cosines >= 0.9 * one.reach[nearest]).all()


def test_without_labelled_texts_every_language_is_undetermined(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(none)
    assert identify_languages(none, model).count() == 0
    docs = spark.createDataFrame([(1, "the house")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [(1, "und", "und", 0.0)]


def test_clusters_separate_groups_and_take_equal_vectors():
    rows = np.repeat(np.eye(4, dtype=np.float32)[:3], 5, axis=0)
    centres, reach = cluster(rows, 3)
    assert sorted(map(tuple, centres.round(6).tolist())) == sorted(map(tuple, np.eye(4)[:3].tolist())) and np.allclose(reach, 1)
    assert len(cluster(rows[:5], 3)[0]) == 1
