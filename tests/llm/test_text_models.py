"""Language and quality models: held-out accuracy on given documents, and odd rows."""

import numpy as np

from marketflow.llm.common import table
from marketflow.llm.language import identify_languages, infer_mixtures, language_mixtures, train_languages
from marketflow.llm.quality import document_quality, score_quality, train_quality

#: Invented rows: null, empty, letterless, tiny, repeated and very long texts, and a column named like a result.
ODD = [(1, None, "a"), (2, "", "b"), (3, "123 !?", "c"), (4, "x", None), (4, "x", None), (5, "the and of " * 200_000, "d")]


def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def test_languages_of_held_out_documents(spark, sf_dir):
    found = language_mixtures(spark, sf_dir).join(table(spark, sf_dir, "documents").select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found["held_out"]]
    assert len(found) == 1000 and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_a_text_in_two_languages_has_two_proportions():
    # Ten pieces speak for the first language and five for the second.
    scores = np.array([[0.0, -20, -25]] * 10 + [[-20.0, 0, -25]] * 5 + [[0.0, -20, -25]] * 4)
    shares, sure = infer_mixtures(scores, np.array([15, 4]), 3.0)
    assert np.allclose(shares, [[2 / 3, 1 / 3, 0], [1, 0, 0]], atol=1e-3) and sure[1] > 0.99


def test_languages_of_odd_rows(spark, sf_dir):
    docs = table(spark, sf_dir, "documents")
    model = train_languages(docs, "doc_id", "text", "lang", docs_per_language=50)
    rows = identify_languages(odd_docs(spark), model, "text", ["doc_id", "text", "score"]).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(ODD) and [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert found[5]["lang_pred"] == "en" and len(found[5]["text"]) == 2_200_000 and isinstance(found[1]["score"], float)
    unlabelled = train_languages(docs.limit(0), "doc_id", "text", "lang")
    assert {r["lang_pred"] for r in identify_languages(odd_docs(spark), unlabelled, "text", []).collect()} == {"und"}
    assert identify_languages(odd_docs(spark).limit(0), model, "text", ["doc_id"]).count() == 0


def test_quality_of_held_out_documents(spark, sf_dir):
    found = document_quality(spark, sf_dir).join(table(spark, sf_dir, "labels"), "doc_id").toPandas()
    held_out = found[found["held_out"]]
    assert (held_out["quality"] == held_out["predicted"]).mean() > 0.93


def test_quality_of_odd_rows(spark, sf_dir):
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = train_quality(docs, labels, "doc_id", "text", "quality", max_labelled=100)
    rows = score_quality(odd_docs(spark), model, "text", ["doc_id"]).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == len(ODD) and score[1] == score[2] == np.clip(model.labels.mean(), 0, 1)
    nothing = train_quality(docs, labels.limit(0), "doc_id", "text", "quality")
    assert {r["score"] for r in score_quality(odd_docs(spark), nothing, "text", []).collect()} == {0.5}


def test_equal_texts_score_alike_beside_any_others(spark, sf_dir):
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "quality", max_labelled=200)
    one, all_ = (score_quality(x.coalesce(1), model, "text", ["doc_id"]) for x in (docs.where("doc_id = 500"), docs))
    assert abs(one.head()["score"] - all_.where("doc_id = 500").head()["score"]) < 1e-5
