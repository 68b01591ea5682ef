"""Held-out accuracy of the quality and language models, and their results on odd rows."""

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import languages, quality
from fleetlens.llm.frames import documents, held_out


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = (quality.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
            .groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect())
    assert {r.quality for r in rows} == {0, 1} and min(r.right for r in rows) >= 0.85


def test_language_of_held_out_documents(spark, sf01):
    truth = documents(spark, sf01).select("doc_id", "lang")
    right = (languages.document_languages(spark, sf01).where("held_out").join(truth, "doc_id")
             .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0])
    assert right >= 0.97


def test_odd_rows_get_a_result(spark, sf01, odd_documents, odd_texts, no_documents):
    docs = documents(spark, sf01)
    judged = quality.train(docs, spark.read.parquet(f"{sf01}/labels.parquet"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(odd_documents, judged).collect()}
    assert scores.keys() == odd_texts.keys() and all(0 <= s <= 1 for s in scores.values())
    assert scores[4] == pytest.approx(scores[5])
    assert {r.doc_id for r in quality.good_documents(odd_documents, judged).collect()} == {
        i for i, s in scores.items() if s >= 0.5}
    speaks = languages.train(docs)
    found = {r.doc_id: r for r in languages.languages(odd_documents, speaks).collect()}
    assert found.keys() == odd_texts.keys()
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6, 19}
    assert quality.quality_scores(no_documents, judged).collect() == languages.languages(no_documents, speaks).collect() == []


def test_without_labelled_documents_every_language_is_unknown(spark, tmp_path, odd_documents, no_documents):
    for name, docs in (("none", no_documents), ("unlabelled", odd_documents.withColumn("lang", F.lit(None).cast("string")))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows = languages.document_languages(spark, f"{tmp_path}/{name}").collect()
        assert len(rows) == docs.count() and {(r.lang_pred, r.score) for r in rows} <= {("und", 0.0)}


def test_the_held_out_third_teaches_nothing(spark, sf01):
    hidden = documents(spark, sf01).withColumn("lang", F.when(held_out(F.col("doc_id")), "xx").otherwise(F.col("lang")))
    assert "xx" not in languages.train(hidden).languages


def test_marginals_match_all_labellings():
    import itertools

    import numpy as np
    emission, transition = np.array([0.3, -1.2, 0.8, 0.5]), np.array([[0.4, -0.6], [0.1, 0.9]])
    lines = np.array([3, 1])
    total, good = 0.0, np.zeros(3)
    for own in itertools.product((0, 1), repeat=3):
        weight = np.exp(sum(emission[k] * y for k, y in enumerate(own)) + transition[own[0], own[1]] + transition[own[1], own[2]])
        total, good = total + weight, good + weight * np.array(own)
    found, pairs = quality.marginals(emission, transition, lines)
    assert found == pytest.approx([*good / total, 1 / (1 + np.exp(-0.5))])
    assert pairs.sum() == pytest.approx(2)
