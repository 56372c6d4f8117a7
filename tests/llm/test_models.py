"""The language and quality models on held-out rows and odd input."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starload.llm import jobs, language_id, quality_classifier
from tests.conftest import data_dir
from tests.llm.corpus import ODD_ROWS, documents


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_language_without_letters_or_training(spark):
    docs = documents(spark, [*ODD_ROWS, (20, "123 --- !"), (21, "\u00bd \u00bc \u00b2\u00b3")])
    trained = language_id.learn_dictionaries(docs, F.lit(True))
    rows = docs.select("doc_id", language_id.identify_languages(F.col("text"), trained).alias("f")).select("doc_id", "f.*").collect()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 20, 21} and all(0 <= r.score <= 1 for r in rows)
    assert language_id.learn_dictionaries(docs.where("false"), F.lit(True)) == {}
    assert {r[0] for r in docs.select(language_id.identify_languages(F.col("text"), {})["lang_pred"]).collect()} == {"und"}


def test_dictionaries_are_not_made_of_shared_openings(spark):
    docs = documents(spark, [(i, "the same opening " * 500 + f"own{i} words{i} " * 500) for i in range(40)])
    learned = language_id.learn_dictionaries(docs, F.lit(True))["en"]
    assert b"the same opening" in learned and b"own words" in learned


def test_every_labelled_language_is_learned(spark):
    rows = []
    for lang in range(210):
        rng = random.Random(lang)
        made_up = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)]
        rows += [(lang + 1000 * n, " ".join(rng.choices(made_up, k=40))) for n in range(3)]
    docs = documents(spark, rows).withColumn("lang", F.format_string("l%03d", F.col("doc_id") % 1000)).coalesce(2)
    trained = language_id.learn_dictionaries(docs, F.col("doc_id") < 2000)
    assert len(trained) == 210 and sum(map(len, trained.values())) <= 200 * language_id.DICTIONARY_BYTES
    found = docs.where("doc_id >= 2000").select("lang", language_id.identify_languages(F.col("text"), trained)["lang_pred"].alias("found"))
    assert found.where("lang != found").count() == 0 and found.count() == 210


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    found = jobs.document_quality_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in found if r.quality == 1], [r.score for r in found if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([s >= 0.3 for s in good]) > 0.98 and np.mean([s < 0.3 for s in bad]) > 0.7


def test_pairs_follow_the_sum_of_squares():
    rng = np.random.default_rng(2)
    model = quality_classifier.Model(0.5, rng.normal(size=quality_classifier.FEATURES), rng.normal(size=(quality_classifier.FEATURES, 8)))
    numbers, values = np.array([3, 8, 11, 20]), np.array([0.5, 1.0, 2.0, 0.1])
    pairs = sum(values[i] * values[j] * model.factors[numbers[i]] @ model.factors[numbers[j]] for i in range(4) for j in range(i))
    expected = 0.5 + values @ model.weights[numbers] + pairs
    assert np.isclose(quality_classifier.margins(model, numbers, values, np.array([0]))[0], expected)


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, ODD_ROWS)
    labels = spark.createDataFrame([(7, 1), (9, 0), (8, None), (None, 1)], "doc_id bigint, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        model = quality_classifier.train(docs, known, F.lit(True))
        scores = [r[0] for r in docs.select(quality_classifier.quality_score(F.col("text"), model)).collect()]
        assert len(scores) == len(ODD_ROWS) and all(0 <= s <= 1 for s in scores)
    assert set(scores) == {0.5}
