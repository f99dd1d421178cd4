"""The pairwise scorer: recovered preferences and held-out accuracy on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from bazaarflow.llm import quality_scores as scores


def test_the_order_of_preferences_is_recovered():
    rng = np.random.default_rng(3)
    feature = rng.normal(size=(3000, 5))
    truth = np.array([2.0, -1.0, 0.0, 0.5, 0.0])
    good = rng.random(3000) < 1 / (1 + np.exp(-3 * feature @ truth))
    model = scores.fit_preferences(feature, good)
    found = np.array(model.weights)
    assert found @ truth / np.linalg.norm(found) / np.linalg.norm(truth) > 0.98
    assert abs((feature @ found >= model.cut).mean() - good.mean()) < 0.01


def test_held_out_documents_are_told_apart(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8)))
    rows, labels = [], []
    for i in range(600):
        good = rnd.random() < 0.8
        words = [word() + ("." if k % 9 == 8 else "") for k in range(rnd.randint(12, 200))]
        rows.append((i, " ".join(words) if good else " | ".join(words).upper()))
        labels.append((i, int(good)))
    rows += [(1000, None), (1001, ""), (5, rows[5][1]), (None, rows[5][1])]
    labels += [(1002, 1), (7, None), (None, 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, quality int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = scores.score_documents(docs, marks, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.score >= 0.3) for r in found)
    truth = dict(labels)
    held = [r.predicted == truth[r.doc_id] for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.97
    assert scores.score_documents(docs.limit(0), marks, F.lit(True)).count() == 0
    assert scores.score_documents(docs, marks.limit(0), F.lit(True)).count() == len(rows)


def test_every_labelled_document_counts(spark):
    """The slope of the loss over all pairs, formed one by one, is zero at the weights found."""
    rng = np.random.default_rng(4)
    feature = rng.normal(size=(900, scores.FEATURES)) * np.arange(1, scores.FEATURES + 1)
    good = rng.random(900) < 1 / (1 + np.exp(-1 - feature[:, 0] + 0.2 * feature[:, 4]))
    rows = spark.createDataFrame([(x.tolist(), bool(g)) for x, g in zip(feature, good)], "feature array<double>, good boolean")
    model = scores.learn_preferences(rows.repartition(7))
    spread = feature.std(0)
    weight, scaled = np.array(model.weights) * spread, feature / spread
    difference = (scaled[good][:, None] - scaled[~good]).reshape(-1, scores.FEATURES)
    slope = difference.T @ (1 / (1 + np.exp(difference @ weight))) / len(difference) - scores.PENALTY * weight
    assert np.abs(slope).max() < 1e-4 and np.abs(weight).max() > 0.5
    assert (feature @ model.weights >= model.cut).sum() == good.sum()
    local = scores.fit_preferences(feature, good)
    assert np.allclose(local.weights, model.weights, atol=1e-4) and abs(local.cut - model.cut) < 1e-3


def test_a_single_bad_document_in_a_large_corpus_is_learned_from(spark):
    """The one bad document comes last in the order of hashes, where a model fitted to the first ones misses it."""
    last = spark.range(30000).orderBy(F.xxhash64("id").desc()).first().id
    text = F.when(F.col("id") == last, "# $ % & | < > *").otherwise("plain words that say something.")
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), text.alias("text"))
    marks = docs.select("doc_id", (F.col("doc_id") != last).cast("int").alias("quality"))
    found = scores.score_documents(docs, marks, F.lit(True)).filter("predicted = 0").collect()
    assert [r.doc_id for r in found] == [last]
