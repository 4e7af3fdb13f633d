"""Whole jobs over the test tables, checked against the laws their results obey."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.plans import ml_jobs, text_jobs
from weft.plans.eval_jobs import area_under_roc


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


def test_logistic_predict_laws(spark, sf001):
    rows = ml_jobs.logistic_predict(spark, sf001).collect()
    assert rows and all(0 <= r["prediction"] <= 9 and r["probability"] >= 0.1 for r in rows)
    majority = max(np.bincount([int(r["label"]) for r in rows])) / len(rows)
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) > majority


def test_tree_and_ensemble_shapes(spark, sf001):
    nodes = ml_jobs.tree_classifier_train(spark, sf001).collect()
    assert max(n["depth"] for n in nodes) <= 5
    assert all(n["prediction"] in (0.0, 1.0) for n in nodes if n["feature"] is None)
    forest = ml_jobs.forest_classifier_train(spark, sf001).collect()
    assert len(forest) == 3 and all(t["depth"] <= 4 and t["nodes"] <= 31 and t["weight"] == 1.0 for t in forest)
    boosted = ml_jobs.gbt_classifier_train(spark, sf001).orderBy("tree").collect()
    assert [t["weight"] for t in boosted] == [1.0, 0.1, 0.1]


def test_gbt_prediction_follows_margin(spark, sf001):
    rows = ml_jobs.gbt_classifier_predict(spark, sf001).collect()
    assert all(r["prediction"] == (1.0 if r["margin"] > 0 else 0.0) for r in rows)


def test_perceptron_layers(spark, sf001):
    sizes = [r["size"] for r in ml_jobs.mlp_train(spark, sf001).orderBy("layer").collect()]
    assert sizes[1:] == [5, 4, 10]


def test_naive_bayes_predictions_are_labels(spark, sf001):
    rows = ml_jobs.naive_bayes_predict(spark, sf001).collect()
    labels = {r["label"] for r in rows}
    assert {r["prediction"] for r in rows} <= labels


def test_model_roundtrip_agrees(spark, sf001):
    rows = ml_jobs.model_roundtrip(spark, sf001).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)


def test_glm_and_regressors(spark, sf001):
    coef = {r["feature"]: r["coefficient"] for r in ml_jobs.glm_train(spark, sf001).collect()}
    assert 0 in coef and coef[1] > 0
    preds = ml_jobs.forest_regressor_predict(spark, sf001)
    lo, hi, plo, phi = preds.agg(F.min("label"), F.max("label"), F.min("prediction"), F.max("prediction")).first()
    assert lo <= plo and phi <= hi


def test_isotonic_fit_is_monotone(spark, sf001):
    pts = sorted((r["x"], r["fitted"]) for r in ml_jobs.isotonic_train(spark, sf001).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pts, pts[1:]))


def test_survival_predict_quantiles(spark, sf001):
    rows = ml_jobs.survival_predict(spark, sf001).collect()
    assert rows and all(r["quantiles"][0] < r["quantiles"][1] and r["prediction"] > 0 for r in rows)


def test_mixture_laws(spark, sf001):
    comps = ml_jobs.gaussian_mixture(spark, sf001).collect()
    assert sum(c["weight"] for c in comps) == pytest.approx(1.0)
    for c in comps:
        cov = np.array(c["covariance"]).reshape(len(c["mean"]), -1)
        assert np.allclose(cov, cov.T) and (np.diag(cov) > 0).all()
    for r in ml_jobs.mixture_assignments(spark, sf001).limit(200).collect():
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["component"] == int(np.argmax(r["probability"]))


def test_kmeans_cost_falls_with_k(spark, sf001):
    cost = {r["k"]: r["cost"] for r in ml_jobs.kmeans_cost_by_k(spark, sf001).collect()}
    assert sorted(cost) == list(range(2, 9)) and cost[6] < 0.5 * cost[2]


def test_als_laws(spark, sf001):
    (row,) = ml_jobs.als_holdout_rmse(spark, sf001).collect()
    assert row["n_test"] > 0 and 0 < row["rmse"] < 5
    preds = ml_jobs.als_predict(spark, sf001)
    per_pair = preds.groupBy("user", "item").agg(F.countDistinct("prediction").alias("k"))
    assert per_pair.where("k > 1").count() == 0


def test_split_lines_laws(spark, sf001):
    out = text_jobs.split_lines(spark, sf001)
    a = {r["value"] for r in out.where("side = 'A'").collect()}
    b = {r["value"] for r in out.where("side = 'B'").collect()}
    assert not (a & b)
    n = spark.read.parquet(os.path.join(sf001, "svm_lines.parquet")).count()
    n_a = out.where("side = 'A'").count()
    assert abs(n_a - 0.5 * n) <= 5 * (n * 0.25) ** 0.5


def test_word_vectors_cover_frequent_words(spark, small):
    counts = text_jobs.word_vector_lookup(spark, small).collect()
    assert all((r["vector"] is None) == (r["n"] < 5) for r in counts)
    assert all(len(r["vector"]) == 200 for r in counts if r["vector"] is not None)


def test_lda_topics_are_distributions(spark, small):
    topics = text_jobs.lda_topics(spark, small)
    sums = topics.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("word").alias("n")).collect()
    assert len(sums) == 3 and all(r["s"] == pytest.approx(1.0) for r in sums)
    assert len({r["n"] for r in sums}) == 1


def test_held_out_areas(spark, large):
    (docs,) = ml_jobs.docs_classifier_eval(spark, large).collect()
    assert docs["n_train"] >= 5000 * 0.8 and docs["area"] > 0.7
    (svm,) = ml_jobs.logistic_split_auc(spark, large).collect()
    assert svm["n_train"] >= 10000 and svm["area"] > 0.6


def test_area_under_roc_job(spark, sf001):
    (row,) = area_under_roc(spark, sf001).collect()
    assert 0.5 < row["area"] <= 1.0
