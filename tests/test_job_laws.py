"""Jobs checked against what their results must obey, recomputed in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from weft.plans import graph_jobs, ml_jobs, text_jobs
from weft.sources.libsvm import scan_libsvm
from weft.sources.lines import scan_ratings


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def parsed(spark, folder, name):
    """Labels by line and a dense matrix of the valid lines."""
    rows = scan_libsvm(table(spark, folder, name)).rows.orderBy("line_no").collect()
    x = np.zeros((len(rows), 1 + max(i for r in rows for i in r["indices"])))
    for at, r in enumerate(rows):
        x[at, r["indices"]] = r["values"]
    return [r["line_no"] for r in rows], np.array([r["label"] for r in rows]), x


def test_bernoulli_classes_follow_from_counts(spark, small):
    lines, y, x = parsed(spark, small, "multi_lines")
    x, labels = x > 0, np.unique(y)
    sums = []
    for label in labels:
        mine = x[y == label]
        p = (mine.sum(axis=0) + 1) / (len(mine) + 2)
        sums.append(math.log((len(mine) + 1) / (len(x) + len(labels))) + np.where(x, np.log(p), np.log(1 - p)).sum(axis=1))
    sums = np.array(sums)
    got = {r["line_no"]: r for r in ml_jobs.naive_bayes_bernoulli(spark, small).collect()}
    assert sorted(got) == lines
    assert [got[n]["prediction"] for n in lines] == labels[sums.argmax(axis=0)].tolist()
    best = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
    assert np.allclose([got[n]["probability"] for n in lines], best)


def test_generalized_linear_models_reproduce_totals(spark, small):
    found = defaultdict(dict)
    for r in ml_jobs.glm_families(spark, small).collect():
        found[r["family"]][r["feature"]] = r["coefficient"]
    inverse = {"binomial": lambda eta: 1 / (1 + np.exp(-eta)), "poisson": np.exp, "gamma": np.exp}
    for family, name in (("binomial", "svm_lines"), ("poisson", "count_lines"), ("gamma", "reg_lines")):
        _, y, x = parsed(spark, small, name)
        weights = [found[family][i + 1] for i in range(x.shape[1])]
        mean = inverse[family](found[family][0] + x @ weights)
        if family == "gamma":
            assert (y / mean).mean() == pytest.approx(1, rel=1e-3)
        else:
            assert mean.sum() == pytest.approx(y.sum(), rel=1e-3)


def test_demand_curve_never_rises_and_keeps_the_total(spark, small):
    _, y, x = parsed(spark, small, "count_lines")
    rows = sorted(ml_jobs.isotonic_decreasing(spark, small).collect())
    assert {r["x"]: r["n"] for r in rows} == Counter(x[:, 0].tolist())
    assert all(a["fitted"] >= b["fitted"] - 1e-9 for a, b in zip(rows, rows[1:]))
    assert sum(r["n"] * r["fitted"] for r in rows) == pytest.approx(y.sum())


def test_keywords_are_the_highest_scores(spark, small):
    documents = {r["doc_id"]: r["words"] or [] for r in text_jobs.segment_docs(spark, small).collect()}
    stops = {r["word"].lower() for r in table(spark, small, "stop_words").collect()}
    counts = {
        d: Counter(w for w in map(str.lower, words) if w not in stops and any(c.isalpha() or c.isdecimal() for c in w))
        for d, words in documents.items()
    }
    df = Counter(w for c in counts.values() for w in c)
    want = {}
    for d, c in counts.items():
        scores = sorted((-round(n * math.log(len(counts) / df[w]), 6), w) for w, n in c.items())[:10]
        want |= {(d, rank): (w, pytest.approx(-s, abs=2e-6)) for rank, (s, w) in enumerate(scores, 1)}
    got = {(r["doc_id"], r["rank"]): (r["word"], r["score"]) for r in text_jobs.doc_keywords(spark, small).collect()}
    assert got == want


def test_linear_predictions_are_dot_products(spark, small):
    lines, _, x = parsed(spark, small, "reg_lines")
    terms = {r["feature"]: r["coefficient"] for r in ml_jobs.glm_train(spark, small).collect()}
    want = terms[0] + x @ [terms[i + 1] for i in range(x.shape[1])]
    got = {r["line_no"]: r["prediction"] for r in ml_jobs.glm_predict(spark, small).collect()}
    assert np.allclose([got[n] for n in lines], want)


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_tree_predictions_are_leaf_values(spark, small, kind):
    nodes = getattr(ml_jobs, f"tree_{kind}_train")(spark, small).collect()
    leaves = {n["prediction"] for n in nodes if n["feature"] is None}
    assert {r["prediction"] for r in getattr(ml_jobs, f"tree_{kind}_predict")(spark, small).collect()} <= leaves


def test_ensembles_and_network_score_every_line(spark, small):
    for job, name in (("forest_classifier", "svm_lines"), ("gbt_regressor", "reg_lines"), ("mlp", "multi_lines")):
        lines, y, _ = parsed(spark, small, name)
        rows = getattr(ml_jobs, f"{job}_predict")(spark, small).collect()
        assert sorted(r["line_no"] for r in rows) == lines
        if job == "gbt_regressor":  # a weighted sum of trees may leave the labels' range
            assert np.mean([(r["prediction"] - r["label"]) ** 2 for r in rows]) < y.var()
        else:
            assert {r["prediction"] for r in rows} <= set(y)
    for job in (ml_jobs.forest_regressor_train, ml_jobs.gbt_regressor_train):
        assert [r["tree"] for r in job(spark, small).orderBy("tree").collect()] == [0, 1, 2]


@pytest.mark.parametrize("job, k", [("kmeans", 3), ("bisecting_kmeans", 6)])
def test_clusters_lie_around_their_means(spark, small, job, k):
    cluster = {r["line_no"]: r["cluster"] for r in getattr(ml_jobs, job)(spark, small).collect()}
    rows = ml_jobs.dense_vector_scan(spark, small).collect()
    x, own = np.array([r["values"] for r in rows]), np.array([cluster[r["line_no"]] for r in rows])
    assert set(own) == set(range(k))
    means = np.array([x[own == c].mean(axis=0) for c in range(k)])
    nearest = ((x[:, None] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == own).mean() > 0.95


def test_rating_factors_beat_the_mean(spark, small):
    factors = {(r["side"], r["id"]): np.array(r["factors"]) for r in ml_jobs.als_train(spark, small).collect()}
    ratings = scan_ratings(table(spark, small, "rating_lines")).rows.collect()
    y = np.array([r["rating"] for r in ratings], dtype=float)
    fitted = np.array([factors["user", r["user"]] @ factors["item", r["item"]] for r in ratings])
    assert ((fitted - y) ** 2).mean() < y.var()


def test_every_name_of_a_vertex_has_its_rank(spark, small):
    ranks = {r["id"]: r["rank"] for r in graph_jobs.pagerank(spark, small).collect()}
    named = graph_jobs.pagerank_named(spark, small).collect()
    assert named and all(r["rank"] == pytest.approx(ranks[r["id"]]) for r in named)
    lines = table(spark, small, "vertex_lines").where(F.col("value").rlike("^[0-9]+,")).collect()
    ids = Counter(int(r["value"].split(",")[0]) for r in lines)
    assert Counter(r["id"] for r in named) == Counter({i: n for i, n in ids.items() if i in ranks})


def test_copied_table_is_equal(spark, small):
    docs = table(spark, small, "docs")
    copy = text_jobs.parquet_roundtrip(spark, small)
    assert copy.schema == docs.schema and copy.exceptAll(docs).count() == docs.exceptAll(copy).count() == 0
