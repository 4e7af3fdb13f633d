"""Model operators on small inputs built here, with planted signal."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from weft.operators import classification as clf
from weft.operators import regression as reg
from weft.operators.models import dealt_for_trees, fit_cached, save_model, tree_nodes
from weft.session import run_folder
from weft.sources.libsvm import known_features, scan_libsvm, to_points


POINTS = StructType([StructField("line_no", LongType()), StructField("label", DoubleType()),
                     StructField("features", VectorUDT())])
SURVIVAL = StructType([StructField("unit_id", LongType()), StructField("label", DoubleType()),
                       StructField("censor", DoubleType()), StructField("features", VectorUDT())])


def points(spark, rows):
    return spark.createDataFrame([(i, float(y), Vectors.dense(x)) for i, (y, x) in enumerate(rows)], POINTS)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(300):
        y = rng.random() < 0.5
        rows.append((1.0 if y else 0.0, [rng.random() + (1.5 if y else 0.0), rng.random(), rng.random()]))
    return points(spark, rows)


def test_naive_bayes_returns_original_labels(spark):
    rng = random.Random(2)
    rows = [(3.0, [rng.randint(3, 9), rng.randint(0, 2)]) for _ in range(60)]
    rows += [(7.0, [rng.randint(0, 2), rng.randint(3, 9)]) for _ in range(60)]
    pts = points(spark, rows)
    labels = clf.class_labels(pts)
    model = fit_cached(clf.naive_bayes(1.0), pts)
    preds = {r["prediction"] for r in clf.naive_bayes_scores(model, labels, pts).collect()}
    assert preds == {3.0, 7.0}
    params = clf.naive_bayes_params(spark, model, labels).toPandas()
    sums = params.assign(p=np.exp(params["log_likelihood"])).groupby("label")["p"].sum()
    assert np.allclose(sums.values, 1.0)
    n, k = 120, 2
    assert params[params.label == 3.0].log_prior.iloc[0] == pytest.approx(np.log(61 / (n + k)))


def test_naive_bayes_reload_scores_identically(spark):
    pts = points(spark, [(0.0, [3, 0]), (1.0, [0, 4]), (0.0, [2, 1]), (1.0, [1, 5])])
    labels = clf.class_labels(pts)
    model = fit_cached(clf.naive_bayes(1.0), pts)
    path = clf.save_naive_bayes(spark, model, labels, f"{run_folder(spark, 'test-nb')}/model")
    again, labels2 = clf.load_naive_bayes(spark.newSession(), path)
    a = [r["prediction"] for r in clf.naive_bayes_scores(model, labels, pts).orderBy("line_no").collect()]
    b = [r["prediction"] for r in clf.naive_bayes_scores(again, labels2, pts).orderBy("line_no").collect()]
    assert a == b and isinstance(again, NaiveBayesModel)


def test_isotonic_interpolates_and_clamps(spark):
    pts = points(spark, [(1, [1]), (3, [2]), (2, [3]), (4, [4])])
    model = fit_cached(reg.isotonic(True, 0), pts)
    probe = points(spark, [(0, [x]) for x in (0.0, 1.5, 2.0, 3.0, 9.0)])
    got = [r["prediction"] for r in model.transform(probe).orderBy("line_no").collect()]
    assert got == pytest.approx([1.0, 1.75, 2.5, 2.5, 4.0])
    fitted = {r["x"]: r["fitted"] for r in reg.isotonic_points(model, pts).collect()}
    assert fitted == pytest.approx({1.0: 1.0, 2.0: 2.5, 3.0: 2.5, 4.0: 4.0})


def test_svm_margin_is_dot_product(spark, planted):
    model = fit_cached(clf.linear_svm(100, 0.01), planted)
    w = np.array([r["weight"] for r in clf.svm_weights(spark, model).orderBy("feature").collect()])
    for r in clf.svm_scores(model, planted).limit(20).collect():
        assert r["margin"] == pytest.approx(float(w @ r["features"].toArray()))
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)
    acc = clf.svm_scores(model, planted).where("prediction = label").count() / planted.count()
    assert acc > 0.8


def test_logistic_probabilities(spark, planted):
    model = fit_cached(clf.logistic(2), planted)
    rows = clf.logistic_scores(model, planted).collect()
    assert all(0.5 <= r["probability"] <= 1.0 for r in rows)
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) > 0.8


def test_tree_nodes_in_pre_order(spark, planted):
    model = fit_cached(clf.decision_tree("gini", 3, 32), planted)
    path = save_model(model, f"{run_folder(spark, 'test-tree')}/model")
    nodes = tree_nodes(spark, path).orderBy("node_id").collect()
    assert [n["node_id"] for n in nodes] == list(range(model.numNodes))
    assert nodes[0]["depth"] == 0 and nodes[0]["feature"] == 1
    assert max(n["depth"] for n in nodes) == model.depth <= 3
    leaves = [n for n in nodes if n["feature"] is None]
    assert leaves and all(n["threshold"] is None and n["prediction"] in (0.0, 1.0) for n in leaves)


def test_survival_quantiles_increase(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        f = [rng.gauss(0, 1), rng.gauss(0, 1)]
        t = float(np.exp(1.0 + 0.5 * f[0] + 0.3 * rng.gauss(0, 1)))
        rows.append((i, t, 1.0 if rng.random() < 0.7 else 0.0, Vectors.dense(f)))
    df = spark.createDataFrame(rows, SURVIVAL)
    model = fit_cached(reg.survival("censor", (0.3, 0.6), "quantiles"), df)
    terms = {r["term"]: r["value"] for r in reg.survival_terms(spark, model, ["f1", "f2"]).collect()}
    assert terms["scale"] > 0 and terms["f1"] > 0
    q = model.transform(df).select("quantiles").first()[0]
    assert q[0] < q[1]


def test_lines_wider_than_the_model_are_scored(spark):
    lines = spark.createDataFrame([(1, "1 1:2.0 3:1.0"), (2, "0 2:1.0 9:4.0"), (3, "1 8:1.0")], "line_no long, value string")
    rows = known_features(scan_libsvm(lines).rows, 3)
    found = {r["line_no"]: (r["indices"], r["values"]) for r in rows.collect()}
    assert found == {1: ([0, 2], [2.0, 1.0]), 2: ([1], [1.0]), 3: ([], [])}
    points = to_points(rows, 3)
    for estimator in (clf.naive_bayes(1.0), clf.linear_svm(5, 0.01), clf.decision_tree("gini", 3, 32)):
        assert fit_cached(estimator, points).transform(points).count() == 3


def test_wide_rows_are_dealt_out_for_trees(spark):
    rows = [(float(i % 2), Vectors.sparse(1 << 20, [i], [1.0])) for i in range(70)]
    points = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    dealt = dealt_for_trees(points)
    assert dealt.rdd.getNumPartitions() == 3
    assert sorted(r["features"].indices[0] for r in dealt.collect()) == list(range(70))
    assert dealt_for_trees(points.limit(3)).rdd.getNumPartitions() == 1
    assert dealt_for_trees(points.limit(0)).count() == 0
