"""Parsing, training, prediction and evaluation jobs over a folder of input tables.

Train jobs parse LIBSVM lines (quarantining malformed ones), fit on all valid lines,
save the model folder and return the fitted parameters as a table.  Predict jobs run
the matching train job, load the saved model, score every line it parsed at the
model's width and write the predictions in the predictor's text layout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import BisectingKMeansModel, GaussianMixtureModel, KMeansModel
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.regression import (
    AFTSurvivalRegressionModel,
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GeneralizedLinearRegressionModel,
    IsotonicRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.vectors import dense_vector, to_array
from weft.operators import classification as clf
from weft.operators import clustering as clu
from weft.operators import evaluation as ev
from weft.operators import recommendation as rec
from weft.operators import regression as reg
from weft.operators.models import ensemble_trees, fit_cached, save_model, tree_nodes, vector_max
from weft.operators.table import split_lines
from weft.session import read_table, run_folder
from weft.sources.libsvm import (
    check_labels,
    libsvm_table,
    known_features,
    libsvm_width,
    present_features,
    scan_libsvm,
    to_points,
)
from weft.sources.lines import scan_dense, scan_ratings, write_line_folder
from weft.sources.sinks import cluster_line, write_predictions

SEED = 42


# ---------------------------------------------------------------- shared steps
def _parsed(spark: SparkSession, sf_dir: str, table: str, run: str) -> DataFrame:
    """Valid LIBSVM lines of ``table``, written to ``run`` beside the quarantine, so that
    the width, the label checks, the fit and the scoring don't parse the text again."""
    scan = scan_libsvm(read_table(spark, sf_dir, table))
    scan.write_rejects(f"{run}/rejected")
    scan.rows.write.parquet(f"{run}/parsed")
    return spark.read.parquet(f"{run}/parsed")


def _save_predictions(spark: SparkSession, scored: DataFrame, cols: list[str], run: str, layout: str) -> DataFrame:
    path = f"{run}/scored"
    scored.select(*cols).write.parquet(path)
    result = spark.read.parquet(path)
    write_predictions(result, f"{run}/predictions", layout)
    return result


def _train(spark, sf_dir, table, job, make_estimator, label_check=None):
    run = run_folder(spark, job)
    rows = _parsed(spark, sf_dir, table, run)
    width = libsvm_width(rows)
    if label_check:
        label_check(rows)
    model = fit_cached(make_estimator(width, rows), to_points(rows, width))
    path = save_model(model, f"{run}/model")
    return run, model, path, width


def _parsed_points(spark, run, width):
    """The lines that a run has parsed, at the width of its model."""
    return to_points(spark.read.parquet(f"{run}/parsed"), width)


def _scored_lines(spark, run, model_cls, path):
    model = model_cls.load(path)
    return model, _parsed_points(spark, run, model.numFeatures)


def _binary(rows):
    check_labels(rows, allowed=[0.0, 1.0])


# ---------------------------------------------------------------- scans
def libsvm_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "libsvm_scan")
    scan = scan_libsvm(read_table(spark, sf_dir, "svm_lines"))
    scan.write_rejects(f"{run}/rejected")
    return libsvm_table(scan.rows, libsvm_width(scan.rows))


def dense_vector_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "dense_vector_scan")
    scan = scan_dense(read_table(spark, sf_dir, "matrix_lines"))
    scan.write_rejects(f"{run}/rejected")
    return scan.rows


def ratings_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "ratings_scan")
    scan = scan_ratings(read_table(spark, sf_dir, "rating_lines"))
    scan.write_rejects(f"{run}/rejected")
    scan.rows.write.parquet(f"{run}/ratings")
    return spark.read.parquet(f"{run}/ratings")


# ---------------------------------------------------------------- linear SVM
def _svm(spark, sf_dir):
    return _train(spark, sf_dir, "svm_lines", "svm", lambda w, r: clf.linear_svm(100, 0.01), _binary)


def svm_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _svm(spark, sf_dir)
    return clf.svm_weights(spark, model)


def svm_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _svm(spark, sf_dir)
    model, points = _scored_lines(spark, run, LinearSVCModel, path)
    scored = clf.svm_scores(model, points)
    return _save_predictions(spark, scored, ["line_no", "label", "prediction", "margin"], run, "B")


# ---------------------------------------------------------------- logistic regression
def _logistic(spark, sf_dir):
    return _train(spark, sf_dir, "multi_lines", "logistic", lambda w, r: clf.logistic(10),
                  lambda rows: check_labels(rows, integral_below=10))


def logistic_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _logistic(spark, sf_dir)
    return clf.logistic_weights(spark, model)


def logistic_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _logistic(spark, sf_dir)
    model, points = _scored_lines(spark, run, LogisticRegressionModel, path)
    scored = clf.logistic_scores(model, points)
    return _save_predictions(spark, scored, ["line_no", "label", "prediction", "probability"], run, "A")


def logistic_split_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split LIBSVM lines 80/20 by text, fit binary logistic regression on A at the
    width of all valid lines, and report the exact ROC area on B."""
    run = run_folder(spark, "logistic_split_auc")
    lines = read_table(spark, sf_dir, "svm_lines")
    a, b = split_lines(lines, 0.8, SEED, key_cols=["line_no", "value"])
    a.write.parquet(f"{run}/A")
    b.write.parquet(f"{run}/B")
    width = libsvm_width(scan_libsvm(lines).rows)
    train_scan = scan_libsvm(spark.read.parquet(f"{run}/A"))
    test_scan = scan_libsvm(spark.read.parquet(f"{run}/B"))
    _binary(train_scan.rows)
    train = to_points(train_scan.rows, width)
    test = to_points(known_features(test_scan.rows, width), width)
    model = fit_cached(clf.logistic(2), train)
    save_model(model, f"{run}/model")
    scored = clf.positive_probability(LogisticRegressionModel.load(f"{run}/model"), test)
    scored = scored.select("line_no", "label", "prediction", "score")
    scored.write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    write_predictions(scored, f"{run}/predictions", "A")
    area = ev.roc_area_of(scored, "score", "label")
    n_train = train.count()
    return area.select(F.lit(n_train).cast("bigint").alias("n_train"),
                       F.lit(scored.count()).cast("bigint").alias("n_test"), "area")


# ---------------------------------------------------------------- naive Bayes
def _naive_bayes(spark, sf_dir, job="naive_bayes"):
    run = run_folder(spark, job)
    rows = _parsed(spark, sf_dir, "multi_lines", run)
    width = libsvm_width(rows)
    labels = clf.class_labels(rows)
    model = fit_cached(clf.naive_bayes(1.0, "multinomial"), to_points(rows, width))
    path = clf.save_naive_bayes(spark, model, labels, f"{run}/model")
    return run, model, labels, path, width


def naive_bayes_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, labels, _, _ = _naive_bayes(spark, sf_dir)
    return clf.naive_bayes_params(spark, model, labels)


def naive_bayes_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, _, path, width = _naive_bayes(spark, sf_dir)
    model, labels = clf.load_naive_bayes(spark, path)
    points = _parsed_points(spark, run, model.numFeatures)
    scored = clf.naive_bayes_scores(model, labels, points)
    return _save_predictions(spark, scored, ["line_no", "label", "prediction"], run, "B")


def naive_bayes_bernoulli(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify lines by which features are present, whatever their counts."""
    run = run_folder(spark, "naive_bayes_bernoulli")
    rows = _parsed(spark, sf_dir, "multi_lines", run)
    points = to_points(present_features(rows), libsvm_width(rows))
    fitted = fit_cached(clf.naive_bayes(1.0, "bernoulli"), points)
    path = clf.save_naive_bayes(spark, fitted, clf.class_labels(rows), f"{run}/model")
    model, labels = clf.load_naive_bayes(spark, path)
    scored = clf.naive_bayes_scores(model, labels, points).withColumn("probability", vector_max("probability"))
    return _save_predictions(spark, scored, ["line_no", "label", "prediction", "probability"], run, "B")


def prediction_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render naive Bayes predictions as ``(prediction,label)`` lines and write them."""
    from weft.sources.sinks import prediction_line

    preds = naive_bayes_predict(spark, sf_dir)
    lines = preds.select("line_no", prediction_line("B").alias("value"))
    write_line_folder(lines, f"{run_folder(spark, 'prediction_sink')}/lines")
    return lines


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit naive Bayes, save it, reload it in a new session and score both ways."""
    run, model, labels, path, width = _naive_bayes(spark, sf_dir, "model_roundtrip")
    points = _parsed_points(spark, run, width)
    before = clf.naive_bayes_scores(model, labels, points).select("line_no", F.col("prediction").alias("before"))
    other = spark.newSession()
    reloaded, labels2 = clf.load_naive_bayes(other, path)
    after = clf.naive_bayes_scores(reloaded, labels2, points).select("line_no", F.col("prediction").alias("after"))
    return before.join(after, "line_no").select("line_no", "before", "after")


def docs_classifier_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Naive Bayes on token counts of labelled documents; ROC area on held-out rows."""
    from weft.plans.doc_classifier import holdout_auc

    return holdout_auc(read_table(spark, sf_dir, "docs"), run_folder(spark, "docs_classifier_eval"))


# ---------------------------------------------------------------- trees (classification)
def _tree_clf(spark, sf_dir):
    return _train(spark, sf_dir, "svm_lines", "tree_classifier", lambda w, r: clf.decision_tree("gini", 5, 32), _binary)


def tree_classifier_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, path, _ = _tree_clf(spark, sf_dir)
    return tree_nodes(spark, path)


def tree_classifier_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _tree_clf(spark, sf_dir)
    model, points = _scored_lines(spark, run, DecisionTreeClassificationModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "C")


def _forest_clf(spark, sf_dir):
    return _train(spark, sf_dir, "svm_lines", "forest_classifier",
                  lambda w, r: clf.random_forest(3, "auto", "gini", 4, 32, SEED), _binary)


def forest_classifier_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _forest_clf(spark, sf_dir)
    return ensemble_trees(spark, model)


def forest_classifier_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _forest_clf(spark, sf_dir)
    model, points = _scored_lines(spark, run, RandomForestClassificationModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "C")


def _gbt_clf(spark, sf_dir):
    return _train(spark, sf_dir, "svm_lines", "gbt_classifier", lambda w, r: clf.boosted_trees(3, 5, 0.1, 32, SEED), _binary)


def gbt_classifier_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _gbt_clf(spark, sf_dir)
    return ensemble_trees(spark, model)


def gbt_classifier_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _gbt_clf(spark, sf_dir)
    model, points = _scored_lines(spark, run, GBTClassificationModel, path)
    scored = clf.boosted_scores(model, points)
    return _save_predictions(spark, scored, ["line_no", "label", "prediction", "margin"], run, "C")


# ---------------------------------------------------------------- feed-forward network
def _mlp(spark, sf_dir):
    def make(width, rows):
        top = rows.agg(F.max("label")).first()[0]
        return clf.perceptron(width, int(top) + 1, (5, 4), 100, 128, 1234)

    return _train(spark, sf_dir, "multi_lines", "mlp", make,
                  lambda rows: check_labels(rows, integral_below=2 ** 31 - 1))


def mlp_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _mlp(spark, sf_dir)
    return clf.perceptron_layers(spark, model)


def mlp_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _mlp(spark, sf_dir)
    model, points = _scored_lines(spark, run, MultilayerPerceptronClassificationModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "D")


# ---------------------------------------------------------------- regression
def _glm(spark, sf_dir):
    return _train(spark, sf_dir, "reg_lines", "glm", lambda w, r: reg.glm("gaussian", "identity", 10, 0.3))


def glm_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _glm(spark, sf_dir)
    return reg.glm_coefficients(spark, model)


def glm_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _glm(spark, sf_dir)
    model, points = _scored_lines(spark, run, GeneralizedLinearRegressionModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "D")


def glm_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generalized linear models of yes/no labels, counts and positive amounts."""
    label, fitted = F.col("label"), []
    for family, link, table, suitable in (
        ("binomial", "logit", "svm_lines", label.isin(0.0, 1.0)),
        ("poisson", "log", "count_lines", label >= 0),
        ("gamma", "log", "reg_lines", label > 0),
    ):
        run = run_folder(spark, f"glm_{family}")
        rows = _parsed(spark, sf_dir, table, run)
        rows.where(~suitable).write.parquet(f"{run}/unsuitable")
        model = fit_cached(reg.glm(family, link, 10, 0.3), to_points(rows.where(suitable), libsvm_width(rows)))
        save_model(model, f"{run}/model")
        fitted.append(reg.glm_coefficients(spark, model).select(F.lit(family).alias("family"), "feature", "coefficient"))
    return reduce(DataFrame.unionByName, fitted)


def _tree_reg(spark, sf_dir):
    return _train(spark, sf_dir, "reg_lines", "tree_regressor", lambda w, r: reg.regression_tree(5, 32))


def tree_regressor_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, _, path, _ = _tree_reg(spark, sf_dir)
    return tree_nodes(spark, path)


def tree_regressor_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _tree_reg(spark, sf_dir)
    model, points = _scored_lines(spark, run, DecisionTreeRegressionModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "C")


def _forest_reg(spark, sf_dir):
    return _train(spark, sf_dir, "reg_lines", "forest_regressor", lambda w, r: reg.regression_forest(3, "auto", 4, 32, SEED))


def forest_regressor_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _forest_reg(spark, sf_dir)
    return ensemble_trees(spark, model)


def forest_regressor_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _forest_reg(spark, sf_dir)
    model, points = _scored_lines(spark, run, RandomForestRegressionModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "C")


def _gbt_reg(spark, sf_dir):
    return _train(spark, sf_dir, "reg_lines", "gbt_regressor", lambda w, r: reg.boosted_regression(3, 5, 0.1, 32, SEED))


def gbt_regressor_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _gbt_reg(spark, sf_dir)
    return ensemble_trees(spark, model)


def gbt_regressor_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, _ = _gbt_reg(spark, sf_dir)
    model, points = _scored_lines(spark, run, GBTRegressionModel, path)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "C")


def _isotonic(spark, sf_dir):
    run, model, path, width = _train(spark, sf_dir, "reg_lines", "isotonic", lambda w, r: reg.isotonic(True, 0))
    return run, model, path, width


def isotonic_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, model, _, width = _isotonic(spark, sf_dir)
    return reg.isotonic_points(model, _parsed_points(spark, run, width), 0).select("x", "fitted")


def isotonic_decreasing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Demand curve: units sold by price, as a least-squares fit that never rises."""
    run, model, _, width = _train(spark, sf_dir, "count_lines", "isotonic_decreasing", lambda w, r: reg.isotonic(False, 0))
    return reg.isotonic_points(model, _parsed_points(spark, run, width), 0)


def isotonic_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, width = _isotonic(spark, sf_dir)
    model = IsotonicRegressionModel.load(path)
    points = _parsed_points(spark, run, width)
    return _save_predictions(spark, model.transform(points), ["line_no", "label", "prediction"], run, "B")


# ---------------------------------------------------------------- survival
def _survival(spark, sf_dir):
    run = run_folder(spark, "survival")
    table = read_table(spark, sf_dir, "survival")
    ok = F.col("label").isNotNull() & (F.col("label") > 0)
    table.where(~F.coalesce(ok, F.lit(False))).write.parquet(f"{run}/rejected")
    rows = table.where(ok).withColumn("features", dense_vector("features"))
    model = fit_cached(reg.survival("censor", (0.3, 0.6), "quantiles"), rows)
    path = save_model(model, f"{run}/model")
    return run, model, path, rows


def survival_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _survival(spark, sf_dir)
    return reg.survival_terms(spark, model, ["f1", "f2"])


def survival_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, rows = _survival(spark, sf_dir)
    model = AFTSurvivalRegressionModel.load(path)
    scored = model.transform(rows).select("unit_id", "label", "censor", "prediction", to_array("quantiles").alias("quantiles"))
    scored.write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


# ---------------------------------------------------------------- clustering
def _dense_points(spark, sf_dir, run):
    scan = scan_dense(read_table(spark, sf_dir, "matrix_lines"))
    scan.write_rejects(f"{run}/rejected")
    return scan.rows.withColumn("features", dense_vector("values"))


def kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "kmeans")
    points = _dense_points(spark, sf_dir, run)
    model = fit_cached(clu.kmeans(3, 20, SEED), points)
    save_model(model, f"{run}/model")
    clu.centres(spark, model).write.parquet(f"{run}/centres")
    assigned = KMeansModel.load(f"{run}/model").transform(points).select("line_no", F.col("cluster").cast("int"), "values")
    assigned.write.parquet(f"{run}/assigned")
    result = spark.read.parquet(f"{run}/assigned")
    result.select(cluster_line("cluster", "values").alias("value")).write.text(f"{run}/lines")
    return result.select("line_no", "cluster")


def kmeans_cost_by_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """k-means cost (sum of squared distances to the nearest centre) for k = 2..8."""
    run = run_folder(spark, "kmeans_cost_by_k")
    points = _dense_points(spark, sf_dir, run).select("features")
    from pyspark import StorageLevel

    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(k, float(clu.kmeans(k, 20, SEED).fit(cached).summary.trainingCost)) for k in range(2, 9)]
    finally:
        cached.unpersist()
    return spark.createDataFrame(rows, "k int, cost double")


def bisecting_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "bisecting_kmeans")
    points = _dense_points(spark, sf_dir, run)
    model = fit_cached(clu.bisecting_kmeans(6, 20, SEED), points)
    save_model(model, f"{run}/model")
    clu.centres(spark, model).write.parquet(f"{run}/centres")
    return BisectingKMeansModel.load(f"{run}/model").transform(points).select("line_no", F.col("cluster").cast("int"))


def _mixture(spark, sf_dir, job):
    run = run_folder(spark, job)
    points = _dense_points(spark, sf_dir, run)
    model = fit_cached(clu.gaussian_mixture(2, 100, 0.01, SEED), points)
    save_model(model, f"{run}/model")
    return run, model, points


def gaussian_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, model, _ = _mixture(spark, sf_dir, "gaussian_mixture")
    comps = clu.mixture_components(spark, model)
    comps.write.parquet(f"{run}/components")
    return spark.read.parquet(f"{run}/components")


def mixture_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, points = _mixture(spark, sf_dir, "mixture_assignments")
    model = GaussianMixtureModel.load(f"{run}/model")
    out = clu.mixture_assignments(model, points)
    out.write.parquet(f"{run}/assignments")
    return spark.read.parquet(f"{run}/assignments")


# ---------------------------------------------------------------- ratings
def _ratings(spark, sf_dir, run):
    scan = scan_ratings(read_table(spark, sf_dir, "rating_lines"))
    scan.write_rejects(f"{run}/rejected")
    return scan.rows


def _blocks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _als(spark, sf_dir):
    run = run_folder(spark, "als")
    ratings = _ratings(spark, sf_dir, run)
    model = fit_cached(rec.als("user", "item", "rating", 10, 5, 0.01, SEED, "nan", _blocks(spark)), ratings)
    path = save_model(model, f"{run}/model")
    return run, model, path, ratings


def als_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, model, _, _ = _als(spark, sf_dir)
    return rec.factor_table(model)


def als_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    run, _, path, ratings = _als(spark, sf_dir)
    model = ALSModel.load(path)
    scored = model.transform(ratings).select(
        "user", "item", F.col("rating").cast("double"), F.col("prediction").cast("double")
    )
    scored.write.parquet(f"{run}/scored")
    result = spark.read.parquet(f"{run}/scored")
    write_predictions(result.withColumnRenamed("rating", "label"), f"{run}/predictions", "A")
    return result


def als_recommend_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten items with the highest predicted rating for every user, from the saved factors."""
    _, _, path, _ = _als(spark, sf_dir)
    return rec.recommend(ALSModel.load(path), 10)


def als_holdout_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on ~80% of valid ratings; RMSE on the rest that both factor sides know."""
    run = run_folder(spark, "als_holdout_rmse")
    ratings = _ratings(spark, sf_dir, run)
    # Drawn from each rating itself, so that partitions do not matter and copies stay together.
    draw = F.pmod(F.xxhash64(F.lit(SEED), *ratings.columns), F.lit(1_000_000))
    train, test = ratings.where(draw < 800_000), ratings.where(draw >= 800_000)
    model = fit_cached(rec.als("user", "item", "rating", 10, 5, 0.01, SEED, "drop", _blocks(spark)), train)
    save_model(model, f"{run}/model")
    return rec.rmse(model.transform(test))


def tune_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of six rating models by cross-validation; the best is fitted on all ratings and saved."""
    run = run_folder(spark, "tune_recommender")
    _ratings(spark, sf_dir, run).write.parquet(f"{run}/ratings")
    ratings = spark.read.parquet(f"{run}/ratings")
    # Each of the many short stages has a task for every block: no more than the cores or the ratings need.
    blocks = min(_blocks(spark), max(2 * spark.sparkContext.defaultParallelism, ratings.count() // 500_000))
    found = rec.cross_validate(ratings, [10, 20], [0.01, 0.1, 0.3], 3, blocks, SEED)
    best = next(s for s in found if s["chosen"])
    model = rec.als("user", "item", "rating", best["rank"], 5, best["penalty"], SEED, "nan", blocks)
    save_model(fit_cached(model, ratings), f"{run}/model")
    return spark.createDataFrame(found, "rank int, penalty double, n_test long, rmse double, chosen boolean")
