"""Classifiers: linear SVM, logistic regression, naive Bayes, decision tree, random
forest, gradient-boosted trees and a feed-forward network, plus what their fitted
parameters look like as tables and how they score new points.

Defaults are the job kit's settings, passed explicitly because ``pyspark.ml``'s own
defaults differ; every randomized fit takes a seed.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from weft.operators.models import fit_cached, vector_element, vector_max

SEED = 42


# ---------------------------------------------------------------- linear SVM
def linear_svm(max_iter: int = 100, reg_param: float = 0.01) -> LinearSVC:
    """Hinge loss plus ``reg_param/2 |w|^2``, no intercept, unscaled features."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param, fitIntercept=False, standardization=False)


def svm_weights(spark: SparkSession, model) -> DataFrame:
    w = model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [(i + 1, float(x)) for i, x in enumerate(w)], "feature int, weight double"
    )


def svm_scores(model, points: DataFrame) -> DataFrame:
    """Adds ``margin = w.x`` and ``prediction = 1.0 if margin > 0 else 0.0``."""
    scored = model.transform(points).withColumn("margin", vector_element("rawPrediction", 1))
    return scored.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))


# ---------------------------------------------------------------- logistic regression
def logistic(num_classes: int = 10, max_iter: int = 100) -> LogisticRegression:
    """Maximum likelihood without intercept or penalty; multinomial beyond 2 classes."""
    family = "binomial" if num_classes <= 2 else "multinomial"
    return LogisticRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                              family=family, maxIter=max_iter, standardization=False)


def logistic_weights(spark: SparkSession, model) -> DataFrame:
    m = model.coefficientMatrix.toArray()
    rows = [(c, j + 1, float(m[c, j])) for c in range(m.shape[0]) for j in range(m.shape[1])]
    return spark.createDataFrame(rows, "class int, feature int, weight double")


def logistic_scores(model, points: DataFrame) -> DataFrame:
    """Adds the most likely class and its probability (ties to the smaller class)."""
    return model.transform(points).withColumn("probability", vector_max("probability"))


def positive_probability(model, points: DataFrame) -> DataFrame:
    """Adds ``score``: probability of class 1 of a binary probabilistic model."""
    return model.transform(points).withColumn("score", vector_element("probability", 1))


# ---------------------------------------------------------------- naive Bayes
def naive_bayes(smoothing: float = 1.0, model_type: str = "multinomial") -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType=model_type)


def class_labels(points: DataFrame) -> list[float]:
    """Sorted distinct labels; naive Bayes numbers its classes in this order."""
    return [r[0] for r in points.select("label").distinct().orderBy("label").collect()]


def save_naive_bayes(spark: SparkSession, model, labels: list[float], path: str) -> str:
    """Save the model and the labels its class positions stand for."""
    model.write().save(f"{path}/model")
    spark.createDataFrame([(i, float(l)) for i, l in enumerate(labels)], "position int, label double") \
        .write.parquet(f"{path}/labels")
    return path


def load_naive_bayes(spark: SparkSession, path: str):
    model = NaiveBayesModel.load(f"{path}/model")
    labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("position").collect()]
    return model, labels


def naive_bayes_params(spark: SparkSession, model, labels: list[float]) -> DataFrame:
    """``(label, feature, log_prior, log_likelihood)`` for every class and feature."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        (float(labels[c]), j + 1, float(pi[c]), float(theta[c, j]))
        for c in range(theta.shape[0]) for j in range(theta.shape[1])
    ]
    schema = StructType([
        StructField("label", DoubleType()), StructField("feature", IntegerType()),
        StructField("log_prior", DoubleType()), StructField("log_likelihood", DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def naive_bayes_scores(model, labels: list[float], points: DataFrame) -> DataFrame:
    """Adds ``prediction`` as an original label value (not a class position)."""
    label_arr = F.array(*[F.lit(float(l)) for l in labels])
    scored = model.transform(points)
    return scored.withColumn("prediction", F.element_at(label_arr, F.col("prediction").cast("int") + 1))


# ---------------------------------------------------------------- trees and ensembles
def decision_tree(impurity: str = "gini", max_depth: int = 5, max_bins: int = 32, seed: int = SEED):
    return DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(num_trees: int = 3, feature_subset_strategy: str = "auto", impurity: str = "gini",
                  max_depth: int = 4, max_bins: int = 32, seed: int = SEED):
    return RandomForestClassifier(numTrees=num_trees, featureSubsetStrategy=feature_subset_strategy,
                                  impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
                                  bootstrap=True, seed=seed)


def boosted_trees(num_iterations: int = 3, max_depth: int = 5, step_size: float = 0.1,
                  max_bins: int = 32, seed: int = SEED):
    """Binary boosting with log loss."""
    return GBTClassifier(maxIter=num_iterations, maxDepth=max_depth, stepSize=step_size,
                         lossType="logistic", maxBins=max_bins, seed=seed)


def boosted_scores(model, points: DataFrame) -> DataFrame:
    """Adds ``margin`` (weighted tree sum) and ``prediction = margin > 0``."""
    scored = model.transform(points).withColumn("margin", vector_element("rawPrediction", 1))
    return scored.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))


# ---------------------------------------------------------------- feed-forward network
def perceptron(width: int, num_classes: int, hidden: tuple[int, int] = (5, 4), max_iter: int = 100,
               block_size: int = 128, seed: int = 1234) -> MultilayerPerceptronClassifier:
    layers = [width, *hidden, num_classes]
    return MultilayerPerceptronClassifier(layers=layers, blockSize=block_size, seed=seed, maxIter=max_iter)


def perceptron_layers(spark: SparkSession, model) -> DataFrame:
    return spark.createDataFrame(list(enumerate(int(s) for s in model.getLayers())), "layer int, size int")
