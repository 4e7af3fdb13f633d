"""Regressors: generalized linear model, regression tree, forest, boosted trees,
isotonic regression and accelerated-failure-time survival regression."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    AFTSurvivalRegression,
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    IsotonicRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.vectors import sparse_vector

SEED = 42


def glm(family: str = "gaussian", link: str = "identity", max_iter: int = 10, reg_param: float = 0.3):
    """L2-penalized GLM with an unpenalized intercept."""
    return GeneralizedLinearRegression(family=family, link=link, maxIter=max_iter, regParam=reg_param,
                                       fitIntercept=True)


def glm_coefficients(spark: SparkSession, model) -> DataFrame:
    """Feature 0 holds the intercept, features 1..width the coefficients."""
    rows = [(0, float(model.intercept))] + [
        (i + 1, float(c)) for i, c in enumerate(model.coefficients.toArray().tolist())
    ]
    return spark.createDataFrame(rows, "feature int, coefficient double")


def regression_tree(max_depth: int = 5, max_bins: int = 32, seed: int = SEED):
    return DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed)


def regression_forest(num_trees: int = 3, feature_subset_strategy: str = "auto", max_depth: int = 4,
                      max_bins: int = 32, seed: int = SEED):
    return RandomForestRegressor(numTrees=num_trees, featureSubsetStrategy=feature_subset_strategy,
                                 impurity="variance", maxDepth=max_depth, maxBins=max_bins,
                                 bootstrap=True, seed=seed)


def boosted_regression(num_iterations: int = 3, max_depth: int = 5, step_size: float = 0.1,
                       max_bins: int = 32, seed: int = SEED):
    return GBTRegressor(lossType="squared", maxIter=num_iterations, maxDepth=max_depth,
                        stepSize=step_size, maxBins=max_bins, seed=seed)


# ---------------------------------------------------------------- isotonic
def isotonic(increasing: bool = True, feature_index: int = 0) -> IsotonicRegression:
    """Monotone fit of the label on one feature; every row weighs 1."""
    return IsotonicRegression(isotonic=increasing, featureIndex=feature_index)


def isotonic_points(model, points: DataFrame, feature_index: int = 0) -> DataFrame:
    """``(x, n, fitted)`` at every distinct feature value of ``points``, which ``n`` have."""
    xs = points.groupBy(vector_to_array("features")[feature_index].alias("x")).agg(F.count(F.lit(1)).alias("n"))
    probe = xs.withColumn("features", sparse_vector(1, F.array(F.lit(0)), F.array("x")))
    model_1d = model.copy()
    model_1d.setFeatureIndex(0)
    return model_1d.transform(probe).select("x", "n", F.col("prediction").alias("fitted"))


# ---------------------------------------------------------------- survival
def survival(censor_col: str = "censor", quantile_probabilities: tuple[float, ...] = (0.3, 0.6),
             quantiles_col: str = "quantiles") -> AFTSurvivalRegression:
    """Weibull accelerated failure time model; censor 1.0 means the failure was seen."""
    return AFTSurvivalRegression(censorCol=censor_col, quantileProbabilities=list(quantile_probabilities),
                                 quantilesCol=quantiles_col, fitIntercept=True)


def survival_terms(spark: SparkSession, model, names: list[str]) -> DataFrame:
    coef = model.coefficients.toArray().tolist()
    rows = [(n, float(c)) for n, c in zip(names, coef)]
    rows += [("intercept", float(model.intercept)), ("scale", float(model.scale))]
    return spark.createDataFrame(rows, "term string, value double")
