"""Shared pieces of the train/predict jobs: fitting on cached points, saving and
loading models, and tables describing fitted trees and ensembles.

Fitted model parameters live on the driver in ``pyspark.ml``; the tables built from
them here are bounded by the model's own size (classes x width, or the nodes of a
tree of limited depth), never by the number of training rows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


BINNED_BYTES = 1 << 27  # of binned features that a tree learner's task reads in one pass


def dealt_for_trees(points: DataFrame, features_col: str = "features") -> DataFrame:
    """``points`` in enough partitions for a tree learner.

    Tree learners keep a number for every feature of every row, also those that sparse
    vectors leave out, so a small file of wide rows becomes a large partition.
    """
    first = points.select(features_col).first()
    if first is None:
        return points
    parts = math.ceil(points.count() * first[0].size * 4 / BINNED_BYTES)
    return points.repartition(parts) if parts > points.rdd.getNumPartitions() else points


def fit_cached(estimator, points: DataFrame):
    """Fit with the training points persisted for the estimator's many passes."""
    if estimator.hasParam("maxBins"):
        points = dealt_for_trees(points, estimator.getFeaturesCol())
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(cached)
    finally:
        cached.unpersist()


def save_model(model, path: str) -> str:
    """Save a fitted model; refuses to overwrite an existing folder."""
    model.write().save(path)
    return path


NODE_SCHEMA = StructType([
    StructField("node_id", IntegerType(), False),
    StructField("depth", IntegerType(), False),
    StructField("feature", IntegerType(), True),
    StructField("threshold", DoubleType(), True),
    StructField("prediction", DoubleType(), False),
])


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Nodes of a saved single decision tree in pre-order: depth, 1-based split
    feature and threshold (null on leaves) and the node's prediction.

    The saved node table already numbers nodes in pre-order; depths follow from the
    child links.  A tree of depth d has fewer than 2^(d+1) nodes.
    """
    data = spark.read.parquet(f"{model_path}/data")
    rows = data.select(
        "id", "prediction", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("f"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("t"),
    ).collect()
    by_id = {r["id"]: r for r in rows}
    depth = {0: 0}
    out = []
    for node_id in sorted(by_id):
        r = by_id[node_id]
        d = depth[node_id]
        leaf = r["leftChild"] < 0
        if not leaf:
            depth[r["leftChild"]] = d + 1
            depth[r["rightChild"]] = d + 1
        out.append((
            int(node_id), int(d),
            None if leaf else int(r["f"]) + 1,
            None if leaf else float(r["t"]),
            float(r["prediction"]),
        ))
    return spark.createDataFrame(out, NODE_SCHEMA)


ENSEMBLE_SCHEMA = StructType([
    StructField("tree", IntegerType(), False),
    StructField("nodes", IntegerType(), False),
    StructField("depth", IntegerType(), False),
    StructField("weight", DoubleType(), False),
])


def ensemble_trees(spark: SparkSession, model) -> DataFrame:
    """One row per tree of a forest or boosted ensemble: node count, depth, weight."""
    rows = [
        (i, int(t.numNodes), int(t.depth), float(w))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, ENSEMBLE_SCHEMA)


def vector_element(vector_col: str, i: int):
    """Element ``i`` of a vector column."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(vector_col))[i]


def vector_max(vector_col: str):
    """Largest element of a vector column."""
    from pyspark.ml.functions import vector_to_array

    return F.array_max(vector_to_array(F.col(vector_col)))
