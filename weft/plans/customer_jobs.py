"""Customer segments and order forecasts over a folder of input tables."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import AFTSurvivalRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.vectors import dense_vector, to_array
from weft.operators import clustering, purchases, regression
from weft.operators.models import fit_cached, save_model
from weft.session import read_table, run_folder


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three groups of customers by days since the last order, number of orders and money spent.

    The model, and each segment's size and mean values, are written beside the result.
    """
    run = run_folder(spark, "customer_segments")
    known = read_table(spark, sf_dir, "customer").select(F.col("c_custkey").alias("custkey"))
    orders = purchases.usable_orders(read_table(spark, sf_dir, "orders"))
    values = ["days", "n_orders", "spent"]
    purchases.customer_totals(orders.join(known, "custkey", "left_semi")).write.parquet(f"{run}/totals")
    points = purchases.standardized(spark.read.parquet(f"{run}/totals"), values)
    model = fit_cached(clustering.kmeans(3, 20), points)
    save_model(model, f"{run}/model")
    found = KMeansModel.load(f"{run}/model").transform(points).select("custkey", *values, F.col("cluster").cast("int").alias("segment"))
    found.write.parquet(f"{run}/segments")
    found = spark.read.parquet(f"{run}/segments")
    report = found.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(v).alias(f"mean_{v}") for v in values])
    report.write.parquet(f"{run}/report")
    return found


def next_order_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days until each customer's next purchase, by a survival model of all past gaps.

    The model is fitted on gaps above 0 and predicts for every purchase.
    """
    run = run_folder(spark, "next_order_forecast")
    purchases.purchase_gaps(purchases.usable_orders(read_table(spark, sf_dir, "orders"))).write.parquet(f"{run}/gaps")
    gaps = spark.read.parquet(f"{run}/gaps").withColumn("features", dense_vector(F.array("nth", "price")))
    estimator = regression.survival("seen", (0.3, 0.6), "quantiles").setLabelCol("days")
    save_model(fit_cached(estimator, gaps.where("days > 0")), f"{run}/model")
    scored = AFTSurvivalRegressionModel.load(f"{run}/model").transform(gaps)
    scored = scored.select("custkey", "ordered_at", "nth", "days", "seen", "prediction", to_array("quantiles").alias("quantiles"))
    scored.write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")
